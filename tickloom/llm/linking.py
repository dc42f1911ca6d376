"""Cluster similar rows into connected components without materializing all pairs in a group."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import join_lookup, store


@dataclass(frozen=True)
class LinkTest:
    """A symmetric similarity predicate on arrays of longs, with its block size limits.

    `of_pair` compares two columns. `of_block` is the vectorized form: it takes a block of arrays
    and returns a function that maps an index i to a boolean mask of the arrays matching the ith.
    """

    of_pair: Callable[[Column, Column], Column]
    of_block: Callable[[pa.ListArray], Callable[[int], np.ndarray]]
    block_rows: int = 512
    block_values: int = 1 << 19


def find_spanning_edges(
    members: DataFrame,
    values: DataFrame,
    link_test: LinkTest,
    link_large_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all matching pairs within each group.

    `members` has a `group`, an `id`, the `size` of its `value` in `values`, and a `centrality`.
    Each member is compared with its group's anchor, the member with the highest centrality.
    Matches are connected through the anchor and need no pairwise comparison, so a huge group of
    near duplicates costs one comparison per member. Only unmatched members are compared with the
    whole group, in blocks of bounded size, and each pair of blocks emits a spanning forest instead
    of all its matching pairs.

    This takes linear time as long as a group's unmatched members fit in one block. For groups with
    more, the members are passed to `link_large_groups`, if given, with their `anchor` and `value`.
    """
    anchor_rank = F.struct("centrality", F.bitwise_not("id"))
    n_blocks = F.ceil(
        F.greatest(
            F.count("*") / link_test.block_rows, F.sum("size") / link_test.block_values
        )
    )
    groups = members.groupBy("group").agg(
        F.max_by("id", anchor_rank).alias("anchor"), n_blocks.alias("columns")
    )
    members = store(
        join_lookup(members, groups, ["group"]).filter(F.col("id") != F.col("anchor"))
    )

    anchors = values.select(
        F.col("id").alias("anchor"), F.col("value").alias("anchor_value")
    )
    anchor_matches = store(
        members.select("id", "anchor")
        .distinct()
        .join(values, "id")
        .join(anchors, "anchor")
        .filter(link_test.of_pair(F.col("value"), F.col("anchor_value")))
        .select("id", "anchor", F.lit(False).alias("is_stray"))
    )
    edges = anchor_matches.select(F.col("id").alias("a"), F.col("anchor").alias("b"))

    members = members.join(anchor_matches, ["id", "anchor"], "left").fillna(
        {"is_stray": True}
    )
    pending_groups = store(
        members.filter("is_stray").groupBy("group").agg(n_blocks.alias("rows"))
    )
    is_large = (F.col("rows") > 1) & F.lit(link_large_groups is not None)
    n_large, n_other = pending_groups.agg(
        F.count_if(is_large), F.count_if(~is_large)
    ).first()
    pending = members.join(pending_groups, "group").join(values, "id")
    if n_large:
        edges = edges.union(link_large_groups(pending.filter(is_large)))
    return (
        edges.union(_find_unmatched_edges(pending.filter(~is_large), link_test))
        if n_other
        else edges
    )


def connected_components(edges: DataFrame, max_local_edges: int = 1 << 16) -> DataFrame:
    """Return a `component` label for each `id` that has an edge (`a`, `b`) to another id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each id merges into the
    neighbour with the lowest hash. The number of iterations is logarithmic in the size of the
    largest component, even for a chain. An iteration costs several jobs regardless of edge count,
    so once one leaves at most `max_local_edges`, a single task resolves the rest. Each label is
    one of the component's ids.
    """
    a, b = F.col("a"), F.col("b")
    edges, merges = _deduplicate_edges(edges), []
    while not merges or edges.count() > max_local_edges:
        # Reuse each hash order for two iterations, which is enough to contract any star graph.
        seed = F.lit(len(merges) // 2)
        min_endpoint = F.least(
            *(F.array(F.xxhash64(endpoint, seed), endpoint) for endpoint in (a, b))
        )
        endpoints = edges.select(
            F.explode(F.array(a, b)).alias("id"), min_endpoint.alias("lowest")
        )
        merges.append(
            store(endpoints.groupBy("id").agg(F.min("lowest")[1].alias("component")))
        )
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
        )

    labels = store(
        edges.coalesce(1).mapInArrow(_label_block, edges.toDF("id", "component").schema)
    )
    for step, previous_labels in enumerate(reversed(merges), 1):
        labels = _relabel(previous_labels, "component", labels)
        if step % 8 == 0:
            labels = store(labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    ordered = edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    return store(ordered.filter(a != b).distinct())


def _label_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each id in a block of edges with the smallest id in its connected component."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    ids, indices = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
    (a, b), roots = indices.reshape(2, -1), np.arange(len(ids))
    while (a != b).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        a, b = roots[a], roots[b]
    yield pa.record_batch({"id": ids, "component": ids[roots]})


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(
        F.col("id").alias(column), F.col("component").alias("label")
    )
    relabelled = df.join(mapping, column, "left").withColumn(
        column, F.coalesce("label", column)
    )
    return relabelled.select(*df.columns)


def _find_unmatched_edges(members: DataFrame, link_test: LinkTest) -> DataFrame:
    """Return spanning edges from comparing each group's unmatched members with the whole group.

    Each group is partitioned into a grid whose rows are blocks of unmatched members and whose
    columns are blocks of all members.
    """

    def grid_cells(
        hash_axis: str, replica_axis: str, make_cell: Callable[[Column, Column], Column]
    ) -> Column:
        block = F.pmod(F.xxhash64("id"), F.col(hash_axis))
        return F.transform(
            F.sequence(F.lit(0), F.col(replica_axis) - 1), lambda i: make_cell(block, i)
        )

    member_cells = grid_cells(
        "columns", "rows", lambda column, row: F.array(row, column)
    )
    probe_cells = grid_cells(
        "rows", "columns", lambda row, column: F.array(row, column)
    )
    cells = F.when(
        F.col("is_stray"), F.array_union(member_cells, probe_cells)
    ).otherwise(member_cells)
    in_probe_row = F.col("cell")[0] == F.pmod(F.xxhash64("id"), F.col("rows"))

    def build_spanning_forest(cell: pa.Table) -> pa.Table:
        # Sort so that a retried task emits exactly the same edges.
        cell = cell.sort_by("id")
        ids = cell["id"].to_numpy()
        match_mask = link_test.of_block(cell["value"].combine_chunks())
        roots = np.arange(len(ids))
        for probe in np.flatnonzero(cell["asks"].to_numpy()):
            is_merged = np.zeros(len(ids), bool)
            is_merged[roots[match_mask(probe)]] = True
            roots[is_merged[roots]] = roots[probe]
        has_parent = roots != np.arange(len(ids))
        return pa.table({"a": ids[has_parent], "b": ids[roots[has_parent]]})

    return (
        members.withColumn("cell", F.explode(cells))
        .select(
            "group",
            "cell",
            "id",
            "value",
            (F.col("is_stray") & in_probe_row).alias("asks"),
        )
        .groupBy("group", "cell")
        .applyInArrow(build_spanning_forest, "a long, b long")
    )
