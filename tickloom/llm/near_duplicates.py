"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

1. A single scan computes each text's band keys, odd sketch and shingle set digest. Texts with
   identical shingle sets are collapsed to one representative.
2. Within each band bucket, candidate pairs are filtered by the Hamming distance between their
   sketches (the popcount of their XOR). The remaining pairs form candidate clusters.
3. The shingle sets of clustered texts are read once and used to verify the edges. Large groups of
   texts that only share a template are first split by prefix filtering on their rarest shingles.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tickloom.llm.frames import (
    join_lookup,
    slice_by_size,
    store,
    text_or_empty,
    with_computed,
)
from tickloom.llm.linking import LinkTest, connected_components, find_spanning_edges
from tickloom.llm.prefix_filter import split_groups_by_prefix
from tickloom.llm.screens import bloom_filtered_join
from tickloom.llm.sketches import MinHash

_SLICE = 1 << 20
_VERSIONS = _CUT, _UNCUT = 0, 1


def cluster_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    The full `text` is split into words on ASCII whitespace, with A-Z lowercased, and shingles are
    compared by their 64-bit hashes. `component_id` is the smallest id in the connected component,
    and `kept` is true for that document.

    Rows with a null id, a null text or no words never match and are always kept. Each id should
    identify a single text, and its duplicate rows all get the same result. Other columns are
    ignored, and empty input gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = store(
        with_computed(texts, s=_sketch_column(minhash)).select("id", "s.*")
    )
    is_eligible = F.col("id").isNotNull() & (F.col("size") > 0)
    sketches = sketches.withColumn("digest", F.when(is_eligible, F.col("digest")))
    representatives = store(
        sketches.filter(is_eligible).groupBy("digest").agg(F.min("id").alias("id"))
    )
    unique_sketches = sketches.join(
        representatives.hint("merge"), ["id", "digest"], "left_semi"
    )

    candidates = store(
        _find_candidate_clusters(unique_sketches, minhash, has_pair=F.count("*") > 1)
    )
    shingle_sets = _materialize_shingle_sets(
        texts.join(candidates.hint("merge"), "id"), minhash
    )
    components = _find_verified_components(shingle_sets, minhash)

    min_ids = components.groupBy("component").agg(F.min("id").alias("smallest"))
    labels = representatives.join(
        join_lookup(components, min_ids, ["component"]), "id", "left"
    )
    labels = labels.select("digest", F.coalesce("smallest", "id").alias("class"))
    component_id = F.coalesce("class", "id")
    return join_lookup(
        sketches.select("id", "size", "digest"), labels, ["digest"], "left"
    ).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), uncut: DataFrame | None = None
) -> DataFrame:
    """Keep one document per cluster, with all its columns, and deduplicate on id and text.

    Line deduplication can hide near duplicates because it removes exactly the content they share.
    Pass the corpus from before that step as `uncut` to keep documents that were clustered there in
    the same cluster. The smallest id present in `docs` is kept, so a cluster whose canonical
    document was removed earlier keeps another. An uncut text only applies to a document that has
    the same id, at least one word, and no lines that are missing from the uncut text.
    """
    if uncut is None:
        duplicates = cluster_near_duplicates(docs, minhash).filter(~F.col("kept"))
    else:
        duplicates = _find_duplicates_across_versions(docs, uncut, minhash)
    duplicate_ids = store(duplicates.select("doc_id"))
    retained = docs.join(
        duplicate_ids.hint("merge"),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
    return retained.dropDuplicates(["doc_id", "text"])


def _find_duplicates_across_versions(
    docs: DataFrame, uncut: DataFrame, minhash: MinHash
) -> DataFrame:
    """Merge the `docs` clusters via surviving `uncut` members and return non-canonical members."""
    line_hashes = F.transform(
        F.split(text_or_empty("text"), "\n"), lambda line: F.xxhash64(line)
    )

    def hash_lines_by_doc(texts: DataFrame, output_col: str) -> DataFrame:
        by_id = texts.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        return by_id.agg(F.min(line_hashes).alias(output_col)).hint("merge")

    subset_docs = (
        hash_lines_by_doc(docs.filter(text_or_empty("text").rlike(r"\S")), "left")
        .join(hash_lines_by_doc(uncut, "whole"), "doc_id")
        .filter(F.size(F.array_except("left", "whole")) == 0)
        .select("doc_id", F.lit(True).alias("is_remnant"))
    )
    clusters = (
        _cluster_by_version(docs, uncut, minhash)
        .join(subset_docs.hint("merge"), "doc_id", "left")
        .filter((F.col("version") == _CUT) | F.col("is_remnant"))
        .select("doc_id", "component_id")
    )
    merged = connected_components(_non_canonical_members(clusters).toDF("a", "b"))
    return _non_canonical_members(
        merged.select("id", "component").toDF("doc_id", "component_id")
    )


def _cluster_by_version(
    cut: DataFrame, uncut: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return `doc_id`, `version` and cluster label `component_id` for rows with an id and words.

    Clusters never span both versions, but the versions share one candidate search, so a shingle
    set present in both is processed once. They are only separated for exact verification.
    """

    def select_texts(docs: DataFrame, version: int) -> DataFrame:
        doc_id = F.col("doc_id").cast("long").alias("doc_id")
        return docs.select(doc_id, F.lit(version).alias("version"), "text").dropna(
            subset="doc_id"
        )

    def versioned_key(col_name: str) -> Column:
        return (F.col(col_name) * len(_VERSIONS) + F.col("version")).alias(col_name)

    texts = select_texts(cut, _CUT).union(select_texts(uncut, _UNCUT))
    key_cols = ["doc_id", "version"]
    row_id = F.monotonically_increasing_id().alias("id")
    sketches = store(
        with_computed(texts, s=_sketch_column(minhash)).select(row_id, *key_cols, "s.*")
    )
    sketches = sketches.filter(F.col("size") > 0)
    representatives = store(
        sketches.groupBy("digest")
        .agg(
            F.min(F.struct("id", *key_cols)).alias("first"),
            F.collect_set("version").alias("versions"),
        )
        .select("digest", "first.*", "versions")
    )
    unique_sketches = sketches.join(
        representatives.select("id", "versions").hint("merge"), "id"
    )

    version_counts = (
        F.count_if(F.array_contains("versions", version)) for version in _VERSIONS
    )
    clusters = _find_candidate_clusters(
        unique_sketches, minhash, has_pair=F.greatest(*version_counts) > 1
    )
    candidates = store(clusters.join(representatives.drop("digest"), "id"))
    shingle_sets = (
        _materialize_shingle_sets(
            bloom_filtered_join(texts, candidates, *key_cols), minhash
        )
        .withColumn("version", F.explode("versions"))
        .select(
            versioned_key("id"), versioned_key("group"), "centrality", "size", "value"
        )
    )
    return (
        sketches.select(*key_cols, "digest")
        .join(representatives.select("digest", "id"), "digest")
        .select(*key_cols, versioned_key("id"))
        .join(_find_verified_components(shingle_sets, minhash), "id", "left")
        .select(*key_cols, F.coalesce("component", "id").alias("component_id"))
    )


def _non_canonical_members(clusters: DataFrame) -> DataFrame:
    """Return every `doc_id` except its cluster's smallest, which becomes its `component_id`."""
    members = store(clusters)
    min_id = F.min("doc_id").alias("first")
    canonical_ids = members.groupBy("component_id").agg(min_id, F.count("*").alias("n"))
    return (
        join_lookup(members, canonical_ids.filter(F.col("n") > 1), ["component_id"])
        .filter(F.col("doc_id") != F.col("first"))
        .select("doc_id", F.col("first").alias("component_id"))
    )


def _find_candidate_clusters(
    sketches: DataFrame, minhash: MinHash, has_pair: Column
) -> DataFrame:
    """Return the candidate cluster (`group`) and `centrality` of each `id` with a candidate edge.

    `has_pair` is an aggregate expression that is true if a band bucket has two texts to compare.
    """
    buckets = store(_find_candidate_buckets(sketches, minhash, has_pair))
    odd_sketches = sketches.select("id", F.col("sketch").alias("value"))
    edges = find_spanning_edges(
        buckets, odd_sketches, _build_sketch_test(minhash), _link_all_in_large_groups
    )
    clusters = connected_components(edges).withColumnRenamed("component", "group")
    return clusters.join(
        buckets.groupBy("id").agg(F.max("centrality").alias("centrality")), "id"
    )


def _materialize_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Replace `text` with its shingle set (`value`) and set `size`, and materialize the result."""
    shingle_sets = with_computed(texts, value=_shingle_set_column(minhash))
    return store(shingle_sets.withColumn("size", F.size("value")).drop("text"))


def _find_verified_components(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the `component` of each `id` whose shingle set matches another in its `group`."""
    members = shingle_sets.drop("value")
    values = shingle_sets.select("id", "value")
    edges = find_spanning_edges(
        members,
        values,
        _build_jaccard_test(minhash),
        partial(_link_by_prefix_filter, minhash),
    )
    return store(connected_components(edges))


def _find_candidate_buckets(
    sketches: DataFrame, minhash: MinHash, has_pair: Column
) -> DataFrame:
    """Return the band buckets to compare each text in, as `members` for `find_spanning_edges`.

    Each text skips its `min_shared_bands - 1` largest buckets. A pair that shares at least
    `min_shared_bands` buckets is still compared, while texts that only share boilerplate stay out
    of the huge buckets it creates. Buckets with identical members form one group, and a text's
    centrality is the total size of its shared buckets.
    """
    band_entries = sketches.withColumn("band", F.explode("bands"))
    shared_buckets = (
        band_entries.groupBy("band")
        .agg(
            F.count("*").alias("members"),
            F.sum(F.shiftright(F.xxhash64("id"), 32)).alias("high"),
            F.bit_xor(F.xxhash64("id")).alias("parity"),
            has_pair.alias("has_pair"),
        )
        .filter("has_pair")
        .select(
            "band", "members", F.xxhash64("members", "high", "parity").alias("group")
        )
    )
    n_probes = F.size("buckets") - minhash.min_shared_bands + 1
    return (
        join_lookup(band_entries, shared_buckets, ["band"])
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("members", "group"))).alias("buckets"),
            F.sum("members").alias("centrality"),
        )
        .filter(n_probes > 0)
        .select(
            F.explode(F.array_distinct(F.slice("buckets.group", 1, n_probes))).alias(
                "group"
            ),
            "id",
            F.lit(minhash.sketch_bits // 64).alias("size"),
            "centrality",
        )
    )


def _link_all_in_large_groups(crowds: DataFrame) -> DataFrame:
    """Link every member of a large group to its anchor, deferring to exact verification.

    Splitting such a group by its sketches would require comparing all pairs.
    """
    return crowds.select(F.col("id").alias("a"), F.col("anchor").alias("b"))


def _link_by_prefix_filter(minhash: MinHash, crowds: DataFrame) -> DataFrame:
    """Find edges within large groups, pruning pairs by prefix filtering on the rarest shingles."""
    shingle_sets = store(crowds.select("group", "id", "size", "centrality", "value"))
    subgroups = store(
        split_groups_by_prefix(shingle_sets, minhash.min_percent).join(
            shingle_sets.drop("group"), "id"
        )
    )
    return find_spanning_edges(
        subgroups.drop("value"),
        subgroups.select("id", "value"),
        _build_jaccard_test(minhash),
    )


def _build_sketch_test(minhash: MinHash) -> LinkTest:
    """Build a test that matches odd sketches within a Hamming distance of `max_odd_bits`."""
    max_distance = minhash.max_odd_bits

    def match_pair(a: Column, b: Column) -> Column:
        word_indices = range(minhash.sketch_bits // 64)
        return (
            sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in word_indices)
            <= max_distance
        )

    def build_block_matcher(sketches: pa.ListArray) -> Callable[[int], np.ndarray]:
        words = sketches.flatten().to_numpy().view(np.uint64).reshape(len(sketches), -1)
        return lambda i: np.bitwise_count(words ^ words[i]).sum(axis=1) <= max_distance

    return LinkTest(match_pair, build_block_matcher, block_rows=4096)


def _build_jaccard_test(minhash: MinHash) -> LinkTest:
    """Build a test that matches shingle sets by Jaccard threshold, using integer arithmetic."""
    min_percent = minhash.min_percent

    def match_pair(a: Column, b: Column) -> Column:
        overlap = F.size(F.array_intersect(a, b)).cast("long")
        return (100 + min_percent) * overlap >= min_percent * (
            F.size(a).cast("long") + F.size(b)
        )

    def build_block_matcher(shingle_sets: pa.ListArray) -> Callable[[int], np.ndarray]:
        shingles = shingle_sets.flatten().dictionary_encode()
        sizes = np.diff(shingle_sets.offsets).astype(np.int64)
        codes = shingles.indices.to_numpy().astype(np.intp)
        starts = np.cumsum(sizes) - sizes

        def match_mask(i: int) -> np.ndarray:
            in_probe_set = np.zeros(len(shingles.dictionary), np.uint8)
            in_probe_set[codes[starts[i] : starts[i] + sizes[i]]] = 1
            overlap = np.add.reduceat(in_probe_set.take(codes), starts, dtype=np.int64)
            return (100 + min_percent) * overlap >= min_percent * (sizes + sizes[i])

        return match_mask

    return LinkTest(match_pair, build_block_matcher, block_rows=2048)


def _sketch_column(minhash: MinHash) -> Column:
    @F.arrow_udf(
        "struct<size: long, digest: binary, bands: array<long>, sketch: array<long>>"
    )
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shingle_sets in _iter_shingle_sets(batches, minhash):
            signatures = np.stack(
                [minhash.signature(shingles) for shingles in shingle_sets]
            )
            fields = {
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                "bands": _to_list_array(minhash.band_keys(signatures)),
                "sketch": _to_list_array(minhash.odd_sketches(signatures)),
            }
            yield pa.record_batch(fields).to_struct_array()

    return sketch_texts(text_or_empty("text").cast("binary"))


def _shingle_set_column(minhash: MinHash) -> Column:
    @F.arrow_udf("array<long>")
    def shingle_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_to_list_array, _iter_shingle_sets(batches, minhash))

    return shingle_texts(text_or_empty("text").cast("binary"))


def _iter_shingle_sets(
    batches: Iterator[pa.Array], minhash: MinHash
) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for texts in slice_by_size(batch, _SLICE):
            yield [minhash.shingles(text) for text in texts.to_pylist()]


def _to_list_array(rows: np.ndarray | list[np.ndarray]) -> pa.ListArray:
    return pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))
