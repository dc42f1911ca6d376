"""Skew-resistant window computations that spread a hot key across multiple tasks.

Without hot keys, a `Series` uses a plain window. Otherwise the rows are shuffled by key and block
(see `plans.cuts`), windows run within each block, and a small second branch reuses the same
shuffle to correct the results across block boundaries.
"""

from collections.abc import Callable, Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, any_of, as_column, shuffle_once
from tickloom.plans.cuts import (
    BLOCK,
    IS_CUT,
    MIN_TASK_ROWS,
    SplitPoints,
    find_split_points,
)

_MIN_WINDOW_ROWS = 10_000


class FrameExtent(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    SO_FAR = "up to and including the row"
    BEFORE = "before the row"
    AFTER = "after the row"
    ALL = "the whole series"


class MergeableAggregate(NamedTuple):
    """An aggregate that can be reapplied to its partial results, plus its pairwise merge function."""

    value: Column
    span: FrameExtent
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(
    value: ColumnOrName, extent: FrameExtent = FrameExtent.SO_FAR
) -> MergeableAggregate:
    """Sum the non-null values; the result is null if there are none."""
    return MergeableAggregate(
        as_column(value), extent, F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def row_count(extent: FrameExtent = FrameExtent.SO_FAR) -> MergeableAggregate:
    """Count the rows; over `FrameExtent.SO_FAR` this is the one-based row number."""
    return total(F.lit(1), extent)


def product(
    value: ColumnOrName, extent: FrameExtent = FrameExtent.SO_FAR
) -> MergeableAggregate:
    """Multiply the non-null values; the result is null if there are none."""
    return MergeableAggregate(
        as_column(value), extent, F.product, lambda a, b: F.coalesce(a * b, a, b)
    )


def maximum(
    value: ColumnOrName, extent: FrameExtent = FrameExtent.SO_FAR
) -> MergeableAggregate:
    """Take the maximum of the non-null values."""
    return MergeableAggregate(as_column(value), extent, F.max, F.greatest)


def lowest(
    value: ColumnOrName, extent: FrameExtent = FrameExtent.SO_FAR
) -> MergeableAggregate:
    """Take the minimum of the non-null values."""
    return MergeableAggregate(as_column(value), extent, F.min, F.least)


def build_window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], extent: FrameExtent
) -> WindowSpec:
    """Build a window spec for `extent` whose frame starts at unbounded preceding.

    `AFTER` reverses the sort order, because Spark would recompute a shrinking frame for every row.
    """
    direction = F.desc if extent is FrameExtent.AFTER else F.asc
    frame_end = {
        FrameExtent.SO_FAR: Window.currentRow,
        FrameExtent.ALL: Window.unboundedFollowing,
    }.get(extent, -1)
    window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


class Series:
    """The rows of `df`, partitioned by `keys` and sorted ascending by the `order_by` columns.

    The constructor probes `df` for hot keys. If `df` is expensive to compute, pass the split points
    of its stored source table as `cuts`. Rows that tie on `order_by` stay in the same block.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        cuts: SplitPoints | None = None,
    ):
        self.keys, self.order = list(keys), list(order_by)
        self.cuts = cuts or find_split_points(df, keys, order_by)
        self.is_split = self.cuts.has_hot_keys
        if self.is_split:
            self.groups = [*keys, BLOCK]
            self.rows = shuffle_once(self.cuts.with_blocks(df, order_by), self.groups)
        else:
            self.groups = self.keys
            self.rows = _repartition_across_cores(df, keys, self.cuts.table_rows)

    def neighbours(
        self,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add columns that depend on at most `before` preceding and `after` following rows.

        `transform` receives the rows and an ordered window, and must preserve every row and column.
        Rows too close to a block boundary are recomputed from the few rows on either side of it.
        """
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        if not self.is_split:
            return transform(self.rows, key_window)
        block_window = Window.partitionBy(*self.groups).orderBy(*self.order)

        def is_near_boundary(preceding: int, following: int) -> Column:
            fits_in_block = F.lag(BLOCK, preceding).over(block_window) == F.lead(
                BLOCK, following
            ).over(block_window)
            return F.col(IS_CUT) & fits_in_block.isNull()

        overlap = before + after
        boundary_flag = {"_at_seam": is_near_boundary(before, after)}
        interior_df = transform(
            self.rows.withColumns(boundary_flag), block_window
        ).filter(~F.col("_at_seam"))
        flagged_df = self.rows.filter(IS_CUT).withColumns(
            boundary_flag | {"_edge": is_near_boundary(overlap, overlap)}
        )
        boundary_df = transform(
            flagged_df.filter("_edge").drop("_edge"), key_window
        ).filter("_at_seam")
        return interior_df.unionByName(boundary_df).drop(BLOCK, IS_CUT, "_at_seam")

    def running(self, **aggregates: MergeableAggregate) -> DataFrame:
        """Add one column per aggregate, merging in the partial results of the blocks in its frame."""

        def aggregate_within_block(agg: MergeableAggregate) -> Column:
            return agg.aggregate(agg.value).over(
                build_window_spec(self.groups, self.order, agg.span)
            )

        def merge_partials(name: str, agg: MergeableAggregate) -> Column:
            merge = F.coalesce if agg.span is FrameExtent.ALL else agg.combine
            return merge(F.col("_carried")[name], F.col(name))

        df = self.rows.withColumns(
            {name: aggregate_within_block(agg) for name, agg in aggregates.items()}
        )
        if not self.is_split:
            return df
        df = self.cuts.attach(df, self._carried(aggregates))
        df = df.withColumns(
            {name: merge_partials(name, agg) for name, agg in aggregates.items()}
        )
        return df.drop(BLOCK, IS_CUT, "_carried")

    def _carried(self, aggregates: dict[str, MergeableAggregate]) -> DataFrame:
        """Return a `_carried` struct per block with each aggregate over the full blocks in its frame."""

        def aggregate_across_blocks(name: str, agg: MergeableAggregate) -> Column:
            extent = FrameExtent.BEFORE if agg.span is FrameExtent.SO_FAR else agg.span
            return (
                agg.aggregate(F.col(name))
                .over(build_window_spec(self.keys, [BLOCK], extent))
                .alias(name)
            )

        has_value = any_of(agg.value.isNotNull() for agg in aggregates.values())
        partials_df = (
            self.rows.filter(F.col(IS_CUT) & has_value)
            .groupBy(*self.groups)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        all_blocks_df = (
            partials_df.unionByName(self.cuts.blocks(), allowMissingColumns=True)
            .repartition(*self.keys)
            .groupBy(*self.groups)
            .agg(
                *(
                    agg.aggregate(F.col(name)).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        carry_over = F.struct(
            *(aggregate_across_blocks(name, agg) for name, agg in aggregates.items())
        )
        return all_blocks_df.select(*self.groups, carry_over.alias("_carried"))


def _repartition_across_cores(
    df: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition a small DataFrame, since AQE coalesces by byte size and would leave cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if _MIN_WINDOW_ROWS < num_rows < num_cores * MIN_TASK_ROWS:
        return df.repartition(min(num_cores, num_rows // _MIN_WINDOW_ROWS + 1), *keys)
    return df
