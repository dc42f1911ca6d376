"""Exact order statistics computed without holding a group's values in memory."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import any_of
from tickloom.plans.cuts import BLOCK, IS_CUT, SplitPoints, find_split_points
from tickloom.plans.series import FrameExtent, build_window_spec

# Each pass of `values_at_ranks` narrows a range to one of about 2 ** 14 buckets.
_BUCKET_BITS = 14


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    num_rows: int | None = None,
) -> DataFrame:
    """Return one quantile column per named probability `p`, for each key with a non-null value.

    A quantile is interpolated linearly at position `p * (n - 1)` of the `n` sorted values. A hot
    key is first counted per block, and only the few blocks containing such a position are sorted.
    Pass `num_rows` to avoid counting a derived DataFrame.
    """

    def contains_adjacent_ranks(probability: float) -> list[Column]:
        """Check whether a rank range contains the floor and the ceiling of the quantile position."""
        position = (F.col("length") - 1) * probability
        first = F.col("first_place")
        last = F.col("last_place")
        return [
            rank.between(first, last) for rank in (F.floor(position), F.ceil(position))
        ]

    def interpolate_quantile(probability: float) -> Column:
        lower, upper = (
            F.max(F.when(cond, F.col(value_col)))
            for cond in contains_adjacent_ranks(probability)
        )
        return lower + (upper - lower) * ((F.max("length") - 1) * probability % 1)

    has_target_rank = any_of(
        cond for p in probabilities.values() for cond in contains_adjacent_ranks(p)
    )
    values_df = df.select(*keys, value_col)
    split_points = find_split_points(values_df, keys, [value_col], num_rows)
    values_df = values_df.filter(F.col(value_col).isNotNull())
    if split_points.has_hot_keys:
        values_df = split_points.with_blocks(values_df, [value_col])
        ranked_df = _rank_all_values(
            values_df.filter(~F.col(IS_CUT)), keys, value_col
        ).unionByName(
            _rank_values_in_blocks(
                values_df.filter(IS_CUT), split_points, value_col, has_target_rank
            )
        )
    else:
        ranked_df = _rank_all_values(values_df, keys, value_col)
    grouped = ranked_df.filter(has_target_rank).groupBy(*keys)
    return grouped.agg(
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )


def _rank_all_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each value with its zero-based rank within its key and the key's row count, `length`."""
    rank = (
        F.row_number()
        .over(build_window_spec(keys, [value_col], FrameExtent.SO_FAR))
        .cast("bigint")
        - 1
    )
    group_size = F.count("*").over(
        build_window_spec(keys, [value_col], FrameExtent.ALL)
    )
    ranked_df = df.select(
        *keys, value_col, rank.alias("first_place"), group_size.alias("length")
    )
    return ranked_df.withColumn("last_place", F.col("first_place"))


def _rank_values_in_blocks(
    df: DataFrame, split_points: SplitPoints, value_col: str, has_target_rank: Column
) -> DataFrame:
    """Return the distinct values, with their rank ranges, of the blocks containing a target rank."""

    def build_rank_range(
        partition_by: Sequence[str], order_col: str, offset: Column | int
    ) -> dict[str, Column]:
        end = offset + F.sum("count").over(
            build_window_spec(partition_by, [order_col], FrameExtent.SO_FAR)
        )
        return {"first_place": end - F.col("count"), "last_place": end - 1}

    keys = split_points.keys
    block_keys = [*split_points.keys, BLOCK]
    target_blocks_df = (
        df.groupBy(*block_keys)
        .count()
        .withColumns(build_rank_range(keys, BLOCK, 0))
        .withColumn(
            "length",
            F.sum("count").over(build_window_spec(keys, [BLOCK], FrameExtent.ALL)),
        )
        .filter(has_target_rank)
        .select(*block_keys, "length", F.col("first_place").alias("block_start"))
    )
    return (
        split_points.attach(df, target_blocks_df, "inner")
        .groupBy(*block_keys, "length", "block_start", value_col)
        .count()
        .withColumns(build_rank_range(block_keys, value_col, F.col("block_start")))
        .drop(BLOCK, "block_start", "count")
    )


class RankBucket(NamedTuple):
    """A histogram bucket from `low` to `high`, with `rows` rows in it and `below` rows below it."""

    low: int
    high: int
    below: int
    rows: int


def values_at_ranks(
    df: DataFrame, value: Column, get_ranks: Callable[[int], Sequence[int]]
) -> list[tuple[int, RankBucket]]:
    """Find the values of a non-null bigint column at the given global ranks, without sorting.

    `get_ranks` maps the row count to ranks, where 1 is the smallest value. Each rank is returned
    with a bucket whose `low` and `high` both equal the value at that rank; an empty DataFrame
    returns an empty list. Each pass builds a histogram of several thousand buckets and keeps the
    one containing the rank, so the search usually takes two passes and never more than five.
    """
    full_range = RankBucket(-(2**63), 2**63 - 1, 0, 0)
    buckets = _histogram(df, value, {full_range})
    if not buckets:
        return []
    target_ranks = get_ranks(sum(bucket.rows for bucket in buckets))
    while True:
        matched = [
            next(b for b in buckets if b.below < rank <= b.below + b.rows)
            for rank in target_ranks
        ]
        unresolved = {bucket for bucket in matched if bucket.low < bucket.high}
        if not unresolved:
            return list(zip(target_ranks, matched))
        buckets = [*(set(matched) - unresolved), *_histogram(df, value, unresolved)]


def _histogram(
    df: DataFrame, value: Column, ranges: set[RankBucket]
) -> list[RankBucket]:
    """Split disjoint value ranges into buckets and return the non-empty ones."""

    def assign_bucket(value_range: RankBucket) -> Column:
        shift = max((value_range.high - value_range.low).bit_length() - _BUCKET_BITS, 0)
        bucket_start = F.greatest(value.bitwiseAND(-(2**shift)), F.lit(value_range.low))
        return F.when(value.between(value_range.low, value_range.high), bucket_start)

    bucket_stats = (
        df.select(
            value.alias("value"),
            F.coalesce(*map(assign_bucket, ranges)).alias("bucket"),
        )
        .filter(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .collect()
    )
    buckets = []
    for value_range in ranges:
        rows_below = value_range.below
        for _, low, high, num_rows in sorted(bucket_stats):
            if value_range.low <= low <= value_range.high:
                buckets.append(RankBucket(low, high, rows_below, num_rows))
                rows_below += num_rows
    return buckets
