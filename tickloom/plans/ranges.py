"""Gaps and islands: find runs of consecutive integers and the gaps between them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.plans.cuts import SplitPoints, find_split_points
from tickloom.plans.series import Series, FrameExtent, maximum


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], number: Column
) -> DataFrame:
    """Return disjoint runs [`first`, `last`] covering exactly the numbers present for each key.

    Numbers are packed into 64-bit bitmaps before the shuffle, which deduplicates them and shuffles
    one row for up to 64 numbers. A run never crosses a bitmap boundary, so runs may be adjacent.
    """
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )
    bitmaps = df.groupBy(*keys, number.bitwiseAND(~63).alias("base")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    bits, bit_index = F.col("bits"), F.col("place")
    is_run_start = (
        F.getbit(bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1))), bit_index) == 1
    )
    # Adding 1 clears exactly the trailing run of set bits.
    shifted_bits = F.call_function("shiftrightunsigned", bits, bit_index)
    run_length = F.bit_count(
        shifted_bits.bitwiseAND(
            F.bitwise_not(F.zeroifnull(F.try_add(shifted_bits, F.lit(1))))
        )
    )
    first = F.col("base") + bit_index
    return (
        bitmaps.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(is_run_start)
        .select(*keys, first.alias("first"), (first + (run_length - 1)).alias("last"))
    )


def with_previous_max_end(
    runs: DataFrame, keys: Sequence[str], cuts: SplitPoints
) -> DataFrame:
    """Add `reached`: the maximum `last` over the key's preceding runs, or null for its first run."""
    return Series(runs, keys, ["first", "last"], cuts).running(
        reached=maximum("last", FrameExtent.BEFORE)
    )


def merge_runs(
    runs: DataFrame,
    keys: Sequence[str],
    cuts: SplitPoints,
    step: int = 1,
    **aggregates: Column
) -> DataFrame:
    """Merge runs that overlap or are at most `step` apart. The result also includes `reached`."""
    is_continuation = (F.col("first") - step <= F.col("reached")).eqNullSafe(True)
    flagged_runs = with_previous_max_end(runs, keys, cuts).withColumn(
        "continues", is_continuation
    )
    return (
        Series(flagged_runs, keys, ["first", "continues"], cuts)
        .running(start=maximum(F.when(~F.col("continues"), F.col("first"))))
        .groupBy(*keys, "start")
        .agg(
            F.max("last").alias("last"),
            F.max(F.when(~F.col("continues"), F.col("reached"))).alias("reached"),
            *(column.alias(name) for name, column in aggregates.items()),
        )
        .withColumnRenamed("start", "first")
    )


def gaps_before(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return gaps [`first_missing`, `last_missing`] of length `missing`. Runs must have `reached`."""
    first = F.col("first")
    previous_max_end = F.col("reached")
    return runs.filter(first > F.try_add(previous_max_end, F.lit(1))).select(
        *keys,
        (previous_max_end + 1).alias("first_missing"),
        (first - 1).alias("last_missing"),
        (first - 1 - previous_max_end).alias("missing"),
    )


def find_number_gaps(
    df: DataFrame, keys: Sequence[str], number: Column, cuts: SplitPoints | None = None
) -> DataFrame:
    """Find gaps between each key's minimum and maximum `number`, in the `gaps_before` schema."""
    cuts = cuts or find_split_points(df, keys, [number])
    return gaps_before(
        with_previous_max_end(find_consecutive_runs(df, keys, number), keys, cuts), keys
    )
