"""Compare the skew-safe plans with brute-force results when hot keys are split into blocks."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import at, rows
from tickloom.plans.asof import join_as_of
from tickloom.plans.cuts import BLOCK, IS_CUT, find_split_points
from tickloom.plans.ranges import gaps_before, merge_runs, find_consecutive_runs
from tickloom.plans.selection import exact_quantiles, values_at_ranks
from tickloom.plans.series import Series, FrameExtent, maximum, lowest, total
from tickloom.plans.trailing import with_trailing_aggregates
from tickloom.sources.tables import create_local_df

SERIES_LENGTHS = {None: 90, "cold": 7, "hot": 300, "single": 1}


@pytest.fixture
def values():
    rng = Random(0)
    return {
        key: [rng.randrange(-50, 50) for _ in range(n)]
        for key, n in SERIES_LENGTHS.items()
    }


@pytest.fixture
def series(spark, hot_keys, values):
    data = [
        (key, i, v) for key, numbers in values.items() for i, v in enumerate(numbers)
    ]
    split_series = Series(
        create_local_df(spark, data, "key string, i int, v int"), ["key"], ["i"]
    )
    assert split_series.is_split
    return split_series


def test_skewed_key_is_split_into_small_blocks(spark):
    key = F.when(F.col("id") < 400_000, 0).otherwise(F.col("id") / 1000).cast("int")
    series = Series(spark.range(1_200_000).withColumn("key", key), ["key"], ["id"])
    blocks = series.rows.groupBy("key", BLOCK, IS_CUT).count().collect()
    assert {block["key"] for block in blocks if block[IS_CUT]} == {0}
    assert max(block["count"] for block in blocks) < 40_000
    assert sum(block["count"] for block in blocks) == 1_200_000


def test_split_points_from_another_table_do_not_change_results(spark, hot_keys):
    dense_df = spark.range(400).select(F.lit("a").alias("key"), "id")
    sparse_df = dense_df.filter(F.col("id").isin(0, 1, 399))
    series = Series(
        sparse_df, ["key"], ["id"], find_split_points(dense_df, ["key"], ["id"])
    )
    assert rows(series.running(so_far=total("id")), "so_far") == [(0,), (1,), (400,)]


def test_evenly_distributed_keys_are_not_split(spark):
    df = spark.range(300_000).withColumn("key", (F.col("id") / 1000).cast("int"))
    assert not Series(df, ["key"], ["id"]).is_split


@pytest.mark.parametrize(("before", "after"), [(0, 1), (3, 2), (24, 0)])
def test_neighbours_span_blocks_smaller_than_window_frame(
    series, values, before, after
):
    result = series.neighbours(
        lambda df, window: df.withColumn(
            "nearby", F.collect_list("v").over(window.rowsBetween(-before, after))
        ),
        before,
        after,
    )
    assert rows(result) == [
        (key, i, v, numbers[max(i - before, 0) : i + after + 1])
        for key, numbers in values.items()
        for i, v in enumerate(numbers)
    ]


def test_running_aggregates_support_every_frame_extent(series, values):
    result = series.running(
        so_far=total("v"),
        before=maximum("v", FrameExtent.BEFORE),
        after=lowest("v", FrameExtent.AFTER),
        whole=total("v", FrameExtent.ALL),
    )
    assert rows(result) == [
        (
            key,
            i,
            v,
            sum(numbers[: i + 1]),
            max(numbers[:i], default=None),
            min(numbers[i + 1 :], default=None),
            sum(numbers),
        )
        for key, numbers in values.items()
        for i, v in enumerate(numbers)
    ]


def test_quantiles_are_exact_when_most_values_are_equal(spark, hot_keys, values):
    groups = {"tied": values["hot"] + [3] * 400, "four": [1, 2, 3, 4], "one": [9]}
    data = [(key, v) for key, numbers in groups.items() for v in [*numbers, None]]
    levels = {
        f"q{i}": level for i, level in enumerate((0.0, 0.1, 0.25, 0.5, 0.95, 1.0))
    }
    df = create_local_df(spark, data, "key string, v double")
    result = exact_quantiles(df, ["key"], "v", levels)
    assert {key: quantiles for key, *quantiles in rows(result)} == {
        key: pytest.approx(np.quantile(numbers, list(levels.values())))
        for key, numbers in groups.items()
    }


def test_values_at_ranks_supports_full_bigint_range(spark):
    rng = Random(1)
    numbers = [-(2**63), 2**63 - 1, *[5] * 30, *range(-20, 20)]
    numbers += [rng.randrange(-(2**bits), 2**bits) for bits in range(63)]
    df = create_local_df(spark, [(n,) for n in numbers], "n bigint")
    sorted_numbers = sorted(numbers)
    result = values_at_ranks(df, F.col("n"), lambda n: [1, 2, 40, 41, 70, n])
    assert len(result) == 6
    for rank, bucket in result:
        value = sorted_numbers[rank - 1]
        assert bucket == (
            value,
            value,
            sorted_numbers.index(value),
            sorted_numbers.count(value),
        )


def test_as_of_join_has_no_lookahead_and_preserves_duplicate_rows(spark, hot_keys):
    left_rows = [("a", 0), ("a", 10), *[("a", 19)] * 200, ("a", 20), ("b", 50)]
    quotes = [("a", 10, 1.0), ("a", 10, 2.0), ("a", 20, 0.5), ("c", 0, 9.0)]
    joined_df = join_as_of(
        create_local_df(spark, left_rows, "key string, t int"),
        create_local_df(spark, quotes, "key string, since int, price double"),
        ["key"],
        "t",
        "since",
    )
    assert rows(joined_df.select("key", "t", "quote.price")) == [
        ("a", 0, None),
        ("a", 10, 2.0),
        *[("a", 19, 2.0)] * 200,
        ("a", 20, 0.5),
        ("b", 50, None),
    ]


def test_trailing_sum_keeps_precision_after_large_value_leaves_window(spark):
    data = [
        ("a", at(0), 1e30),
        ("a", at(1), 1e-9),
        ("a", at(2), 1e-9),
        ("a", at(9), 0.0),
    ]
    df = create_local_df(spark, data, "key string, time timestamp, v double")
    result = with_trailing_aggregates(df, ["key"], ["time"], 7200, {"sum": total("v")})
    assert [row[-1] for row in rows(result)] == [1e30, 1e30, 2e-9, 0.0]


def test_merging_overlapping_runs_yields_exact_gaps(spark, hot_keys):
    rng = Random(2)
    numbers = list(accumulate(rng.choices([1, 1, 1, 2, 70], k=600), initial=-500))
    numbers += range(numbers[-1], numbers[-1] + 300)
    subsets = [numbers[::2] + numbers[100:200], numbers[1::2] + numbers[-200:]]
    dfs = (
        create_local_df(spark, [("a", n) for n in subset], "k string, n bigint")
        for subset in subsets
    )
    left_runs, right_runs = (find_consecutive_runs(df, ["k"], F.col("n")) for df in dfs)
    merged_runs = merge_runs(
        left_runs.union(right_runs),
        ["k"],
        find_split_points(left_runs, ["k"], ["first"]),
    )
    assert rows(gaps_before(merged_runs, ["k"])) == [
        ("a", low + 1, high - 1, high - low - 1)
        for low, high in zip(numbers, numbers[1:])
        if high > low + 1
    ]
