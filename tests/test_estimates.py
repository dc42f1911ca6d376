"""Test that approximate queries stay within their error bounds of the exact results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import rows
from tickloom.operators import feed
from tickloom.queries.datasets import profile_candles_approx
from tickloom.queries.feed import active_symbols_approx, feed_latency_approx


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_rank_error(estimate, values, quantile, error):
    sorted_values, n = sorted(values), len(values)
    low = math.floor((quantile - error) * n)
    high = math.ceil((quantile + error) * n) + 1
    return sorted_values[max(low, 1) - 1] <= estimate <= sorted_values[min(high, n) - 1]


def test_approximate_latency_quantiles(spark, data_dir):
    trades = pd.read_parquet(f"{data_dir}/feed_trades.parquet")
    latency_us = (trades.received_at - trades.ts) // pd.Timedelta(microseconds=1)
    by_hour = list(latency_us.groupby(trades.received_at.dt.floor("h")))
    result = rows(feed_latency_approx(spark, data_dir))
    for (hour, latencies), (start, count, *estimates, max_latency) in zip(
        by_hour, result, strict=True
    ):
        assert (start, count, max_latency) == (hour, len(latencies), latencies.max())
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert is_within_rank_error(estimate, latencies, quantile, 0.002)


def test_approximate_distinct_counts(spark, data_dir):
    trades = pd.read_parquet(f"{data_dir}/feed_trades.parquet")
    expected = [
        (
            seconds,
            start,
            len(group),
            pytest.approx(group.symbol.nunique(), rel=0.05, abs=2),
            pytest.approx(
                len(group.drop_duplicates(["symbol", "seq"])), rel=0.05, abs=2
            ),
        )
        for seconds in (3600, 86400)
        for start, group in trades.groupby(trades.received_at.dt.floor(f"{seconds}s"))
    ]
    assert rows(active_symbols_approx(spark, data_dir)) == expected


def test_daily_distinct_count_deduplicates_across_hours_at_high_cardinality(spark):
    deliveries_df = spark.range(600_000).select(
        (F.col("id") % 5000).cast("string").alias("symbol"),
        (F.col("id") % 200_000).alias("seq"),
        F.timestamp_seconds(F.col("id") / 10).alias("received_at"),
    )
    daily_stats = rows(feed.activity_stats(deliveries_df))[-1]
    assert daily_stats[2:] == pytest.approx((600_000, 5000, 200_000), rel=0.03)


def test_approximate_profile(spark, data_dir):
    candles = pd.read_parquet(f"{data_dir}/candle_history.parquet")
    result = rows(profile_candles_approx(spark, data_dir))
    assert len(result) == 5
    for name, n, mean, std, min_value, *quartiles, max_value in result:
        values = candles[name][np.isfinite(candles[name])]
        assert (n, mean, std, min_value, max_value) == pytest.approx(
            (len(values), values.mean(), values.std(), values.min(), values.max())
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert is_within_rank_error(estimate, values, quantile, 0.001)
