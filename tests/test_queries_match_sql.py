"""Compare queries with their independent DuckDB reference SQL on sample and edge-case tables."""

import pytest

from tests.comparison import assert_same_table, run_sql, get_reference_sql
from tickloom.queries.catalog import get_all_queries

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# These queries sort rows within each key, so they have a separate code path for hot (skewed) keys.
ORDERED_QUERIES = [
    "backfill_candles",
    "backfill_progress",
    "baseline_accuracy",
    "build_training_set",
    "exponential_average",
    "export_candle_files",
    "feature_drift",
    "feed_delivery_audit",
    "feed_outages",
    "feed_sessions",
    "fill_candle_gaps",
    "market_beta",
    "missing_candles",
    "moving_average",
    "plan_gap_repair",
    "poll_failure_streaks",
    "poll_tracking_error",
    "price_spikes",
    "profile_candles",
    "profile_training_set",
    "publish_price_history",
    "rolling_returns",
    "rolling_volatility",
    "rolling_volume_24h",
    "sequence_gaps",
    "stream_rate_limit",
    "tick_age",
    "tick_coverage",
    "tick_rolling_features",
    "ticks_with_last_candle",
    "trade_direction_labels",
    "update_feature_table",
]


def check(spark, name, data_dir):
    query = QUERIES[name]
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(get_reference_sql(query), data_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_matches_sql_with_hot_keys_split_into_blocks(
    spark, awkward_dir, hot_keys, name
):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows_or_empty_profiles(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir).collect()
    if name in ("profile_training_set", "profile_candles_approx"):
        assert {tuple(row[1:]) for row in result} == {(0, *[None] * 7)}
    else:
        assert result == []
