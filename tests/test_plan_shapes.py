"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest

from tickloom.queries.catalog import get_all_queries


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(query_name):
        get_all_queries()[query_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_operators(plan_text, operator_name):
    return re.findall(
        rf"^\(\d+\) {operator_name}.*?\n\n", plan_text, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("plan_backfill_pages", 0),
        ("validate_candles", 0),
        ("tick_rejects", 1),
        ("build_training_set", 1),
        ("baseline_accuracy", 1),
        ("exponential_average", 1),
        ("fill_candle_gaps", 1),
        ("ticks_with_last_candle", 1),
        ("trade_candles", 2),
        ("rolling_volume_24h", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_expensive_operators(plan, name, shuffles):
    plan_text = plan(name)
    assert len(find_operators(plan_text, "Exchange")) == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_text)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    (scan,) = find_operators(plan("moving_average"), "Scan")
    assert "GreaterThan(close,0.0)" in scan and "volume" not in scan


def test_poll_bodies_are_never_shuffled(plan):
    exchanges = find_operators(plan("poll_outcomes"), "Exchange")
    assert exchanges and not any("body#" in exchange for exchange in exchanges)


@pytest.mark.parametrize("name", ["preview_candles", "top_movers", "rate_limit"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert any(
        "Partial" in limit for limit in find_operators(plan(name), "WindowGroupLimit")
    )


def test_hot_key_block_lookup_is_not_inlined_into_filters(plan, hot_keys):
    filters = find_operators(plan("moving_average"), "Filter")
    assert max(map(len, filters)) < 2000


@pytest.mark.parametrize(
    "name", ["moving_average", "feed_delivery_audit", "rolling_volume_24h"]
)
def test_merging_hot_key_blocks_reuses_exchange_and_scans_table_once(
    spark, sample_dir, hot_keys, capsys, name
):
    result_df = get_all_queries()[name](spark, sample_dir)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]
    assert "ReusedExchange" in final_plan and final_plan.count("FileScan") == 1
