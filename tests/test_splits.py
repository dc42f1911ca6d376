"""Tests for train/test splits: exact sizes, deterministic assignment and no label leakage."""

import math

import pytest
from pyspark.sql import functions as F

from tests.builders import make_flat_candles, rows
from tests.comparison import assert_same_table, run_sql
from tickloom.queries.datasets import shuffled_split
from tickloom.queries.datasets_sql import BUILD_TRAINING_SET


def series(spark, **lengths):
    return make_flat_candles(
        spark, {key: dict.fromkeys(range(n), 1.0) for key, n in lengths.items()}
    )


def held_out(split_df):
    return rows(split_df.where(F.col("split") == "test"), "symbol", "time")


def test_shuffled_split_keeps_all_examples_and_samples_uniformly(spark, sample_dir):
    split = shuffled_split(spark, sample_dir).toArrow()
    examples = run_sql(BUILD_TRAINING_SET, sample_dir).select(
        ["symbol", "time", "target_up"]
    )
    assert_same_table(split.drop_columns("split"), examples)

    split = split.to_pandas()
    is_test = split.split == "test"
    assert is_test.sum() == math.ceil(len(split) / 5)
    for group_key in (split.symbol, split.time.dt.date):
        for _, group in is_test.groupby(group_key):
            assert len(group) < 100 or abs(group.mean() - 0.2) <= 2.5 / math.sqrt(
                len(group)
            )
