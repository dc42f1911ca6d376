"""Tests for the random forest models: synthetic signals, holdout accuracy and persistence."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests.builders import at, rows
from tests.comparison import run_sql
from tickloom.jobs import training
from tickloom.models import evaluation
from tickloom.models.samples import (
    ROLLING_FEATURES,
    feature_samples,
)
from tickloom.queries.datasets_sql import BUILD_TRAINING_SET, TIME_SPLIT
from tickloom.queries.features_sql import BUILD_FEATURE_TABLE
from tickloom.sources.tables import create_local_df, read_table

KEY_COLUMNS = ["symbol", "time"]
# Every close of 100 is followed by a rise, every close of 110 by a fall.
ZIGZAG_CLOSES = {hour: 100.0 + 10 * (hour % 2) for hour in range(400)}


def auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0])) / 2 + 0.5


def assert_auc_near_best_feature(predictions, features):
    best_auc = max(
        abs(auc(predictions[name], predictions.target_up) - 0.5) + 0.5
        for name in features
    )
    assert len(predictions) >= 1000 and predictions.prob_up.between(0, 1).all()
    assert auc(predictions.prob_up, predictions.target_up) >= best_auc - 0.05


def to_pandas(df):
    return df.toArrow().to_pandas()


def cutoff(samples, holdout_fraction):
    return samples.time.sort_values(ascending=False).iloc[
        math.ceil(len(samples) * holdout_fraction) - 1
    ]


@pytest.fixture(scope="module")
def examples(sample_dir):
    return run_sql(BUILD_TRAINING_SET, sample_dir).to_pandas()


@pytest.fixture(scope="module")
def samples(sample_dir):
    return reference_features("candle_history", sample_dir).dropna()


def reference_features(candles_table, data_dir):
    sql = BUILD_FEATURE_TABLE.replace("candle_history", candles_table)
    features = run_sql(sql, data_dir).to_pandas().sort_values(KEY_COLUMNS)
    next_rows = features.groupby("symbol").shift(-1)
    return features.assign(
        average_gap=features.close / features.average_24 - 1,
        label_time=next_rows.time,
        growth=next_rows.close / features.close,
    )


def test_tuning_records_all_trials_and_saves_best_model(
    spark, sample_dir, samples, tmp_path
):
    samples_df = feature_samples(read_table(spark, sample_dir, "candle_history"))
    trials = to_pandas(training.tune_model(samples_df, str(tmp_path)))
    since = cutoff(samples, 0.2)
    train = samples[samples.label_time < since]
    validation = samples[samples.time >= since]
    baseline_brier = ((train.target_up.mean() - validation.target_up) ** 2).mean()

    assert len(trials) == 6 and list(trials.brier[trials.best]) == [trials.brier.min()]
    assert set(zip(trials.train_rows, trials.validation_rows)) == {
        (len(train), len(validation))
    }
    assert list(trials.baseline_brier) == pytest.approx([baseline_brier] * 6)
    assert trials.brier.max() <= baseline_brier + 0.01
    best_model = training.ModelStore(spark, str(tmp_path / "models")).newest()
    predictions = to_pandas(best_model.score(samples_df)).query("time >= @since")
    assert ((predictions.prob_up - predictions.target_up) ** 2).mean() == pytest.approx(
        trials.brier.min()
    )


def test_evaluation_metrics_match_brute_force_reference(spark, hot_keys):
    rng = np.random.default_rng(6)
    probs = rng.integers(0, 101, 300) / 100
    y_true = rng.integers(0, 2, 300)
    scores = [("A", at(i), p) for i, p in enumerate(probs)]
    scores += [("B", at(0), 0.5), ("C", at(0), None)]
    labels = [("A", at(i), y) for i, y in enumerate(y_true)] + [
        ("B", at(0), 1),
        ("C", at(0), 1),
    ]
    scores = create_local_df(spark, scores, training.SCORES_SCHEMA)
    labels = create_local_df(
        spark, labels[::-1], "symbol string, time timestamp, target_up int"
    )
    y_pred = probs > 0.5
    counts = (300, y_true.sum(), (y_pred & y_true).sum(), (y_pred & (1 - y_true)).sum())
    metrics = (
        (y_pred == y_true).mean(),
        ((probs - y_true) ** 2).mean(),
        auc(probs, y_true),
    )
    assert rows(evaluation.metrics_by_symbol(scores, labels)) == [
        pytest.approx(("A", *counts, *metrics)),
        ("B", 1, 1, 0, 0, 0.0, 0.25, None),
    ]

    bins = rows(evaluation.calibration(evaluation.join_labels(scores, labels), bands=2))
    is_low = probs < 0.5
    assert bins[0][:5] == pytest.approx(
        (0, 0.5, is_low.sum(), probs[is_low].mean(), y_true[is_low].mean())
    )
    assert bins[1][:3] == (0.5, 1, 301 - is_low.sum())


def generate_samples(spark, hours, label_fn):
    """Generate samples with random features, labeled by `label_fn(hour, volume)`."""
    rng = np.random.default_rng(7)
    data = [
        ("A", at(hour), at(hour + 1), *values, int(label_fn(hour, values[-1])))
        for hour, values in enumerate(rng.random((hours, len(ROLLING_FEATURES))))
    ]
    feature_ddl = ", ".join(f"{name} double" for name in ROLLING_FEATURES)
    schema = f"symbol string, time timestamp, label_time timestamp, {feature_ddl}, target_up int"
    return create_local_df(spark, data, schema)
