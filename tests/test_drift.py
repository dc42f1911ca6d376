"""Test feature drift against a brute-force Kolmogorov-Smirnov distance."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import at, rows
from tickloom.jobs.drift import check_drift, drift_table
from tickloom.models.drift import daily_drift
from tickloom.models.samples import ROLLING_FEATURES
from tickloom.sources.tables import create_local_df


def reference_drift(training, day):
    def ecdf(values, threshold):
        return sum(value <= threshold for value in values) / len(values)

    ks_distance = max(abs(ecdf(training, x) - ecdf(day, x)) for x in {*training, *day})
    out_of_range = sum(not min(training) <= value <= max(training) for value in day)
    return len(training), len(day), pytest.approx(ks_distance), out_of_range


def compute_drift(spark, training, days):
    daily_rows = [
        (at(24 * i + 1), value) for i, day in enumerate(days) for value in day
    ]
    datasets = ([(at(-1), value) for value in training], daily_rows)
    dfs = (
        create_local_df(spark, data, "time timestamp, x double") for data in datasets
    )
    return [row[2:] for row in rows(daily_drift(*dfs, ["x"]))]


def test_ks_distance_is_exact_with_ties_and_skew(spark, hot_keys):
    rng = Random(1)
    training = [round(rng.gauss(0, 1), 2) for _ in range(400)] + [0.0] * 200
    days = [[round(rng.gauss(shift, 2), 1) for _ in range(150)] for shift in (-1, 0, 1)]
    days += [training, [0.0], [-99.0], [99.0, 99.0], [min(training), max(training)]]
    assert compute_drift(spark, training, days) == [
        reference_drift(training, day) for day in days
    ]


def test_ignores_noise_beyond_nine_decimal_places(spark):
    assert compute_drift(spark, [0.3, 0.0], [[0.1 + 0.2, -1e-12]]) == [(2, 2, 0, 0)]


def test_empty_training_set_returns_no_rows(spark):
    assert compute_drift(spark, [], [[1.0]]) == []


@pytest.mark.parametrize(("last_day_rows", "drifted"), [(200, ["volume"]), (2, [])])
def test_drift_check_fails_only_on_significant_shift(
    spark, tmp_path, last_day_rows, drifted
):
    rng = Random(2)
    data = [
        (
            at(hour),
            at(hour + 1),
            *(rng.random() for _ in range(3)),
            rng.random() + shift,
        )
        for hour, shift, count in ((0, 0, 500), (24, 0, 200), (48, 0.5, last_day_rows))
        for _ in range(count)
    ]
    feature_ddl = ", ".join(f"{name} double" for name in ROLLING_FEATURES)
    samples_df = create_local_df(
        spark, data, f"time timestamp, label_time timestamp, {feature_ddl}"
    )
    result = check_drift(samples_df, str(tmp_path), F.lit(at(24)))
    assert result.figures["drifted"] == drifted and bool(result.failure) == bool(
        drifted
    )
    assert drift_table(spark, str(tmp_path)).read().count() == 8
