"""Detect feature drift and signal to a scheduler when the direction model needs retraining."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.reports import Report, report
from tickloom.models.drift import daily_drift, is_significant_drift
from tickloom.models.splits import past_and_future, time_cutoff
from tickloom.sources.keyed import KeyedTable
from tickloom.sources.scratch import materialize

DRIFT_SCHEMA = (
    "feature string, day date, train_rows bigint, test_rows bigint, "
    "distance double, out_of_range bigint"
)
MAX_DISTANCE = 0.2


def drift_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the drift table that `check_drift` maintains at `path`."""
    return KeyedTable(spark, path, DRIFT_SCHEMA, ["feature", "day"])


def check_drift(
    samples: DataFrame,
    path: str,
    trained_until: Column | None = None,
    max_distance: float = MAX_DISTANCE,
) -> Report:
    """Write daily drift metrics since `trained_until`, by default for the latest 20% of samples.

    The job fails if, on the latest day, any feature's distance from its training distribution
    exceeds `max_distance` and is statistically significant. It also fails if there are no samples
    to compare.
    """
    cutoff = time_cutoff(samples) if trained_until is None else trained_until
    table = drift_table(samples.sparkSession, path)
    table.replace(materialize(daily_drift(*past_and_future(samples, cutoff))))
    has_drifted = (F.col("distance") > max_distance) & is_significant_drift()
    drifted_features = F.sort_array(
        F.collect_list(F.when(has_drifted, F.col("feature")))
    ).alias("drifted")
    latest_row = (
        table.read().groupBy("day").agg(drifted_features).orderBy(F.desc("day")).first()
    )
    if latest_row is None:
        return report("check drift", "there are no samples on both sides of the cutoff")
    failure = "the model needs retraining" if latest_row.drifted else None
    return report("check drift", failure, folder=path, **latest_row.asDict())
