"""Queries that label, profile and split the candle history for training."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import splits
from tickloom.models.drift import daily_drift
from tickloom.models.samples import feature_samples
from tickloom.operators import labels
from tickloom.operators.labels import DIRECTION, NEXT_CLOSE
from tickloom.operators.profiles import profile, profile_approx
from tickloom.schemas import CANDLE_KEY, CANDLE_VALUE_COLUMNS
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import read_table

_PROFILED = (*CANDLE_VALUE_COLUMNS, NEXT_CLOSE)


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete candles with both labels: the next close and its direction."""
    return labels.examples(read_table(spark, data_dir, "candle_history")).drop(
        "label_time"
    )


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-symbol baseline accuracy that a direction model must beat."""
    return labels.baseline_accuracy(read_table(spark, data_dir, "candle_history"))


def profile_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of each symbol's candle values and next close."""
    labelled_df = labels.label_candles(read_table(spark, data_dir, "candle_history"))
    return profile(
        materialize(labelled_df.select("symbol", *_PROFILED)), _PROFILED, by=["symbol"]
    )


def profile_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the features and next close across all examples."""
    examples_df = labels.examples(read_table(spark, data_dir, "candle_history"))
    return profile(materialize(examples_df.select(*_PROFILED)), _PROFILED)


def profile_candles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the full history in one pass, with approximate quartiles."""
    return profile_approx(
        read_table(spark, data_dir, "candle_history"), CANDLE_VALUE_COLUMNS
    )


def shuffled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the examples 80/20 at random, with exact sizes and reproducible assignment."""
    examples_df = labels.examples(read_table(spark, data_dir, "candle_history"))
    return splits.shuffled_split(
        materialize(examples_df.select(*CANDLE_KEY, DIRECTION))
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the examples 80/20 by time, purging training rows labelled from the test period."""
    examples_df = labels.examples(read_table(spark, data_dir, "candle_history"))
    return splits.time_split(
        materialize(examples_df.select(*CANDLE_KEY, "label_time", DIRECTION))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's daily drift from its training distribution in the latest 20% of samples."""
    samples_df = feature_samples(read_table(spark, data_dir, "candle_history"))
    return daily_drift(
        *splits.past_and_future(samples_df, splits.time_cutoff(samples_df))
    )
