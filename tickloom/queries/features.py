"""Queries for rolling features of the candle history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, floor_time, compute_time_range
from tickloom.jobs.features import build_features, features_table, update_features
from tickloom.operators import features
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import read_table


def rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple and log returns over 1 and 24 candles."""
    return features.rolling_returns(read_table(spark, data_dir, "candle_history"))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average of the last 24 closes."""
    return features.moving_average(read_table(spark, data_dir, "candle_history"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of the last 24 candle-to-candle returns."""
    return features.rolling_volatility(read_table(spark, data_dir, "candle_history"))


def exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average over each symbol's full history, with a 24-candle span."""
    return features.exponential_average(read_table(spark, data_dir, "candle_history"))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of returns, moving averages, volatility and direction labels, and read it back."""
    path = create_scratch_folder(spark, "features")
    build_features(read_table(spark, data_dir, "candle_history"), path)
    return features_table(spark, path).read()


def update_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, adding the last day incrementally; return each row with its `action`."""
    candles_df = read_table(spark, data_dir, "candle_history")
    _, last_day = compute_time_range(candles_df, floor_time("time", DAY))
    path = create_scratch_folder(spark, "features")
    build_features(candles_df.filter(F.col("time") < last_day), path)
    update_features(candles_df.filter(F.col("time") >= last_day), path, tag="last-day")
    return features_table(spark, path).read_with_action("last-day")
