"""Queries that inspect, validate and resample the candle history."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import candles, market
from tickloom.sources.tables import read_table


def preview_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five candles of each symbol."""
    return candles.get_earliest_candles(read_table(spark, data_dir, "candle_history"))


def close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each symbol's closing prices into one time-ordered array, for numerical tools."""
    return candles.close_series(read_table(spark, data_dir, "candle_history"))


def close_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect closing prices per symbol and 30-day period, for histories too long for one row."""
    return candles.close_segments(read_table(spark, data_dir, "candle_history"))


def validate_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid stored candles, with one row per violated rule."""
    return candles.find_rule_violations(read_table(spark, data_dir, "candle_history"))


def missing_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive missing hours within each symbol's history."""
    return candles.missing_hours(read_table(spark, data_dir, "candle_history"))


def plan_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the fewest 300-candle requests that cover every missing hour."""
    return candles.plan_gap_repair(read_table(spark, data_dir, "candle_history"))


def gap_repair_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan single-request backfill runs that fill the history's gaps once fetched and merged."""
    return candles.plan_repair_runs(read_table(spark, data_dir, "candle_history"))


def fill_candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles on a complete hourly grid, forward-filling gaps with the last close."""
    return candles.fill_gaps(read_table(spark, data_dir, "candle_history"))


def roll_up_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly candles into six-hour and daily candles instead of fetching them."""
    return candles.roll_up(read_table(spark, data_dir, "candle_history"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta of each symbol's hourly returns against the mean return of all symbols."""
    return market.market_beta(read_table(spark, data_dir, "candle_history"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest gains and the ten largest losses for each day."""
    return market.top_movers(read_table(spark, data_dir, "candle_history"))
