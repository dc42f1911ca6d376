"""Queries over the history of polled prices."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.ingest import compact_ticks, compacted_ticks_table
from tickloom.jobs.price_history import (
    PriceSources,
    publish_prices,
    published_prices_table,
)
from tickloom.operators import ticks
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import read_table


def compact_tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks by symbol and timestamp into a day-partitioned table, and read it back."""
    path = create_scratch_folder(spark, "readings")
    compact_ticks(read_table(spark, data_dir, "tick_history"), path)
    return compacted_ticks_table(spark, path).read()


def publish_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all four price sources into one cleaned history, publish it, and read it back."""
    output_path = create_scratch_folder(spark, "prices")
    source_dfs = (read_table(spark, data_dir, name) for name in PriceSources._fields)
    publish_prices(PriceSources(*source_dfs), output_path)
    return published_prices_table(spark, output_path).read()


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate polled prices into hourly bars."""
    return ticks.build_bars(read_table(spark, data_dir, "tick_history"))


def tick_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly coverage and the longest gap per symbol, to check polling ran continuously."""
    return ticks.coverage(read_table(spark, data_dir, "tick_history"))


def tick_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tick staleness at fetch time, per symbol and day."""
    return ticks.staleness_stats(read_table(spark, data_dir, "tick_history"))


def quote_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bid-ask spreads and count missing and crossed quotes, per symbol and day."""
    return ticks.quote_spreads(read_table(spark, data_dir, "tick_history"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers that passed validation: prices over twice or under half the rolling median."""
    return ticks.price_spikes(read_table(spark, data_dir, "tick_history"))


def ticks_outside_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polled prices outside the low-high range of the exchange candle for their hour."""
    ticks_df = read_table(spark, data_dir, "tick_history")
    return ticks.find_ticks_outside_candles(
        ticks_df, read_table(spark, data_dir, "candle_history")
    )


def tick_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 24-hour return, moving average and volatility on ticks, without resampling."""
    return ticks.rolling_features(read_table(spark, data_dir, "tick_history"))


def ticks_with_last_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each tick to the latest closed candle, avoiding look-ahead bias."""
    ticks_df = read_table(spark, data_dir, "tick_history")
    return ticks.with_last_candle(
        ticks_df, read_table(spark, data_dir, "candle_history")
    )
