"""Queries over the recorded trade feed."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import feed, labels, trades
from tickloom.sources.tables import read_table


def trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw feed into hourly OHLCV candles."""
    return trades.trade_candles(read_table(spark, data_dir, "feed_trades"))


def trade_direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows from trades: hourly candles labeled by whether the next closed higher."""
    return labels.trade_examples(read_table(spark, data_dir, "feed_trades"))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of sequence numbers missing from the feed."""
    return feed.sequence_gaps(read_table(spark, data_dir, "feed_trades"))


def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's messages, splitting on inactivity gaps longer than a minute."""
    return feed.sessions(read_table(spark, data_dir, "feed_trades"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed-wide outages and count the messages lost during each."""
    return feed.outages(read_table(spark, data_dir, "feed_trades"))


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, amended, out-of-order and late messages per symbol."""
    return feed.audit_deliveries(read_table(spark, data_dir, "feed_trades"))


def reconcile_feed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly candles built from the feed against the stored exchange candles."""
    deliveries_df = read_table(spark, data_dir, "feed_trades")
    return trades.reconcile_candles(
        deliveries_df, read_table(spark, data_dir, "candle_history")
    )


def poll_tracking_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the last polled price's error against trades, to assess whether polling suffices."""
    deliveries_df = read_table(spark, data_dir, "feed_trades")
    return trades.tracking_error(
        deliveries_df, read_table(spark, data_dir, "tick_history")
    )


def rolling_volume_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour volume and volume-weighted average price at each trade."""
    return trades.rolling_volume(read_table(spark, data_dir, "feed_trades"))


def feed_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed-wide median and tail delivery latency per hour."""
    return feed.latency_stats(read_table(spark, data_dir, "feed_trades"))


def active_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and messages per hour and day, to detect dropouts and replays."""
    return feed.activity_stats(read_table(spark, data_dir, "feed_trades"))
