"""Derive trades, candles and volumes from the live feed.

A *delivery* is a raw row as received. A *message* is the first delivery of a (symbol, seq); later
duplicates are dropped even if their payloads differ. A *trade* is a message with a valid price.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import all_finite, is_valid_price
from tickloom.functions.times import (
    DAY,
    HOUR,
    floor_time,
    seconds_between,
    compute_time_range,
    utc_date,
)
from tickloom.plans.asof import join_as_of
from tickloom.plans.series import row_count, total
from tickloom.plans.trailing import with_trailing_aggregates
from tickloom.schemas import CANDLE_KEY, MESSAGE_PAYLOAD_COLUMNS, MESSAGE_KEY
from tickloom.sources.scratch import materialize


def messages(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries on (symbol, seq), keeping the earliest received."""
    return deliveries.groupBy(*MESSAGE_KEY).agg(
        *(
            F.min_by(name, "received_at").alias(name)
            for name in MESSAGE_PAYLOAD_COLUMNS
        ),
        F.min("received_at").alias("received_at"),
    )


def to_trades(messages_df: DataFrame) -> DataFrame:
    """Filter to messages with a finite, positive price. A null or invalid size defaults to 0."""
    size = F.when(is_valid_price("size"), F.col("size")).otherwise(0.0)
    return messages_df.filter(is_valid_price("price")).withColumn("size", size)


def trades(deliveries: DataFrame) -> DataFrame:
    """Extract deduplicated, valid trades from raw deliveries."""
    return to_trades(messages(deliveries))


def to_partial_candles(trades_df: DataFrame, granularity: int = HOUR) -> DataFrame:
    """Convert each trade into a partial candle that `merge_partial_candles` can aggregate."""
    trade = F.struct("ts", "seq", "price")
    return trades_df.select(
        "symbol",
        floor_time("ts", granularity).alias("time"),
        trade.alias("first"),
        trade.alias("last"),
        F.col("price").alias("high"),
        F.col("price").alias("low"),
        F.col("size").alias("volume"),
        F.lit(1).cast("bigint").alias("trades"),
        "received_at",
    )


def merge_partial_candles(partial_candles: DataFrame) -> DataFrame:
    """Merge partial candles per symbol and time, picking first and last by `ts`, then `seq`."""
    return partial_candles.groupBy(*CANDLE_KEY).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
        F.max("received_at").alias("received_at"),
    )


def finalize_candles(partial_candles: DataFrame) -> DataFrame:
    """Convert merged partial candles into OHLCV candles with a `trades` count."""
    open_price = F.col("first.price").alias("open")
    close_price = F.col("last.price").alias("close")
    return partial_candles.select(
        *CANDLE_KEY, open_price, "high", "low", close_price, "volume", "trades"
    )


def trade_candles(deliveries: DataFrame, granularity: int = HOUR) -> DataFrame:
    """Build one candle per symbol and period with trades, including all late-arriving trades."""
    return finalize_candles(
        merge_partial_candles(to_partial_candles(trades(deliveries), granularity))
    )


def rolling_volume(deliveries: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour trade count, volume and VWAP at each trade."""
    aggs = {
        "trades_24h": row_count(),
        "volume_24h": total("size"),
        "turnover": total(F.col("price") * F.col("size")),
    }
    trades_df = trades(deliveries).drop("received_at")
    return (
        with_trailing_aggregates(
            trades_df, ["symbol"], ["ts", "seq"], DAY, aggs, stored=deliveries
        )
        .withColumn("vwap_24h", F.try_divide("turnover", "volume_24h"))
        .drop("size", "turnover")
    )


def reconcile_candles(deliveries: DataFrame, candles: DataFrame) -> DataFrame:
    """Compare feed and stored candles over the feed's time range, with a `verdict` per symbol and hour."""
    value_columns = ("low", "high", "volume")
    feed_df = materialize(trade_candles(deliveries).select(*CANDLE_KEY, *value_columns))
    stored_df = candles.filter(
        all_finite(value_columns)
        & F.col("time").between(*compute_time_range(feed_df, "time"))
    )

    feed, exchange = F.col("feed"), F.col("exchange")
    verdict = (
        F.when(exchange.isNull(), "feed_only")
        .when(feed.isNull(), "stored_only")
        .when(
            (feed["low"] < exchange["low"]) | (feed["high"] > exchange["high"]),
            "outside",
        )
        .otherwise("within")
    )
    return (
        feed_df.select(*CANDLE_KEY, F.struct(*value_columns).alias("feed"))
        .join(
            stored_df.withColumn("exchange", F.struct(*value_columns)),
            [*CANDLE_KEY],
            "full",
        )
        .select(
            *CANDLE_KEY,
            verdict.alias("verdict"),
            feed["volume"].alias("feed_volume"),
            exchange["volume"].alias("stored_volume"),
            F.when(exchange["volume"] > 0, feed["volume"] / exchange["volume"]).alias(
                "captured"
            ),
        )
    )


def tracking_error(deliveries: DataFrame, ticks: DataFrame) -> DataFrame:
    """Summarise the relative error and age of the last polled price at each trade, per symbol and day."""
    valid_ticks = ticks.filter(is_valid_price("price")).select(
        "symbol", "fetched_at", "timestamp", "price"
    )
    trades_df = trades(deliveries).select("symbol", "ts", "price")
    joined_df = join_as_of(
        trades_df, valid_ticks, ["symbol"], "ts", "fetched_at", stored=deliveries
    )
    relative_error = F.abs(F.col("quote.price") - F.col("price")) / F.col("price")
    return joined_df.groupBy("symbol", utc_date("ts").alias("day")).agg(
        F.count("*").alias("trades"),
        F.count("quote").alias("matched"),
        F.avg(relative_error).alias("mean_error"),
        F.max(relative_error).alias("max_error"),
        F.avg(seconds_between("quote.fetched_at", "ts")).alias("mean_age"),
    )
