"""Quality metrics for the live feed: sequence gaps, sessions, outages, latency and duplicates.

See `operators.trades` for deliveries and messages. Messages are counted regardless of price.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import all_of, any_of
from tickloom.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    floor_time,
    micros_between,
    period_number,
)
from tickloom.operators.trades import messages
from tickloom.plans.cuts import SplitPoints, find_split_points
from tickloom.plans.ranges import merge_runs, find_number_gaps
from tickloom.plans.series import Series, FrameExtent, maximum, lowest, total
from tickloom.schemas import MESSAGE_PAYLOAD_COLUMNS, MESSAGE_KEY
from tickloom.sources.scratch import materialize

# In seconds: the session inactivity timeout, and the delay after which a message counts as late.
HEARTBEAT = MINUTE
LATENESS = 10 * MINUTE

_DELAY_LEVELS = {"p50_delay_us": 0.5, "p95_delay_us": 0.95, "p99_delay_us": 0.99}
# 2 ** 14 registers per distinct-count sketch give a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def sequence_gaps(deliveries: DataFrame) -> DataFrame:
    """Find the ranges of sequence numbers that were never delivered, per symbol."""
    return find_number_gaps(deliveries, ["symbol"], F.col("seq"))


def session_parts(first_deliveries: DataFrame, heartbeat: int = HEARTBEAT) -> DataFrame:
    """Pre-aggregate messages into partial sessions: microsecond intervals within one session."""
    aggregates = {"messages": F.count("*"), "received_at": F.max("received_at")}
    return _runs_per_heartbeat(first_deliveries, "symbol", heartbeat, **aggregates)


def merge_session_parts(
    partial_sessions: DataFrame, split_points: SplitPoints, heartbeat: int = HEARTBEAT
) -> DataFrame:
    """Merge each symbol's partial sessions that are at most `heartbeat` seconds apart."""
    aggregates = {"messages": F.sum("messages"), "received_at": F.max("received_at")}
    return merge_runs(
        partial_sessions,
        ["symbol"],
        split_points,
        heartbeat * MICROS_PER_SECOND,
        **aggregates,
    )


def sessions(deliveries: DataFrame, heartbeat: int = HEARTBEAT) -> DataFrame:
    """Sessionize each symbol's messages, splitting on gaps longer than `heartbeat` seconds."""
    partial_sessions = session_parts(messages(deliveries), heartbeat)
    split_points = find_split_points(deliveries, ["symbol"], [F.unix_micros("ts")])
    return merge_session_parts(partial_sessions, split_points, heartbeat).select(
        "symbol",
        F.timestamp_micros("first").alias("first_ts"),
        F.timestamp_micros("last").alias("last_ts"),
        "messages",
        ((F.col("first") - F.col("reached")) / MICROS_PER_SECOND).alias(
            "silence_before"
        ),
    )


def outages(deliveries: DataFrame, heartbeat: int = HEARTBEAT) -> DataFrame:
    """Find feed-wide outages, with the sequence gaps (`jumps`) spanning each and the messages lost.

    A gap lasts from the time of the message before it to that of the message after it, so a
    running sum of start and end events counts the open gaps at any time without a range join.
    """
    # Keys are never null. Filtering explicitly stops the join from adding that filter to only one
    # of the two branches that read the messages, which would prevent shuffle reuse.
    deliveries = deliveries.filter(all_of(map(F.isnotnull, MESSAGE_KEY)))
    unique_messages = messages(deliveries)
    gap_events = _sequence_gap_events(unique_messages, sequence_gaps(deliveries))
    events = unique_messages.select("ts").unionByName(
        gap_events, allowMissingColumns=True
    )
    deltas = {
        name: F.coalesce(F.sum(name), F.lit(0)) for name in ("new_jumps", "new_losses")
    }
    intervals = _runs_per_heartbeat(
        events.withColumn("feed", F.lit("all")), "feed", heartbeat, **deltas
    )
    return (
        Series(materialize(intervals), ["feed"], ["first"])
        .running(
            reached=maximum("last", FrameExtent.BEFORE),
            jumps=total("new_jumps", FrameExtent.BEFORE),
            lost_messages=total("new_losses", FrameExtent.BEFORE),
        )
        .filter(F.col("first") - F.col("reached") > heartbeat * MICROS_PER_SECOND)
        .select(
            F.timestamp_micros("reached").alias("silent_from"),
            F.timestamp_micros("first").alias("silent_until"),
            "jumps",
            "lost_messages",
        )
    )


def audit_deliveries(deliveries: DataFrame, lateness: int = LATENESS) -> DataFrame:
    """Count duplicate deliveries and amended, out-of-order and late messages per symbol."""

    def has_conflicting_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    first_arrival = F.min("received_at")
    first_ts = F.min_by("ts", "received_at")
    per_message = deliveries.groupBy(*MESSAGE_KEY).agg(
        first_arrival.alias("received_at"),
        (F.count("*") - 1).alias("repeats"),
        any_of(map(has_conflicting_values, MESSAGE_PAYLOAD_COLUMNS)).alias("amended"),
        (first_arrival > add_seconds(first_ts, lateness)).alias("late"),
    )
    return (
        Series(
            per_message,
            ["symbol"],
            ["seq"],
            find_split_points(deliveries, ["symbol"], ["seq"]),
        )
        .running(successor_at=lowest("received_at", FrameExtent.AFTER))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("messages"),
            F.sum("repeats").alias("repeats"),
            F.count_if("amended").alias("amended"),
            F.count_if(F.col("successor_at") < F.col("received_at")).alias(
                "out_of_order"
            ),
            F.count_if("late").alias("late"),
        )
    )


def latency_stats(
    deliveries: DataFrame,
    levels: Mapping[str, float] = _DELAY_LEVELS,
    accuracy: int = 5000,
) -> DataFrame:
    """Compute latency per arrival hour: quantiles within `1 / accuracy` in rank and the exact max."""
    latency = micros_between("ts", "received_at")
    hourly = deliveries.groupBy(
        floor_time("received_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("deliveries"),
        F.percentile_approx(latency, list(levels.values()), accuracy).alias(
            "quantiles"
        ),
        F.max(latency).alias("max_delay_us"),
    )
    quantiles = (
        F.get("quantiles", index).alias(name) for index, name in enumerate(levels)
    )
    return hourly.select("hour_start", "deliveries", *quantiles, "max_delay_us")


def activity_stats(deliveries: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct symbols and messages, per arrival hour and day.

    The feed is read once into hourly HyperLogLog sketches, which are merged into daily ones.
    """
    key_hashes = {"symbols": F.xxhash64("symbol"), "messages": F.xxhash64(*MESSAGE_KEY)}
    hourly = deliveries.groupBy(floor_time("received_at", HOUR).alias("hour")).agg(
        F.count("*").alias("deliveries"),
        *(
            F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in key_hashes.items()
        ),
    )
    return (
        hourly.withColumn("granularity", F.explode(F.lit([HOUR, DAY])))
        .groupBy(
            "granularity",
            floor_time("hour", F.col("granularity")).alias("period_start"),
        )
        .agg(
            F.sum("deliveries").alias("deliveries"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )


def _sequence_gap_events(unique_messages: DataFrame, gaps: DataFrame) -> DataFrame:
    """Emit a +1 event at the start `ts` of each sequence gap and a -1 event at its end."""
    seq = F.col("seq")
    ts = F.col("ts")
    first_missing = F.col("first_missing")
    gap_boundaries = gaps.withColumn(
        "seq", F.explode(F.array(first_missing - 1, F.col("last_missing") + 1))
    )

    def build_event(time_column: str, sign: int) -> Column:
        loss_delta = (F.col("missing") * sign).alias("new_losses")
        return F.struct(
            F.col(time_column).alias("ts"), F.lit(sign).alias("new_jumps"), loss_delta
        )

    return (
        unique_messages.join(gap_boundaries.hint("merge"), [*MESSAGE_KEY])
        .groupBy("symbol", "first_missing", "missing")
        .agg(F.min_by(ts, seq).alias("opens"), F.max_by(ts, seq).alias("closes"))
        .filter(F.col("opens") < F.col("closes"))
        .select(F.inline(F.array(build_event("opens", 1), build_event("closes", -1))))
    )


def _runs_per_heartbeat(
    rows: DataFrame, key: str, heartbeat: int, **aggregates: Column
) -> DataFrame:
    """Aggregate rows into one microsecond interval per key and heartbeat period.

    No interval can contain a gap longer than `heartbeat` seconds.
    """
    return (
        rows.groupBy(key, period_number("ts", heartbeat).alias("beat"))
        .agg(
            F.unix_micros(F.min("ts")).alias("first"),
            F.unix_micros(F.max("ts")).alias("last"),
            *(column.alias(name) for name, column in aggregates.items()),
        )
        .drop("beat")
    )
