"""Convert raw price poll attempts into validated readings.

A poll is identified by (symbol, request_id) and resolves to its first attempt with status 200 and
a JSON body. If that response is invalid, later attempts are not used as a fallback: a missing
reading is acceptable, an incorrect one is not. Bodies are parsed before the shuffle, so only a few
numeric values per attempt are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.documents import is_json, string_value, with_json_object
from tickloom.functions.numbers import parse_number
from tickloom.functions.times import parse_instant, utc_date
from tickloom.operators.attempts import (
    MAX_ATTEMPTS,
    failure_reason,
    is_successful_attempt,
)
from tickloom.plans.cuts import find_split_points
from tickloom.plans.series import Series, FrameExtent, lowest
from tickloom.schemas import TICK_COLUMNS

POLL_KEY = ("symbol", "request_id")
FAILURE_REASONS = ("fetch_failed", "bad_payload", "implausible_price")

# Read schemas for the payloads of the ticker endpoint and the older spot endpoint.
_TICKER_FIELDS = "price string, bid string, ask string, volume string, time string"
_SPOT_FIELDS = "data struct<amount string, base variant, currency variant>"


def parse_ticker_attempts(responses: DataFrame) -> DataFrame:
    """Parse ticker attempts into tick columns, flagging successful JSON responses in `answers`.

    The timestamp is the exchange time if valid, otherwise the fetch time. Bid, ask and volume are
    optional: an invalid value becomes null without rejecting the price.
    """
    payload = F.col("payload")
    return _parse_attempts(
        responses,
        _TICKER_FIELDS,
        timestamp=F.coalesce(parse_instant(payload["time"]), "fetched_at"),
        price=parse_number(payload["price"]),
        bid=parse_number(payload["bid"]),
        ask=parse_number(payload["ask"]),
        volume_24h=parse_number(payload["volume"]),
    )


def parse_spot_attempts(responses: DataFrame) -> DataFrame:
    """Parse spot attempts into `market` and `price`, flagging successful JSON responses in `answers`."""
    data = F.col("payload.data")
    base, currency = (
        F.nullif(string_value(data[key]), F.lit("")) for key in ("base", "currency")
    )
    return _parse_attempts(
        responses,
        _SPOT_FIELDS,
        market=F.coalesce(F.concat(base, F.lit("-"), currency), "symbol"),
        price=parse_number(data["amount"]),
    )


def resolve_polls(attempts: DataFrame) -> DataFrame:
    """Return one row per poll with `started_at`, its response fields and a `reason` if it failed.

    Duplicate rows are exact copies, so no separate deduplication step is needed.
    """
    value_columns = [
        name for name in attempts.columns if name not in (*POLL_KEY, "answers")
    ]
    polls = (
        attempts.withColumn("answer", F.when(F.col("answers"), F.col("attempt")))
        .groupBy(*POLL_KEY)
        .agg(
            F.min("fetched_at").alias("started_at"),
            *(F.min_by(name, "answer").alias(name) for name in value_columns),
        )
    )
    reason = F.when(F.col("attempt").isNull(), "fetch_failed").otherwise(
        _price_rejection_reason()
    )
    return polls.withColumn("reason", reason)


def ticker_polls(responses: DataFrame) -> DataFrame:
    """Parse ticker responses and resolve them to one row per poll."""
    return resolve_polls(parse_ticker_attempts(responses))


def spot_polls(responses: DataFrame) -> DataFrame:
    """Parse spot responses and resolve them to one row per poll."""
    return resolve_polls(parse_spot_attempts(responses))


def accepted_ticks(polls: DataFrame) -> DataFrame:
    """Return one tick per accepted ticker poll."""
    return polls.filter(F.col("reason").isNull()).select(*TICK_COLUMNS)


def accepted_spot_prices(polls: DataFrame) -> DataFrame:
    """Return one record per accepted spot poll, using fetch time as the endpoint has no timestamp."""
    return polls.filter(F.col("reason").isNull()).select(
        F.col("fetched_at").alias("timestamp"), F.col("market").alias("symbol"), "price"
    )


def lost_polls(polls: DataFrame) -> DataFrame:
    """Return the failed polls with their failure reasons."""
    return polls.filter(F.col("reason").isNotNull()).select(
        *POLL_KEY, "started_at", "reason"
    )


def classify_ticker_attempts(responses: DataFrame) -> DataFrame:
    """Parse ticker attempts up to `MAX_ATTEMPTS`, adding a `reason` to those that yield no tick."""
    attempts = parse_ticker_attempts(
        responses.filter(F.col("attempt").between(1, MAX_ATTEMPTS))
    )
    reason = F.coalesce(failure_reason(F.col("answers")), _price_rejection_reason())
    classified_df = attempts.withColumns(
        {"reason": reason, "answers": F.col("answers").eqNullSafe(True)}
    )
    return classified_df.drop("status")


def daily_outcomes(polls: DataFrame) -> DataFrame:
    """Count accepted and failed polls per symbol and UTC start date."""
    reason = F.col("reason")
    return polls.groupBy("symbol", utc_date("started_at").alias("day")).agg(
        F.count("*").alias("polls"),
        F.count_if(reason.isNull()).alias("accepted"),
        *(F.count_if(reason == name).alias(name) for name in FAILURE_REASONS),
    )


def failure_streaks(responses: DataFrame, min_polls: int = 2) -> DataFrame:
    """Find streaks of at least `min_polls` consecutive failed ticker polls per symbol.

    Failed polls belong to the same streak exactly when they share the same next accepted poll.
    """
    polls = ticker_polls(responses).select(
        *POLL_KEY, "started_at", F.col("reason").isNotNull().alias("lost")
    )
    order_by = ["started_at", "request_id"]
    next_accepted_poll = lowest(
        F.when(~F.col("lost"), F.struct(*order_by)), FrameExtent.AFTER
    )
    split_points = find_split_points(
        responses, ["symbol"], ["fetched_at", "request_id"]
    )
    return (
        Series(polls, ["symbol"], order_by, split_points)
        .running(recovery=next_accepted_poll)
        .filter("lost")
        .groupBy("symbol", "recovery")
        .agg(
            F.min(F.struct(*order_by)).alias("first"),
            F.max("started_at").alias("ended_at"),
            F.count("*").alias("lost_polls"),
        )
        .filter(F.col("lost_polls") >= min_polls)
        .select(
            "symbol",
            F.col("first.request_id").alias("first_request_id"),
            "first.started_at",
            "ended_at",
            "lost_polls",
            F.col("recovery.started_at").alias("recovered_at"),
        )
    )


def _price_rejection_reason() -> Column:
    return F.when(F.isnull("price"), "bad_payload").when(
        F.col("price") <= 0, "implausible_price"
    )


def _parse_attempts(
    responses: DataFrame, payload_schema: str, **value_columns: Column
) -> DataFrame:
    masked_df = responses.withColumn(
        "body", F.when(is_successful_attempt(), F.col("body"))
    )
    # The second parse only runs in the rare case that the body is not a JSON object.
    has_json_body = F.col("payload").isNotNull() | is_json("body")
    return with_json_object(masked_df, "body", payload_schema, "payload").select(
        *POLL_KEY,
        "attempt",
        "status",
        "fetched_at",
        has_json_body.alias("answers"),
        *(column.alias(name) for name, column in value_columns.items()),
    )
