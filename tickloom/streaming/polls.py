"""Streaming jobs over ticker responses and ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import HOUR, floor_time
from tickloom.jobs.ingest import tick_history
from tickloom.operators.attempts import status_counts
from tickloom.operators.ticks import latest_prices
from tickloom.schemas import POLL_FAILURES, POLL_RESPONSES, TICKS
from tickloom.sources.formats import JSON_LINES
from tickloom.sources.keyed import KeyedTable
from tickloom.sources.scratch import cached
from tickloom.sources.stores import AppendLog
from tickloom.streaming.attempts import deduplicate_poll_attempts
from tickloom.streaming.job import StreamJob
from tickloom.streaming.state import prefilter_earliest_rows

_FETCH_HEALTH_SCHEMA = (
    "hour_start timestamp, attempts bigint, answered bigint, throttled bigint, "
    "transport_errors bigint, other_errors bigint"
)
_LATEST_PRICE_SCHEMA = "symbol string, timestamp timestamp, fetched_at timestamp, price double, ticks bigint"


class TickIngestJob(StreamJob):
    """Appends each poll's first successful response to a JSON Lines tick history, exactly once.

    Attempts that produce no tick are written to the `failures` log, and each run reports the
    number of lost polls.

    Deduplication state is kept indefinitely unless a watermark `horizon` such as "7 days" is set.
    A response that arrives more than `horizon` behind the latest `fetched_at` is then dropped as
    a possible duplicate and reported as `too_late`. The horizon must exceed both the duration of
    a poll's retries and any forward clock skew on the collectors.
    """

    input_schema = POLL_RESPONSES
    arrival_order = "fetched_at"

    def __init__(self, spark: SparkSession, output: str, horizon: str | None = None):
        super().__init__(spark, output)
        self._horizon = horizon
        self._ticks = tick_history(spark, f"{output}/ticks")
        self._failures = AppendLog(
            spark, f"{output}/failures", POLL_FAILURES, JSON_LINES
        )
        self.figures.update(ticks=0, failed_attempts=0, lost_polls=0)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._by_batch(
            deduplicate_poll_attempts(stream_df, self._horizon), self._ingest
        )

    def result(self) -> DataFrame:
        return self._ticks.read()

    def failures(self) -> DataFrame:
        """Return the attempts that produced no tick, with their `reason` and `poll_lost` flag."""
        return self._failures.read()

    def _ingest(self, attempts_df: DataFrame, batch_tag: str) -> None:
        is_failed = F.col("reason").isNotNull()
        with cached(attempts_df):
            totals = attempts_df.agg(
                F.count_if(~is_failed).alias("ticks"),
                F.count_if(is_failed).alias("failed_attempts"),
                F.count_if("poll_lost").alias("lost_polls"),
            ).first()
            if totals.ticks:
                self._ticks.append(attempts_df.filter(~is_failed), batch_tag)
            if totals.failed_attempts:
                self._failures.append(attempts_df.filter(is_failed), batch_tag)
        self.figures.update(totals.asDict())


class FetchHealthJob(StreamJob):
    """Maintains hourly counts of answered, throttled and failed attempts, including the current hour.

    Deduplication state never expires, so even late or redelivered attempts are counted once.
    """

    input_schema = POLL_RESPONSES
    arrival_order = "fetched_at"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._health = KeyedTable(
            spark, f"{output}/health", _FETCH_HEALTH_SCHEMA, ["hour_start"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        keys = ["symbol", "request_id", "attempt"]
        attempts_df = prefilter_earliest_rows(
            stream_df.drop("body"), keys, "fetched_at"
        ).dropDuplicates(keys)
        grouped_by_hour = attempts_df.groupBy(
            floor_time("fetched_at", HOUR).alias("hour_start")
        )
        return self._upserting(grouped_by_hour.agg(*status_counts()), self._health)

    def result(self) -> DataFrame:
        return self._health.read()


class LatestPricesJob(StreamJob):
    """Maintains the latest price per symbol. A late-arriving older tick never overwrites it."""

    input_schema = TICKS

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._prices = KeyedTable(
            spark, f"{output}/prices", _LATEST_PRICE_SCHEMA, ["symbol"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._upserting(latest_prices(stream_df), self._prices)

    def result(self) -> DataFrame:
        return self._prices.read()
