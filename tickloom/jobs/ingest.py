"""Poll prices and ingest the valid readings into an append-only history."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.reports import Report, report
from tickloom.operators import polls, ticks
from tickloom.schemas import (
    COMPACT_TICKS,
    FAILED_POLLS,
    POLL_RESPONSES,
    SPOT_PRICES,
    TICKS,
)
from tickloom.sources.formats import JSON_LINES
from tickloom.sources.http import RateLimitConfig, Source, fetch
from tickloom.sources.scratch import cached
from tickloom.sources.stores import AppendLog, SnapshotTable

# Wait ten seconds before retrying a failed poll.
POLL_PACING = RateLimitConfig(retry_pause=10.0)


def tick_history(spark: SparkSession, path: str) -> AppendLog:
    """Return the JSON Lines tick history at `path`."""
    return AppendLog(spark, path, TICKS, JSON_LINES)


def spot_history_log(spark: SparkSession, path: str) -> AppendLog:
    """Return the JSON Lines spot price history at `path`."""
    return AppendLog(spark, path, SPOT_PRICES, JSON_LINES)


def compacted_ticks_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of deduplicated ticks at `path`, partitioned by day."""
    return SnapshotTable(spark, path, COMPACT_TICKS)


def build_poll_requests(symbols: DataFrame, request_id: int) -> DataFrame:
    """Build one poll request per distinct `symbol`. `request_id` identifies this polling run."""
    distinct_symbols = symbols.select("symbol").distinct()
    return distinct_symbols.withColumn("request_id", F.lit(request_id).cast("bigint"))


def poll_prices(
    requests: DataFrame,
    source: Source,
    landing_path: str,
    pacing: RateLimitConfig = POLL_PACING,
) -> DataFrame:
    """Send the poll requests, append every attempt to the landing log, and return the new rows."""
    attempts = fetch(requests, ["request_id", "symbol"], source, pacing)
    landing_log = AppendLog(requests.sparkSession, landing_path, POLL_RESPONSES)
    return landing_log.read(landing_log.append(attempts))


def ingest_ticks(
    responses: DataFrame,
    history_path: str,
    failed_polls_path: str,
    tag: str | None = None,
) -> Report:
    """Append valid ticks to the history, and failed polls with a reason to `failed_polls_path`.

    The job fails if no tick is accepted, so a scheduler can detect a day without data. Pass a
    `tag` that identifies the input to make reruns idempotent.
    """
    history = tick_history(responses.sparkSession, history_path)
    poll_results = polls.ticker_polls(responses)
    return _ingest(
        "ingest ticks",
        poll_results,
        polls.accepted_ticks,
        history,
        failed_polls_path,
        tag,
    )


def ingest_spot_prices(
    responses: DataFrame,
    history_path: str,
    failed_polls_path: str,
    tag: str | None = None,
) -> Report:
    """Like `ingest_ticks`, for responses from the legacy spot endpoint."""
    history = spot_history_log(responses.sparkSession, history_path)
    poll_results = polls.spot_polls(responses)
    return _ingest(
        "ingest spot",
        poll_results,
        polls.accepted_spot_prices,
        history,
        failed_polls_path,
        tag,
    )


def compact_ticks(history: DataFrame, table_path: str) -> Report:
    """Overwrite the table with the deduplicated tick history, partitioned by day."""
    # Rebalance to write few files per day while still splitting days too large for one task.
    readings = ticks.compact(history).hint("rebalance", "day")
    folder = compacted_ticks_table(history.sparkSession, table_path).replace(
        readings, ["day"]
    )
    return report("compact ticks", folder=folder)


def _ingest(
    job_name: str,
    poll_results: DataFrame,
    select_accepted: Callable[[DataFrame], DataFrame],
    history: AppendLog,
    failed_polls_path: str,
    tag: str | None,
) -> Report:
    failed_polls_log = AppendLog(
        poll_results.sparkSession, failed_polls_path, FAILED_POLLS, JSON_LINES
    )
    with cached(poll_results):
        reason_counts = dict(poll_results.groupBy("reason").count().collect())
        accepted_count = reason_counts.pop(None, 0)
        if reason_counts:
            failed_polls_log.append(polls.lost_polls(poll_results), tag)
        if accepted_count:
            history.append(select_accepted(poll_results), tag)
    failure = None if accepted_count else "no poll gave a valid price"
    return report(job_name, failure, accepted=accepted_count, lost=reason_counts)
