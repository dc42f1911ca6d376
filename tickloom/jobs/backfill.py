"""Jobs that fetch candle pages, write each run's candles and update the candle history."""

import math
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.documents import is_json
from tickloom.functions.numbers import nullify_non_finite
from tickloom.functions.times import iso_text
from tickloom.jobs.reports import Report, report
from tickloom.operators.attempts import is_successful_attempt
from tickloom.operators.backfill import (
    PAGE_KEY,
    Backfill,
    PagingSettings,
    plan_next_pages,
    get_active_runs,
)
from tickloom.schemas import (
    BACKFILL_RUNS,
    CANDLE_VALUE_COLUMNS,
    PAGE_RESPONSES,
    RUN_CANDLES,
    STORED_CANDLES,
)
from tickloom.sources.files import Folder
from tickloom.sources.formats import JSON_LINES
from tickloom.sources.http import RateLimitConfig, Source, fetch
from tickloom.sources.keyed import KeyedTable
from tickloom.sources.scratch import materialize
from tickloom.sources.stores import AppendLog, SnapshotTable

# Query parameters of a page request. The symbol is part of the URL path.
PAGE_PARAMETERS = ("granularity", "start", "end")

RUN_REPORTS_SCHEMA = (
    "run_id bigint, symbol string, planned_pages int, used_pages int, outcome string, "
    "candles bigint, bad_rows bigint, first_time timestamp, last_time timestamp, failed boolean"
)
REJECTED_ELEMENTS_SCHEMA = (
    "run_id bigint, page int, pos int, symbol string, reason string, text string"
)

PrepareFn = Callable[[DataFrame], DataFrame]


class BackfillResult(NamedTuple):
    """The report from `run_backfills` and the `Backfill.page_outcomes` of the requested pages."""

    report: Report
    pages: DataFrame


def candle_history(spark: SparkSession, path: str) -> KeyedTable:
    """Return the candle history table at `path`. Each row records the run that last wrote it."""
    return KeyedTable(spark, path, STORED_CANDLES, by_month=True)


def run_candles_table(spark: SparkSession, output_path: str) -> SnapshotTable:
    """Return the candle table that `write_runs` writes under `output_path`."""
    return SnapshotTable(spark, f"{output_path}/candles", RUN_CANDLES, JSON_LINES)


def run_reports_table(spark: SparkSession, output_path: str) -> SnapshotTable:
    """Return the per-run report table written by `write_runs` and `rewrite_history`."""
    return SnapshotTable(spark, f"{output_path}/runs", RUN_REPORTS_SCHEMA, JSON_LINES)


def element_quarantine_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the quarantine table of malformed page elements at `path`."""
    return SnapshotTable(spark, path, REJECTED_ELEMENTS_SCHEMA, JSON_LINES)


def record_runs(runs: DataFrame, runs_path: str) -> Report:
    """Append runs to the run log that drives `fetch_pages` and downstream jobs."""
    run_log = AppendLog(runs.sparkSession, runs_path, BACKFILL_RUNS)
    return report("record runs", runs=run_log.read(run_log.append(runs)).count())


def fetch_pages(
    pages: DataFrame,
    source: Source,
    landing_path: str,
    pacing: RateLimitConfig = RateLimitConfig(),
) -> DataFrame:
    """Fetch the planned pages, log every attempt, and return each page's outcome from the log.

    Responses are written in batches and pages already in the landing directory are skipped, so
    calling this again resumes an interrupted fetch. To retry failed pages, use a new directory.
    """
    # Downstream jobs read this directory even if there was nothing to fetch.
    Folder(pages.sparkSession, landing_path).create()
    landing_log = AppendLog(pages.sparkSession, landing_path, PAGE_RESPONSES)
    _fetch_in_batches(
        pages.join(landing_log.read(), PAGE_KEY, "left_anti"),
        source,
        landing_log,
        pacing,
    )
    body_bytes = F.when(
        is_successful_attempt() & is_json("body"), F.octet_length("body").cast("bigint")
    )
    return (
        landing_log.read()
        .join(pages, PAGE_KEY, "left_semi")
        .groupBy(*PAGE_KEY)
        .agg(
            F.max("attempt").alias("attempts"),
            F.max_by("status", "attempt").alias("last_status"),
            F.max(body_bytes).isNotNull().alias("fetched"),
            F.max(body_bytes).alias("body_bytes"),
        )
    )


def fetch_runs(
    runs: DataFrame,
    source: Source,
    landing_path: str,
    paging: PagingSettings = PagingSettings(),
    pacing: RateLimitConfig = RateLimitConfig(),
    prepare: PrepareFn = lambda pages: pages,
) -> Backfill:
    """Fetch each run's pages in order, stopping at the first empty or failed page.

    Runs execute concurrently under a shared rate limit, which a single run can use in full.
    Responses are written in batches, so a call after an interruption requests only the missing
    pages. `prepare` can add source-specific columns to the requests.
    """
    landing_log = AppendLog(runs.sparkSession, landing_path, PAGE_RESPONSES)
    active_runs = materialize(get_active_runs(runs, landing_log.read(), paging))
    while active_count := active_runs.count():
        # As runs finish, each remaining run gets more pages per batch.
        pages = prepare(
            plan_next_pages(
                active_runs, max(1, pacing.wave_requests // active_count), paging
            )
        )
        tags = _fetch_in_batches(pages, source, landing_log, pacing, in_turn=True)
        active_runs = materialize(
            get_active_runs(active_runs, landing_log.read(*tags), paging)
        )
    return Backfill(runs, landing_log.read(), paging)


def run_backfills(
    runs: DataFrame,
    source: Source,
    output_path: str,
    paging: PagingSettings = PagingSettings(),
    pacing: RateLimitConfig = RateLimitConfig(),
    prepare: PrepareFn = lambda pages: pages,
) -> BackfillResult:
    """Run `fetch_runs` and then `write_runs`, storing raw responses under `output_path`."""
    backfill = fetch_runs(
        runs, source, f"{output_path}/landed", paging, pacing, prepare
    )
    page_stats = materialize(backfill.tallies())
    return BackfillResult(
        write_runs(backfill, output_path, page_stats),
        backfill.page_outcomes(page_stats),
    )


def write_runs(
    backfill: Backfill, output_path: str, page_stats: DataFrame | None = None
) -> Report:
    """Overwrite `output_path` with each run's report and candles as JSON Lines, oldest first.

    A run with no candles is marked as failed. If all runs fail, the job fails and the previously
    written candles are preserved.
    """
    spark = backfill.runs.sparkSession
    page_stats = materialize(backfill.tallies()) if page_stats is None else page_stats
    metrics = _write_run_reports(backfill.summary(page_stats), output_path)
    if not metrics["candles"]:
        return report("backfill", "no run fetched a candle", **metrics)
    sorted_candles = backfill.candles(page_stats).orderBy("run_id", "time")
    records = sorted_candles.withColumn("time", iso_text("time"))
    return report(
        "backfill",
        folder=run_candles_table(spark, output_path).replace(records),
        **metrics,
    )


def quarantine_elements(backfill: Backfill, path: str) -> Report:
    """Overwrite the quarantine table with the used pages' malformed elements, as JSON text."""
    quarantine = element_quarantine_table(backfill.runs.sparkSession, path)
    quarantine.replace(backfill.rejects())
    return report("quarantine elements", folder=path)


def store_history(candles: DataFrame, path: str) -> Report:
    """Overwrite the history with `candles` (unique by symbol and time), storing NaN as null."""
    rows = nullify_non_finite(candles, CANDLE_VALUE_COLUMNS).withColumn(
        "run_id", F.lit(None).cast("bigint")
    )
    write_stats = candle_history(candles.sparkSession, path).replace(rows)
    return report("store history", folder=path, **write_stats)


def upsert_history(backfill: Backfill, path: str, tag: str | None = None) -> Report:
    """Upsert the closed candles of all runs into the history, preferring the latest run.

    No rows are deleted. Only new and revised candles are written, so repeating an upsert is a no-op.
    """
    history = candle_history(backfill.runs.sparkSession, path)
    write_stats = history.upsert(
        materialize(backfill.newest_candles()), CANDLE_VALUE_COLUMNS, tag
    )
    return report("upsert history", folder=path, **write_stats)


def rewrite_history(
    backfill: Backfill, path: str, report_path: str, allow_partial: bool = True
) -> Report:
    """Overwrite each symbol's entire history with its latest non-empty run.

    Other symbols are unchanged. Unless `allow_partial` is False, a run that stopped on a failed
    page still replaces a longer history, so the applied runs and their outcomes are written under
    `report_path`.
    """
    page_stats = materialize(backfill.tallies())
    eligible_runs = backfill.summary(page_stats).filter(F.col("candles") > 0)
    if not allow_partial:
        eligible_runs = eligible_runs.filter(F.col("outcome") != "fetch_failed")
    recency_window = Window.partitionBy("symbol").orderBy(
        F.desc("as_of"), F.desc("run_id")
    )
    latest_runs = materialize(
        eligible_runs.join(backfill.runs.select("run_id", "as_of"), "run_id")
        .withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") == 1)
    )
    candles = backfill.candles(page_stats).join(latest_runs, "run_id", "left_semi")
    history = candle_history(backfill.runs.sparkSession, path)
    write_stats = history.replace(candles, within=latest_runs.select("symbol"))
    return report(
        "rewrite history", **write_stats, **_write_run_reports(latest_runs, report_path)
    )


def _fetch_in_batches(
    pages: DataFrame,
    source: Source,
    landing_log: AppendLog,
    pacing: RateLimitConfig,
    in_turn: bool = False,
) -> list[str]:
    """Fetch and log pages; return the batch tags. `in_turn` stops a run at an empty or failed page."""
    requests = pages.withColumns(
        {"start": iso_text("page_start"), "end": iso_text("page_end")}
    )
    requests = materialize(requests.drop("page_start", "page_end"))
    num_batches = math.ceil(requests.count() / pacing.wave_requests)
    key_hash = F.xxhash64("run_id") if in_turn else F.xxhash64(*PAGE_KEY)
    batches = (
        requests.filter(F.pmod(key_hash, F.lit(num_batches)) == i)
        for i in range(num_batches)
    )
    should_continue = _is_non_empty_page if in_turn else None
    return [
        landing_log.append(fetch(batch, PAGE_KEY, source, pacing, should_continue))
        for batch in batches
    ]


def _is_non_empty_page(page: Any) -> bool:
    return isinstance(page, list) and len(page) > 0


def _write_run_reports(summary: DataFrame, output_path: str) -> dict[str, int]:
    """Write one report row per run and return the totals."""
    reports = run_reports_table(summary.sparkSession, output_path)
    reports.replace(summary.withColumn("failed", F.col("candles") == 0))
    totals = reports.read().agg(
        F.count("*").alias("runs"),
        F.count_if("failed").alias("failed_runs"),
        F.count_if(F.col("outcome") == "fetch_failed").alias("stopped_on_failure"),
        F.count_if(F.col("outcome") == "no_candles").alias("stopped_on_empty_page"),
        F.sum("candles").alias("candles"),
        F.sum("bad_rows").alias("dropped_elements"),
    )
    return totals.fillna(0).first().asDict()
