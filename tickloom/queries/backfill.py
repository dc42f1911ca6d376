"""Queries over backfill runs and the candle pages ingested for them."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import backfill as jobs
from tickloom.jobs.candle_history import (
    CandleSources,
    publish_candles,
    published_candles_table,
)
from tickloom.operators.backfill import PAGE_KEY, Backfill, plan_pages, find_revisions
from tickloom.sources.http import UNPACED, replay_source, attach_recorded_responses
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import read_table


def plan_backfill_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run's time range into request windows of 300 hourly candles, newest first."""
    return plan_pages(read_table(spark, data_dir, "backfill_runs"))


def fetch_candle_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every planned page, with retries, by replaying the recorded responses."""
    backfill = _load_backfill(spark, data_dir)
    pages_df = attach_recorded_responses(
        plan_pages(backfill.runs), backfill.responses, PAGE_KEY
    )
    return jobs.fetch_pages(
        pages_df, replay_source, create_scratch_folder(spark, "pages"), UNPACED
    )


def run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each backfill up to its first failed or empty page and return the requested pages."""
    backfill = _load_backfill(spark, data_dir)
    return jobs.run_backfills(
        backfill.runs,
        replay_source,
        create_scratch_folder(spark, "backfill"),
        pacing=UNPACED,
        prepare=lambda pages_df: attach_recorded_responses(
            pages_df, backfill.responses, PAGE_KEY
        ),
    ).pages


def backfill_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's deduplicated candles as sorted JSON lines, and read them back."""
    output_dir = create_scratch_folder(spark, "backfill")
    jobs.write_runs(_load_backfill(spark, data_dir), output_dir)
    return jobs.run_candles_table(spark, output_dir).read()


def backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows received and the cumulative distinct candle count for each run and page."""
    return _load_backfill(spark, data_dir).progress()


def backfill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's page progress, reason for ending pagination and candle count."""
    return _load_backfill(spark, data_dir).summary()


def candle_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed elements of the used pages and return their positions and reasons."""
    path = create_scratch_folder(spark, "quarantine")
    jobs.quarantine_elements(_load_backfill(spark, data_dir), path)
    return jobs.element_quarantine_table(spark, path).read().drop("text")


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that stopped runs still need, so a restart skips pages already fetched."""
    return (
        _load_backfill(spark, data_dir)
        .pages_to_resume()
        .select(*PAGE_KEY, "symbol", "page_start", "page_end", "reason")
    )


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed candles whose values differ between runs, although they should be immutable."""
    return find_revisions(_load_backfill(spark, data_dir).closed_candles())


def upsert_candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history, upsert all runs' closed candles and return each row with its `action`."""
    path = create_scratch_folder(spark, "history")
    jobs.store_history(read_table(spark, data_dir, "candle_history"), path)
    jobs.upsert_history(_load_backfill(spark, data_dir), path, tag="all-runs")
    return jobs.candle_history(spark, path).read_with_action("all-runs").drop("run_id")


def rewrite_candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history and overwrite each symbol's candles with its latest non-empty run."""
    output_dir = create_scratch_folder(spark, "history")
    jobs.store_history(
        read_table(spark, data_dir, "candle_history"), f"{output_dir}/candles"
    )
    jobs.rewrite_history(
        _load_backfill(spark, data_dir), f"{output_dir}/candles", f"{output_dir}/report"
    )
    return jobs.candle_history(spark, f"{output_dir}/candles").read()


def publish_candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one validated history from replayed backfills, stored candles and legacy files."""
    sources = CandleSources(
        *(read_table(spark, data_dir, name) for name in CandleSources._fields)
    )
    responses_df = read_table(spark, data_dir, "candle_responses")
    output_dir = create_scratch_folder(spark, "history")
    publish_candles(
        sources,
        replay_source,
        output_dir,
        pacing=UNPACED,
        prepare=lambda pages_df: attach_recorded_responses(
            pages_df, responses_df, PAGE_KEY
        ),
    )
    return published_candles_table(spark, output_dir).read()


def _load_backfill(spark: SparkSession, data_dir: str) -> Backfill:
    runs_df = read_table(spark, data_dir, "backfill_runs")
    return Backfill(runs_df, read_table(spark, data_dir, "candle_responses"))
