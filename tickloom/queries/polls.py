"""Queries over the raw responses from price polls."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import ingest
from tickloom.operators import attempts, polls
from tickloom.operators.backfill import PAGE_KEY
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import read_table


def poll_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's first successful attempt and the delay added by retries."""
    return attempts.first_successful_attempts(
        read_table(spark, data_dir, "ticker_responses"), polls.POLL_KEY
    )


def ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ticker responses, write them to a new JSON Lines history, and read it back."""
    folder = create_scratch_folder(spark, "ticks")
    responses_df = read_table(spark, data_dir, "ticker_responses")
    ingest.ingest_ticks(responses_df, f"{folder}/history", f"{folder}/lost")
    return ingest.tick_history(spark, f"{folder}/history").read()


def append_tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tick history as JSON Lines, append the newly polled ticks, and read it all back."""
    folder = create_scratch_folder(spark, "ticks")
    history_log = ingest.tick_history(spark, f"{folder}/history")
    history_log.append(read_table(spark, data_dir, "tick_history"))
    responses_df = read_table(spark, data_dir, "ticker_responses")
    ingest.ingest_ticks(responses_df, f"{folder}/history", f"{folder}/lost")
    return history_log.read()


def ingest_spot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate legacy spot endpoint responses, write them to a new history, and read it back."""
    folder = create_scratch_folder(spark, "spot")
    responses_df = read_table(spark, data_dir, "spot_responses")
    ingest.ingest_spot_prices(responses_df, f"{folder}/history", f"{folder}/lost")
    return ingest.spot_history_log(spark, f"{folder}/history").read()


def tick_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ticker poll that produced no tick, with the reason, so no failure is silent."""
    return polls.lost_polls(
        polls.ticker_polls(read_table(spark, data_dir, "ticker_responses"))
    )


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and failed ticker polls per symbol and day, by failure reason."""
    return polls.daily_outcomes(
        polls.ticker_polls(read_table(spark, data_dir, "ticker_responses"))
    )


def poll_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive failed polls per symbol, with the recovery time."""
    return polls.failure_streaks(read_table(spark, data_dir, "ticker_responses"))


def retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes by endpoint and attempt number, to measure retry effectiveness."""

    def read_outcomes(table: str, request_key: list[str]) -> DataFrame:
        return attempts.attempt_outcomes(
            read_table(spark, data_dir, table), request_key
        )

    return attempts.retry_report(
        {
            "ticker": read_outcomes("ticker_responses", ["request_id"]),
            "spot": read_outcomes("spot_responses", ["request_id"]),
            "candles": read_outcomes("candle_responses", PAGE_KEY),
        }
    )
