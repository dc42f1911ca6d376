"""Publish a validated candle history from new backfills, stored candles and archived files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import union_all
from tickloom.jobs.backfill import PrepareFn, fetch_runs
from tickloom.jobs.reports import Report, report
from tickloom.operators import lines
from tickloom.operators.backfill import Backfill, PagingSettings
from tickloom.operators.candles import violated_rule_names
from tickloom.schemas import (
    CANDLE_KEY,
    CANDLE_VALUE_COLUMNS,
    CANDLES,
    QUARANTINED_RECORDS,
)
from tickloom.sources.formats import to_json_line
from tickloom.sources.http import RateLimitConfig, Source
from tickloom.sources.keyed import KeyedTable
from tickloom.sources.scratch import materialize

_JOB_NAME = "publish candles"
_CANDLE_COLUMNS = (*CANDLE_KEY, *CANDLE_VALUE_COLUMNS)


class CandleSources(NamedTuple):
    """Job inputs: backfill runs to fetch, stored candles and raw lines of archived candle files."""

    backfill_runs: DataFrame
    candle_history: DataFrame
    candle_lines: DataFrame


def published_candles_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the published history table. Its directory contains only the seven candle columns."""
    return KeyedTable(spark, f"{output_path}/candles", CANDLES)


def candle_quarantine_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of records rejected by `publish_candles`, as JSON with source and reason."""
    return KeyedTable(
        spark, f"{output_path}/quarantine", QUARANTINED_RECORDS, ["source", "record"]
    )


def publish_candles(
    sources: CandleSources,
    exchange: Source,
    output_path: str,
    paging: PagingSettings = PagingSettings(),
    pacing: RateLimitConfig = RateLimitConfig(),
    prepare: PrepareFn = lambda pages: pages,
) -> Report:
    """Fetch the runs and publish the highest-precedence valid record for each symbol and hour.

    Closed backfill candles take precedence over stored candles, followed by candles from files.
    Ties go to the latest backfill, or to the last line of the last file. Invalid records, malformed
    lines and malformed page elements are quarantined before deduplication, so they never displace
    a valid record.

    The job is idempotent: landed pages are not refetched and only changes are written. It reports
    failure if there are no valid candles; on an exception it reports failure and re-raises. In both
    cases the existing history is preserved.
    """
    try:
        landing_path = f"{output_path}/landed"
        backfill = fetch_runs(
            sources.backfill_runs, exchange, landing_path, paging, pacing, prepare
        )
        return _publish_records(
            materialize(_validate_records(backfill, sources)), output_path
        )
    except Exception as error:
        report(_JOB_NAME, f"stopped by {type(error).__name__}")
        raise


def _publish_records(records: DataFrame, output_path: str) -> Report:
    spark = records.sparkSession
    is_valid = F.isnull("reason")
    quarantine = candle_quarantine_table(spark, output_path)
    history = published_candles_table(spark, output_path)
    quarantine.replace(
        records.filter(~is_valid).select("source", "reason", "record").distinct()
    )
    quarantine_counts = dict(quarantine.read().groupBy("source").count().collect())
    if records.filter(is_valid).isEmpty():
        return report(
            _JOB_NAME,
            "there is no sound candle to publish",
            set_aside=quarantine_counts,
        )

    top_record = F.max(F.struct("precedence", *CANDLE_VALUE_COLUMNS)).alias("best")
    deduplicated = (
        records.filter(is_valid)
        .groupBy(*CANDLE_KEY)
        .agg(top_record)
        .select(*CANDLE_KEY, "best.*")
    )
    write_stats = history.replace(deduplicated)
    metrics = {
        "candles": history.read().count(),
        **write_stats,
        "set_aside": quarantine_counts,
    }
    return report(_JOB_NAME, folder=f"{output_path}/candles", **metrics)


def _validate_records(backfill: Backfill, sources: CandleSources) -> DataFrame:
    """Union all sources with their `precedence`; invalid rows get a `reason` and a JSON `record`."""
    parsed = lines.parse_candle_lines(sources.candle_lines).filter(
        F.col("verdict") != "blank"
    )
    violations = F.nullif(F.array_join(violated_rule_names(), " "), F.lit(""))
    validated_dfs = [
        backfill.closed_candles().withColumns(
            {
                "source": F.lit("backfill"),
                "precedence": F.array(F.lit(2), F.unix_micros("as_of"), "run_id"),
                "reason": violations,
                "record": to_json_line("run_id", *_CANDLE_COLUMNS),
            }
        ),
        backfill.rejects().withColumns(
            {
                "source": F.lit("backfill"),
                "record": to_json_line("run_id", "page", "pos", "text"),
            }
        ),
        sources.candle_history.select(*_CANDLE_COLUMNS).withColumns(
            {
                "source": F.lit("history"),
                "precedence": F.array(F.lit(1).cast("bigint")),
                "reason": violations,
                "record": to_json_line(*_CANDLE_COLUMNS),
            }
        ),
        parsed.withColumns(
            {
                "source": F.lit("file"),
                "precedence": F.array(F.lit(0), "file_id", "line_no"),
                "reason": F.when(lines.is_valid_line(), violations).otherwise(
                    F.col("verdict")
                ),
                "record": to_json_line("file_id", "line_no", "line"),
            }
        ),
    ]
    record = F.when(F.isnotnull("reason"), F.col("record")).alias("record")
    return union_all(validated_dfs).select(
        *_CANDLE_COLUMNS, "source", "precedence", "reason", record
    )
