"""Load possibly malformed JSON Lines history files, and export candles in the same format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import iso_text
from tickloom.jobs.reports import Report, report
from tickloom.operators import lines
from tickloom.plans.series import Series, row_count
from tickloom.schemas import CANDLE_VALUE_COLUMNS, CANDLES, TICKS
from tickloom.sources.formats import JSON_LINES, read_lines
from tickloom.sources.scratch import cached, materialize
from tickloom.sources.stores import AppendLog, SnapshotTable

MALFORMED_LINES_SCHEMA = "file string, verdict string, line string"
_EXPORT_SCHEMA = CANDLES.replace("time timestamp", "time string")


def load_tick_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
    tag: str | None = None,
) -> Report:
    """Append valid lines from tick files to a Parquet table and quarantine the malformed ones.

    Pass a `tag` that identifies the input files to make reruns idempotent.
    """
    parsed = lines.parse_tick_lines(read_lines(spark, input_path))
    return _load(parsed, AppendLog(spark, table_path, TICKS), quarantine_path, tag)


def load_candle_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
    tag: str | None = None,
) -> Report:
    """Like `load_tick_files`, for candle files. Candles are not deduplicated."""
    parsed = lines.parse_candle_lines(read_lines(spark, input_path))
    return _load(parsed, AppendLog(spark, table_path, CANDLES), quarantine_path, tag)


def export_candles(candles: DataFrame, path: str) -> Report:
    """Overwrite the export with all candles as JSON Lines, oldest first in file name order.

    Empty input fails the job and leaves any existing export unchanged.
    """
    if candles.isEmpty():
        return report("export candles", "there are no candles to export")
    sorted_candles = candles.orderBy("time", "symbol")
    records = sorted_candles.select(
        iso_text("time").alias("time"), "symbol", *CANDLE_VALUE_COLUMNS
    )
    folder = SnapshotTable(
        candles.sparkSession, path, _EXPORT_SCHEMA, JSON_LINES
    ).replace(records)
    return report("export candles", folder=folder)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as written, adding each line's per-symbol row number as `place`."""
    export = SnapshotTable(spark, path, _EXPORT_SCHEMA, JSON_LINES)
    location = F.lit(0)
    if export.exists():
        file_split = (
            F.col(f"_metadata.{name}") for name in ("file_name", "file_block_start")
        )
        location = F.struct(*file_split, F.monotonically_increasing_id().alias("row"))
    with_location = materialize(export.read().withColumn("location", location))
    numbered = Series(with_location, ["symbol"], ["location"]).running(
        place=row_count()
    )
    return numbered.select(
        "symbol", "place", F.col("time").alias("time_text"), *CANDLE_VALUE_COLUMNS
    )


def _load(
    parsed: DataFrame, table: AppendLog, quarantine_path: str, tag: str | None
) -> Report:
    quarantine = AppendLog(
        parsed.sparkSession, quarantine_path, MALFORMED_LINES_SCHEMA, JSON_LINES
    )
    parsed = parsed.withColumn("line", F.when(lines.is_malformed_line(), F.col("line")))
    with cached(parsed):
        quarantine.append(parsed.filter(lines.is_malformed_line()), tag)
        table.append(parsed.filter(lines.is_valid_line()), tag)
        counts = dict(parsed.groupBy("verdict").count().collect())
    return report(
        "load files", **{verdict: counts.get(verdict, 0) for verdict in lines.VERDICTS}
    )
