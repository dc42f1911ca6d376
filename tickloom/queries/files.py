"""Queries that load, audit and export JSON Lines history files."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import history_files
from tickloom.operators.lines import audit_files, parse_tick_lines
from tickloom.schemas import CANDLES, TICKS
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.stores import AppendLog
from tickloom.sources.tables import read_table


def load_tick_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived tick files in the legacy and current formats, quarantining malformed lines."""
    folder = _extract_archive(read_table(spark, data_dir, "tick_lines"))
    history_files.load_tick_files(
        spark, f"{folder}/files", f"{folder}/table", f"{folder}/bad"
    )
    return AppendLog(spark, f"{folder}/table", TICKS).read()


def load_candle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived candle files, quarantining malformed lines."""
    folder = _extract_archive(read_table(spark, data_dir, "candle_lines"))
    history_files.load_candle_files(
        spark, f"{folder}/files", f"{folder}/table", f"{folder}/bad"
    )
    return AppendLog(spark, f"{folder}/table", CANDLES).read()


def audit_tick_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived tick file as JSON Lines and report its first bad line."""
    return audit_files(parse_tick_lines(read_table(spark, data_dir, "tick_lines")))


def export_candle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the candle history as JSON Lines, oldest first, and read the lines back in order."""
    path = create_scratch_folder(spark, "export")
    history_files.export_candles(read_table(spark, data_dir, "candle_history"), path)
    return history_files.read_export(spark, path)


def _extract_archive(archive_df: DataFrame) -> str:
    """Write the archived lines verbatim to `files` in a new scratch folder; return that folder."""
    folder = create_scratch_folder(archive_df.sparkSession, "archive")
    archive_df.select("line").write.text(f"{folder}/files")
    return folder
