"""Helpers for building small DataFrames and reading results. All test data is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import CANDLES
from tickloom.sources.files import STAGING, SUPERSEDED
from tickloom.sources.tables import create_local_df

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    return BASE_TIME + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by all selected columns, with timestamps in UTC."""
    df = df.select(*columns) if columns else df
    return [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row.values())
        for row in df.orderBy(*df.columns).toArrow().to_pylist()
    ]


def make_flat_candles(
    spark: SparkSession, closes: dict[str, dict[int, float]]
) -> DataFrame:
    """Build candles from {symbol: {hour: close}}, with all OHLC prices equal to the close."""
    candles = [
        (at(hour), symbol, close, close, close, close, 1.0)
        for symbol, series in closes.items()
        for hour, close in series.items()
    ]
    return create_local_df(spark, candles, CANDLES)


def get_file_sizes(directory: Path | str) -> dict[Path, int]:
    """Return the size of every file under a directory, including hidden files."""
    return {
        path: path.stat().st_size
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def part_files(directory: Path | str) -> list[Path]:
    """List the published data files under a directory, sorted by path."""
    excluded_dirs = {STAGING, SUPERSEDED, "_changes"}
    return sorted(
        path
        for path in Path(directory).rglob("part-*")
        if excluded_dirs.isdisjoint(path.parts)
    )


def read_json_lines(directory: Path | str) -> list[dict]:
    """Read all published records under a directory, checking they are LF-terminated UTF-8 JSON."""
    records = []
    for path in part_files(directory):
        *lines, remainder = path.read_bytes().decode("utf-8").split("\n")
        assert remainder == "" and not any(line.endswith("\r") for line in lines)
        records += map(json.loads, lines)
    return records
