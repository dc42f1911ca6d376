"""Build and incrementally update the feature table."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import DAY, add_seconds, compute_time_range
from tickloom.jobs.reports import Report, report
from tickloom.operators.features import (
    feature_table,
    recompute_tail,
    table_tail,
    with_look_back,
)
from tickloom.schemas import FEATURE_TABLE
from tickloom.sources.keyed import KeyedTable
from tickloom.sources.scratch import materialize

_LOOKBACK_SECONDS = 30 * DAY


def features_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the feature table at `path`."""
    return KeyedTable(spark, path, FEATURE_TABLE, by_month=True)


def build_features(candles: DataFrame, path: str) -> Report:
    """Rebuild the feature table from a full candle history."""
    write_stats = features_table(candles.sparkSession, path).replace(
        feature_table(candles)
    )
    return report("build features", folder=path, **write_stats)


def update_features(
    new_candles: DataFrame, path: str, tag: str | None = None
) -> Report:
    """Apply `new_candles` incrementally, matching a full rebuild but writing only the changes.

    Features are recomputed from the earliest new candle onward, with a short lookback, so
    late-arriving and corrected candles are supported. A candle without a valid close is ignored
    and does not delete a stored row. The update is idempotent.

    The table is read starting 30 days before the earliest new candle. Older monthly partitions are
    read only if a symbol is new or has too few rows in that window.
    """
    table = features_table(new_candles.sparkSession, path)
    since, _ = compute_time_range(new_candles, "time")
    lookback_start = add_seconds(since, -_LOOKBACK_SECONDS)
    recent_df = table.read(since=lookback_start)
    older_df = table.read(before=lookback_start)
    tail_df = materialize(
        table_tail(with_look_back(recent_df, older_df, new_candles, since), since)
    )
    write_stats = table.upsert(
        materialize(recompute_tail(tail_df, new_candles)), tag=tag
    )
    return report("update features", folder=path, **write_stats)
