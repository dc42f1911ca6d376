"""Publish each symbol's latest signal: the probability that its next close is higher."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.backfill import candle_history, upsert_history
from tickloom.jobs.reports import Report, report
from tickloom.jobs.training import ModelRegistry, ModelStore
from tickloom.models.forest import DirectionModel, ForestSettings, fit_forest
from tickloom.models.samples import candle_samples, get_latest_features
from tickloom.models.studies import latest_signals
from tickloom.operators.backfill import Backfill
from tickloom.schemas import CANDLE_VALUE_COLUMNS
from tickloom.sources.stores import AppendLog, SnapshotTable

SIGNALS_SCHEMA = (
    "symbol string, time timestamp, close double, "
    "inserted bigint, updated bigint, examples bigint, prob_up double"
)
SERVED_SIGNALS_SCHEMA = (
    "symbol string, time timestamp, close double, model_version int, prob_up double"
)
_COUNT_COLUMNS = ("inserted", "updated", "examples")


def published_signals_table(spark: SparkSession, output_path: str) -> SnapshotTable:
    """Return the signal table that `refresh_signals` writes under `output_path`."""
    return SnapshotTable(spark, f"{output_path}/signals", SIGNALS_SCHEMA)


def served_signals_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the signal table that `serve_signals` writes to `path`."""
    return SnapshotTable(spark, path, SERVED_SIGNALS_SCHEMA)


def refresh_signals(
    backfill: Backfill,
    history_path: str,
    output_path: str,
    settings: ForestSettings = ForestSettings(),
) -> Report:
    """Upsert the backfill, train a forest on the full history, and score each symbol's latest candle.

    Each stage tags its output with a hash of its input, so a restart skips completed stages unless
    new data has arrived or the history has changed. The previous signals remain readable until
    the new ones are fully written.
    """
    spark = backfill.runs.sparkSession
    history = candle_history(spark, history_path)
    model_store = ModelStore(spark, f"{output_path}/models")
    history.recover()
    skipped_stages = []

    # Rows for the same attempt are duplicates, so the checksum can skip the response bodies.
    attempts = backfill.responses.drop("body")
    merge_tag = _digest(_checksum(backfill.runs), _checksum(attempts), backfill.paging)
    if history.has_written(merge_tag):
        skipped_stages.append("merge")
    else:
        upsert_history(backfill, history_path, merge_tag)
    candles = history.read()

    model_tag = _digest(history.files(), settings)
    sample_counts = AppendLog(
        spark, f"{output_path}/examples", "symbol string, examples bigint"
    )
    if saved_version := model_store.versions.tagged(model_tag):
        skipped_stages.append("training")
        model = DirectionModel.load(spark, saved_version.folder)
    else:
        samples = candle_samples(candles)
        sample_counts.append(
            samples.groupBy("symbol").agg(F.count("*").alias("examples")), model_tag
        )
        model = fit_forest(samples, CANDLE_VALUE_COLUMNS, settings)
        model_store.add(model, model_tag)

    merge_counts = _count_by_action(history.changes(merge_tag))
    totals = merge_counts.join(sample_counts.read(model_tag), "symbol", "full")
    signals = (
        latest_signals(candles, model)
        .join(totals, "symbol", "left")
        .fillna(0, _COUNT_COLUMNS)
    )
    folder = published_signals_table(spark, output_path).replace(signals)
    return report("refresh signals", folder=folder, skipped=skipped_stages)


def serve_signals(candles: DataFrame, registry: ModelRegistry, path: str) -> Report:
    """Score each symbol's latest candle with the registry's serving model, without training.

    If no model has been promoted yet, the job fails and leaves the existing signals unchanged.
    """
    model, model_version, _ = registry.serving()
    if model.is_blank:
        return report("serve signals", "no model has been promoted")
    signals = model.score(get_latest_features(candles)).withColumn(
        "model_version", F.lit(model_version)
    )
    folder = served_signals_table(candles.sparkSession, path).replace(signals)
    return report("serve signals", folder=folder, model_version=model_version)


def _count_by_action(changes: DataFrame) -> DataFrame:
    """Count the candles that a merge inserted and updated for each symbol."""
    counts = (
        F.count_if(F.col("action") == action).alias(action)
        for action in ("inserted", "updated")
    )
    return changes.groupBy("symbol").agg(*counts)


def _checksum(df: DataFrame) -> str:
    """Return a checksum of all rows that is independent of row order."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(38, 0)")
    return str(df.agg(F.sum(row_hash)).first()[0])


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]
