"""Tests for atomic and idempotent writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import get_file_sizes, rows
from tickloom.sources.formats import JSON_LINES, PARQUET
from tickloom.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_scratch_folder,
)
from tickloom.sources.stores import AppendLog, SnapshotTable
from tickloom.sources.tables import create_local_df
from tickloom.streaming.state import MicroBatchState

SCHEMA = "symbol string, n int, value double"


@pytest.fixture
def frame(spark):
    return lambda *records: create_local_df(spark, records, SCHEMA)


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last task fails after the others have written their files."""
    value = F.when(F.col("id") == 999, F.raise_error("lost executor")).otherwise(1.0)
    return spark.range(1000, numPartitions=4).select(
        F.lit("z").alias("symbol"),
        F.col("id").cast("int").alias("n"),
        value.alias("value"),
    )


def test_append_is_atomic_and_idempotent_per_tag(spark, tmp_path, frame, failing):
    log = AppendLog(spark, str(tmp_path / "log"), SCHEMA)
    assert rows(log.read()) == []
    log.append(frame(("a", 1, 1.0)), "first")
    log.append(frame(("a", 1, 1.0)), "first")
    with pytest.raises(PySparkException):
        log.append(failing)
    log.append(frame(("a", 1, 1.0)))
    assert rows(log.read()) == [("a", 1, 1.0)] * 2
    assert spark.read.parquet(str(tmp_path / "log")).count() == 2


def test_append_rejects_path_traversal_in_tag(spark, tmp_path, frame):
    with pytest.raises(ValueError):
        AppendLog(spark, str(tmp_path), SCHEMA).append(frame(), "../elsewhere")


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path, frame, failing):
    snapshots = SnapshotTable(spark, str(tmp_path), SCHEMA)
    snapshots.replace(frame(("a", 1, 1.0)))
    with pytest.raises(PySparkException):
        snapshots.replace(failing)
    assert rows(snapshots.read()) == [("a", 1, 1.0)]
    snapshots.replace(snapshots.read().withColumn("value", F.lit(2.0)))
    assert rows(snapshots.read()) == [("a", 1, 2.0)]


def test_external_readers_see_only_latest_snapshot(spark, tmp_path, frame):
    snapshots = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert snapshots.replace(frame(("a", 1, 1.0))) == snapshots.replace(
        frame(("b", 2, 2.0))
    )
    for path in (str(tmp_path), snapshots.folder):
        assert rows(spark.read.parquet(path), "symbol") == [("b",)]


@pytest.mark.parametrize("file_format", [PARQUET, JSON_LINES], ids=lambda fmt: fmt.name)
def test_replace_with_identical_rows_is_noop(spark, tmp_path, frame, file_format):
    snapshots = SnapshotTable(spark, str(tmp_path), SCHEMA, file_format)
    row_a, row_b = ("a", 1, None), (None, 2, 0.1)
    snapshots.replace(frame(row_a, row_a, row_b))
    original_sizes = get_file_sizes(tmp_path)
    snapshots.replace(frame(row_b, row_a, row_a))
    assert get_file_sizes(tmp_path) == original_sizes
    snapshots.replace(frame(row_b, row_b, row_a))
    assert rows(snapshots.read()) == [row_b, row_b, row_a]


def test_snapshot_recovers_from_crash_between_swap_renames(spark, tmp_path, frame):
    snapshots = SnapshotTable(spark, str(tmp_path), SCHEMA)
    Path(snapshots.replace(frame(("a", 1, 1.0)))).rename(tmp_path / "_next")
    snapshots.replace(snapshots.read().withColumn("value", F.lit(2.0)))
    assert rows(spark.read.parquet(snapshots.folder)) == [("a", 1, 2.0)]


def test_micro_batch_state_retains_only_latest_version(spark, tmp_path, frame):
    state = MicroBatchState(spark, str(tmp_path), SCHEMA)
    for batch_id in range(1, 5):
        state.replace(frame((None, batch_id, 1.0)), str(batch_id))
        assert len(list(tmp_path.rglob("version=*"))) == 1
    state.replace(frame(("replayed", 0, 0.0)), "4")
    assert rows(state.read()) == [(None, 4, 1.0)]
    assert not any(
        path for hidden_dir in tmp_path.glob("_*") for path in hidden_dir.iterdir()
    )


def test_state_from_previous_run_is_archived_not_deleted(spark, tmp_path, frame):
    for tag in ("1", "2"):
        MicroBatchState(spark, str(tmp_path), SCHEMA).replace(frame((tag, 1, 1.0)), tag)
    (archived_dir,) = (tmp_path / "_superseded").iterdir()
    assert rows(spark.read.parquet(str(archived_dir))) == [("1", 1, 1.0)]


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        f"/{Path(shared_dir).name}/tickloom-" in file for file in files
    )


def test_scratch_folder_requires_shared_folder_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )
