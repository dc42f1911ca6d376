"""Tests for KeyedTable: upserts, replacements, file-level rewrites and read consistency."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import get_file_sizes, at, part_files, rows
from tickloom.session import using_settings
from tickloom.sources.files import SUPERSEDED, Folder
from tickloom.sources.keyed import FILE_ROWS_SETTING, KeyedTable
from tickloom.sources.tables import create_local_df

SCHEMA = "symbol string, time timestamp, value double"
HOURS_PER_MONTH = 24 * 31
STORED_ROWS = [
    (symbol, at(HOURS_PER_MONTH * month), 1.0)
    for symbol in "abcd"
    for month in range(3)
]


@pytest.fixture
def frame(spark):
    return lambda *data: create_local_df(spark, data, SCHEMA)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: KeyedTable(spark, str(tmp_path), SCHEMA, by_month=True)


@pytest.fixture
def table(spark, reopen, frame):
    """Return a table with three monthly partitions of two files each, written by a previous run."""
    with using_settings(spark, {FILE_ROWS_SETTING: "2"}):
        assert reopen().replace(frame(*STORED_ROWS)) == {"inserted": 12}
    return reopen()


@pytest.fixture
def plain_read(spark, tmp_path):
    return lambda: rows(spark.read.parquet(str(tmp_path)).drop("month"))


def test_upsert_rewrites_only_files_with_changed_rows(
    tmp_path, table, frame, plain_read
):
    incoming = [("a", at(0), None), ("a", at(1), 2.0), ("a", at(HOURS_PER_MONTH), 1.0)]
    files_before = set(part_files(tmp_path))
    assert table.upsert(frame(*incoming), tag="one") == {"updated": 1, "inserted": 1}
    assert rows(table.changes("one")) == [
        ("a", at(0), "updated"),
        ("a", at(1), "inserted"),
    ]
    assert len(files_before) == 6 and len(files_before - set(part_files(tmp_path))) == 1
    assert plain_read() == rows(table.read()) == incoming + STORED_ROWS[2:]
    assert table.has_written("one") and not table.has_written("two")


def test_noop_writes_leave_files_unchanged(tmp_path, table, frame):
    sizes_before = get_file_sizes(tmp_path)
    symbol_df = frame(*STORED_ROWS[:3])
    assert not table.upsert(symbol_df)
    assert not table.replace(symbol_df, within=symbol_df.select("symbol"))
    assert not table.replace(frame(*STORED_ROWS))
    assert get_file_sizes(tmp_path) == sizes_before


def test_inserting_new_keys_does_not_rewrite_existing_files(tmp_path, table, frame):
    files_before = set(part_files(tmp_path))
    assert table.replace(frame(*STORED_ROWS, ("a", at(1), 2.0))) == {"inserted": 1}
    (new_file,) = set(part_files(tmp_path)) ^ files_before
    assert (
        pq.read_metadata(new_file).num_rows == 1
        and not (tmp_path / SUPERSEDED).exists()
    )


def test_replacing_symbol_or_table_deletes_stale_rows(table, frame, plain_read):
    incoming_df = frame(("a", at(9 * HOURS_PER_MONTH), 7.0))
    assert table.replace(incoming_df, incoming_df.select("symbol")) == {
        "inserted": 1,
        "deleted": 3,
    }
    assert plain_read() == rows(incoming_df) + STORED_ROWS[3:]
    table.replace(incoming_df)
    assert plain_read() == rows(table.read()) == rows(incoming_df)


def test_time_range_read_prunes_partitions(table, capsys):
    february_df = table.read(
        since=F.lit(at(HOURS_PER_MONTH)), before=F.lit(at(HOURS_PER_MONTH + 1))
    )
    february_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 2024-02-01", capsys.readouterr().out
    )
    assert rows(february_df) == STORED_ROWS[1::3]


def test_only_superseded_files_from_current_run_are_deleted(tmp_path, table, frame):
    for value in (2.0, 3.0, 4.0):
        table.upsert(frame(("a", at(0), value)))
    (retained_file,) = (tmp_path / SUPERSEDED).rglob("part-*")
    assert pq.read_table(retained_file)["value"].to_pylist() == [1.0, 1.0]
    assert len(list(tmp_path.rglob("part-*"))) == 7


def test_failed_write_leaves_table_unchanged(table, plain_read):
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", F.raise_error("lost").cast("double"))
        )
    assert plain_read() == STORED_ROWS


@pytest.mark.parametrize("renames", [1, 2, 5, 7])
def test_write_interrupted_during_file_swaps_is_visible_and_completed_on_retry(
    tmp_path, table, reopen, frame, plain_read, monkeypatch, renames
):
    allowed_renames = iter(range(renames))
    original_move_to = Folder.move_to

    def move_or_interrupt(folder, target):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_move_to(folder, target)

    incoming = [(symbol, time, 2.0) for symbol, time, _ in STORED_ROWS[:3]]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_or_interrupt)
        table.upsert(frame(*incoming), tag="stopped")
    sizes_at_failure = get_file_sizes(tmp_path)
    assert (
        rows(reopen().read()) == incoming + STORED_ROWS[3:]
        and get_file_sizes(tmp_path) == sizes_at_failure
    )
    assert not reopen().upsert(frame(*incoming), tag="stopped")
    assert (
        plain_read() == incoming + STORED_ROWS[3:]
        and reopen().changes("stopped").count() == 3
    )


def test_table_can_be_truncated_and_reloaded(table, frame):
    assert table.replace(frame()) == {"deleted": 12} and rows(table.read()) == []
    assert (
        table.upsert(frame(*STORED_ROWS)) == {"inserted": 12}
        and rows(table.read()) == STORED_ROWS
    )


def test_write_rejects_directory_with_unrelated_content(tmp_path, reopen, frame):
    (tmp_path / "notes").mkdir()
    with pytest.raises(ValueError):
        reopen().replace(frame(*STORED_ROWS))


def test_upsert_with_few_updates_and_many_inserts_uses_broadcast_anti_join(
    spark, table, frame, monkeypatch, capsys
):
    original_write_files = KeyedTable._write_files

    def explain_and_write(self, df, folder):
        df.explain()
        original_write_files(self, df, folder)

    monkeypatch.setattr(KeyedTable, "_write_files", explain_and_write)
    updated_row = ("a", at(0), 2.0)
    new_rows = [("e", at(0, minute), 1.0) for minute in range(2000)]
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert table.upsert(frame(updated_row, *new_rows)) == {
            "updated": 1,
            "inserted": 2000,
        }
    assert re.findall(r"(\w+Join) .*LeftAnti", capsys.readouterr().out) == [
        "BroadcastHashJoin"
    ]
    assert rows(table.read()) == [updated_row, *STORED_ROWS[1:], *new_rows]
