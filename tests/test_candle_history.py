"""Test publishing the candle history. The exchange, its pages and the corrupt lines are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.builders import get_file_sizes, at, make_flat_candles, rows
from tickloom.jobs.candle_history import (
    CandleSources,
    candle_quarantine_table,
    publish_candles,
    published_candles_table,
)
from tickloom.schemas import ARCHIVED_LINES, BACKFILL_RUNS, CANDLE_VALUE_COLUMNS
from tickloom.sources.files import SUPERSEDED
from tickloom.sources.http import UNPACED, Response
from tickloom.sources.tables import create_local_df


def element(hour, price):
    return [at(hour).timestamp(), price, price, price, price, 1]


def line(hour, price, symbol="A"):
    values = dict.fromkeys(CANDLE_VALUE_COLUMNS, price)
    return json.dumps({"time": at(hour).isoformat(), "symbol": symbol, **values})


RUNS = [(9, "A", at(10), 1), (1, "A", at(11.5), 1), (2, "A", at(11.5), 1)]
PAGES = {
    9: [element(0, 10), element(1, 10), element(2, 10)],
    1: [element(0, 11), element(1, 11), element(3, -1), element(11, 11), "junk"],
    2: [element(0, 12), element(2, 0)],
    3: [element(11, 13)],
}
STORED_CLOSES = {"A": {0: 5.0, 3: 5.0, 4: None, 5.5: 5.0}}
LINES = [
    (1, 7, line(3, 1)),
    (1, 8, line(4, 1)),
    (2, 1, line(4, 2)),
    (2, 2, line(4, 3)),
    (2, 3, line(4, "n/a")),
    (2, 4, line(4, 4, symbol="a")),
    (2, 5, ""),
    (2, 6, line(9, 9)[:20]),
]


@pytest.fixture
def publish(spark, tmp_path):
    def run_job(runs=RUNS, stored_closes=STORED_CLOSES, lines=LINES):
        bodies = {run_id: json.dumps(page) for run_id, page in PAGES.items()}
        sources = CandleSources(
            create_local_df(spark, runs, BACKFILL_RUNS),
            make_flat_candles(spark, stored_closes),
            create_local_df(spark, lines, ARCHIVED_LINES),
        )

        def exchange(request, attempt):
            return Response(200, bodies[request["run_id"]])

        return publish_candles(sources, exchange, str(tmp_path), pacing=UNPACED)

    return run_job


def test_publishes_highest_priority_valid_record_and_quarantines_invalid(
    spark, tmp_path, publish
):
    outcome = publish(lines=LINES * 2)
    assert rows(
        published_candles_table(spark, str(tmp_path)).read(), "symbol", "time", "close"
    ) == [
        ("A", at(0), 12),
        ("A", at(1), 11),
        ("A", at(2), 10),
        ("A", at(3), 5),
        ("A", at(4), 3),
        ("a", at(4), 4),
    ]
    assert rows(
        candle_quarantine_table(spark, str(tmp_path)).read(), "source", "reason"
    ) == [
        ("backfill", "bad_shape"),
        ("backfill", "non_positive_price"),
        ("backfill", "non_positive_price"),
        ("file", "corrupt"),
        ("file", "missing_value"),
        ("history", "missing_value"),
        ("history", "off_hour"),
    ]
    arrow_table = pq.read_table(outcome.figures["folder"])
    assert (arrow_table.column_names, len(arrow_table)) == (
        ["time", "symbol", *CANDLE_VALUE_COLUMNS],
        6,
    )


def test_rerun_is_idempotent_and_new_run_only_appends(tmp_path, publish):
    publish()
    sizes_before = get_file_sizes(tmp_path)
    assert not publish().failure and get_file_sizes(tmp_path) == sizes_before
    assert publish([*RUNS, (3, "A", at(12), 1)]).figures["inserted"] == 1
    assert sizes_before.items() < get_file_sizes(tmp_path).items() and not list(
        tmp_path.rglob(SUPERSEDED)
    )


def test_job_fails_without_changing_history_on_no_valid_input_or_error(
    tmp_path, publish, caplog
):
    publish(runs=[])
    sizes_before = get_file_sizes(tmp_path / "candles")
    assert publish([], {"A": {0: -1.0}}, []).failure
    with pytest.raises(PySparkException):
        publish([(404, "A", at(0), 1)])
    assert (
        "stopped by" in caplog.text
        and get_file_sizes(tmp_path / "candles") == sizes_before
    )
