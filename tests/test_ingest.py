"""Tests for poll validation and history files. Payloads and corrupt lines are synthetic."""

import math

import pytest

from tests.builders import at, make_flat_candles, read_json_lines, part_files, rows
from tickloom.jobs import history_files, ingest
from tickloom.jobs.price_history import PriceSources, publish_prices
from tickloom.operators import polls
from tickloom.schemas import ARCHIVED_LINES, CANDLES, POLL_RESPONSES, TICKS
from tickloom.sources.stores import AppendLog
from tickloom.sources.tables import create_local_df

VALID_BODY = '{"price": "100.5"}'


@pytest.fixture
def responses(spark):
    """Build a responses DataFrame from one list of (status, body) attempts per poll."""

    def build(*attempts_by_poll):
        data = [
            (poll, "AAA-USD", attempt, status, body, at(poll, seconds=attempt))
            for poll, attempts in enumerate(attempts_by_poll)
            for attempt, (status, body) in enumerate(attempts, start=1)
        ]
        return create_local_df(spark, data, POLL_RESPONSES)

    return build


def test_price_is_the_only_required_tick_field(responses):
    bodies = [
        '{"price":"100.5","bid":"100.4","ask":"100.6","volume":"12",'
        '"time":"2024-01-01T00:00:00.123456789Z"}',
        '{"price":100.5,"extra":1}',
        '{"price":"1e2","bid":"n/a","ask":"-1","time":""}',
        '{"price":"5","time":"soon"}',
    ]
    ticks_df = polls.accepted_ticks(
        polls.ticker_polls(responses(*([(200, b)] for b in bodies)))
    )
    assert rows(ticks_df, "timestamp", "price", "bid", "ask", "volume_24h") == [
        (at(seconds=0.123456), 100.5, 100.4, 100.6, 12),
        (at(1, seconds=1), 100.5, None, None, None),
        (at(2, seconds=1), 100, None, -1, None),
        (at(3, seconds=1), 5, None, None, None),
    ]


def test_poll_uses_first_successful_json_response_within_three_attempts(responses):
    cases = [
        ([(200, VALID_BODY)], 1, None),
        ([(None, None), (500, VALID_BODY), (200, VALID_BODY)], 3, None),
        ([(200, "<html>"), (200, VALID_BODY)], 2, None),
        ([(200, '{"price":"0"}'), (200, VALID_BODY)], 1, "implausible_price"),
        ([(200, '{"price":"-3"}')], 1, "implausible_price"),
        ([(200, "false"), (200, VALID_BODY)], 1, "bad_payload"),
        ([(200, '{"price":true}')], 1, "bad_payload"),
        ([(200, '{"message":"not found"}')], 1, "bad_payload"),
        (
            [(429, VALID_BODY), (204, VALID_BODY), (503, VALID_BODY)],
            None,
            "fetch_failed",
        ),
        ([(500, None)] * 3 + [(200, VALID_BODY)], None, "fetch_failed"),
    ]
    polls_df = polls.ticker_polls(responses(*(case[0] for case in cases)))
    expected = [(poll, *case[1:]) for poll, case in enumerate(cases)]
    assert rows(polls_df, "request_id", "attempt", "reason") == expected


def test_ingest_appends_one_full_record_per_tick_and_logs_failed_polls(
    responses, tmp_path
):
    history_path = str(tmp_path / "history")
    lost_path = str(tmp_path / "lost")
    responses_df = responses([(200, VALID_BODY)], [(500, None)])
    result = ingest.ingest_ticks(responses_df, history_path, lost_path)
    contents_before = {path: path.read_bytes() for path in part_files(history_path)}
    ingest.ingest_ticks(responses_df, history_path, lost_path)

    assert result.failure is None
    assert result.figures == {"accepted": 1, "lost": {"fetch_failed": 1}}
    time = "2024-01-01T00:00:01.000000+00:00"
    expected = {
        "timestamp": time,
        "fetched_at": time,
        "symbol": "AAA-USD",
        "price": 100.5,
    }
    assert (
        read_json_lines(history_path)
        == [expected | {"bid": None, "ask": None, "volume_24h": None}] * 2
    )
    assert all(
        path.read_bytes() == content for path, content in contents_before.items()
    )
    assert [record["reason"] for record in read_json_lines(lost_path)] == [
        "fetch_failed"
    ] * 2


def test_ingest_without_valid_price_fails_and_writes_no_history(responses, tmp_path):
    amounts = ["null", '"abc"', '"0"', '"-1"']
    bodies = [
        "{}",
        '{"data":{}}',
        *(f'{{"data":{{"amount":{amount}}}}}' for amount in amounts),
    ]
    responses_df = responses(*([(200, body)] for body in bodies))
    result = ingest.ingest_spot_prices(
        responses_df, str(tmp_path / "history"), str(tmp_path / "lost")
    )
    assert result.failure
    assert result.figures["lost"] == {"bad_payload": 4, "implausible_price": 2}
    assert not (tmp_path / "history").exists()


def test_compaction_partitions_by_day_and_is_idempotent(spark, tmp_path):
    tick = (at(1), at(2), "AAA-USD", 5.0, math.nan, 6.0, None)
    ticks_df = create_local_df(spark, [tick, tick, (at(25), *tick[1:])], TICKS)
    table = ingest.compacted_ticks_table(spark, str(tmp_path))
    ingest.compact_ticks(ticks_df, str(tmp_path))
    first_run_rows = rows(table.read())
    result = ingest.compact_ticks(ticks_df, str(tmp_path))
    assert (
        rows(table.read()) == first_run_rows
        and spark.read.parquet(str(tmp_path)).count() == 2
    )
    assert [row[-2] for row in first_run_rows] == [2, 1]
    partitions = {path.parent.name for path in part_files(result.figures["folder"])}
    assert partitions == {"day=2024-01-01", "day=2024-01-02"}


def test_bad_lines_are_quarantined_with_raw_text(spark, tmp_path):
    old_format = '{"timestamp": "2024-01-01T00:00:00+00:00", "price": 2}'
    new_format = (
        '{"timestamp": "2024-01-01T01:00:00.000001999Z", "fetched_at": "2024-01-01T02:00:00+00:00",'
        ' "symbol": "ÅA-USD", "price": 3.5, "bid": NaN, "ask": 4, "volume_24h": null}'
    )
    text = (
        f'{old_format}\r\n\n{{"timestamp": "20\n65000.5\n{{"price": 0}}\n{new_format}'
    )
    (tmp_path / "ticks.jsonl").write_bytes(text.encode())
    paths = (str(tmp_path / name) for name in ("ticks.jsonl", "table", "damaged"))
    result = history_files.load_tick_files(spark, *paths)

    assert result.figures == {"good": 2, "blank": 1, "corrupt": 2, "invalid": 1}
    assert rows(AppendLog(spark, str(tmp_path / "table"), TICKS).read()) == [
        (at(0), None, None, 2, None, None, None),
        (at(1, seconds=1e-6), at(2), "ÅA-USD", 3.5, None, 4, None),
    ]
    quarantined = [record["line"] for record in read_json_lines(tmp_path / "damaged")]
    assert quarantined == ['{"timestamp": "20', "65000.5", '{"price": 0}']


def test_export_is_sorted_by_time_and_not_overwritten_by_empty_input(spark, tmp_path):
    path = str(tmp_path)
    history_files.export_candles(make_flat_candles(spark, {"OLD": {0: 1.0}}), path)
    result = history_files.export_candles(
        make_flat_candles(spark, {"A": {2: math.inf, 1: 2.0}}), path
    )
    assert history_files.export_candles(
        create_local_df(spark, [], CANDLES), path
    ).failure

    assert spark.read.json(path).count() == 2
    lines = read_json_lines(result.figures["folder"])
    assert [list(line) for line in lines] == [
        ["time", "symbol", "open", "high", "low", "close", "volume"]
    ] * 2
    assert rows(
        history_files.read_export(spark, path), "place", "time_text", "close"
    ) == [
        (1, "2024-01-01T01:00:00+00:00", 2.0),
        (2, "2024-01-01T02:00:00+00:00", None),
    ]


def test_publish_prices_quarantines_each_type_of_bad_record(spark, responses, tmp_path):
    legacy_line = '{"timestamp": "2023-01-01T00:00:00Z", "price": 99}'
    symbol_line = (
        '{"timestamp": "2023-01-02T00:00:00Z", "price": 9900, "symbol": "AAA-USD"}'
    )
    stored_ticks = [
        (at(price), at(price), "AAA-USD", price, None, None, None) for price in (0, 98)
    ]
    sources = PriceSources(
        responses([(500, None)]),
        create_local_df(
            spark,
            [
                (1, 1, legacy_line),
                (1, 2, symbol_line),
                (2, 1, legacy_line),
                (2, 2, "{"),
            ],
            ARCHIVED_LINES,
        ),
        create_local_df(spark, stored_ticks, TICKS),
        responses([(200, VALID_BODY)]),
    )
    publish_prices(sources, str(tmp_path))
    assert sorted(
        (r["source"], r["reason"]) for r in read_json_lines(tmp_path / "quarantine")
    ) == [
        ("file", "corrupt"),
        ("file", "no_symbol"),
        ("file", "spike"),
        ("history", "bad_price"),
        ("spot", "fetch_failed"),
    ]
    assert publish_prices(
        PriceSources(*(df.limit(0) for df in sources)), str(tmp_path)
    ).failure
    published = rows(spark.read.parquet(str(tmp_path / "prices")), "source", "price")
    assert published == [("file", 99), ("history", 98), ("ticker", 100.5)]
