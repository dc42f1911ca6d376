"""Test planning, fetching and merging candle pages, using a mock exchange and synthetic pages."""

import json
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import get_file_sizes, at, make_flat_candles, read_json_lines, rows
from tickloom.jobs import backfill as jobs
from tickloom.operators.backfill import Backfill, PagingSettings, plan_pages
from tickloom.schemas import BACKFILL_RUNS, PAGE_RESPONSES
from tickloom.sources.formats import PARQUET
from tickloom.sources.http import UNPACED, RateLimitConfig, Response
from tickloom.sources.stores import AppendLog
from tickloom.sources.tables import create_local_df

# A one-day run ending at hour 24 has three pages, covering hours 16-24, 8-16 and 0-8.
PAGING = PagingSettings(page_candles=8)


def element(hour, close=3):
    return [int(at(hour).timestamp()), 1, 4, 2, close, 9]


def page(page_number):
    """Build a page with inclusive bounds, newest first, using the page number as the close price."""
    return [
        element(hour, close=page_number)
        for hour in range(24 - 8 * page_number, 15 - 8 * page_number, -1)
    ]


@pytest.fixture
def backfill(spark):
    """Return a factory that builds a one-day run per symbol from page bodies (None = failed page)."""

    def build(**pages_by_symbol):
        runs = [
            (run_id, symbol, at(24), 1) for run_id, symbol in enumerate(pages_by_symbol)
        ]
        responses = [
            (
                run_id,
                page_number,
                1,
                500 if body is None else 200,
                json.dumps(body),
                at(24),
            )
            for run_id, pages in enumerate(pages_by_symbol.values())
            for page_number, body in enumerate(pages)
        ]
        return Backfill(
            create_local_df(spark, runs, BACKFILL_RUNS),
            create_local_df(spark, responses, PAGE_RESPONSES),
            PAGING,
        )

    return build


def test_plans_thirty_contiguous_pages_for_one_year(spark):
    runs_df = create_local_df(
        spark, [(1, "A", at(0.5), None), (2, "A", at(0), 0)], BACKFILL_RUNS
    )
    pages = rows(plan_pages(runs_df), "page", "page_start", "page_end")
    assert len(pages) == 30 and pages[0][2] == at(0.5)
    assert all(newer[1] == older[2] for newer, older in zip(pages, pages[1:]))
    assert pages[-1][2] - pages[-1][1] == timedelta(hours=60)


def test_deduplication_prefers_older_page_then_later_element(backfill):
    run = backfill(A=[page(0) + [element(20, close=77)], page(1), page(2)])
    candles = rows(run.candles(), "time", "open", "high", "low", "close", "volume")
    assert len(candles) == 25
    assert candles[16] == (at(16), 2, 4, 1, 1, 9)
    assert candles[20][4] == 77
    assert rows(run.progress(), "page", "page_rows", "total_candles") == [
        (0, 10, 9),
        (1, 9, 17),
        (2, 9, 25),
    ]


def test_runs_stop_at_first_failed_or_empty_page_and_report_outcome(backfill, tmp_path):
    runs = backfill(
        whole=[page(0) + [[1, 2, 3, 4, 5]], page(1), page(2)],
        failed=[page(0), None, page(2)],
        young=[page(0), [], page(2)],
        error=[page(0), {"message": "x"}, page(2)],
        nothing=[None, page(1)],
    )
    outcome = jobs.write_runs(runs, str(tmp_path))
    reports_df = jobs.run_reports_table(runs.runs.sparkSession, str(tmp_path)).read()
    assert rows(reports_df, "run_id", "outcome", "candles", "bad_rows", "failed") == [
        (0, "complete", 25, 1, False),
        (1, "fetch_failed", 9, 0, False),
        (2, "no_candles", 9, 0, False),
        (3, "fetch_failed", 9, 0, False),
        (4, "fetch_failed", 0, 0, True),
    ]
    assert (outcome.figures["failed_runs"], outcome.figures["dropped_elements"]) == (
        1,
        1,
    )
    written_keys = [
        (line["run_id"], line["time"])
        for line in read_json_lines(outcome.figures["folder"])
    ]
    assert written_keys == sorted(written_keys) and written_keys[0] == (
        0,
        "2024-01-01T00:00:00+00:00",
    )

    assert jobs.write_runs(backfill(nothing=[None]), str(tmp_path)).failure
    assert (
        jobs.run_candles_table(runs.runs.sparkSession, str(tmp_path)).read().count()
        == 52
    )


def test_rejected_elements_are_quarantined_as_json(backfill, tmp_path):
    invalid_elements = [
        None,
        {"gap": True},
        [1.5, 1, 1, 1, 1, 1],
        [0, 1, 1, "n/a", 1, 1],
    ]
    jobs.quarantine_elements(
        backfill(A=[[element(20), *invalid_elements]]), str(tmp_path)
    )
    lines = sorted(read_json_lines(tmp_path), key=lambda line: line["pos"])
    assert [json.loads(line["text"]) for line in lines] == invalid_elements
    assert [line["reason"] for line in lines] == [
        "bad_shape",
        "bad_shape",
        "bad_time",
        "bad_value",
    ]


def test_upsert_merges_only_closed_candles_and_is_idempotent(spark, backfill, tmp_path):
    path = str(tmp_path)
    runs = backfill(A=[[element(24), element(23), element(22)]])
    history = jobs.candle_history(spark, path)
    jobs.store_history(make_flat_candles(spark, {"A": {0: 5.0, 22: 5.0}}), path)
    jobs.upsert_history(runs, path, "first")
    assert rows(history.read_with_action("first"), "time", "close", "action") == [
        (at(0), 5, "unchanged"),
        (at(22), 3, "updated"),
        (at(23), 3, "inserted"),
    ]
    sizes_before = get_file_sizes(path)
    assert jobs.upsert_history(runs, path).figures == {"folder": path}
    assert get_file_sizes(path) == sizes_before


def test_rewrite_skips_symbols_without_candles_and_reports_partial_runs(
    spark, backfill, tmp_path
):
    path = str(tmp_path / "history")
    report_path = str(tmp_path / "report")
    jobs.store_history(make_flat_candles(spark, {"A": {0: 5.0}, "B": {0: 6.0}}), path)
    outcome = jobs.rewrite_history(
        backfill(A=[[element(23)], None], B=[None]), path, report_path
    )
    assert rows(
        jobs.candle_history(spark, path).read(), "symbol", "time", "run_id"
    ) == [
        ("A", at(23), 0),
        ("B", at(0), None),
    ]
    assert outcome.figures["stopped_on_failure"] == 1
    assert [(r["symbol"], r["outcome"]) for r in read_json_lines(report_path)] == [
        ("A", "fetch_failed")
    ]
    sizes_before = get_file_sizes(path)
    jobs.rewrite_history(backfill(A=[[element(23)], None], B=[None]), path, report_path)
    assert get_file_sizes(path) == sizes_before


def test_rewrite_skips_runs_with_failed_page_when_partial_is_disallowed(
    spark, backfill, tmp_path
):
    path = str(tmp_path / "history")
    jobs.store_history(make_flat_candles(spark, {"A": {0: 5.0}, "B": {0: 6.0}}), path)
    runs = backfill(A=[[element(23)], None], B=[[element(23)], []])
    jobs.rewrite_history(runs, path, str(tmp_path / "report"), allow_partial=False)
    history_df = jobs.candle_history(spark, path).read()
    assert rows(history_df, "symbol", "time") == [("A", at(0)), ("B", at(23))]


def test_failed_fetch_resumes_without_refetching_successful_pages(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)
    failing_page_start = at(8).isoformat()

    def exchange(request, attempt):
        call_count.add(1)
        start, end = (
            int(datetime.fromisoformat(request[k]).timestamp())
            for k in ("start", "end")
        )
        epochs = range(end, start - 1, -request["granularity"])
        volume = len(request["symbol"])
        return Response(
            200, json.dumps([[epoch, 1, 1, 1, 1, volume] for epoch in epochs])
        )

    def flaky_exchange(request, attempt):
        response = exchange(request, attempt)
        if request["start"] != failing_page_start:
            return response
        if attempt == 2:
            raise TimeoutError
        return Response(200, "<html>")

    runs_df = create_local_df(spark, [(7, "ABC", at(24), 1)], BACKFILL_RUNS)
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    outcomes_df = jobs.fetch_pages(
        plan_pages(runs_df, PAGING), flaky_exchange, first_path, UNPACED
    )
    for _ in range(2):
        assert rows(outcomes_df, "page", "attempts", "fetched") == [
            (0, 1, True),
            (1, 3, False),
            (2, 1, True),
        ]
    assert call_count.value == 5

    partial_backfill = Backfill(
        runs_df, PARQUET.read(spark, first_path, PAGE_RESPONSES), PAGING
    )
    jobs.fetch_pages(partial_backfill.pages_to_resume(), exchange, second_path, UNPACED)
    resumed_backfill = partial_backfill.resumed(
        PARQUET.read(spark, second_path, PAGE_RESPONSES)
    )
    assert call_count.value == 6
    assert resumed_backfill.candles().filter(F.col("volume") == 3).count() == 25


def test_ignores_response_with_trailing_text_after_json(spark):
    bodies = [
        f'{json.dumps([element(20, close=1)])},"a":1',
        json.dumps([element(20, close=2)]),
    ]
    responses = [
        (0, 0, attempt, 200, body, at(24)) for attempt, body in enumerate(bodies, 1)
    ]
    runs_df = create_local_df(spark, [(0, "A", at(24), 1)], BACKFILL_RUNS)
    result = Backfill(runs_df, create_local_df(spark, responses, PAGE_RESPONSES))
    assert rows(result.candles(), "close") == [(2,)]


@pytest.fixture
def logged_exchange(tmp_path):
    """Return a mock exchange and its request log reader. Page 1 is empty for YOUNG and fails for BROKEN."""
    log_path = tmp_path / "requests"
    bodies = [json.dumps(page(page_number)) for page_number in range(3)]

    def exchange(request, attempt):
        request_key = f"{request['symbol']}{request['page']}"
        with log_path.open("a") as log_file:
            log_file.write(f"{request_key}\n")
        overrides = {"YOUNG1": Response(200, "[]"), "BROKEN1": Response(500, None)}
        return overrides.get(request_key, Response(200, bodies[request["page"]]))

    return exchange, lambda: sorted(log_path.read_text().split())


def interrupt_after_two_batches(monkeypatch, job):
    remaining_appends = iter(range(2))
    original_append = AppendLog.append

    def append_or_raise(log, attempts):
        if next(remaining_appends, None) is None:
            raise InterruptedError
        return original_append(log, attempts)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendLog, "append", append_or_raise)
        job()


def test_interrupted_fetch_preserves_completed_batches(
    spark, tmp_path, monkeypatch, logged_exchange
):
    exchange, get_requests = logged_exchange
    runs_df = create_local_df(
        spark, [(run_id, "AB"[run_id], at(24), 1) for run_id in range(2)], BACKFILL_RUNS
    )
    rate_config = replace(UNPACED, wave_requests=2)

    def fetch():
        return jobs.fetch_pages(
            plan_pages(runs_df, PAGING), exchange, str(tmp_path / "in"), rate_config
        )

    interrupt_after_two_batches(monkeypatch, fetch)
    assert 0 < len(get_requests()) < 6
    assert fetch().filter("fetched").count() == 6
    assert get_requests() == ["A0", "A1", "A2", "B0", "B1", "B2"]


def test_run_stops_requesting_after_failed_or_empty_page_and_never_refetches(
    spark, tmp_path, monkeypatch, logged_exchange
):
    exchange, get_requests = logged_exchange
    data = [
        (run_id, symbol, at(24), 1)
        for run_id, symbol in enumerate(["OLD", "YOUNG", "BROKEN"])
    ]
    runs_df = create_local_df(spark, data, BACKFILL_RUNS)
    rate_config = replace(UNPACED, wave_requests=4, lanes=2)

    def run_job():
        return jobs.run_backfills(
            runs_df, exchange, str(tmp_path / "out"), PAGING, rate_config
        )

    interrupt_after_two_batches(monkeypatch, run_job)
    outcome, pages_df = run_job()
    assert (
        " ".join(get_requests())
        == "BROKEN0 BROKEN1 BROKEN1 BROKEN1 OLD0 OLD1 OLD2 YOUNG0 YOUNG1"
    )
    assert rows(
        pages_df.filter("page = 1"), "symbol", "attempts", "outcome", "candles"
    ) == [
        ("BROKEN", 3, "no_answer", 0),
        ("OLD", 1, "used", 8),
        ("YOUNG", 1, "no_candles", 0),
    ]
    assert (
        outcome.figures["candles"]
        == spark.read.json(f"{tmp_path}/out/candles").count()
        == 43
    )


@pytest.mark.parametrize("days", [[10], [1] * 10], ids=["a lone run", "many runs"])
def test_request_rate_approaches_but_does_not_exceed_limit(spark, tmp_path, days):
    runs_df = create_local_df(
        spark, [(run_id, "A", at(0), n) for run_id, n in enumerate(days)], BACKFILL_RUNS
    )
    rate_config = RateLimitConfig(request_pause=0.15)
    result = jobs.fetch_runs(
        runs_df, lambda *_: Response(200, "[0]"), str(tmp_path), PAGING, rate_config
    )
    fetch_times = [time.timestamp() for (time,) in rows(result.responses, "fetched_at")]
    assert (
        len(fetch_times) == 30
        and 28
        <= (fetch_times[-1] - fetch_times[0]) / rate_config.request_pause
        <= 2 * 29
    )


def test_latest_candle_across_runs_uses_hash_aggregate_without_sort(
    spark, hot_keys, capsys
):
    runs = [(run_id, "A", at(24, seconds=-(run_id // 2)), 1) for run_id in range(150)]
    responses = [
        (run_id, 0, 1, 200, json.dumps([element(20, -1), element(20, run_id)]), at(24))
        for run_id in [*range(150), 1]
    ]
    latest_df = Backfill(
        create_local_df(spark, runs, BACKFILL_RUNS),
        create_local_df(spark, responses, PAGE_RESPONSES),
    ).newest_candles()
    latest_df.explain()
    plan_after_explode, _, _ = capsys.readouterr().out.partition("Generate posexplode")
    assert "HashAggregate" in plan_after_explode and "Sort" not in plan_after_explode
    assert rows(latest_df, "time", "close", "run_id") == [(at(20), 1, 1)]
