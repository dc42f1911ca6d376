"""Tests for streaming jobs: restarts, replayed batches and late data. All data is synthetic."""

from datetime import date
from itertools import count
from math import nan
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.builders import at, read_json_lines, part_files, rows
from tickloom.jobs.training import ModelStore, train_feed_model
from tickloom.operators.admission import RateLimit
from tickloom.session import using_settings
from tickloom.sources.tables import create_local_df
from tickloom.streaming.admission import AdmissionControlJob
from tickloom.streaming.candles import CandleFeaturesJob
from tickloom.streaming.polls import FetchHealthJob, LatestPricesJob, TickIngestJob
from tickloom.streaming.state import prefilter_earliest_rows


class StreamHarness:
    """Writes one input file at a time and processes it with a new job instance."""

    def __init__(self, spark, folder, job_class, *job_args):
        self.spark = spark
        self.output = folder / "out"
        self.landing = folder / "in"
        self.new_job = lambda: job_class(spark, str(self.output), *job_args)
        self.numbers = count()
        self.landing.mkdir()

    def land(self, *records):
        self.add_file(*records)
        return self.run()

    def add_file(self, *records):
        df = create_local_df(self.spark, records, self.new_job().input_schema)
        staging_path = self.landing / "_unfinished"
        pq.write_table(df.toArrow(), staging_path)
        staging_path.rename(self.landing / f"{next(self.numbers)}.parquet")

    def run(self):
        job = self.new_job()
        self.report = job.run(str(self.landing))
        return rows(job.result())

    def state(self):
        """Read the job's state from Spark's state store."""
        reader = self.spark.read.format("statestore")
        return reader.load(str(self.output / "checkpoint")).select("value.groupState.*")

    def run_after_a_crash(self):
        """Delete the last commit and rerun, simulating a crash just after output was written."""
        commits_dir = self.output / "checkpoint/commits"
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
        return self.run()


@pytest.fixture
def harness(spark, tmp_path):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield lambda *args: StreamHarness(spark, tmp_path, *args)


def make_trade(seq, ts, price=1.0, received_at=None):
    return ("A", seq, ts, price, 1.0, received_at or ts)


def test_poll_emits_one_tick_despite_retries_and_replays(harness):
    stream = harness(TickIngestJob)
    response = (1, "A", 2, 200, '{"price": 5, "time": "2001-01-01T00:00:00Z"}', at(0))
    redundant_retry = (1, "A", 3, 200, '{"price": 6}', at(0))
    initial_ticks = stream.land(redundant_retry, response, (2, "A", 1, 200, "0", at(1)))
    assert [tick[3] for tick in initial_ticks] == [5]
    assert stream.run_after_a_crash() == initial_ticks
    files = part_files(stream.output / "ticks")
    assert (
        stream.run() == initial_ticks and part_files(stream.output / "ticks") == files
    )
    assert (
        stream.land(response, (2, "A", 2, 200, '{"price": 7}', at(999)))
        == initial_ticks
    )
    assert len(read_json_lines(stream.output / "ticks")) == 1


def test_failures_are_logged_once_and_third_failure_marks_poll_lost(harness):
    stream = harness(TickIngestJob)
    second_attempt = (1, "A", 2, 503, None, at(0))
    zero_price = (2, "A", 1, 200, '{"price": 0}', at(0))
    stream.land(second_attempt, second_attempt, zero_price)
    assert stream.report.figures["lost_polls"] == 1
    stream.land(
        second_attempt, (1, "A", 1, None, None, at(1)), (2, "A", 2, 500, None, at(1))
    )
    assert stream.report.figures["lost_polls"] == 0
    stream.land((1, "A", 3, 200, "<html>", at(2)), (1, "A", 4, 500, None, at(3)))
    stream.run_after_a_crash()
    assert rows(
        stream.new_job().failures(), "request_id", "attempt", "reason", "poll_lost"
    ) == [
        (1, 1, "transport_error", False),
        (1, 2, "http_503", False),
        (1, 3, "not_json", True),
        (2, 1, "implausible_price", True),
    ]


def test_poll_state_uses_bitmask_and_deduplicates_attempts(harness):
    stream = harness(TickIngestJob)
    request_id = 2**62 + 1
    failed_attempt = (request_id, "A", 2, 503, None, at(0))
    stream.land(
        *[failed_attempt] * 25_000, (request_id, "B", 1, 200, '{"price": 5}', at(0))
    )
    assert (
        stream.report.figures["failed_attempts"] == stream.report.figures["ticks"] == 1
    )
    assert rows(stream.new_job().failures(), "request_id") == [(request_id,)]
    polls_df = stream.state().selectExpr(
        "inline(arrays_zip(symbols, request_ids, spent))"
    )
    assert rows(polls_df) == [("A", request_id, 0b010), ("B", request_id, 0b111)]


def test_horizon_evicts_old_state_without_emitting_duplicates(harness):
    def make_response(request_id, hour):
        return (request_id, "A", 1, 200, f'{{"price": {hour + 1}}}', at(hour))

    stream = harness(TickIngestJob, "1 day")
    old = make_response(1, 0)
    new = make_response(90_000, 48)
    stream.land(old)
    stream.land(new)
    assert rows(stream.state(), "request_ids") == [([90_000],)]
    ticks = stream.land(old, new, make_response(50_000, 30))
    assert [tick[3] for tick in ticks] == [1, 31, 49]
    assert stream.report.figures["too_late"] == stream.report.figures["ticks"] == 1
    assert stream.run_after_a_crash() == ticks


def test_prefilter_keeps_earliest_rows_per_key(spark):
    data = [(key, order) for order in (5, 3, 9, 4) for key in (None, "a")] + [("b", 7)]
    df = create_local_df(spark, data, "key string, n long").coalesce(1)
    filtered_df = prefilter_earliest_rows(df, ["key"], "n", count=2)
    assert rows(filtered_df) == [(None, 3), (None, 4), ("a", 3), ("a", 4), ("b", 7)]


def test_fetch_health_counts_attempts_arriving_days_late(harness):
    stream = harness(FetchHealthJob)
    for request_id, hour in enumerate([0, 48, 49, 0]):
        counts = stream.land((request_id, "A", 1, 200, "", at(hour)))
    assert [row[:2] for row in counts] == [(at(0), 2), (at(48), 1), (at(49), 1)]


def test_fetch_health_accumulates_without_double_counting(harness):
    stream = harness(FetchHealthJob)
    throttled = (1, "A", 1, 429, None, at(0, 10))
    assert stream.land(throttled, throttled) == [(at(0), 1, 0, 1, 0, 0)]
    counts = stream.land(
        throttled, (1, "A", 2, None, None, at(0, 20)), (2, "A", 1, 200, "", at(1))
    )
    assert counts == [(at(0), 2, 0, 1, 1, 0), (at(1), 1, 1, 0, 0, 0)]
    assert stream.run_after_a_crash() == counts


def test_stale_tick_does_not_overwrite_latest_price(harness):
    stream = harness(LatestPricesJob)
    stream.land((at(2), at(2), "A", 5.0, None, None, None))
    prices = stream.land((at(1), at(3), "A", 9.0, None, None, None))
    assert prices == stream.run_after_a_crash() == [("A", at(2), at(2), 5.0, 2)]


def test_running_query_picks_up_files_and_scheduled_run_resumes_from_checkpoint(
    harness,
):
    stream = harness(LatestPricesJob)
    job = stream.new_job()
    query = job.start(job.read(str(stream.landing)), every="100 milliseconds")
    try:
        stream.add_file((at(1), at(1), "A", 5.0, None, None, None))
        while not any(progress.numInputRows for progress in query.recentProgress):
            query.processAllAvailable()
        assert query.isActive and rows(job.result(), "price", "ticks") == [(5.0, 1)]
    finally:
        query.stop()
    assert stream.land((at(2), at(2), "A", 6.0, None, None, None)) == [
        ("A", at(2), at(2), 6.0, 2)
    ]


def test_recent_closes_persist_across_inactivity_and_crash(harness):
    stream = harness(CandleFeaturesJob)
    stream.land(*((at(hour), "A", 1, 1, 1, 1.0, 1) for hour in range(24)))
    stream.run_after_a_crash()
    stream.land((at(500), "B", 1, 1, 1, 1.0, 1))
    features = stream.land((at(9000), "A", 1, 1, 1, 25.0, 1))
    assert len(features) == 26
    assert features[24][2:] == pytest.approx((25, 24, 2, 24**0.5))


def test_admission_state_persists_and_late_requests_consume_no_quota(harness):
    stream = harness(AdmissionControlJob)
    stream.land(*((second, None, second) for second in range(5)))
    stream.run_after_a_crash()
    decisions = stream.land((5, None, 3), (6, None, 5), (7, None, 5), (8, None, 6))
    assert [row[-1][0] for row in decisions] == list("aaarrlara")


@pytest.mark.parametrize("limit", [RateLimit(), RateLimit(100, 60)], ids=str)
def test_admission_matches_reference_implementation_for_hot_user(spark, harness, limit):
    rng = Random(5)
    latest_ts = {}
    allowed_by_user = {}
    expected = []
    for i in range(6000):
        user = rng.choice(["hot", "hot", "hot", None, f"rare{i % 40}"])
        ts = i // 25 - 100 - (rng.random() < 0.05)
        latest_ts[user], allowed_times = max(
            latest_ts.get(user, ts), ts
        ), allowed_by_user.setdefault(user, [])
        at_limit = (
            sum(t > ts - limit.window_seconds for t in allowed_times)
            >= limit.max_requests
        )
        decision = (
            "late" if ts < latest_ts[user] else "rejected" if at_limit else "allowed"
        )
        allowed_times += [ts] * (decision == "allowed")
        expected.append((2**62 + i, user, ts, decision))
    stream = harness(AdmissionControlJob, limit)
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        for batch in (expected[:2510], expected[2510:]):
            result = stream.land(*(row[:3] for row in rng.sample(batch, len(batch))))
    assert result == expected


def test_restart_with_lower_limit_counts_previously_allowed_requests(harness):
    stream = harness(AdmissionControlJob, RateLimit(3, 5))
    stream.land((1, "u", 0), (2, "u", 0), (3, "u", 0))
    job = AdmissionControlJob(stream.spark, str(stream.output), RateLimit(1, 5))
    stream.new_job = lambda: job
    decisions = stream.land((4, "u", 1), (5, "u", 5), (6, "u", 5), (7, "u", 4))
    assert [row[-1] for row in decisions[3:]] == [
        "rejected",
        "allowed",
        "rejected",
        "late",
    ]
    assert job.figures == {"allowed": 1, "rejected": 2, "late": 1}
