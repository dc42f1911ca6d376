"""Tests for HTTP requests, retries and rate limiting. URLs are fake; no test uses the network."""

import io
import socket
import urllib.request
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.builders import rows
from tickloom.sources import http
from tickloom.sources.http import (
    HttpSource,
    RateLimitConfig,
    Response,
    partition_into_lanes,
    fetch,
    wait_for_lane_slots,
)
from tickloom.sources.tables import create_local_df


def test_request_encodes_params_sets_timeouts_and_preserves_error_body(monkeypatch):
    connection = Mock(
        makefile=lambda mode: io.BytesIO(b"HTTP/1.1 429 slow down\r\n\r\n{}")
    )
    connect = Mock(return_value=connection)
    monkeypatch.setattr(socket, "create_connection", connect)
    monkeypatch.setattr(urllib.request, "getproxies", dict)

    source = HttpSource(
        "http://exchange.invalid/{symbol}/candles", ["granularity", "start"]
    )
    response = source({"symbol": "A/B", "granularity": 3600, "start": "00:00+00:00"}, 1)
    assert response == Response(429, "{}")
    (raw_request,) = connection.sendall.call_args.args
    assert raw_request.startswith(
        b"GET /A%2FB/candles?granularity=3600&start=00%3A00%2B00%3A00 "
    )
    assert connect.call_args.args[:2] == (("exchange.invalid", 80), 5)
    connection.settimeout.assert_called_once_with(10)


def test_lanes_share_global_rate_limit_regardless_of_start_time(monkeypatch):
    rate_limit = RateLimitConfig(lanes=3)
    send_times = []
    clock = SimpleNamespace(now=0.0)
    clock.time = lambda: clock.now
    clock.sleep = lambda seconds: setattr(clock, "now", clock.now + seconds)
    monkeypatch.setattr(http, "time", clock)
    for lane, (start, latency) in enumerate(
        [(1000.0, 0.0), (1000.1, 0.2), (1000.0, 1.3)]
    ):
        clock.now, slots = start, wait_for_lane_slots(lane, rate_limit)
        for _ in range(20):
            next(slots)
            send_times.append(clock.now)
            clock.now += latency
    send_times.sort()
    assert min(
        later - earlier for earlier, later in zip(send_times, send_times[1:])
    ) == pytest.approx(0.35)


def test_retries_back_off_and_count_towards_rate_limit(spark):
    def flaky_source(request, attempt):
        return Response(200, "[]") if attempt == 2 else Response(503, None)

    rate_limit = RateLimitConfig(request_pause=0.05, retry_pause=0.15, lanes=2)
    attempts_df = fetch(spark.range(6), ["id"], flaky_source, rate_limit)
    seconds = F.unix_micros("fetched_at") / 1e6
    fetched_at = {
        (key, n): time
        for key, n, time in attempts_df.select("id", "attempt", seconds).collect()
    }
    assert sorted(fetched_at) == [
        (key, attempt) for key in range(6) for attempt in (1, 2)
    ]
    assert all(
        fetched_at[key, 2] - fetched_at[key, 1] >= rate_limit.retry_pause
        for key in range(6)
    )
    assert (
        max(fetched_at.values()) - min(fetched_at.values())
        >= 10 * rate_limit.request_pause
    )


@pytest.mark.parametrize(
    ("chains", "loads"),
    [
        ([30], [30]),
        ([30, 1, 1], [32]),
        ([1, 1], [1, 1]),
        ([5, 1, 4, 2, 3, 3], [10, 8]),
        ([], []),
    ],
)
def test_partition_into_lanes_avoids_underutilized_lanes(spark, chains, loads):
    data = [(run, page) for run, pages in enumerate(chains) for page in range(pages)]
    partitioned_df, num_lanes = partition_into_lanes(
        create_local_df(spark, data, "run int, page int"), ["run"], 2
    )
    lanes_df = partitioned_df.withColumn("lane", F.spark_partition_id())
    assert rows(lanes_df.groupBy("lane").count()) == list(enumerate(loads))
    assert num_lanes == max(len(loads), 1) and len(
        set(rows(lanes_df, "run", "lane"))
    ) == len(chains)
