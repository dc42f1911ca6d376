"""Test the rate limiter against a sequential reference implementation."""

from collections import defaultdict
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import rows
from tickloom.operators.admission import (
    RateLimit,
    SlotState,
    allowed_requests,
    rate_limit,
)
from tickloom.schemas import API_REQUESTS
from tickloom.session import using_settings
from tickloom.sources.tables import create_local_df
from tickloom.streaming.admission import contenders


def reference_decisions(requests, limit):
    admitted_seconds = defaultdict(list)
    decisions = []
    for request_id, user, second in sorted(requests, key=lambda row: (row[2], row[0])):
        window_count = sum(
            earlier > second - limit.window_seconds
            for earlier in admitted_seconds[user]
        )
        if window_count < limit.max_requests:
            admitted_seconds[user].append(second)
        decisions.append((request_id, user, second, window_count < limit.max_requests))
    return sorted(decisions)


def test_rejected_requests_do_not_consume_quota(spark):
    requests = [
        (i, "u", second) for i, second in enumerate([0, 1, 2, 3, 4, 5, 5, 6, 12])
    ]
    decisions = rows(rate_limit(create_local_df(spark, requests, API_REQUESTS)))
    assert [request_id for request_id, *_, allowed in decisions if not allowed] == [
        3,
        4,
        6,
    ]


@pytest.mark.parametrize(
    "limit", [RateLimit(), RateLimit(1, 7), RateLimit(20, 30)], ids=str
)
def test_decisions_match_reference_under_continuous_traffic(spark, hot_keys, limit):
    rng = Random(3)
    arrivals = [("flood", s) for s in range(150) for _ in range(4)]
    arrivals += [(rng.choice([None, "busy"]), rng.randrange(300)) for _ in range(700)]
    arrivals += [("burst", 10)] * 300 + [("rare", 0), ("rare", 10**12)]
    rng.shuffle(arrivals)
    requests = [(i, *arrival) for i, arrival in enumerate(arrivals)]
    decisions_df = rate_limit(create_local_df(spark, requests, API_REQUESTS), limit)
    assert rows(decisions_df) == reference_decisions(requests, limit)


@pytest.mark.parametrize("pauses", [(1, 2), (0, 0)], ids=["pausing", "never pausing"])
def test_hot_user_is_split_across_partitions_under_large_limit(spark, pauses):
    rng = Random(4)
    limit = RateLimit(100, 60)
    seconds = [0]
    for _ in range(3000):
        seconds.append(
            seconds[-1] + rng.choices([0, 1, 59, 60], [200, 100, *pauses])[0]
        )
    requests = [(i, "hot", second) for i, second in enumerate(seconds)]
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        allowed_df = allowed_requests(
            create_local_df(spark, requests, API_REQUESTS), limit
        )
        partition_by_request = dict(
            allowed_df.select("request_id", F.spark_partition_id()).collect()
        )
    assert sorted(partition_by_request) == [
        i for i, *_, allowed in reference_decisions(requests, limit) if allowed
    ]
    assert (
        len(partition_by_request) < len(requests)
        and len(set(partition_by_request.values())) > 4
    )


@pytest.mark.parametrize(
    "limit", [RateLimit(), RateLimit(100, 60), RateLimit(7, 10**5)], ids=str
)
def test_slot_state_carries_over_between_time_buckets(spark, limit):
    rng = Random(5)
    seconds = [
        boundary * 2**16 + rng.randint(-70, 70)
        for boundary in (-1, 0, 1)
        for _ in range(600)
    ]
    requests = [
        (i, "u", second) for i, second in enumerate([*seconds, -(2**63), 2**63 - 1])
    ]
    decisions_df = rate_limit(create_local_df(spark, requests, API_REQUESTS), limit)
    assert rows(decisions_df) == reference_decisions(requests, limit)


def test_sequential_work_scales_with_allowed_requests():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return super().__getitem__(index)

    seconds = ReadCountingList(range(86_400))
    granted = SlotState(RateLimit(100, 3600)).admit(seconds, [50] * len(seconds))
    assert granted == [
        (3600 * hour + offset, 50) for hour in range(24) for offset in (0, 1)
    ]
    assert seconds.reads < 1000


def test_zero_max_requests_raises():
    with pytest.raises(ValueError):
        RateLimit(max_requests=0)


@pytest.mark.parametrize(
    "count, chunk_rows", [(1, 7), (3, 1), (3, 100), (500, 64), (3, 10_000)]
)
def test_selects_first_requests_per_second_regardless_of_chunk_size(count, chunk_rows):
    rng = Random(count)
    requests = [(2**62 + i, rng.randrange(-20, 20)) for i in range(400)]
    by_second = defaultdict(list)
    for request in requests:
        by_second[request[1]].append(request)
    expected = sorted(
        request for group in by_second.values() for request in group[:count]
    )

    requests_pdf = pd.DataFrame(
        rng.sample(requests, 400), columns=["request_id", "timestamp"]
    )
    chunks = (
        requests_pdf[start : start + chunk_rows] for start in range(0, 400, chunk_rows)
    )
    assert list(zip(*contenders(chunks, count))) == expected


def test_excess_slots_must_expire_after_limit_is_lowered():
    state = SlotState(RateLimit(2, 5), taken=[(0, 1), (1, 2), (2, 1)])
    assert state.admit([3, 5, 6, 7, 8], [9] * 5) == [(6, 1), (7, 1)]
