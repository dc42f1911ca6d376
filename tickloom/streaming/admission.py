"""Streaming rate limiting of incoming requests."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.functions.columns import join_null_safe
from tickloom.operators.admission import RateLimit, SlotState
from tickloom.schemas import API_REQUESTS
from tickloom.sources.stores import AppendLog
from tickloom.streaming.job import StreamJob
from tickloom.streaming.state import prefilter_earliest_rows

_DECISION_SCHEMA = f"{API_REQUESTS}, decision string"
_STATE_SCHEMA = "newest bigint, seconds array<bigint>, counts array<bigint>"
# Request ID cutoffs per user and second: the last allowed ID (if any) and the last on-time ID.
_RATE_LIMIT_RESULT_SCHEMA = "user_id string, timestamp bigint, allows boolean, last_allowed bigint, last_timely bigint"
_BIGINT_LIMITS = np.iinfo(np.int64)


class AdmissionControlJob(StreamJob):
    """Appends one final `decision` per request: allowed, rejected, or late.

    A request is late if a newer request from the same user arrived before it. Spark's state store
    holds each user's latest timestamp and used slots. Only the first few requests of each second
    reach the stateful operator, which computes request ID cutoffs for that second. All requests
    are then joined to these cutoffs, so a burst from one user is never shuffled to a single task.

    `max_requests` may change across restarts; previously allowed requests count against the new
    limit. Each run reports the number of requests per decision.
    """

    input_schema = API_REQUESTS
    arrival_order = "request_id"

    def __init__(
        self, spark: SparkSession, output: str, limit: RateLimit = RateLimit()
    ):
        super().__init__(spark, output)
        self._limit = limit
        self._decisions = AppendLog(spark, f"{output}/decisions", _DECISION_SCHEMA)
        self.figures.update(allowed=0, rejected=0, late=0)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        limit = self._limit
        group_keys = ["user_id", "timestamp"]
        by_user = prefilter_earliest_rows(
            stream, group_keys, "request_id", limit.max_requests
        ).groupBy("user_id")
        cutoffs_df = by_user.applyInPandasWithState(
            partial(_apply_rate_limit, limit),
            _RATE_LIMIT_RESULT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        combined_df = stream.unionByName(cutoffs_df, allowMissingColumns=True)
        return self._by_staged_batch(combined_df, self._decide)

    def result(self) -> DataFrame:
        return self._decisions.read()

    def _decide(self, batch_df: DataFrame, tag: str) -> None:
        request_id = F.col("request_id")
        requests_df = batch_df.where(request_id.isNotNull()).select(
            request_id, "user_id", "timestamp"
        )
        cutoffs_df = batch_df.where(request_id.isNull()).drop("request_id")
        decision = (
            F.when(F.col("allows") & (request_id <= F.col("last_allowed")), "allowed")
            .when(request_id <= F.col("last_timely"), "rejected")
            .otherwise("late")
        )
        joined_df = join_null_safe(
            requests_df, cutoffs_df, ["user_id", "timestamp"], "left"
        )
        self._decisions.append(joined_df.withColumn("decision", decision), tag)
        self.figures.update(
            dict(self._decisions.read(tag).groupBy("decision").count().collect())
        )


def _apply_rate_limit(
    limit: RateLimit, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a user's state and yield request ID cutoffs for each second with on-time requests."""
    latest_timestamp, *used_slots = state.getOption or (_BIGINT_LIMITS.min, [], [])
    ids, timestamps = contenders(chunks, limit.max_requests)
    is_on_time = timestamps >= np.maximum(
        np.maximum.accumulate(timestamps), latest_timestamp
    )
    if not is_on_time.any():
        return
    ids = ids[is_on_time]
    slot_state = SlotState(limit, zip(*used_slots))
    seconds, first_indices, counts = np.unique(
        timestamps[is_on_time], return_index=True, return_counts=True
    )
    allowed_by_second = dict(slot_state.admit(seconds.tolist(), counts.tolist()))
    allowed_counts = np.array(
        [allowed_by_second.get(second, 0) for second in seconds.tolist()]
    )
    state.update((int(seconds[-1]), *map(list, zip(*slot_state.taken))))
    yield pd.DataFrame(
        {
            "user_id": [key[0]] * len(seconds),
            "timestamp": seconds,
            "allows": allowed_counts > 0,
            "last_allowed": ids[first_indices + allowed_counts - 1],
            "last_timely": np.append(ids[first_indices[1:]] - 1, _BIGINT_LIMITS.max),
        }
    )


def contenders(
    chunks: Iterable[pd.DataFrame], max_per_second: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and timestamps of the first `max_per_second` requests in each second.

    Results are in arrival order. Chunks are buffered until they hold at least as many rows as the
    current candidates. This bounds memory to about twice the result size and avoids re-sorting a
    high-volume user's rows for every chunk.
    """
    candidates = np.empty((0, 2), np.int64)
    buffer = []
    buffered_rows = 0
    for chunk in chunks:
        buffer.append(np.column_stack([chunk["request_id"], chunk["timestamp"]]))
        buffered_rows += len(chunk)
        if buffered_rows >= len(candidates):
            candidates = _keep_lowest_ids_per_second(
                [candidates, *buffer], max_per_second
            )
            buffer = []
            buffered_rows = 0
    if buffer:
        candidates = _keep_lowest_ids_per_second([candidates, *buffer], max_per_second)
    ids, timestamps = candidates[np.argsort(candidates[:, 0])].T
    return ids, timestamps


def _keep_lowest_ids_per_second(
    arrays: list[np.ndarray], max_per_second: int
) -> np.ndarray:
    """Return the (ID, timestamp) rows with the `max_per_second` lowest IDs for each timestamp."""
    rows = np.concatenate(arrays)
    rows = rows[np.lexsort(rows.T)]
    keep_mask = np.ones(len(rows), bool)
    keep_mask[max_per_second:] = rows[max_per_second:, 1] != rows[:-max_per_second, 1]
    return rows[keep_mask]
