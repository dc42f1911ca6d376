"""Sliding-window rate limiting over a table of requests.

A request is allowed if its user has fewer than `max_requests` *allowed* requests in the window
ending at that request. Rejected requests consume no quota, which makes this a recurrence rather
than a windowed count. Requests with a null user ID share one limit.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each user's requests are counted in parallel, in blocks of 2 ** 16 seconds (about 18 hours).
_BLOCK_BITS = 16


@dataclass(frozen=True)
class RateLimit:
    """A limit of `max_requests` slots. Each allowed request holds one for `window_seconds`."""

    max_requests: int = 3
    window_seconds: int = 5

    def __post_init__(self) -> None:
        if self.max_requests < 1 or self.window_seconds < 1:
            raise ValueError("max_requests and window_seconds must be at least 1")


class SlotState:
    """Rate limiter state for one user. `taken` holds (timestamp, count) pairs for slots in use.

    Slots acquired under a higher limit remain in use, so none is free until enough have expired.
    """

    def __init__(self, limit: RateLimit, taken: Iterable[tuple[int, int]] = ()):
        self.taken = deque(taken)
        self._window = limit.window_seconds
        self._free = limit.max_requests - sum(count for _, count in self.taken)

    def admit(
        self, timestamps: Sequence[int], counts: Sequence[int]
    ) -> list[tuple[int, int]]:
        """Apply the limit to per-second request counts and return allowed (timestamp, count) pairs.

        `timestamps` must be ascending. When all slots are in use, the scan skips to the first
        second with a free slot, so the cost scales with allowed requests rather than total traffic.
        """
        taken = self.taken
        window = self._window
        free = self._free
        granted = []
        i = 0
        while i < len(timestamps):
            while taken and taken[0][0] + window <= timestamps[i]:
                free += taken.popleft()[1]
            if free > 0:
                grant = timestamps[i], min(free, counts[i])
                taken.append(grant)
                granted.append(grant)
                free, i = free - grant[1], i + 1
            else:
                i = bisect_left(timestamps, taken[0][0] + window, i)
        self._free = free
        return granted


def allowed_requests(requests: DataFrame, limit: RateLimit = RateLimit()) -> DataFrame:
    """Return the allowed requests, processing each user's in `timestamp`, `request_id` order.

    Requests are counted, ranked and filtered per second, so a hot user is spread across all tasks.
    Only slot allocation is sequential, and it reads one row of counts per time block. That is about
    480 rows per year for a continuously active user, regardless of the limit or traffic volume.
    """
    # Wrap the ID in a struct to make the join key null-safe.
    user = F.struct("user_id").alias("user")
    key_cols = ["user", "timestamp"]
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy("request_id")
    )
    candidates = (
        requests.select(user, "timestamp", "request_id")
        .withColumn("place", row_number)
        .filter(F.col("place") <= limit.max_requests)
    )
    counts = F.sort_array(F.collect_list(F.struct("timestamp", "count"))).alias(
        "counts"
    )
    blocks = (
        candidates.groupBy(*key_cols)
        .count()
        .groupBy("user", F.shiftright("timestamp", _BLOCK_BITS).alias("block"))
        .agg(counts)
    )
    sorted_blocks = blocks.repartition("user").sortWithinPartitions("user", "block")
    granted = sorted_blocks.mapInArrow(
        partial(_apply_limit_to_blocks, limit), blocks.schema.toNullable()
    )
    granted_per_second = granted.repartition("user", "block").select(
        "user", F.inline("counts")
    )
    allowed = candidates.join(granted_per_second, key_cols).filter(
        F.col("place") <= F.col("count")
    )
    return allowed.select("request_id", "user.user_id", "timestamp")


def rate_limit(requests: DataFrame, limit: RateLimit = RateLimit()) -> DataFrame:
    """Return all requests with a boolean `allowed` column."""
    allowed = allowed_requests(requests, limit).select(
        "request_id", F.lit(True).alias("allowed")
    )
    return requests.join(allowed, "request_id", "left").fillna({"allowed": False})


def _apply_limit_to_blocks(
    limit: RateLimit, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each block's `counts` of incoming requests with the counts of allowed requests."""
    current_user, state = None, None
    for batch in batches:
        requested, granted = batch["counts"], []
        timestamps, counts = (field.to_numpy() for field in requested.values.flatten())
        bounds = pairwise(requested.offsets.to_pylist())
        for user, (start, end) in zip(batch["user"].to_pylist(), bounds):
            if user != current_user:
                current_user, state = user, SlotState(limit)
            granted.append(
                state.admit(timestamps[start:end].tolist(), counts[start:end].tolist())
            )
        yield batch.drop_columns("counts").append_column(
            "counts", pa.array(granted, requested.type)
        )
