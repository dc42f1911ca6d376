"""Send a DataFrame of HTTP requests from the executors, with retries and a job-wide rate limit."""

import json
import logging
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from http.client import HTTPConnection, HTTPException, HTTPResponse
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.attempts import MAX_ATTEMPTS, STATUS_OK
from tickloom.plans.series import Series, total

_ATTEMPT_COLUMNS = "attempt int, status int, body string, fetched_at timestamp"
_ATTEMPT_FIELDS = [
    ("attempt", pa.int32()),
    ("status", pa.int32()),
    ("body", pa.string()),
    ("fetched_at", pa.timestamp("us", "UTC")),
]
# Response bodies can be large, so return them to the JVM a few hundred requests at a time.
_REQUESTS_PER_BATCH = 256
# A request chain may stop early. Assigning several chains to each lane keeps the lanes balanced.
_CHAINS_PER_LANE = 4


class Response(NamedTuple):
    """The result of one attempt. `status` is None if no response was received."""

    status: int | None = None
    body: str | None = None


# A source takes a request's columns and the 1-based attempt number. It may raise `OSError` on a
# transport error. It must be picklable, as it runs on the executors.
Source = Callable[[Mapping[str, Any], int], Response]


@dataclass(frozen=True)
class RateLimitConfig:
    """The job-wide interval between requests and the retry delay, both in seconds.

    Up to `lanes` concurrent tasks share the rate limit, so slow responses and retries do not
    reduce throughput. Responses are committed in batches of about `wave_requests` requests, so an
    interruption loses at most one batch.
    """

    request_pause: float = 0.35
    retry_pause: float = 5.0
    lanes: int = 8
    wave_requests: int = 500


UNPACED = RateLimitConfig(request_pause=0, retry_pause=0, wave_requests=1_000_000)


@dataclass(frozen=True)
class HttpSource:
    """Sends a GET to `url`, substituting `{symbol}` and adding `parameters` columns as the query.

    Timeouts are in seconds. The read timeout applies to each socket read, not the whole response.
    """

    url: str
    parameters: Sequence[str] = ()
    connect_timeout: float = 5.0
    read_timeout: float = 10.0

    def __call__(self, request: Mapping[str, Any], attempt: int) -> Response:
        url = self.url.format(symbol=urllib.parse.quote(request["symbol"], safe=""))
        if self.parameters:
            query = urllib.parse.urlencode(
                {name: request[name] for name in self.parameters}
            )
            url += ("&" if "?" in url else "?") + query
        http_request = urllib.request.Request(url, headers={"User-Agent": "tickloom"})
        opener = urllib.request.build_opener(_ReadTimeoutMixin(self.read_timeout))
        try:
            response = opener.open(http_request, timeout=self.connect_timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            # Responses for file: URLs have no status code.
            return Response(
                response.status or STATUS_OK, response.read().decode(errors="replace")
            )


class _ReadTimeoutMixin(urllib.request.HTTPSHandler, urllib.request.HTTPHandler):
    """Sets a separate read timeout after connecting, since urllib supports only one timeout."""

    def __init__(self, seconds: float):
        super().__init__()
        self._seconds = seconds

    def do_open(
        self,
        http_class: type[HTTPConnection],
        req: urllib.request.Request,
        **kwargs: Any,
    ) -> HTTPResponse:
        read_timeout = self._seconds

        class Connection(http_class):
            def connect(self) -> None:
                super().connect()
                self.sock.settimeout(read_timeout)

        return super().do_open(Connection, req, **kwargs)


def attach_recorded_responses(
    requests: DataFrame, responses: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each request to its recorded attempts (at most three) for use by `replay_source`."""
    recordings = (
        responses.filter(F.col("attempt").between(1, MAX_ATTEMPTS))
        .groupBy(*keys)
        .agg(F.collect_set(F.struct("attempt", "status", "body")).alias("recordings"))
    )
    return requests.join(recordings.hint("merge"), list(keys), "left")


def replay_source(request: Mapping[str, Any], attempt: int) -> Response:
    """Replay the exchange's recorded response. A missing recording counts as a transport error."""
    for recording in request["recordings"] or ():
        if recording["attempt"] == attempt:
            return Response(recording["status"], recording["body"])
    return Response()


def fetch(
    requests: DataFrame,
    keys: Sequence[str],
    source: Source,
    pacing: RateLimitConfig,
    should_continue: Callable[[Any], bool] | None = None,
) -> DataFrame:
    """Send the requests and return one row per attempt.

    Each request is attempted up to three times, until it returns status 200 with valid JSON.

    With `should_continue`, requests that share their first key form a chain, ordered by the
    remaining keys. Each is sent only if the previous response's JSON satisfies the predicate.

    Every action on the result resends the requests, so write it once and read it back.
    """
    if pacing.request_pause > 0:
        chain_keys, chains_per_lane = (
            (keys[:1], _CHAINS_PER_LANE) if should_continue else (keys, 1)
        )
        requests, num_lanes = partition_into_lanes(
            requests, chain_keys, pacing.lanes, chains_per_lane
        )
        pacing = replace(pacing, lanes=num_lanes)
    elif should_continue:
        requests = requests.repartition(keys[0])
    if should_continue:
        requests = requests.sortWithinPartitions(*keys)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = wait_for_lane_slots(TaskContext.get().partitionId(), pacing)
        stopped_key = object()
        for batch in batches:
            schema = pa.schema([*batch.select(keys).schema, *_ATTEMPT_FIELDS])
            for start in range(0, len(batch), _REQUESTS_PER_BATCH):
                rows = []
                for request in batch.slice(start, _REQUESTS_PER_BATCH).to_pylist():
                    if request[keys[0]] != stopped_key:
                        rows += _fetch_with_retries(request, source, pacing, slots)
                        if should_continue and not _is_valid_response(
                            rows[-1], should_continue
                        ):
                            stopped_key = request[keys[0]]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    key_ddl = requests.select(*keys).schema.toNullable().toDDL()
    return requests.mapInArrow(fetch_partition, f"{key_ddl}, {_ATTEMPT_COLUMNS}")


def partition_into_lanes(
    requests: DataFrame,
    chain_keys: Sequence[str],
    max_lanes: int,
    chains_per_lane: int = 1,
) -> tuple[DataFrame, int]:
    """Balance requests across lanes, one partition each, and return them with the lane count.

    Requests with the same `chain_keys` stay in the same partition. An idle lane wastes its share
    of the rate limit, so the lane count is capped by the cluster's parallelism and by how many
    lanes can each get `chains_per_lane` times as many requests as the longest chain has.
    """
    chains = (
        requests.groupBy(*chain_keys)
        .agg(F.count("*").alias("_load"))
        .withColumn("_job", F.lit(0))
    )
    num_requests, max_chain_size = (
        chains.agg(F.sum("_load"), F.max("_load")).fillna(1).first()
    )
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    num_lanes = max(
        1,
        min(max_lanes, parallelism, num_requests // (max_chain_size * chains_per_lane)),
    )
    # Split the cumulative request count into equal ranges and assign each chain by its midpoint.
    cumulative_df = Series(chains, ["_job"], chain_keys).running(_end=total("_load"))
    lane = F.floor(
        (F.col("_end") - F.col("_load") / 2) * num_lanes / num_requests
    ).cast("int")
    assigned_df = requests.join(
        cumulative_df.select(*chain_keys, lane.alias("_lane")), list(chain_keys)
    )
    return assigned_df.repartitionById(num_lanes, "_lane").drop("_lane"), num_lanes


def wait_for_lane_slots(lane: int, pacing: RateLimitConfig) -> Iterator[None]:
    """Block until the lane's next time slot each time the iterator is advanced.

    Wall-clock time is divided into slots of `request_pause` seconds, assigned round-robin. Lanes
    therefore share one rate limit without coordination, even if a task is restarted elsewhere.
    """
    period = pacing.request_pause * pacing.lanes
    offset = pacing.request_pause * lane
    cycle = 0
    while True:
        if period > 0:
            now = time.time()
            cycle = max(cycle + 1, math.ceil((now - offset) / period))
            time.sleep(max(cycle * period + offset - now, 0))
        yield


def _fetch_with_retries(
    request: dict[str, Any],
    source: Source,
    pacing: RateLimitConfig,
    turns: Iterator[None],
) -> Iterator[dict[str, Any]]:
    for attempt in range(1, MAX_ATTEMPTS + 1):
        if attempt > 1:
            time.sleep(pacing.retry_pause)
        next(turns)
        try:
            response = source(request, attempt)
        except (OSError, HTTPException) as error:
            logging.getLogger(__name__).warning("attempt %d failed: %r", attempt, error)
            response = Response()
        yield request | response._asdict() | {
            "attempt": attempt,
            "fetched_at": datetime.now(UTC),
        }
        if _is_valid_response(response._asdict()):
            return


def _is_valid_response(
    response: Mapping[str, Any], predicate: Callable[[Any], bool] = lambda value: True
) -> bool:
    try:
        return response["status"] == STATUS_OK and predicate(
            json.loads(response["body"] or "")
        )
    except (ValueError, RecursionError):
        return False
