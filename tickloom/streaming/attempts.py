"""Streaming deduplication of poll attempts, using a three-bit mask per poll in the state store.

An attempt's bit is set once that attempt has arrived or its poll has been answered. A response can
be redelivered at any time, so state is kept indefinitely by default. With a horizon, the watermark
evicts old state, so state size scales with the polling rate rather than the job's lifetime.
"""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.operators.attempts import MAX_ATTEMPTS
from tickloom.operators.polls import POLL_KEY, classify_ticker_attempts
from tickloom.streaming.state import prefilter_earliest_rows

# State is keyed by request ID range and symbol hash bucket. Each batch therefore reads only a few
# recent entries, and a hot symbol is spread across many entries.
_RANGE_BITS, _SYMBOL_SHARES = 12, 8
_STATE_SCHEMA = "symbols array<string>, request_ids array<bigint>, spent array<tinyint>, newest bigint"
_ALL_ATTEMPTS_MASK = 2**MAX_ATTEMPTS - 1
_ATTEMPT_KEY = [*POLL_KEY, "attempt"]


def deduplicate_poll_attempts(
    responses: DataFrame, horizon: str | None = None
) -> DataFrame:
    """Deduplicate a stream of ticker attempts, dropping any that arrive after the poll is answered.

    An attempt produces a tick unless it has a `reason`. `poll_lost` flags an invalid answer or the
    failure of a poll's last remaining attempt. Given a `horizon` such as "7 days", attempts fetched
    that long before the latest one are evicted from state, and are dropped if they arrive later.
    """
    # Pass timestamps to pandas as integers to avoid time zone conversion and nanosecond overflow.
    timestamp_cols = ("timestamp", "fetched_at")
    attempts_df = classify_ticker_attempts(responses).withColumns(
        {name: F.unix_micros(name) for name in timestamp_cols}
    )
    state_keys = {
        "range": F.shiftright("request_id", _RANGE_BITS),
        "share": F.pmod(F.xxhash64("symbol"), F.lit(_SYMBOL_SHARES)),
    }
    keyed_df = prefilter_earliest_rows(
        attempts_df, _ATTEMPT_KEY, "fetched_at"
    ).withColumns(state_keys)
    schema = keyed_df.schema.toNullable().add("ends_poll", "boolean")
    timeout = (
        GroupStateTimeout.EventTimeTimeout if horizon else GroupStateTimeout.NoTimeout
    )
    if horizon:
        event_time_df = keyed_df.withColumn("clock", F.timestamp_micros("fetched_at"))
        keyed_df = event_time_df.withWatermark("clock", horizon)
    return (
        keyed_df.groupBy(*state_keys)
        .applyInPandasWithState(
            partial(_update_attempt_state, bool(horizon)),
            schema,
            _STATE_SCHEMA,
            "append",
            timeout,
        )
        .withColumns({name: F.timestamp_micros(name) for name in timestamp_cols})
        .withColumn("poll_lost", F.col("ends_poll") & F.isnotnull("reason"))
        .drop(*state_keys, "answers", "ends_poll")
    )


def _update_attempt_state(
    expires: bool, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield a state key's accepted attempts, buffering at most one row per attempt across chunks."""
    if state.hasTimedOut:
        state.remove()
        return
    symbols, request_ids, masks, max_fetched_at = state.getOption or ([], [], [], 0)
    mask_by_poll, pdf = dict(zip(zip(symbols, request_ids), masks)), None
    for chunk in chunks:
        pdf = pd.concat([pdf, chunk]).sort_values(["fetched_at", "attempt"])
        pdf = pdf.drop_duplicates(_ATTEMPT_KEY)

    ends_poll = {}
    columns = (pdf[name].tolist() for name in (*_ATTEMPT_KEY, "answers"))
    for row_index, (symbol, request_id, attempt, is_answer) in enumerate(zip(*columns)):
        poll_key = (symbol, request_id)
        attempt_bit = 1 << attempt - 1
        if not mask_by_poll.get(poll_key, 0) & attempt_bit:
            mask_by_poll[poll_key] = (
                _ALL_ATTEMPTS_MASK
                if is_answer
                else mask_by_poll.get(poll_key, 0) | attempt_bit
            )
            ends_poll[row_index] = mask_by_poll[poll_key] == _ALL_ATTEMPTS_MASK

    # Dropped attempts also extend the timeout, or their duplicates would be accepted after expiry.
    max_fetched_at = max(max_fetched_at, int(pdf["fetched_at"].max()))
    state.update(
        (*map(list, zip(*mask_by_poll)), list(mask_by_poll.values()), max_fetched_at)
    )
    if expires:
        state.setTimeoutTimestamp(
            max(max_fetched_at // 1000, state.getCurrentWatermarkMs()) + 1
        )
    if ends_poll:
        accepted_pdf = pdf.take(list(ends_poll)).drop(columns="clock", errors="ignore")
        yield accepted_pdf.assign(ends_poll=list(ends_poll.values()))
