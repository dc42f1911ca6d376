"""DuckDB SQL equivalents of the poll queries."""

from tickloom.queries.shared_sql import (
    FINITE_QUOTES,
    parse_json,
    finite_or_null,
    parse_timestamp,
    number,
    utc_date,
)


def _build_poll_answers_sql(table: str) -> str:
    return f"""
    SELECT symbol, request_id, started_at, attempt, fetched_at, doc
    FROM (SELECT symbol, request_id, min(fetched_at) AS started_at FROM {table} GROUP BY ALL)
    LEFT JOIN (
        SELECT symbol, request_id, attempt, fetched_at, {parse_json("body")} AS doc
        FROM {table}
        WHERE attempt BETWEEN 1 AND 3 AND status = 200 AND json_valid(body)
        QUALIFY row_number() OVER (PARTITION BY symbol, request_id ORDER BY attempt) = 1
    ) USING (symbol, request_id)"""


_CLASSIFIED_POLLS = f"""
SELECT *, CASE WHEN attempt IS NULL THEN 'fetch_failed'
               WHEN price IS NULL THEN 'bad_payload'
               WHEN price <= 0 THEN 'implausible_price' END AS reason
FROM (SELECT *, {number("doc->>'$.price'")} AS price FROM ({_build_poll_answers_sql("ticker_responses")}))"""

ATTEMPT_OUTCOME = """
CASE WHEN status IS NULL THEN 'transport_error' WHEN status <> 200 THEN 'http_' || status
     WHEN json_valid(body) THEN 'ok' ELSE 'not_json' END"""

POLL_ANSWERS = f"""
SELECT symbol, request_id, started_at, attempt AS answer_attempt, fetched_at AS answered_at,
       (epoch_us(fetched_at) - epoch_us(started_at)) / 1e6 AS wait_seconds
FROM ({_build_poll_answers_sql("ticker_responses")})"""

INGEST_TICKS = f"""
SELECT coalesce({parse_timestamp("doc->>'$.time'")}, fetched_at) AS timestamp, fetched_at, symbol, price,
       {number("doc->>'$.bid'")} AS bid, {number("doc->>'$.ask'")} AS ask,
       {number("doc->>'$.volume'")} AS volume_24h
FROM ({_CLASSIFIED_POLLS}) WHERE reason IS NULL"""

APPEND_TICK_HISTORY = f"""
SELECT timestamp, fetched_at, symbol, {finite_or_null("price")} AS price, {FINITE_QUOTES} FROM tick_history
UNION ALL {INGEST_TICKS}"""

INGEST_SPOT_PRICES = f"""
SELECT fetched_at AS timestamp,
       CASE WHEN json_type(doc, '$.data.base') = 'VARCHAR' AND (doc->>'$.data.base') <> ''
             AND json_type(doc, '$.data.currency') = 'VARCHAR' AND (doc->>'$.data.currency') <> ''
            THEN (doc->>'$.data.base') || '-' || (doc->>'$.data.currency')
            ELSE symbol END AS symbol,
       {number("doc->>'$.data.amount'")} AS price
FROM ({_build_poll_answers_sql("spot_responses")}) WHERE price > 0"""

TICK_REJECTS = f"""
SELECT symbol, request_id, started_at, reason FROM ({_CLASSIFIED_POLLS}) WHERE reason IS NOT NULL"""

POLL_OUTCOMES = f"""
SELECT symbol, {utc_date("started_at")} AS day, count(*) AS polls,
       count(*) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'fetch_failed') AS fetch_failed,
       count(*) FILTER (reason = 'bad_payload') AS bad_payload,
       count(*) FILTER (reason = 'implausible_price') AS implausible_price
FROM ({_CLASSIFIED_POLLS}) GROUP BY ALL"""

POLL_FAILURE_STREAKS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER w AS place, lead(started_at) OVER w AS next_start,
           count(*) FILTER (reason IS NULL) OVER w AS accepted_so_far
    FROM ({_CLASSIFIED_POLLS}) WINDOW w AS (PARTITION BY symbol ORDER BY started_at, request_id))
SELECT symbol, first(request_id ORDER BY place) AS first_request_id, min(started_at) AS started_at,
       max(started_at) AS ended_at, count(*) AS lost_polls,
       last(next_start ORDER BY place) AS recovered_at
FROM numbered WHERE reason IS NOT NULL GROUP BY symbol, accepted_so_far HAVING count(*) >= 2"""

RETRY_REPORT = f"""
WITH tried AS (
    SELECT DISTINCT 'ticker' AS endpoint, * FROM ticker_responses
    UNION ALL BY NAME SELECT DISTINCT 'spot' AS endpoint, * FROM spot_responses
    UNION ALL BY NAME SELECT DISTINCT 'candles' AS endpoint, * FROM candle_responses),
counted AS (
    SELECT endpoint, attempt, {ATTEMPT_OUTCOME} AS outcome, count(*) AS attempts
    FROM tried GROUP BY ALL)
SELECT *, attempts / sum(attempts) OVER (PARTITION BY endpoint, attempt) AS share FROM counted"""
