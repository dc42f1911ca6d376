"""DuckDB SQL for the final output tables of the streaming queries."""

from tickloom.queries.features_sql import BUILD_FEATURE_TABLE
from tickloom.queries.feed_sql import (
    FEED_CTES,
    SEQUENCE_GAPS,
    build_candles_sql,
    build_sessions_sql,
)
from tickloom.queries.polls_sql import ATTEMPT_OUTCOME
from tickloom.queries.shared_sql import (
    parse_json,
    finite_or_null,
    parse_timestamp,
    is_valid_price,
    number,
    utc_date,
)

STREAM_INGEST_TICKS = f"""
SELECT coalesce({parse_timestamp("doc->>'$.time'")}, fetched_at) AS timestamp, fetched_at, symbol,
       {number("doc->>'$.price'")} AS price, {number("doc->>'$.bid'")} AS bid,
       {number("doc->>'$.ask'")} AS ask, {number("doc->>'$.volume'")} AS volume_24h
FROM (SELECT *, {parse_json("body")} AS doc FROM ticker_responses
      WHERE attempt BETWEEN 1 AND 3 AND status = 200 AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY symbol, request_id ORDER BY fetched_at, attempt) = 1)
WHERE price > 0"""

STREAM_POLL_FAILURES = f"""
WITH tried AS (
    SELECT DISTINCT *, {ATTEMPT_OUTCOME} AS outcome, {parse_json("body")} AS doc
    FROM ticker_responses WHERE attempt BETWEEN 1 AND 3),
counted AS (
    SELECT *, {number("doc->>'$.price'")} AS price, row_number() OVER w AS place FROM tried
    WINDOW w AS (PARTITION BY symbol, request_id ORDER BY fetched_at, attempt)
    QUALIFY count(*) FILTER (outcome = 'ok') OVER w = (outcome = 'ok')::INT)
SELECT symbol, request_id, attempt, fetched_at,
       CASE WHEN outcome <> 'ok' THEN outcome WHEN price IS NULL THEN 'bad_payload'
            WHEN price <= 0 THEN 'implausible_price' END AS reason,
       outcome = 'ok' OR place = 3 AS poll_lost
FROM counted WHERE reason IS NOT NULL"""

STREAM_FETCH_HEALTH = """
SELECT to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start, count(*) AS attempts,
       count(*) FILTER (status = 200) AS answered, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status IS NULL) AS transport_errors,
       count(*) FILTER (status NOT IN (200, 429)) AS other_errors
FROM (SELECT DISTINCT * FROM ticker_responses) GROUP BY 1"""

STREAM_LATEST_PRICE = f"""
SELECT symbol, timestamp, fetched_at, price, count(*) OVER w AS ticks
FROM tick_history WHERE {is_valid_price("price")} WINDOW w AS (PARTITION BY symbol)
QUALIFY row_number() OVER (w ORDER BY timestamp DESC, fetched_at DESC, price DESC) = 1"""

STREAM_LAND_TRADES = f"""
WITH {FEED_CTES}
SELECT symbol, seq, ts, price, {finite_or_null("size")} AS size, received_at, {utc_date("ts")} AS day
FROM messages WHERE {is_valid_price("price")}"""

STREAM_CANDLES = f"""
WITH {FEED_CTES}, timely AS (SELECT * FROM priced WHERE received_at < time + INTERVAL 70 MINUTE)
SELECT * FROM ({build_candles_sql("timely")})
WHERE time + INTERVAL 70 MINUTE <= (SELECT least(max(ts), max(received_at)) FROM timely)"""

STREAM_FEED_SESSIONS = f"""
WITH {FEED_CTES}, timely AS (SELECT * FROM messages WHERE received_at < ts + INTERVAL 10 MINUTE)
SELECT * EXCLUDE (silence_before) FROM ({build_sessions_sql("timely")})
WHERE last_ts + INTERVAL 11 MINUTE
      <= (SELECT date_trunc('millisecond', least(max(ts), max(received_at))) FROM timely)"""

STREAM_SEQUENCE_GAPS = SEQUENCE_GAPS

STREAM_CANDLE_FEATURES = (
    f"SELECT * EXCLUDE (volume, target_up) FROM ({BUILD_FEATURE_TABLE})"
)
