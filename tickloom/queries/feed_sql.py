"""DuckDB SQL equivalents of the feed queries."""

from tickloom.queries.shared_sql import (
    DAY_MICROS,
    HOUR_MICROS,
    floor_time,
    is_valid_price,
    utc_date,
)

FEED_CTES = f"""
messages AS (
    SELECT * FROM feed_trades
    QUALIFY row_number() OVER (PARTITION BY symbol, seq ORDER BY received_at) = 1),
priced AS (
    SELECT * REPLACE (if({is_valid_price("size")}, size, 0) AS size), {floor_time("ts")} AS time
    FROM messages WHERE {is_valid_price("price")})"""


def build_candles_sql(trades_table: str) -> str:
    """Return SQL that aggregates a table of trades into hourly candles."""
    return f"""
    SELECT symbol, time, first(price ORDER BY ts, seq) AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY ts, seq) AS close, sum(size) AS volume,
           count(*) AS trades
    FROM {trades_table} GROUP BY symbol, time"""


def build_sessions_sql(messages_table: str) -> str:
    """Return SQL that sessionizes a table of messages by symbol."""
    return f"""
    SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS messages,
           first(pause ORDER BY ts, seq) / 1e6 AS silence_before
    FROM (SELECT *, count(*) FILTER (pause > 60000000)
                        OVER (PARTITION BY symbol ORDER BY ts, seq) AS breaks
          FROM (SELECT *, epoch_us(ts) - lag(epoch_us(ts))
                              OVER (PARTITION BY symbol ORDER BY ts, seq) AS pause FROM {messages_table}))
    GROUP BY symbol, breaks"""


TRADE_CANDLES = f"WITH {FEED_CTES} {build_candles_sql('priced')}"

TRADE_DIRECTION_LABELS = f"""
SELECT * EXCLUDE (trades), lead(close) OVER w AS target_next_close,
       (epoch_us(lead(time) OVER w) - epoch_us(time)) // {HOUR_MICROS} AS hours_ahead,
       (lead(close) OVER w > close)::INT AS target_up
FROM ({TRADE_CANDLES}) WINDOW w AS (PARTITION BY symbol ORDER BY time)
QUALIFY target_next_close IS NOT NULL"""

SEQUENCE_GAPS = """
SELECT symbol, previous + 1 AS first_missing, seq - 1 AS last_missing, seq - previous - 1 AS missing
FROM (SELECT *, lag(seq) OVER (PARTITION BY symbol ORDER BY seq) AS previous FROM feed_trades)
WHERE seq - previous > 1"""

FEED_SESSIONS = f"WITH {FEED_CTES} {build_sessions_sql('messages')}"

FEED_OUTAGES = f"""
WITH {FEED_CTES},
silences AS (
    SELECT lag(ts) OVER (ORDER BY ts) AS silent_from, ts AS silent_until FROM messages
    QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 60000000),
skips AS (
    SELECT ts, lead(ts) OVER w AS next_ts, lead(seq) OVER w - seq - 1 AS lost
    FROM messages WINDOW w AS (PARTITION BY symbol ORDER BY seq) QUALIFY lost > 0)
SELECT silent_from, silent_until, count(lost) AS jumps,
       coalesce(sum(lost), 0)::BIGINT AS lost_messages
FROM silences LEFT JOIN skips ON ts <= silent_from AND next_ts >= silent_until GROUP BY ALL"""

FEED_DELIVERY_AUDIT = f"""
WITH {FEED_CTES},
copies AS (
    SELECT symbol, seq, count(*) - 1 AS extra,
           bool_or(d.ts <> m.ts OR d.price IS DISTINCT FROM m.price
                   OR d.size IS DISTINCT FROM m.size) AS differs
    FROM messages m JOIN feed_trades d USING (symbol, seq) GROUP BY ALL),
ordered AS (
    SELECT *, min(received_at) OVER (PARTITION BY symbol ORDER BY seq DESC) AS first_from_here
    FROM messages JOIN copies USING (symbol, seq))
SELECT symbol, count(*) AS messages, sum(extra)::BIGINT AS repeats,
       count(*) FILTER (differs) AS amended,
       count(*) FILTER (first_from_here < received_at) AS out_of_order,
       count(*) FILTER (received_at > ts + INTERVAL 10 MINUTE) AS late
FROM ordered GROUP BY symbol"""

RECONCILE_FEED_CANDLES = f"""
WITH built AS ({TRADE_CANDLES}),
kept AS (
    SELECT * FROM candle_history WHERE isfinite(low) AND isfinite(high) AND isfinite(volume)
    AND time BETWEEN (SELECT min(time) FROM built) AND (SELECT max(time) FROM built))
SELECT symbol, time,
       CASE WHEN k.symbol IS NULL THEN 'feed_only' WHEN b.symbol IS NULL THEN 'stored_only'
            WHEN b.low < k.low OR b.high > k.high THEN 'outside' ELSE 'within' END AS verdict,
       b.volume AS feed_volume, k.volume AS stored_volume,
       CASE WHEN k.volume > 0 THEN b.volume / k.volume END AS captured
FROM built b FULL JOIN kept k USING (symbol, time)"""

POLL_TRACKING_ERROR = f"""
WITH {FEED_CTES},
polled AS (
    SELECT symbol, fetched_at, last(price ORDER BY timestamp, price) AS price
    FROM tick_history WHERE {is_valid_price("price")} GROUP BY symbol, fetched_at)
SELECT t.symbol, {utc_date("ts")} AS day, count(*) AS trades, count(p.price) AS matched,
       avg(abs(p.price - t.price) / t.price) AS mean_error,
       max(abs(p.price - t.price) / t.price) AS max_error,
       avg((epoch_us(ts) - epoch_us(fetched_at)) / 1e6) AS mean_age
FROM priced t ASOF LEFT JOIN polled p ON t.symbol = p.symbol AND t.ts >= p.fetched_at
GROUP BY 1, 2"""

# Pack the timestamp and tie-breaker into one sort key so that a RANGE frame can order by both.
ROLLING_VOLUME_24H = f"""
WITH {FEED_CTES},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY seq)::HUGEINT AS tie FROM priced)
SELECT symbol, seq, ts, price, count(*) OVER w AS trades_24h, sum(size) OVER w AS volume_24h,
       sum(price * size) OVER w / nullif(sum(size) OVER w, 0) AS vwap_24h
FROM placed WINDOW w AS (
    PARTITION BY symbol ORDER BY epoch_us(ts)::HUGEINT * 1000000000 + tie
    RANGE BETWEEN {DAY_MICROS - 1}::HUGEINT * 1000000000 + tie PRECEDING AND CURRENT ROW)"""
