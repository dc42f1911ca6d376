"""DuckDB SQL equivalents of the tick history queries."""

from tickloom.queries.files_sql import CLASSIFIED_TICK_LINES_CTES
from tickloom.queries.polls_sql import INGEST_SPOT_PRICES, INGEST_TICKS
from tickloom.queries.shared_sql import (
    DAY_MICROS,
    FINITE_QUOTES,
    HOUR_MICROS,
    floor_time,
    is_valid_price,
    utc_date,
)

_VALID_PRICE_TICKS = f"(SELECT * FROM tick_history WHERE {is_valid_price('price')})"

COMPACT_TICK_HISTORY = f"""
SELECT *, count(*) OVER reading AS copies, {utc_date("timestamp")} AS day
FROM (SELECT timestamp, fetched_at, symbol, price, {FINITE_QUOTES} FROM {_VALID_PRICE_TICKS})
WINDOW reading AS (PARTITION BY symbol, timestamp)
QUALIFY row_number() OVER (
    reading ORDER BY fetched_at, price, bid NULLS LAST, ask NULLS LAST, volume_24h NULLS LAST
) = 1"""

PUBLISH_PRICE_HISTORY = f"""{CLASSIFIED_TICK_LINES_CTES},
records AS (
    SELECT timestamp, fetched_at, symbol, price, {FINITE_QUOTES}, 'history' AS source FROM {_VALID_PRICE_TICKS}
    UNION ALL BY NAME SELECT *, 'ticker' AS source FROM ({INGEST_TICKS})
    UNION ALL BY NAME
    SELECT *, timestamp AS fetched_at, 'spot' AS source FROM ({INGEST_SPOT_PRICES})
    UNION ALL BY NAME
    SELECT timestamp, fetched_at, price, bid, ask, volume_24h, 'file' AS source,
           coalesce(symbol, if(count(DISTINCT symbol) OVER f = 1, min(symbol) OVER f, NULL))
               AS symbol
    FROM judged WHERE verdict = 'good' WINDOW f AS (PARTITION BY file_id)),
readings AS (
    SELECT *, count(*) OVER reading AS copies FROM records WHERE symbol IS NOT NULL
    WINDOW reading AS (PARTITION BY symbol, timestamp)
    QUALIFY row_number() OVER (
        reading ORDER BY fetched_at, price, bid, ask, volume_24h, source) = 1)
SELECT * FROM readings
WINDOW near AS (PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY price BETWEEN median(price) OVER near / 2 AND 2 * median(price) OVER near"""

TICK_BARS = f"""
SELECT symbol, {floor_time("timestamp")} AS time,
       first(price ORDER BY timestamp, fetched_at, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp, fetched_at, price) AS close, count(*) AS ticks,
       last(volume_24h ORDER BY timestamp, fetched_at, volume_24h)
           FILTER (isfinite(volume_24h)) AS volume_24h
FROM {_VALID_PRICE_TICKS} GROUP BY 1, 2"""

TICK_COVERAGE = f"""
WITH hours AS (
    SELECT DISTINCT symbol, epoch_us({floor_time("fetched_at")}) // {HOUR_MICROS} AS h
    FROM tick_history),
bounded AS (SELECT *, min(h) OVER () AS lo, max(h) OVER () AS hi FROM hours),
gaps AS (
    SELECT *, h - coalesce(lag(h) OVER (PARTITION BY symbol ORDER BY h), lo - 1) - 1 AS gap
    FROM bounded)
SELECT symbol, hi - lo + 1 AS period_hours, count(*) AS covered_hours,
       count(*) / (hi - lo + 1) AS coverage, greatest(max(gap), hi - max(h)) AS longest_gap_hours
FROM gaps GROUP BY symbol, lo, hi"""

TICK_AGE = f"""
SELECT symbol, {utc_date("fetched_at")} AS day, count(*) AS ticks,
       count(*) FILTER (age = 0) AS no_exchange_time, count(*) FILTER (age < 0) AS ahead,
       quantile_cont(age, 0.5) FILTER (age <> 0) AS median_age,
       quantile_cont(age, 0.95) FILTER (age <> 0) AS p95_age, max(age) FILTER (age <> 0) AS max_age
FROM (SELECT *, (epoch_us(fetched_at) - epoch_us(timestamp)) / 1e6 AS age FROM tick_history)
GROUP BY 1, 2"""

QUOTE_SPREADS = f"""
SELECT symbol, {utc_date("timestamp")} AS day, count(*) FILTER (usable AND bid <= ask) AS quoted,
       count(*) FILTER (usable AND bid > ask) AS crossed, count(*) FILTER (NOT usable) AS unquoted,
       avg(spread) AS mean_spread_bps, max(spread) AS max_spread_bps
FROM (SELECT *, {is_valid_price("bid")} AND {is_valid_price("ask")} AS usable,
             CASE WHEN usable AND bid <= ask
                  THEN 1e4 * (ask - bid) / ((ask + bid) / 2) END AS spread
      FROM tick_history)
GROUP BY 1, 2"""

PRICE_SPIKES = f"""
SELECT *, price / local_median AS ratio
FROM (SELECT *, median(price) OVER (PARTITION BY symbol ORDER BY timestamp, price
                                    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS local_median
      FROM (SELECT DISTINCT symbol, timestamp, price FROM {_VALID_PRICE_TICKS}))
WHERE price > 2 * local_median OR price < local_median / 2"""

TICKS_OUTSIDE_CANDLES = f"""
SELECT t.*, low, high, CASE WHEN price < low THEN 'below' ELSE 'above' END AS side
FROM (SELECT symbol, timestamp, price, count(*) AS copies FROM {_VALID_PRICE_TICKS} GROUP BY ALL) t
JOIN candle_history c ON c.symbol = t.symbol AND c.time = {floor_time("t.timestamp")}
WHERE isfinite(low) AND isfinite(high) AND low <= high AND (price < low OR price > high)"""

TICK_ROLLING_FEATURES = f"""
WITH readings AS (
    SELECT symbol, timestamp, epoch_us(timestamp) AS micros,
           first(price ORDER BY fetched_at, price) AS price
    FROM {_VALID_PRICE_TICKS} GROUP BY symbol, timestamp),
steps AS (
    SELECT *, price / lag(price) OVER (PARTITION BY symbol ORDER BY micros) - 1 AS step
    FROM readings),
windowed AS (
    SELECT *, count(*) OVER w AS readings_24h, avg(price) OVER w AS average_24h,
           stddev_samp(step) OVER w AS volatility_24h
    FROM steps WINDOW w AS (PARTITION BY symbol ORDER BY micros
                            RANGE BETWEEN {DAY_MICROS - 1} PRECEDING AND CURRENT ROW))
SELECT w.symbol, w.timestamp, w.price, readings_24h, average_24h, volatility_24h,
       w.price / r.price - 1 AS return_24h
FROM windowed w ASOF LEFT JOIN readings r
ON w.symbol = r.symbol AND w.micros - {DAY_MICROS} >= r.micros"""

TICKS_WITH_LAST_CANDLE = f"""
SELECT t.symbol, t.timestamp, t.fetched_at, t.price, c.time AS candle_time, c.close AS candle_close,
       t.price / c.close - 1 AS return_since
FROM {_VALID_PRICE_TICKS} t ASOF LEFT JOIN (SELECT * FROM candle_history WHERE {is_valid_price("close")}) c
ON t.symbol = c.symbol AND t.timestamp >= c.time + INTERVAL 1 HOUR"""
