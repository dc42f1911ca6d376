"""DuckDB reference SQL for the candle history queries."""

from tickloom.queries.shared_sql import (
    IS_COMPLETE_CANDLE,
    DAY_MICROS,
    FINITE_OHLCV,
    HOUR_MICROS,
    floor_time,
    from_micros,
    is_valid_price,
    utc_date,
)

_GAP_RANGES = f"""
SELECT symbol, lag(h) OVER (PARTITION BY symbol ORDER BY h) + 1 AS lo, h - 1 AS hi
FROM (SELECT DISTINCT symbol, epoch_us({floor_time("time")}) // {HOUR_MICROS} AS h
      FROM candle_history)
QUALIFY lo <= hi"""

_CLOSE_AGGREGATES = """
count(*) AS candles, min(time) AS first_time, max(time) AS last_time,
coalesce(list(close ORDER BY time) FILTER (isfinite(close)), []) AS closes"""

PREVIEW_CANDLES = f"""
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY time))::INT AS place, time,
       {FINITE_OHLCV}
FROM candle_history QUALIFY place <= 5"""

CLOSE_SERIES = f"SELECT symbol, {_CLOSE_AGGREGATES} FROM candle_history GROUP BY symbol"

CLOSE_SEGMENTS = f"""
SELECT symbol, {floor_time("time", 30 * DAY_MICROS)} AS period_start, {_CLOSE_AGGREGATES}
FROM candle_history GROUP BY 1, 2"""

VALIDATE_CANDLES = f"""
SELECT * FROM (
    SELECT symbol, time, unnest([
        CASE WHEN ({IS_COMPLETE_CANDLE}) IS NOT TRUE THEN 'missing_value' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END,
        CASE WHEN low > high THEN 'low_above_high' END,
        CASE WHEN open < low OR close < low OR open > high OR close > high THEN 'outside_range' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN epoch_us(time) % {HOUR_MICROS} <> 0 THEN 'off_hour' END]) AS rule
    FROM (SELECT symbol, time, {FINITE_OHLCV} FROM candle_history))
WHERE rule IS NOT NULL"""

MISSING_CANDLES = f"""
SELECT symbol, {from_micros(f"lo * {HOUR_MICROS}")} AS first_missing,
       {from_micros(f"hi * {HOUR_MICROS}")} AS last_missing, hi - lo + 1 AS missing_hours
FROM ({_GAP_RANGES})"""

PLAN_GAP_REPAIR = f"""
WITH RECURSIVE missing AS (SELECT symbol, unnest(generate_series(lo, hi)) AS h FROM ({_GAP_RANGES})),
pages AS (
    SELECT symbol, 0 AS page, max(h) AS newest FROM missing GROUP BY symbol
    UNION ALL
    SELECT symbol, page + 1, max(h) FROM pages JOIN missing USING (symbol)
    WHERE h <= newest - 300 GROUP BY symbol, page)
SELECT symbol, page, {from_micros(f"min(h) * {HOUR_MICROS}")} AS page_start,
       {from_micros(f"max(h) * {HOUR_MICROS}")} AS page_end, count(*) AS missing_hours
FROM pages JOIN missing USING (symbol) WHERE h BETWEEN newest - 299 AND newest
GROUP BY symbol, page"""

FILL_CANDLE_GAPS = f"""
WITH sound AS (
    SELECT * FROM candle_history WHERE {IS_COMPLETE_CANDLE} AND epoch_us(time) % {HOUR_MICROS} = 0),
grid AS (
    SELECT symbol, unnest(generate_series(min(time), max(time), INTERVAL 1 HOUR)) AS time
    FROM sound GROUP BY symbol)
SELECT g.symbol, g.time, if(g.time = s.time, s.open, s.close) AS open,
       if(g.time = s.time, s.high, s.close) AS high, if(g.time = s.time, s.low, s.close) AS low,
       s.close, if(g.time = s.time, s.volume, 0) AS volume, g.time <> s.time AS filled
FROM grid g ASOF JOIN sound s ON g.symbol = s.symbol AND g.time >= s.time"""

ROLL_UP_CANDLES = f"""
SELECT symbol, granularity, {floor_time("c.time", "(granularity * 1000000::BIGINT)")} AS time,
       arg_min(open, c.time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, c.time) AS close, sum(volume) AS volume, count(*) AS candles
FROM (SELECT *, unnest([21600, 86400]) AS granularity FROM candle_history WHERE {IS_COMPLETE_CANDLE}) c
GROUP BY 1, 2, 3"""

MARKET_BETA = f"""
WITH closes AS (SELECT * FROM candle_history WHERE {is_valid_price("close")}),
moves AS (
    SELECT c.symbol, c.close / p.close - 1 AS own, avg(own) OVER (PARTITION BY c.time) AS market
    FROM closes c JOIN closes p ON c.symbol = p.symbol AND c.time = p.time + INTERVAL 1 HOUR)
SELECT symbol, count(*) AS hours,
       CASE WHEN min(market) < max(market)
            THEN covar_samp(own, market) / var_samp(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own)
            THEN corr(own, market) END AS correlation
FROM moves GROUP BY symbol"""

TOP_MOVERS = f"""
WITH moves AS (
    SELECT symbol, {utc_date("time")} AS day,
           arg_max(close, time) / arg_min(open, time) - 1 AS day_return
    FROM candle_history WHERE {is_valid_price("open")} AND {is_valid_price("close")} GROUP BY 1, 2)
SELECT day, if(day_return > 0, 'gain', 'loss') AS side,
       (row_number() OVER (PARTITION BY day, day_return > 0
                           ORDER BY abs(day_return) DESC, symbol))::INT AS place,
       symbol, day_return
FROM moves WHERE day_return <> 0 QUALIFY place <= 10"""
