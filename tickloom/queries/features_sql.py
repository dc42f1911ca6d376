"""DuckDB SQL equivalents of the feature queries."""

from tickloom.queries.shared_sql import finite_or_null, is_valid_price, utc_date

FEATURE_CTES = f"""
closes AS (
    SELECT symbol, time, close, {finite_or_null("volume")} AS volume, row_number() OVER w AS place,
           close / lag(close) OVER w AS ratio_1, close / lag(close, 24) OVER w AS ratio_24,
           (lead(close) OVER w > close)::INT AS target_up, lead(time) OVER w AS label_time
    FROM candle_history WHERE {is_valid_price("close")} WINDOW w AS (PARTITION BY symbol ORDER BY time)),
features AS (
    SELECT *, ratio_1 - 1 AS return_1,
           CASE WHEN place >= 24 THEN avg(close) OVER w END AS average_24,
           CASE WHEN place >= 25 THEN stddev_samp(ratio_1 - 1) OVER w END AS volatility_24
    FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY time ROWS 23 PRECEDING))"""

_FEATURE_TABLE_COLUMNS = (
    "symbol, time, close, volume, return_1, average_24, volatility_24, target_up"
)

ROLLING_RETURNS = f"""
WITH {FEATURE_CTES}
SELECT symbol, time, close, ratio_1 - 1 AS return_1, ln(ratio_1) AS log_return_1,
       ratio_24 - 1 AS return_24, ln(ratio_24) AS log_return_24
FROM closes"""

MOVING_AVERAGE = (
    f"WITH {FEATURE_CTES} SELECT symbol, time, close, average_24 FROM features"
)

ROLLING_VOLATILITY = (
    f"WITH {FEATURE_CTES} SELECT symbol, time, volatility_24 FROM features"
)

EXPONENTIAL_AVERAGE = f"""
WITH RECURSIVE {FEATURE_CTES},
averages AS (
    SELECT symbol, time, close, close AS ema_24, place FROM closes WHERE place = 1
    UNION ALL
    SELECT c.symbol, c.time, c.close, 0.08 * c.close + 0.92 * a.ema_24, c.place
    FROM averages a JOIN closes c ON c.symbol = a.symbol AND c.place = a.place + 1)
SELECT symbol, time, close, ema_24 FROM averages"""

BUILD_FEATURE_TABLE = (
    f"WITH {FEATURE_CTES} SELECT {_FEATURE_TABLE_COLUMNS} FROM features"
)

UPDATE_FEATURE_TABLE = f"""
WITH {FEATURE_CTES}, newest AS (SELECT {utc_date("max(time)")} FROM candle_history)
SELECT {_FEATURE_TABLE_COLUMNS}, CASE WHEN {utc_date("time")} = (FROM newest) THEN 'inserted'
                      WHEN {utc_date("label_time")} = (FROM newest) THEN 'updated'
                      ELSE 'unchanged' END AS action
FROM features"""
