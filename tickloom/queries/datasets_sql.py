"""DuckDB reference SQL for the training data queries."""

from tickloom.queries.features_sql import FEATURE_CTES
from tickloom.queries.shared_sql import (
    IS_COMPLETE_CANDLE,
    OHLCV,
    OHLCV_COLUMNS,
    finite_or_null,
    utc_date,
)

_LABELLED_CTES = f"""
labelled AS (
    SELECT *, lead(close) OVER w AS target_next_close, lead(time) OVER w AS label_time,
           (lead(close) OVER w > close)::INT AS target_up, lag(close) OVER w AS previous_close
    FROM candle_history WINDOW w AS (PARTITION BY symbol ORDER BY time)),
complete AS (SELECT * FROM labelled WHERE {IS_COMPLETE_CANDLE} AND isfinite(target_next_close))"""


def _build_profile_sql(relation: str, group_cols_sql: str) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT {group_cols_sql} '{name}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
               min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
               quantile_cont(v, 0.75) AS p75, max(v) AS max
        FROM (SELECT symbol, {finite_or_null(name)} AS v FROM {relation}) GROUP BY ALL"""
        for name in (*OHLCV_COLUMNS, "target_next_close")
    )


BUILD_TRAINING_SET = f"""
WITH {_LABELLED_CTES} SELECT symbol, time, {OHLCV}, target_next_close, target_up FROM complete"""

BASELINE_ACCURACY = f"""
WITH {_LABELLED_CTES}
SELECT symbol, count(*) AS examples, count(*) FILTER (target_next_close = close) AS ties,
       avg(target_up) AS always_up_accuracy,
       avg((coalesce(isfinite(previous_close) AND previous_close < close, false)::INT
            = target_up)::INT) AS repeat_accuracy
FROM complete GROUP BY symbol"""

PROFILE_CANDLES = f"WITH {_LABELLED_CTES} {_build_profile_sql('labelled', 'symbol,')}"

PROFILE_TRAINING_SET = f"WITH {_LABELLED_CTES} {_build_profile_sql('complete', '')}"

TIME_SPLIT = f"""
WITH {_LABELLED_CTES},
cutoff AS (
    SELECT time FROM complete
    QUALIFY row_number() OVER (ORDER BY time DESC) = (count(*) OVER () + 4) // 5)
SELECT symbol, time, label_time, target_up,
       CASE WHEN time >= (FROM cutoff) THEN 'test' WHEN label_time < (FROM cutoff) THEN 'train'
            ELSE 'purged' END AS split
FROM complete"""

FEATURE_DRIFT = f"""
WITH {FEATURE_CTES},
samples AS (
    SELECT time, label_time, return_1, close / average_24 - 1 AS average_gap, volatility_24, volume
    FROM features WHERE volume + volatility_24 + target_up IS NOT NULL),
cutoff AS (
    SELECT time FROM samples
    QUALIFY row_number() OVER (ORDER BY time DESC) = (count(*) OVER () + 4) // 5),
cells AS (
    SELECT time, label_time, feature, round(value, 9) AS x
    FROM (UNPIVOT samples ON return_1, average_gap, volatility_24, volume
          INTO NAME feature VALUE value)),
later AS (SELECT feature, {utc_date("time")} AS day, x FROM cells WHERE time >= (FROM cutoff)),
sides AS (
    SELECT *, 0 AS a, 1 AS b FROM later
    UNION ALL
    SELECT feature, day, x, 1, 0
    FROM cells JOIN (SELECT DISTINCT feature, day FROM later) USING (feature)
    WHERE label_time < (FROM cutoff)),
shares AS (
    SELECT *, sum(a) OVER up_to / sum(a) OVER whole - sum(b) OVER up_to / sum(b) OVER whole AS gap,
           x < min(x) FILTER (a = 1) OVER whole OR x > max(x) FILTER (a = 1) OVER whole AS off
    FROM sides
    WINDOW whole AS (PARTITION BY feature, day), up_to AS (PARTITION BY feature, day ORDER BY x))
SELECT feature, day, sum(a)::BIGINT AS train_rows, sum(b)::BIGINT AS test_rows,
       max(abs(gap)) AS distance, count(*) FILTER (off) AS out_of_range
FROM shares GROUP BY feature, day HAVING train_rows > 0"""
