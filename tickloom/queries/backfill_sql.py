"""DuckDB reference SQL for the backfill queries."""

from tickloom.queries.files_sql import VALID_CANDLE_LINES
from tickloom.queries.shared_sql import (
    IS_COMPLETE_CANDLE,
    FINITE_OHLCV,
    HOUR_MICROS,
    OHLCV,
    OHLCV_COLUMNS,
    parse_json,
    from_micros,
    extract_json_number,
    utc_date,
)

_CANDLE_FIELDS_SQL = ", ".join(
    f"{extract_json_number('element', f'[{index}]')} AS {name}"
    for index, name in enumerate(("seconds", "low", "high", "open", "close", "volume"))
)

_RUNS_CTE = f"""
WITH runs AS (
    SELECT *, coalesce(days_back, 365)::BIGINT * 24 AS hours_back,
           greatest(ceil(hours_back / 300), 0)::INT AS planned_pages
    FROM backfill_runs),
plan AS (
    SELECT run_id, symbol, as_of, page::INT AS page,
           as_of - to_hours(least(300 * (page + 1), hours_back)) AS page_start,
           as_of - to_hours(300 * page) AS page_end
    FROM (SELECT *, unnest(range(planned_pages)) AS page FROM runs)),
answers AS (
    SELECT run_id, page, attempt, strlen(body) AS body_bytes, {parse_json("body")} AS doc,
           CASE WHEN json_type(doc) = 'ARRAY' THEN json_array_length(doc)::BIGINT END AS page_rows
    FROM candle_responses WHERE attempt BETWEEN 1 AND 3 AND status = 200 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY attempt) = 1),
pages AS (
    SELECT *, min(page) FILTER (coalesce(page_rows, 0) = 0) OVER run AS stop_page,
           min(page) FILTER (page_rows = 0) OVER run AS empty_page
    FROM plan LEFT JOIN answers USING (run_id, page) WINDOW run AS (PARTITION BY run_id)),
used AS (SELECT * FROM pages WHERE stop_page IS NULL OR page < stop_page),
cells AS (
    SELECT *, {_CANDLE_FIELDS_SQL}
    FROM (SELECT run_id, symbol, as_of, page, unnest(range(page_rows))::INT AS pos,
                 unnest(json_extract(doc, '$[*]')) AS element FROM used)),
elements AS (
    SELECT *, CASE
        WHEN json_array_length(element) IS DISTINCT FROM 6 THEN 'bad_shape'
        WHEN (seconds = floor(seconds) AND seconds BETWEEN 0 AND 253402300799) IS NOT TRUE
            THEN 'bad_time'
        WHEN {" OR ".join(f"{name} IS NULL" for name in OHLCV_COLUMNS)} THEN 'bad_value' END AS reason
    FROM cells),
candles AS (
    SELECT run_id, symbol, as_of, {from_micros("seconds::BIGINT * 1000000")} AS time, {OHLCV},
           page
    FROM elements WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, seconds ORDER BY page DESC, pos DESC) = 1),
closed AS (SELECT * FROM candles WHERE time + INTERVAL 1 HOUR <= as_of),
kept AS (SELECT symbol, time, {FINITE_OHLCV} FROM candle_history)"""

PLAN_BACKFILL_PAGES = f"""{_RUNS_CTE}
SELECT run_id, symbol, page, page_start, page_end, 3600 AS granularity FROM plan"""

FETCH_CANDLE_PAGES = f"""{_RUNS_CTE}
SELECT p.run_id, p.page, coalesce(p.attempt, 3) AS attempts, r.status AS last_status,
       p.attempt IS NOT NULL AS fetched, p.body_bytes
FROM pages p LEFT JOIN (SELECT DISTINCT run_id, page, attempt, status FROM candle_responses) r
ON r.run_id = p.run_id AND r.page = p.page AND r.attempt = coalesce(p.attempt, 3)"""

RUN_BACKFILL = f"""{_RUNS_CTE}
SELECT run_id, page, symbol, coalesce(attempt, 3) AS attempts,
       CASE WHEN page_rows > 0 THEN 'used' WHEN page_rows = 0 THEN 'no_candles'
            WHEN attempt IS NOT NULL THEN 'not_array' ELSE 'no_answer' END AS outcome,
       (SELECT count(*) FROM candles c WHERE c.run_id = p.run_id AND c.page = p.page) AS candles
FROM pages p WHERE stop_page IS NULL OR page <= stop_page"""

BACKFILL_CANDLES = f"{_RUNS_CTE} SELECT run_id, symbol, time, {OHLCV} FROM candles"

BACKFILL_PROGRESS = f"""{_RUNS_CTE}
SELECT run_id, symbol, page, {utc_date("page_start")} AS start_date,
       {utc_date("page_end")} AS end_date, page_rows,
       (SELECT count(DISTINCT seconds) FROM elements e
        WHERE e.run_id = used.run_id AND e.page <= used.page AND reason IS NULL) AS total_candles
FROM used"""

BACKFILL_SUMMARY = f"""{_RUNS_CTE}
SELECT run_id, symbol, planned_pages, coalesce(stop_page, planned_pages) AS used_pages,
       CASE WHEN stop_page IS NULL THEN 'complete' WHEN stop_page = empty_page THEN 'no_candles'
            ELSE 'fetch_failed' END AS outcome,
       coalesce(found, 0) AS candles, coalesce(dropped, 0) AS bad_rows, first_time, last_time
FROM runs
LEFT JOIN (SELECT DISTINCT run_id, stop_page, empty_page FROM pages) USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS found, min(time) AS first_time, max(time) AS last_time
           FROM candles GROUP BY ALL) USING (run_id)
LEFT JOIN (SELECT run_id, count(reason) AS dropped FROM elements GROUP BY ALL) USING (run_id)"""

CANDLE_REJECTS = f"""{_RUNS_CTE}
SELECT run_id, page, pos, symbol, reason FROM elements WHERE reason IS NOT NULL"""

RESUME_BACKFILL = f"""{_RUNS_CTE}
SELECT run_id, page, symbol, page_start, page_end,
       CASE WHEN attempt IS NOT NULL THEN 'not_array'
            WHEN EXISTS (FROM candle_responses r WHERE r.run_id = p.run_id AND r.page = p.page)
            THEN 'no_answer' ELSE 'not_requested' END AS reason
FROM pages p WHERE page_rows IS NULL AND (empty_page IS NULL OR page < empty_page)"""

CANDLE_REVISIONS = f"""{_RUNS_CTE}
SELECT symbol, time, count(*) AS sightings, count(DISTINCT ({OHLCV})) AS versions,
       min(close) AS min_close, max(close) AS max_close,
       min(volume) AS min_volume, max(volume) AS max_volume,
       min(as_of) AS first_seen, max(as_of) AS last_seen
FROM closed GROUP BY symbol, time HAVING versions > 1"""

UPSERT_CANDLE_HISTORY = f"""{_RUNS_CTE},
incoming AS (
    SELECT * FROM closed
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY as_of DESC, run_id DESC) = 1)
SELECT symbol, time, {", ".join(f"coalesce(i.{name}, k.{name}) AS {name}" for name in OHLCV_COLUMNS)},
       CASE WHEN k.symbol IS NULL THEN 'inserted'
            WHEN i.symbol IS NULL OR ({" AND ".join(f"i.{name} = k.{name}" for name in OHLCV_COLUMNS)})
            THEN 'unchanged' ELSE 'updated' END AS action
FROM kept k FULL JOIN incoming i USING (symbol, time)"""

REWRITE_CANDLE_HISTORY = f"""{_RUNS_CTE}
SELECT symbol, time, {OHLCV}, run_id FROM candles
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY as_of DESC, run_id DESC) = 1
UNION ALL
SELECT symbol, time, {OHLCV}, NULL FROM kept WHERE symbol NOT IN (SELECT symbol FROM candles)"""

PUBLISH_CANDLE_HISTORY = f"""{_RUNS_CTE},
records AS (
    SELECT time, symbol, {OHLCV}, 1 AS source, as_of, run_id FROM closed
    UNION ALL BY NAME SELECT *, 2 AS source FROM candle_history
    UNION ALL BY NAME SELECT *, 3 AS source FROM ({VALID_CANDLE_LINES}))
SELECT time, symbol, {OHLCV} FROM records
WHERE {IS_COMPLETE_CANDLE} AND low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
      AND volume >= 0 AND epoch_us(time) % {HOUR_MICROS} = 0
QUALIFY row_number() OVER (
    PARTITION BY symbol, time
    ORDER BY source, as_of DESC, run_id DESC, file_id DESC, line_no DESC) = 1"""
