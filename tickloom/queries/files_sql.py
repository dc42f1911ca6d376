"""DuckDB SQL equivalents of the history file queries."""

from tickloom.queries.shared_sql import (
    FINITE_OHLCV,
    OHLCV_COLUMNS,
    parse_json,
    parse_timestamp,
    extract_json_number,
)


def _select_json_numbers(*names: str) -> str:
    return ", ".join(
        f"{extract_json_number('doc', f'.{name}')} AS {name}" for name in names
    )


CLASSIFIED_TICK_LINES_CTES = rf"""
WITH fields AS (
    SELECT *, {parse_timestamp("doc->>'$.fetched_at'")} AS fetched_at,
           coalesce({parse_timestamp("doc->>'$.timestamp'")}, fetched_at) AS timestamp,
           doc->>'$.symbol' AS symbol, {_select_json_numbers("price", "bid", "ask", "volume_24h")}
    FROM (SELECT *, {parse_json("line")} AS doc FROM tick_lines)),
judged AS (
    SELECT *, CASE WHEN regexp_full_match(line, '[ \t\r]*') THEN 'blank'
                   WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
                   WHEN price > 0 AND timestamp IS NOT NULL THEN 'good'
                   ELSE 'invalid' END AS verdict
    FROM fields)"""

LOAD_TICK_FILES = f"""{CLASSIFIED_TICK_LINES_CTES}
SELECT timestamp, fetched_at, symbol, price, bid, ask, volume_24h
FROM judged WHERE verdict = 'good'"""

AUDIT_TICK_FILES = f"""{CLASSIFIED_TICK_LINES_CTES}
SELECT file_id, count(*) AS line_count, count(*) FILTER (verdict = 'good') AS good,
       count(*) FILTER (verdict = 'blank') AS blank,
       count(*) FILTER (verdict = 'corrupt') AS corrupt,
       count(*) FILTER (verdict = 'invalid') AS invalid,
       count(*) FILTER (ends_with(line, chr(13))) AS crlf,
       min(line_no) FILTER (verdict IN ('corrupt', 'invalid')) AS first_bad_line
FROM judged GROUP BY file_id"""

VALID_CANDLE_LINES = f"""
SELECT {parse_timestamp("doc->>'$.time'")} AS time, doc->>'$.symbol' AS symbol, {_select_json_numbers(*OHLCV_COLUMNS)},
       file_id, line_no
FROM (SELECT *, {parse_json("line")} AS doc FROM candle_lines)
WHERE time IS NOT NULL AND json_type(doc, '$.symbol') = 'VARCHAR'"""

LOAD_CANDLE_FILES = f"SELECT * EXCLUDE (file_id, line_no) FROM ({VALID_CANDLE_LINES})"

EXPORT_CANDLE_FILES = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY time) AS place,
       replace(strftime(make_timestamp(epoch_us(time)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
               '.000000', '') AS time_text,
       {FINITE_OHLCV}
FROM candle_history"""
