"""DuckDB reference SQL for the rate limit queries."""


def _rate_limit_cte(relation: str) -> str:
    """Build a recursive CTE over each user's requests, tracking the last three allowed timestamps."""
    return f"""
    queue AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, request_id) AS place
        FROM {relation}),
    walk AS (
        SELECT request_id, user_id, timestamp, place, true AS allowed, [timestamp] AS recent
        FROM queue WHERE place = 1
        UNION ALL
        SELECT q.request_id, q.user_id, q.timestamp, q.place,
               len(w.recent) < 3 OR w.recent[3] <= q.timestamp - 5 AS has_room,
               if(has_room, list_prepend(q.timestamp, w.recent)[:3], w.recent)
        FROM walk w JOIN queue q
        ON q.user_id IS NOT DISTINCT FROM w.user_id AND q.place = w.place + 1)"""


RATE_LIMIT = f"""
WITH RECURSIVE {_rate_limit_cte("api_requests")}
SELECT request_id, user_id, timestamp, allowed FROM walk"""

STREAM_RATE_LIMIT = f"""
WITH RECURSIVE marked AS (
    SELECT *, timestamp < max(timestamp) OVER (PARTITION BY user_id ORDER BY request_id) AS late
    FROM api_requests),
{_rate_limit_cte("(SELECT * FROM marked WHERE NOT late)")}
SELECT request_id, user_id, timestamp, if(allowed, 'allowed', 'rejected') AS decision FROM walk
UNION ALL SELECT request_id, user_id, timestamp, 'late' FROM marked WHERE late"""
