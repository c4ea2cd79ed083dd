"""DuckDB SQL batch queries that give the expected final result of each stream in ``streams``."""

from footfall.queries.drops_sql import LINES
from footfall.queries.sessions_sql import DAILY_SESSION_RULE, SESSIONS

_IN_TIME = "ingest_ts <= ts + INTERVAL 3 HOUR"

STREAM_TO_SILVER = f"{LINES} SELECT user_id, ts, path, referrer, device, ts::date AS date, source_file FROM silver"

STREAM_DEDUPE = f"""
SELECT user_id, ts, path, arrival_id, referrer, device, ingest_ts FROM view_batches WHERE {_IN_TIME}
QUALIFY row_number() OVER (PARTITION BY user_id, ts, path ORDER BY ingest_ts, arrival_id) = 1"""

STREAM_SESSIONS = f"""
WITH events AS (SELECT *, {DAILY_SESSION_RULE} FROM page_views WHERE {_IN_TIME}), {SESSIONS}
SELECT user_id, start_ts, end_ts, pageviews, steps_reached, purchases FROM sessions"""

STREAM_TRAFFIC = """
SELECT 'path' AS dimension, date_trunc('hour', ts) AS window_start, path AS value, count(*) AS views
FROM page_views GROUP BY ALL
UNION ALL
SELECT 'device', date_trunc('day', ts), device, count(*) FROM page_views WHERE device IS NOT NULL GROUP BY ALL"""

STREAM_DAILY_FUNNEL = f"""
WITH events AS (SELECT *, {DAILY_SESSION_RULE} FROM page_views), {SESSIONS}
SELECT date, count(*) AS sessions, count(*) FILTER (steps_reached > 0) AS reached_root,
       count(*) FILTER (steps_reached > 1) AS reached_productos, count(*) FILTER (steps_reached > 2) AS reached_carrito,
       count(*) FILTER (steps_reached > 3) AS reached_checkout, sum(purchases)::bigint AS purchases
FROM sessions GROUP BY date"""

STREAM_QUARANTINE_ALERT = f"""{LINES}
SELECT DISTINCT day, source_file, count(*) FILTER (line <> '') OVER so_far AS lines_so_far,
       count(*) FILTER (reason <> 'blank') OVER so_far AS quarantined_so_far,
       10 * quarantined_so_far > lines_so_far AS alert
FROM verdicts WINDOW so_far AS (PARTITION BY day ORDER BY source_file)"""
