"""DuckDB reference SQL for the ``quality`` queries."""

from footfall.queries.drops_sql import LINES
from footfall.rules import EVENT_FIELDS

PAYLOAD_KEYS = f"""{LINES}
SELECT day, key AS json_key,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
            ELSE 'number' END AS json_type,
       count(*) AS lines, count(*) / any_value(day_lines) AS share, key NOT IN {EVENT_FIELDS} AS is_extra
FROM entries JOIN (SELECT day, count(*) AS day_lines FROM objects GROUP BY day) USING (day)
GROUP BY day, key, json_type"""

MALFORMED_LINES = f"{LINES} SELECT day, source_file, line_id, line FROM verdicts WHERE reason = 'invalid_json'"

FILE_LINEAGE = f"""{LINES}
SELECT day, source_file, count(*) AS lines, count(*) FILTER (reason = 'blank') AS blank_lines,
       count(*) FILTER (reason = 'invalid_json') AS bad_lines,
       count(*) FILTER (reason NOT IN ('blank', 'invalid_json')) AS rejected_rows,
       count(*) FILTER (reason IS NULL AND ts IS NULL) AS superseded_rows, count(ts) AS silver_rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM verdicts LEFT JOIN (SELECT line_id, ts FROM silver) USING (line_id) GROUP BY day, source_file"""

QUARANTINE_REASONS = f"""{LINES}
SELECT day, reason, count(*) AS lines, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM verdicts WHERE reason <> 'blank' GROUP BY day, reason"""

QUARANTINE_ALERT = f"""{LINES}
SELECT day, count(*) FILTER (line <> '') AS lines, count(*) FILTER (reason <> 'blank') AS quarantined,
       if(lines = 0, 0, 100 * quarantined / lines) AS quarantine_pct, 10 * quarantined > lines AS alert
FROM verdicts GROUP BY day"""

_CALENDAR = (
    "SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::date AS day"
)

DROP_HEALTH = f"""
WITH sizes AS (
    SELECT day, count(DISTINCT source_file) AS files, coalesce(sum(strlen(line) + 1), 0)::bigint AS size_bytes
    FROM ({_CALENDAR} FROM drop_lines) LEFT JOIN drop_lines USING (day) GROUP BY day)
SELECT *, median(size_bytes) FILTER (files > 0) OVER () AS median_bytes,
       CASE WHEN files = 0 THEN 'missing' WHEN size_bytes < median_bytes / 2 THEN 'small'
            WHEN size_bytes > 2 * median_bytes THEN 'large' ELSE 'ok' END AS status
FROM sizes"""

CHECK_DATES = """
SELECT day, count(*) AS events, count(*) FILTER (ts::date < day) AS before_day,
       count(*) FILTER (ts::date > day) AS after_day, before_day + after_day = 0 AS ok,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM page_views GROUP BY day"""

SILVER_FRESHNESS = f"""
WITH days AS (SELECT day, day::timestamptz + INTERVAL 27 HOUR AS deadline FROM ({_CALENDAR} FROM page_views))
SELECT day, deadline, max(ingest_ts) AS last_ingest_ts, count(*) FILTER (ingest_ts > deadline) AS late_rows,
       CASE WHEN count(ts) = 0 THEN 'missing' WHEN late_rows > 0 THEN 'late' ELSE 'on_time' END AS status
FROM days LEFT JOIN page_views USING (day) GROUP BY day, deadline"""
