"""DuckDB reference SQL for the ``drops`` queries."""

from footfall.queries.cleaning_sql import JUDGED, STRIPPED
from footfall.queries.sessions_sql import DAILY_SESSION_RULE, SESSIONS
from footfall.rules import EVENT_FIELDS

_FIELD_VALUES = ", ".join(
    f"max(value ->> '$') FILTER (key = '{name}' AND type = 'VARCHAR') AS {name}"
    for name in EVENT_FIELDS
)

# CTEs that derive "verdicts" (per-line validation results), "silver" and "sessions" from "drop_lines".
LINES = f"""
WITH stripped AS (
    SELECT * REPLACE (trim(line, {STRIPPED}) AS line) FROM drop_lines),
objects AS MATERIALIZED (
    FROM stripped WHERE starts_with(line, '{{') AND json_valid(line)),
entries AS (
    SELECT line_id, day, key, type, value FROM objects, json_each(line)
    QUALIFY row_number() OVER (PARTITION BY line_id, key ORDER BY id DESC) = 1),
raw AS (
    SELECT line_id, day, source_file, {_FIELD_VALUES}, count(*) FILTER (key NOT IN {EVENT_FIELDS}) AS extra_keys
    FROM objects LEFT JOIN entries USING (line_id, day) GROUP BY ALL),
{JUDGED},
verdicts AS (
    SELECT stripped.*,
           CASE WHEN line = '' THEN 'blank' WHEN judged.line_id IS NULL THEN 'invalid_json' ELSE reason END AS reason
    FROM stripped LEFT JOIN judged ON judged.line_id = stripped.line_id),
silver AS (
    FROM judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts, path ORDER BY source_file DESC, line_id DESC) = 1),
events AS (SELECT *, {DAILY_SESSION_RULE} FROM silver),
{SESSIONS}"""

INGEST_BRONZE = f"{LINES} SELECT * EXCLUDE (line_id) FROM raw"

QUARANTINE_STORE = f"{LINES} SELECT day, source_file, reason, line FROM verdicts WHERE reason <> 'blank'"

# The value text is omitted because DuckDB serializes numbers and nested values differently.
GOLD_EXTRA_KEYS = f"""{LINES}
SELECT user_id, ts, path, left(sha1(concat_ws('|', user_id, date, session_idx)), 16) AS session_id, key AS json_key,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type
FROM gold JOIN entries USING (line_id) WHERE key NOT IN {EVENT_FIELDS}"""

DAILY_RUN = f"""{LINES},
intake AS (
    SELECT day, count(*) FILTER (reason = 'invalid_json') AS bad_lines,
           count(*) FILTER (reason NOT IN ('blank', 'invalid_json')) AS rejected_rows,
           rejected_rows + count(*) FILTER (reason IS NULL) AS bronze_rows
    FROM verdicts GROUP BY day)
SELECT day, bad_lines, bronze_rows, rejected_rows, coalesce(sum(pageviews), 0)::bigint AS silver_rows,
       bronze_rows - silver_rows AS lost_rows, count(DISTINCT user_id) AS users, count(user_id) AS sessions,
       coalesce(sum(purchases), 0)::bigint AS purchases,
       if(bronze_rows = 0, 0, 100 * silver_rows / (bronze_rows + bad_lines)) AS coverage_pct
FROM intake LEFT JOIN sessions ON date = day GROUP BY day, bad_lines, bronze_rows, rejected_rows"""

# Daily report metrics. The Markdown is excluded because its layout is unspecified.
REPORT_FIGURES = f"""{LINES},
views AS (
    SELECT day, path, count(*) AS views FROM silver GROUP BY day, path
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, path) <= 10),
top AS (
    SELECT day, string_agg(path || '=' || views, chr(10) ORDER BY views DESC, path) AS pages FROM views GROUP BY day)
SELECT day,
       format('Usuarios únicos {{}}; sesiones {{}}; compras {{}}.',
              count(DISTINCT user_id), count(user_id), coalesce(sum(purchases), 0)) AS headline,
       coalesce(avg(pageviews), 0) AS pages_per_session, coalesce(avg(seconds) / 60, 0) AS session_minutes,
       coalesce(pages, '') AS top_pages
FROM (SELECT DISTINCT day FROM drop_lines) LEFT JOIN top USING (day) LEFT JOIN sessions ON date = day
GROUP BY day, pages"""

# Executive summary findings, excluding the Markdown.
SUMMARY_FINDINGS = f"""{LINES},
days AS (
    SELECT day, 10 * count(*) FILTER (reason <> 'blank') > count(*) FILTER (reason IS DISTINCT FROM 'blank') AS alert
    FROM verdicts GROUP BY day),
totals AS (
    SELECT day, alert, count(*) FILTER (date = day) AS now, count(*) FILTER (date < day) AS before,
           100 * (nullif(now, 0) - before) / nullif(before, 0) AS change_pct
    FROM days LEFT JOIN sessions ON date IN (day, day - 1) GROUP BY day, alert),
moves AS (
    SELECT day, device_first, sum(if(date = day, 1, -1))::bigint AS moved
    FROM totals JOIN sessions ON date IN (day, day - 1) WHERE change_pct <> 0 GROUP BY day, device_first, change_pct
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY moved * sign(change_pct) DESC, device_first) = 1),
leaks AS (
    SELECT date AS day, steps_reached + 1 AS leak_step FROM sessions
    WHERE steps_reached < 4 GROUP BY date, steps_reached
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, steps_reached) = 1),
reasons AS (
    SELECT day, reason FROM verdicts WHERE reason <> 'blank' GROUP BY day, reason
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, reason) = 1)
SELECT day, now AS sessions, change_pct, device_first AS driver_device, moved AS driver_change, leak_step,
       reason AS top_reason, alert
FROM totals LEFT JOIN moves USING (day) LEFT JOIN leaks USING (day) LEFT JOIN reasons USING (day)"""
