"""DuckDB SQL reference queries for ``sessions``.

The implementation is deliberately simple: one window per user, and a regular expression over each session's
funnel steps encoded as the letters R, P, C and K.
"""

# CTEs that derive "gold" and "sessions" from "events". Besides the five event fields, "events" must provide
# "timeout_min" and "stretch", a partition key that sessions cannot span.
SESSIONS = """
gaps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER in_order AS gap_us,
           coalesce(gap_us > timeout_min * 60000000, true) AS is_new_session
    FROM events WINDOW in_order AS (PARTITION BY timeout_min, user_id, stretch ORDER BY ts, path)),
gold AS (
    SELECT *, ts::date AS date,
           count(*) FILTER (is_new_session) OVER (PARTITION BY timeout_min, user_id, stretch ORDER BY ts, path)
               AS session_idx,
           CASE path WHEN '/' THEN 'R' WHEN '/productos' THEN 'P' WHEN '/carrito' THEN 'C'
                     WHEN '/checkout' THEN 'K' ELSE '' END AS letter
    FROM gaps),
spelled AS (
    SELECT timeout_min, user_id, stretch, min(date) AS date, session_idx, min(ts) AS start_ts, max(ts) AS end_ts,
           count(*) AS pageviews, list(path ORDER BY ts, path) AS paths,
           first(device ORDER BY ts, path) FILTER (device IS NOT NULL) AS device_first,
           first(referrer ORDER BY ts, path) AS entry_referrer, string_agg(letter, '' ORDER BY ts, path) AS word
    FROM gold GROUP BY timeout_min, user_id, stretch, session_idx),
sessions AS (
    SELECT *, left(sha1(concat_ws('|', user_id, date, session_idx)), 16) AS session_id,
           (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS seconds,
           (CASE WHEN strpos(word, 'R') = 0 THEN 0 WHEN strpos(word, 'P') < strpos(word, 'R') THEN 1
                 WHEN strpos(word, 'C') < strpos(word, 'P') THEN 2
                 WHEN strpos(word, 'K') < strpos(word, 'C') THEN 3 ELSE 4 END)::bigint AS steps_reached,
           len(regexp_extract_all(regexp_extract(word, 'R.*'), 'P[^RC]*C[^RK]*K')) AS purchases
    FROM spelled)"""

DAILY_SESSION_RULE = "30::bigint AS timeout_min, ts::date AS stretch"

_VIEWS = f"WITH events AS (SELECT *, {DAILY_SESSION_RULE} FROM page_views), {SESSIONS}"

_RATES = """
    if(step_no = 0, 1, coalesce(sessions / nullif(lag(sessions) OVER steps, 0), 0)) AS rate_step,
    if(step_no = 0, 1, coalesce(sessions / nullif(first(sessions) OVER steps, 0), 0)) AS rate_overall"""

BUILD_GOLD = f"""{_VIEWS}
SELECT user_id, ts, path, referrer, device, date, gap_us / 6e7 AS gap_min, is_new_session, session_idx,
       left(sha1(concat_ws('|', user_id, date, session_idx)), 16) AS session_id
FROM gold"""

SESSION_SUMMARY = f"""{_VIEWS}
SELECT user_id, date, session_idx, session_id, start_ts, end_ts, pageviews, device_first,
       seconds AS session_duration_sec
FROM sessions"""

SESSION_FUNNEL = f"""{_VIEWS}
SELECT user_id, date, session_idx, steps_reached > 0 AS saw_root, steps_reached > 1 AS saw_productos_after_root,
       steps_reached > 2 AS saw_carrito_after_productos, steps_reached > 3 AS saw_checkout_after_carrito,
       purchases AS purchases_in_session
FROM sessions"""

SESSION_PATHS = f"""{_VIEWS}
SELECT user_id, date, session_idx, array_to_string(paths, ' > ') AS journey, paths[1] AS entry_path,
       paths[-1] AS exit_path, pageviews
FROM sessions"""

JOURNEY_PARTS = f"""{_VIEWS}
SELECT user_id, date, session_idx, skipped // 100 + 1 AS part_no,
       array_to_string(paths[skipped + 1 : skipped + 100], ' > ') AS journey,
       least(100, len(paths) - skipped) AS pageviews, (len(paths) + 99) // 100 AS parts
FROM sessions, unnest(range(0, len(paths), 100)) AS cuts(skipped)"""

CONSOLIDATE_DAYS = f"""
WITH marked AS (
    SELECT *, ingest_ts > ts::date + INTERVAL 27 HOURS AS is_late FROM page_views),
events AS (
    SELECT marked.*, 30::bigint AS timeout_min, {{'date': ts::date, 'is_final': is_final}} AS stretch
    FROM marked, unnest([false, true]) AS passes(is_final) WHERE is_final OR NOT is_late),
{SESSIONS},
changes AS (
    SELECT date, count(*) FILTER (is_late) AS late_rows, count(*) AS gold_rows, count(*) FILTER (moved) AS moved_events
    FROM (SELECT date, is_late, min(session_idx) <> max(session_idx) AS moved
          FROM gold GROUP BY date, is_late, user_id, ts, path)
    GROUP BY date)
SELECT changes.*, late_rows > 0 AS rebuilt,
       count(*) FILTER (NOT stretch.is_final) AS sessions_before, count(*) FILTER (stretch.is_final) AS sessions,
       sum(if(stretch.is_final, 0, purchases))::bigint AS purchases_before,
       sum(if(stretch.is_final, purchases, 0))::bigint AS purchases
FROM changes JOIN sessions USING (date) GROUP BY ALL"""

SESSIONS_ACROSS_MIDNIGHT = f"""
WITH events AS (SELECT *, 30::bigint AS timeout_min, 0 AS stretch FROM page_views), {SESSIONS}
SELECT user_id, session_idx, date, session_id, start_ts, end_ts, pageviews, purchases FROM sessions"""

USERS_STATS = f"""{_VIEWS},
totals AS (
    SELECT user_id, count(*) AS sessions, sum(purchases)::bigint AS purchases,
           avg(seconds) AS avg_session_duration_sec, sum(pageviews)::bigint AS events
    FROM sessions GROUP BY user_id)
SELECT *, row_number() OVER (ORDER BY purchases DESC, sessions DESC, events DESC, user_id) AS user_rank FROM totals"""

TOP_PATHS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, path) AS rank, path, count(*) AS views
FROM page_views GROUP BY path ORDER BY rank LIMIT 10"""

DEVICE_USAGE = """
SELECT device, count(*) AS events, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM page_views WHERE device IS NOT NULL GROUP BY device"""

SESSIONS_PER_DAY = (
    f"{_VIEWS} SELECT date, count(*) AS sessions FROM sessions GROUP BY date"
)

PURCHASE_FUNNEL = f"""{_VIEWS},
counts AS (
    SELECT step_no::bigint AS step_no, step, (SELECT count(*) FROM sessions WHERE steps_reached >= step_no) AS sessions
    FROM (VALUES (0, 'Sesiones'), (1, '→ con ''/'''), (2, '→ luego ''/productos'''), (3, '→ luego ''/carrito'''),
                 (4, '→ luego ''/checkout'' (compra)')) AS labels(step_no, step))
SELECT *, {_RATES} FROM counts WINDOW steps AS (ORDER BY step_no)"""

PUBLISH_MARTS = " UNION ALL ".join(
    f"SELECT '{mart}' AS mart, count(*) AS row_count, coalesce(sum({column}), 0)::bigint AS total FROM ({sql}) AS rows"
    for mart, column, sql in (
        ("sessions", "pageviews", SESSION_SUMMARY),
        ("users_stats", "purchases", USERS_STATS),
        ("top_paths", "views", TOP_PATHS),
        ("device_usage", "events", DEVICE_USAGE),
        ("sessions_per_day", "sessions", SESSIONS_PER_DAY),
        ("funnel", "sessions", PURCHASE_FUNNEL),
    )
)

DAILY_KPIS = f"""{_VIEWS}
SELECT date, count(DISTINCT user_id) AS users, count(*) AS sessions, sum(purchases)::bigint AS purchases,
       sum(pageviews)::bigint AS events, avg(pageviews) AS pages_per_session, avg(seconds) / 60 AS session_minutes
FROM sessions GROUP BY date"""

PERIOD_KPIS = f"""{_VIEWS}
SELECT count(DISTINCT user_id) AS users, count(*) AS sessions, coalesce(sum(purchases), 0)::bigint AS purchases,
       coalesce(sum(pageviews), 0)::bigint AS events, coalesce(avg(pageviews), 0) AS pages_per_session,
       coalesce(avg(seconds) / 60, 0) AS session_minutes
FROM sessions"""

KPI_CHANGE = f"""
WITH figures AS (
    SELECT date, unnest(['users', 'sessions', 'purchases', 'pages_per_session', 'session_minutes']) AS kpi,
           unnest([users, sessions, purchases, pages_per_session, session_minutes]) AS value
    FROM ({DAILY_KPIS}))
SELECT today.*, before.value AS previous_value,
       100 * (today.value - before.value) / nullif(before.value, 0) AS change_pct
FROM figures today LEFT JOIN figures before ON before.kpi = today.kpi AND before.date = today.date - 1"""

FUNNEL_BY_DEVICE = f"""{_VIEWS},
segments AS (SELECT unnest([coalesce(device_first, '(none)'), '(all)']) AS segment, steps_reached FROM sessions),
counts AS (
    SELECT segment, step_no, count(*) FILTER (steps_reached >= step_no) AS sessions
    FROM (SELECT *, unnest(range(5)) AS step_no FROM segments) GROUP BY ALL)
SELECT *, {_RATES} FROM counts WINDOW steps AS (PARTITION BY segment ORDER BY step_no)"""

FUNNEL_BY_SOURCE = f"""{_VIEWS},
counts AS (
    SELECT date,
           CASE WHEN entry_referrer IN ('direct', 'google', 'facebook') THEN entry_referrer
                WHEN entry_referrer IS NULL THEN 'unknown' ELSE 'other' END AS source,
           count(*) AS sessions, count(*) FILTER (steps_reached > 2) AS reached_carrito,
           count(*) FILTER (steps_reached > 3) AS reached_checkout, sum(purchases)::bigint AS purchases
    FROM sessions GROUP BY ALL)
SELECT *, reached_checkout / sessions AS conversion, sessions / sum(sessions) OVER (PARTITION BY date) AS session_share
FROM counts"""

CUSTOM_FUNNELS = f"""{_VIEWS},
listed AS (SELECT funnel_name, steps, unnest(generate_series(1, len(steps))) AS step_no FROM funnel_specs),
counts AS (
    SELECT funnel_name, step_no, steps[step_no] AS path, (SELECT count(*) FROM sessions) AS everyone,
           (SELECT count(*) FROM sessions WHERE list_bool_and([
                coalesce(steps[i] IS NOT NULL
                         AND list_position(paths, steps[i]) > if(i = 1, 0, list_position(paths, steps[i - 1])), false)
                FOR i IN generate_series(1, step_no)])) AS sessions
    FROM listed)
SELECT funnel_name, step_no, path, sessions,
       coalesce(sessions / nullif(coalesce(lag(sessions) OVER steps, everyone), 0), 0) AS rate_step,
       coalesce(sessions / nullif(everyone, 0), 0) AS rate_overall
FROM counts WINDOW steps AS (PARTITION BY funnel_name ORDER BY step_no)"""

FUNNEL_EXIT_PAGES = f"""{_VIEWS},
counts AS (
    SELECT steps_reached, paths[-1] AS exit_path, count(*) AS sessions FROM sessions WHERE steps_reached < 4
    GROUP BY ALL)
SELECT steps_reached, row_number() OVER (PARTITION BY steps_reached ORDER BY sessions DESC, exit_path) AS rank,
       exit_path, sessions, sessions / sum(sessions) OVER (PARTITION BY steps_reached) AS share
FROM counts QUALIFY rank <= 10"""

LANDING_PAGES = f"""{_VIEWS}
SELECT paths[1] AS entry_path, count(*) AS sessions, avg((pageviews = 1)::int) AS bounce_rate,
       avg((purchases > 0)::int) AS purchase_rate
FROM sessions GROUP BY ALL"""

WEEKLY_RETENTION = """
WITH visits AS (SELECT DISTINCT user_id, date_trunc('week', ts)::date AS week FROM page_views),
firsts AS (
    SELECT user_id, min(week) AS cohort, count(*) OVER (PARTITION BY min(week)) AS size FROM visits GROUP BY user_id)
SELECT cohort, (week - cohort) // 7 AS weeks_later, count(*) AS users, count(*) / any_value(size) AS retention
FROM visits JOIN firsts USING (user_id) GROUP BY cohort, week"""

TIMEOUT_SENSITIVITY = f"""
WITH timeouts AS (SELECT unnest([5, 15, 30, 60, 120])::bigint AS timeout_min),
events AS (SELECT *, unnest((SELECT list(timeout_min) FROM timeouts)) AS timeout_min, ts::date AS stretch
           FROM page_views), {SESSIONS}
SELECT timeout_min, count(user_id) AS sessions, count(*) FILTER (steps_reached = 4) AS reached_checkout,
       coalesce(sum(purchases), 0)::bigint AS purchases, coalesce(avg(pageviews), 0) AS pages_per_session,
       coalesce(avg(seconds) / 60, 0) AS session_minutes
FROM timeouts LEFT JOIN sessions USING (timeout_min) GROUP BY timeout_min"""

CHECKOUT_GAP = f"""{_VIEWS},
counted AS (SELECT *, purchases AS passes, len(regexp_extract_all(word, 'K')) AS checkouts FROM sessions)
SELECT date, sum(checkouts)::bigint AS checkout_views, sum(passes)::bigint AS purchases,
       sum(checkouts - passes)::bigint AS uncounted_checkouts, count(*) FILTER (steps_reached = 4) AS funnel_sessions,
       count(*) FILTER (passes > 0 AND steps_reached < 4) AS bought_without_flag,
       count(*) FILTER (passes = 0 AND steps_reached = 4) AS flag_without_purchase
FROM counted GROUP BY date"""

TRAFFIC_PEAKS = f"""{_VIEWS},
grid AS (SELECT date, unnest(range(24)) AS hour FROM (SELECT DISTINCT date FROM sessions)),
counts AS (
    SELECT date, hour, count(user_id) AS sessions, count(*) FILTER (entry_referrer = 'facebook') AS social_sessions
    FROM grid LEFT JOIN (SELECT *, hour(start_ts) AS hour FROM sessions) USING (date, hour) GROUP BY ALL)
SELECT *, median(sessions) OVER (PARTITION BY hour) AS baseline, sessions > 2 * baseline AS is_peak FROM counts"""

PAGE_TRANSITIONS = f"""{_VIEWS},
steps AS (
    SELECT path, lead(path, 1, '(exit)') OVER visit AS next_path,
           (lead(epoch_us(ts)) OVER visit - epoch_us(ts)) / 1e6 AS seconds
    FROM gold WINDOW visit AS (PARTITION BY user_id, date, session_idx ORDER BY ts, path))
SELECT path, next_path, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY path) AS share,
       avg(seconds) AS mean_seconds
FROM steps GROUP BY path, next_path"""

TOP_JOURNEYS = f"""{_VIEWS},
counts AS (
    SELECT purchases > 0 AS bought, array_to_string(paths, ' > ') AS journey, count(*) AS sessions,
           count(DISTINCT user_id) AS users
    FROM sessions GROUP BY ALL)
SELECT bought, row_number() OVER (PARTITION BY bought ORDER BY sessions DESC, journey) AS rank, journey, sessions,
       users, sessions / sum(sessions) OVER (PARTITION BY bought) AS share
FROM counts QUALIFY rank <= 10"""
