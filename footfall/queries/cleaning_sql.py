"""DuckDB reference SQL for the ``cleaning`` queries. All SQL here assumes the session time zone is UTC."""

from footfall.functions.text import WHITE_SPACE

STRIPPED = f"'{WHITE_SPACE}'"

# CTEs that normalize and validate a "raw" table (the five event fields and "day"), producing "judged".
JUDGED = rf"""
lowered AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(ts, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?')
             THEN try_cast(ts AS timestamptz) END AS ts,
        lower(trim(user_id, {STRIPPED})) AS user_id,
        regexp_replace(split_part(lower(trim(path, {STRIPPED})), '?', 1), '/+', '/', 'g') AS path,
        regexp_replace(split_part(lower(trim(referrer, {STRIPPED})), '?', 1), '/+', '/', 'g') AS referrer,
        lower(trim(device, {STRIPPED})) AS device)
    FROM raw),
normalised AS (
    SELECT * REPLACE (
        nullif(user_id, '') AS user_id,
        '/' || ltrim(nullif(path, ''), '/') AS path,
        CASE WHEN referrer IN ('direct', 'google', 'facebook') THEN referrer
             WHEN referrer NOT IN ('', '(not set)') THEN '/' || ltrim(referrer, '/') END AS referrer,
        CASE WHEN device IN ('mobile', 'desktop', 'tablet') THEN device END AS device)
    FROM lowered),
judged AS (
    SELECT *, CASE WHEN ts IS NULL THEN 'ts' WHEN user_id IS NULL THEN 'user_id' WHEN path IS NULL THEN 'path'
                   WHEN referrer IS NULL THEN 'referrer' WHEN device IS NULL THEN 'device'
                   WHEN ts::date <> day THEN 'outside_day' END AS reason
    FROM normalised)"""

_BRONZE = f"""
WITH raw AS (FROM bronze_events), {JUDGED},
silver AS (
    FROM judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts, path ORDER BY ingest_ts DESC, row_id DESC) = 1)"""

NORMALIZE_EVENTS = (
    f"{_BRONZE} SELECT row_id, ts, user_id, path, referrer, device FROM judged"
)

VALIDATE_EVENTS = (
    f"{_BRONZE} SELECT row_id, day, reason IS NULL AS is_valid, reason FROM judged"
)

STRICT_URL_REJECTS = f"""{_BRONZE},
strict AS (
    SELECT row_id, reason AS default_reason, raw.path, raw.referrer,
           CASE WHEN reason IN ('ts', 'user_id', 'path') THEN reason
                WHEN regexp_matches(lower(trim(raw.path, {STRIPPED})), '^(https?|file)://') THEN 'path'
                WHEN regexp_matches(lower(trim(raw.referrer, {STRIPPED})), '^(https?|file)://') THEN 'referrer'
                ELSE reason END AS strict_reason
    FROM judged JOIN raw USING (row_id))
SELECT row_id, default_reason, strict_reason, if(strict_reason = 'path', path, referrer) AS raw_value
FROM strict WHERE strict_reason IS DISTINCT FROM default_reason"""

DEDUPE_FIRST = f"""{_BRONZE}
SELECT user_id, ts, path, row_id, referrer, device, count(*) OVER (PARTITION BY user_id, ts, path) - 1 AS dropped
FROM judged WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY user_id, ts, path ORDER BY ingest_ts, row_id) = 1"""

DEDUPE_LAST = """
SELECT user_id, ts, path, arrival_id, referrer, device, ingest_ts,
       count(DISTINCT arrival_id) OVER event AS versions,
       count(DISTINCT [referrer, device]) OVER event > 1 AS conflicting
FROM view_batches WINDOW event AS (PARTITION BY user_id, ts, path)
QUALIFY row_number() OVER (PARTITION BY user_id, ts, path ORDER BY ingest_ts DESC, arrival_id DESC) = 1"""

RECOVER_OUTSIDE_DAY = f"""{_BRONZE}
SELECT user_id, ts, path, referrer, device, ts::date AS date, day AS drop_day, day - ts::date AS days_late
FROM judged ANTI JOIN silver USING (user_id, ts, path)
WHERE reason = 'outside_day' AND ts::date BETWEEN (SELECT min(day) FROM raw) AND (SELECT max(day) FROM raw)
QUALIFY row_number() OVER (PARTITION BY user_id, ts, path ORDER BY ingest_ts DESC, row_id DESC) = 1"""

CLEAN_TO_SILVER = f"""{_BRONZE}
SELECT user_id, ts, path, referrer, device, ts::date AS date, source_file, ingest_ts, batch_id FROM silver"""

RECONCILE_COUNTS = f"""{_BRONZE},
counts AS (
    SELECT day, count(*) AS bronze_rows, count(reason) AS rejected_rows,
           count(DISTINCT (user_id, ts, path)) FILTER (reason IS NULL) AS silver_rows
    FROM judged GROUP BY day)
SELECT day, bronze_rows, rejected_rows, bronze_rows - rejected_rows - silver_rows AS duplicate_rows, silver_rows,
       0::bigint AS difference, true AS balanced
FROM counts"""

UPSERT_VIEWS = """
SELECT user_id, ts, path, referrer, device, ts::date AS date, source_file, ingest_ts, batch_id
FROM (FROM page_views UNION ALL BY NAME FROM view_batches)
QUALIFY row_number() OVER (PARTITION BY user_id, ts, path ORDER BY ingest_ts DESC, arrival_id DESC NULLS LAST) = 1"""
