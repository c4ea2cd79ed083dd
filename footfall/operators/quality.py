"""Data-quality checks. Each first aggregates its input to one row per day or per file."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, sequence

from footfall.functions.ratios import exceeds_percent, percent
from footfall.functions.times import day_start, event_date
from footfall.operators.cleaning import BLANK, filter_quarantined_rows
from footfall.operators.parsing import INVALID_JSON
from footfall.rules import EVENT_KEY
from footfall.runtime import materialize

QUARANTINE_LIMIT_PCT = 10

# SQL predicates that select the validated lines included in each count.
LINE_COUNT_PREDICATES = {
    "lines": f"reason IS DISTINCT FROM '{BLANK}'",
    "quarantined": f"reason != '{BLANK}'",
    "bad_lines": f"reason = '{INVALID_JSON}'",
}


def count_lines(validated: DataFrame, by: Sequence[str] = ("day",)) -> DataFrame:
    """Count the non-blank ``lines`` in validation output and, among them, the ``quarantined`` and ``bad_lines``."""
    return validated.groupBy(*by).agg(
        *(
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in LINE_COUNT_PREDICATES.items()
        )
    )


def quarantine_alert(
    validated: DataFrame, limit_pct: float = QUARANTINE_LIMIT_PCT
) -> DataFrame:
    """Compute the daily percentage of quarantined lines and flag days above ``limit_pct``."""
    return (
        count_lines(validated)
        .drop("bad_lines")
        .withColumns(
            {
                "quarantine_pct": percent("quarantined", "lines"),
                "alert": exceeds_percent("quarantined", "lines", limit_pct),
            }
        )
    )


def count_quarantine_reasons(validated: DataFrame) -> DataFrame:
    """Count quarantined lines per day and reason, from validation output or the quarantine table."""
    counts = (
        filter_quarantined_rows(validated)
        .groupBy("day", "reason")
        .agg(expr("count(*) AS lines"))
    )
    return counts.selectExpr("*", "lines / sum(lines) OVER (PARTITION BY day) AS share")


def build_file_lineage(validated: DataFrame) -> DataFrame:
    """Count each source file's lines by outcome: blank, malformed, rejected, superseded or kept in silver.

    Per-file counts and event deduplication share a single pass over the lines. Each line is counted under its
    file and reason, and valid lines are also grouped by event key to find which file's record is retained.
    """
    event_key = f"struct({', '.join(EVENT_KEY)})"
    exploded = validated.selectExpr(
        "*", "explode(if(reason IS NULL, array(false, true), array(false))) AS competes"
    )
    aggregated = exploded.groupBy(
        "day",
        "reason",
        expr("if(competes, NULL, source_file) AS own_file"),
        expr(f"if(competes, {event_key}, NULL) AS event"),
    ).agg(
        expr("max(source_file) AS source_file"), expr("count_if(NOT competes) AS lines")
    )

    def sum_lines_if(condition: str) -> str:
        return f"sum(if({condition}, lines, 0))"

    return aggregated.groupBy("day", "source_file").agg(
        F.sum("lines").alias("lines"),
        expr(sum_lines_if(f"reason = '{BLANK}'")).alias("blank_lines"),
        expr(sum_lines_if(f"reason = '{INVALID_JSON}'")).alias("bad_lines"),
        expr(sum_lines_if(f"reason NOT IN ('{BLANK}', '{INVALID_JSON}')")).alias(
            "rejected_rows"
        ),
        expr(f"{sum_lines_if('reason IS NULL')} - count(event) AS superseded_rows"),
        expr("count(event) AS silver_rows"),
        expr("min(event.ts) AS first_ts"),
        expr("max(event.ts) AS last_ts"),
    )


def count_delivery_outcomes(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count stored rows per day, ``delivery`` and ``outcome`` (``silver`` or a quarantine reason)."""
    silver_outcomes = silver.selectExpr(
        "date AS day", "delivery", "'silver' AS outcome"
    )
    outcomes = silver_outcomes.union(quarantine.select("day", "delivery", "reason"))
    return outcomes.groupBy(*outcomes.columns).agg(expr("count(*) AS row_count"))


def with_coverage_metrics(counts: DataFrame) -> DataFrame:
    """Add per-layer row counts and silver coverage to ``count_lines`` output that also has ``silver_rows``."""
    return counts.withColumns(
        {
            "bronze_rows": expr("lines - bad_lines"),
            "rejected_rows": expr("quarantined - bad_lines"),
            "lost_rows": expr("lines - bad_lines - silver_rows"),
            "coverage_pct": percent("silver_rows", "lines"),
        }
    )


def reconcile_counts(
    validated: DataFrame, quarantine: DataFrame, silver: DataFrame
) -> DataFrame:
    """Check per day that the stored silver row count equals bronze minus stored rejects minus duplicates.

    Duplicates are counted from the input, so a row lost or duplicated downstream shows up as a difference.
    """
    valid_event_key = f"if(reason IS NULL, struct({', '.join(EVENT_KEY)}), NULL)"
    bronze_counts = validated.groupBy("day").agg(
        expr("count(*) AS bronze_rows"),
        expr(
            f"count_if(reason IS NULL) - count(DISTINCT {valid_event_key}) AS duplicate_rows"
        ),
    )
    rejected_counts = quarantine.groupBy("day").agg(expr("count(*) AS rejected_rows"))
    counts = (
        bronze_counts.join(rejected_counts, "day", "left")
        .join(_count_silver_rows(silver), "day", "left")
        .fillna(0)
    )
    return counts.selectExpr(
        "day",
        "bronze_rows",
        "rejected_rows",
        "duplicate_rows",
        "silver_rows",
        "bronze_rows - rejected_rows - duplicate_rows - silver_rows AS difference",
        "difference = 0 AS balanced",
    )


def check_dates(events: DataFrame) -> DataFrame:
    """For each stored ``day``, count the events whose timestamp falls before or after that day."""
    with_event_date = events.withColumn("event_date", event_date("ts"))
    return with_event_date.groupBy("day").agg(
        expr("count(*) AS events"),
        expr("count_if(event_date < day) AS before_day"),
        expr("count_if(event_date > day) AS after_day"),
        expr("bool_and(event_date = day) AS ok"),
        expr("min(ts) AS min_ts"),
        expr("max(ts) AS max_ts"),
    )


def check_drop_health(
    files: DataFrame,
    first: date | None = None,
    last: date | None = None,
    factor: float = 2,
) -> DataFrame:
    """Flag days whose file drop is missing, or more than ``factor`` times smaller or larger than the median.

    ``files`` has ``day, source_file, size_bytes`` and may contain multiple rows per file. The date range defaults
    to the days from the first drop to the last.
    """
    daily_sizes = files.groupBy("day").agg(
        expr("count(DISTINCT source_file) AS files"),
        expr("sum(size_bytes) AS size_bytes"),
    )
    with_median = _fill_missing_days(daily_sizes, first, last).selectExpr(
        "*", "median(size_bytes) OVER () AS median_bytes"
    )
    status = f"""
        CASE WHEN files = 0 THEN 'missing'
             WHEN size_bytes * {factor} < median_bytes THEN 'small'
             WHEN size_bytes > median_bytes * {factor} THEN 'large'
             ELSE 'ok'
        END"""
    return with_median.fillna(0, ["files", "size_bytes"]).withColumn(
        "status", expr(status)
    )


def check_freshness(events: DataFrame, grace_hours: int = 3) -> DataFrame:
    """Check whether each stored ``day`` was fully loaded within ``grace_hours`` of its end."""
    deadline = day_start("day", plus_hours=24 + grace_hours)
    daily_loads = events.groupBy("day").agg(
        F.max("ingest_ts").alias("last_ingest_ts"),
        count_if(col("ingest_ts") > deadline).alias("late"),
    )
    return _fill_missing_days(daily_loads).select(
        "day",
        deadline.alias("deadline"),
        "last_ingest_ts",
        expr("nvl(late, 0) AS late_rows"),
        expr(
            "CASE WHEN late IS NULL THEN 'missing' WHEN late > 0 THEN 'late' ELSE 'on_time' END AS status"
        ),
    )


def _count_silver_rows(silver: DataFrame) -> DataFrame:
    return silver.groupBy(expr("date AS day")).agg(expr("count(*) AS silver_rows"))


def _fill_missing_days(
    daily_stats: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Add a row of nulls for each missing date in a table with one row per day."""
    daily_stats = materialize(daily_stats)
    date_range = sequence(
        coalesce(lit(first), F.min("day")), coalesce(lit(last), F.max("day"))
    )
    return (
        daily_stats.agg(date_range.alias("days"))
        .selectExpr("explode(days) AS day")
        .join(daily_stats, "day", "left")
    )
