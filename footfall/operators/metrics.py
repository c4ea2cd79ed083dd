"""Traffic metrics over events and sessions. ``by`` adds grouping columns, so one job can report on multiple days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    expr,
    floor,
    median,
    trunc,
    unix_date,
)

from footfall.functions.ratios import percent
from footfall.functions.times import HOUR_MICROS, event_date, micros_of_day
from footfall.operators.ranking import rank_all, top_k
from footfall.operators.sessions import build_sessions_per_timeout
from footfall.rules import SessionRules
from footfall.runtime import create_values_df

COMPARED_KPIS = (
    "users",
    "sessions",
    "purchases",
    "pages_per_session",
    "session_minutes",
)


def compute_user_totals(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute session, purchase and event counts and mean session duration per user."""
    return sessions.groupBy(*by, "user_id").agg(
        expr("count(*) AS sessions"),
        expr("sum(purchases_in_session) AS purchases"),
        expr("avg(session_duration_sec) AS avg_session_duration_sec"),
        expr("sum(pageviews) AS events"),
    )


def compute_user_stats(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``compute_user_totals`` with a ``user_rank`` ordered by purchases, then sessions, then events."""
    order_by = [desc("purchases"), desc("sessions"), desc("events"), "user_id"]
    return rank_all(compute_user_totals(sessions, by), order_by, by, name="user_rank")


def get_top_paths(events: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` most viewed pages, breaking ties by path."""
    view_counts = events.groupBy(*by, "path").agg(expr("count(*) AS views"))
    return top_k(view_counts, k, [desc("views"), "path"], by).select(
        *by, "rank", "path", "views"
    )


def compute_device_usage(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the event count and share per non-null device. The window only processes one row per device."""
    counts = (
        events.filter("device IS NOT NULL")
        .groupBy(*by, "device")
        .agg(expr("count(*) AS events"))
    )
    return counts.withColumn(
        "share_pct", percent("events", F.sum("events").over(Window.partitionBy(*by)))
    )


def count_sessions_per_day(sessions: DataFrame) -> DataFrame:
    """Count sessions per date."""
    return sessions.groupBy("date").agg(expr("count(*) AS sessions"))


def compute_kpis(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact headline KPIs, which are zero when there are no sessions."""
    return sessions.groupBy(*by).agg(
        expr("count(DISTINCT user_id) AS users"),
        expr("count(*) AS sessions"),
        expr("nvl(sum(purchases_in_session), 0) AS purchases"),
        expr("nvl(sum(pageviews), 0) AS events"),
        *_session_mean_columns(),
    )


def compute_daily_kpi_change(
    daily_kpis: DataFrame, kpi_names: Sequence[str] = COMPARED_KPIS
) -> DataFrame:
    """Compute each KPI's day-over-day change. The change is null if the previous calendar day is missing."""
    kpi_values = daily_kpis.unpivot(
        "date", [col(name).cast("double") for name in kpi_names], "kpi", "value"
    )
    previous_day_window = (
        Window.partitionBy("kpi").orderBy(unix_date("date")).rangeBetween(-1, -1)
    )
    with_previous = kpi_values.withColumn(
        "previous_value", F.max("value").over(previous_day_window)
    )
    return with_previous.withColumn(
        "change_pct", expr("try_divide(100 * (value - previous_value), previous_value)")
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute active users and retention by ``cohort`` (the Monday of a user's first week) and ``weeks_later``."""
    week_start = trunc(event_date("ts"), "week")
    users = events.groupBy("user_id").agg(
        F.min(week_start).alias("cohort"), collect_set(week_start).alias("weeks")
    )
    active_weeks = users.selectExpr("cohort", "explode(weeks) AS week")
    counts = active_weeks.groupBy(
        "cohort", expr("datediff(week, cohort) div 7 AS weeks_later")
    ).agg(expr("count(*) AS users"))
    return counts.selectExpr(
        "*", "users / max(users) OVER (PARTITION BY cohort) AS retention"
    )


def compute_timeout_sensitivity(
    events: DataFrame,
    timeouts: Sequence[int] = (5, 15, 30, 60, 120),
    rules: SessionRules = SessionRules(),
) -> DataFrame:
    """Compute session counts, conversions and mean session size for each timeout, given in minutes."""
    metrics = (
        build_sessions_per_timeout(events, timeouts, rules)
        .groupBy("timeout_min")
        .agg(
            expr("count(*) AS sessions"),
            expr(
                f"count_if(steps_reached = {len(rules.steps)}) AS `reached_{rules.step_names[-1]}`"
            ),
            expr("sum(purchases_in_session) AS purchases"),
            *_session_mean_columns(),
        )
    )
    requested_timeouts = create_values_df(
        events.sparkSession, "timeout_min", "long", timeouts
    )
    return requested_timeouts.join(metrics, "timeout_min", "left").fillna(0)


def detect_traffic_peaks(
    sessions: DataFrame,
    factor: float = 2,
    social_referrers: Sequence[str] = ("facebook",),
) -> DataFrame:
    """Count new sessions per date and hour, flagging counts above ``factor`` times that hour's median."""
    counts = sessions.groupBy(
        "date", floor(micros_of_day("start_ts") / HOUR_MICROS).alias("hour")
    ).agg(
        expr("count(*) AS sessions"),
        count_if(col("entry_referrer").isin(*social_referrers)).alias("social"),
    )
    counts_by_date = counts.groupBy("date").agg(
        expr(
            "map_from_entries(collect_list(struct(hour, struct(sessions, social)))) AS hours"
        )
    )
    hourly_grid = counts_by_date.selectExpr(
        "*", "explode(sequence(0L, 23L)) AS hour"
    ).selectExpr(
        "date",
        "hour",
        "nvl(hours[hour].sessions, 0) AS sessions",
        "nvl(hours[hour].social, 0) AS social_sessions",
    )
    with_baseline = hourly_grid.withColumn(
        "baseline", median("sessions").over(Window.partitionBy("hour"))
    )
    return with_baseline.withColumn(
        "is_peak", col("sessions") > col("baseline") * factor
    )


def _session_mean_columns() -> list[Column]:
    return [
        expr("nvl(avg(pageviews), 0) AS pages_per_session"),
        expr("nvl(avg(session_duration_sec) / 60, 0) AS session_minutes"),
    ]
