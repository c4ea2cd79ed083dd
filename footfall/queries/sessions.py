"""Session, funnel and traffic queries over ``page_views``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from footfall.functions.times import day_start, event_date
from footfall.operators import dedupe, funnels, journeys, metrics, sessions
from footfall.plans import marts, stages
from footfall.plans.consolidation import consolidate
from footfall.plans.daily import Warehouse
from footfall.rules import (
    EVENT_KEY,
    LINE_METADATA_FIELDS,
    LINEAGE_FIELDS,
    SESSION_KEY,
    SessionRules,
)
from footfall.runtime import materialize, scratch_folder, temporary_tables
from footfall.sources.events import EventLayer, gold_layer
from footfall.sources.layers import Layer
from footfall.sources.tables import read_table

# The column to sum for each mart's control total.
_MART_TOTALS = {
    "sessions": "pageviews",
    "users_stats": "purchases",
    "top_paths": "views",
    "device_usage": "events",
    "sessions_per_day": "sessions",
    "funnel": "sessions",
}


def build_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize the page views, write them to gold, and return the gold table."""
    return (
        _write_gold_layer(spark, tables)
        .read(spark)
        .drop(*LINEAGE_FIELDS, *LINE_METADATA_FIELDS)
    )


def publish_marts(spark: SparkSession, tables: str) -> DataFrame:
    """Write gold and its six marts, register the marts as SQL views, and return their row counts and control totals."""
    published_marts = marts.publish_marts(
        _write_gold_layer(spark, tables).read_arranged(spark),
        scratch_folder(spark, "marts"),
    )
    marts.register_views(published_marts)
    control_totals = [
        published_marts[name].selectExpr(
            f"'{name}' AS mart",
            "count(*) AS row_count",
            f"nvl(sum({column}), 0) AS total",
        )
        for name, column in _MART_TOTALS.items()
    ]
    return reduce(DataFrame.unionByName, control_totals)


def consolidate_days(spark: SparkSession, tables: str) -> DataFrame:
    """Consolidate page views ingested by 03:00 the next day, then upsert late-arriving views and consolidate again.

    For each date, return whether it was rebuilt, its metrics before and after, and how many events changed session ID.
    """
    warehouse = Warehouse.under(scratch_folder(spark, "consolidation"))
    views_df = _read_page_views(spark, tables).withColumns(
        {"date": event_date("ts"), "arrival_id": lit(0)}
    )
    is_late = col("ingest_ts") > day_start("date", plus_hours=27)

    def compute_daily_totals(*column_names: str) -> DataFrame:
        sessions_df = Layer(
            f"{warehouse.marts}/sessions",
            "date date, purchases_in_session bigint",
            ("date",),
        ).read(spark)
        return (
            sessions_df.groupBy("date")
            .agg(count("*"), F.sum("purchases_in_session"))
            .toDF("date", *column_names)
        )

    with temporary_tables(spark) as persist_result:
        warehouse.silver.write(views_df.filter(~is_late))
        consolidate(spark, warehouse)
        initial_totals_df = materialize(
            compute_daily_totals("sessions_before", "purchases_before")
        )
        initial_ids_df = materialize(
            warehouse.gold.read(spark).selectExpr(*EVENT_KEY, "session_id AS first_id")
        )

        warehouse.silver.merge(
            views_df.filter(is_late), EVENT_KEY, dedupe.upsert_events
        )
        rebuilt_dates = consolidate(spark, warehouse)
        events_by_date = (
            warehouse.gold.read(spark)
            .join(initial_ids_df, list(EVENT_KEY), "left")
            .groupBy("date")
        )
        counts_df = events_by_date.agg(
            count_if(is_late).alias("late_rows"),
            expr("count(*) AS gold_rows"),
            expr("count_if(first_id != session_id) AS moved_events"),
        )
        comparison_df = (
            counts_df.join(initial_totals_df, "date", "left")
            .join(compute_daily_totals("sessions", "purchases"), "date")
            .fillna(0)
        )
        metric_columns = [
            "sessions_before",
            "purchases_before",
            "gold_rows",
            "sessions",
            "purchases",
            "moved_events",
        ]
        return persist_result(
            comparison_df.select(
                "date",
                "late_rows",
                col("date").isin(rebuilt_dates).alias("rebuilt"),
                *metric_columns,
            )
        )


def session_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return each session's user, start and end times, page view count, first device and duration."""
    return _build_sessions(spark, tables, purchases=False).select(
        *sessions.SUMMARY_COLUMNS
    )


def session_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Return the purchase funnel steps reached and the number of completed purchases for each session."""
    return _build_sessions(spark, tables).select(
        *SESSION_KEY, *SessionRules().flag_names, "purchases_in_session"
    )


def session_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Return each session's pages in the order they were viewed."""
    return journeys.session_paths(_read_page_views(spark, tables))


def session_path_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Split each session's pages into numbered chunks of 100 to bound row size for long sessions."""
    return journeys.journey_parts(_read_page_views(spark, tables))


def sessions_across_midnight(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each user's full history without splitting sessions at midnight."""
    sessions_df = sessions.sessions_across_midnight(_read_page_views(spark, tables))
    return sessions_df.withColumnRenamed("purchases_in_session", "purchases").select(
        "user_id",
        "session_idx",
        "date",
        "session_id",
        "start_ts",
        "end_ts",
        "pageviews",
        "purchases",
    )


def users_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return each user's session, purchase and event counts, with a global rank."""
    return metrics.compute_user_stats(_build_sessions(spark, tables))


def top_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most viewed pages."""
    return metrics.get_top_paths(_read_page_views(spark, tables))


def device_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Return each device's event count and share of all events."""
    return metrics.compute_device_usage(_read_page_views(spark, tables))


def sessions_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Count sessions per date."""
    return metrics.count_sessions_per_day(
        _build_sessions(spark, tables, purchases=False)
    )


def purchase_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count the sessions that reach each purchase funnel step, with step and overall conversion rates."""
    return funnels.build_funnel(_build_sessions(spark, tables, purchases=False))


def daily_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Compute users, sessions, purchases, events, pages per session and session duration for each date."""
    return metrics.compute_kpis(_build_sessions(spark, tables), by=["date"])


def period_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Compute KPIs over the full date range, counting returning users once."""
    return metrics.compute_kpis(_build_sessions(spark, tables))


def kpi_change(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each daily KPI with the previous calendar day."""
    return metrics.compute_daily_kpi_change(daily_kpis(spark, tables))


def funnel_by_device(spark: SparkSession, tables: str) -> DataFrame:
    """Break down the purchase funnel by first device, to show whether mobile has a lower checkout rate."""
    return funnels.build_funnel_by_device(
        _build_sessions(spark, tables, purchases=False)
    )


def funnel_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily sessions and conversion per traffic source, to measure campaign performance."""
    return funnels.build_funnel_by_source(_build_sessions(spark, tables))


def custom_funnels(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate every funnel in ``funnel_specs`` against all sessions."""
    return funnels.evaluate_custom_funnels(
        _read_page_views(spark, tables), read_table(spark, tables, "funnel_specs")
    )


def funnel_exit_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten exit pages after each funnel step."""
    return funnels.rank_exit_pages(_build_sessions(spark, tables, purchases=False))


def landing_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize bounces and conversions for each landing page."""
    return funnels.summarize_landing_pages(_build_sessions(spark, tables))


def weekly_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weekly cohort retention, grouping users by the week they were first seen."""
    return metrics.compute_weekly_retention(_read_page_views(spark, tables))


def timeout_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """Compare session count, session length and purchases for timeouts from 5 to 120 minutes."""
    return metrics.compute_timeout_sensitivity(_read_page_views(spark, tables))


def checkout_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Compare checkout views, completed purchases and sessions that reach the final funnel step, per date."""
    return funnels.compare_purchase_metrics(_build_sessions(spark, tables))


def traffic_peaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return new sessions per hour and the portion from social traffic, flagging hours above twice the baseline."""
    return metrics.detect_traffic_peaks(_build_sessions(spark, tables, purchases=False))


def page_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Return page-to-page transition counts and the dwell time before each transition."""
    return journeys.page_transitions(_read_page_views(spark, tables))


def top_journeys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most common full journeys for converting sessions and for non-converting sessions."""
    return journeys.top_journeys(_read_page_views(spark, tables))


def _read_page_views(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "page_views")


def _build_sessions(
    spark: SparkSession, tables: str, purchases: bool = True
) -> DataFrame:
    return sessions.build_sessions(_read_page_views(spark, tables), purchases=purchases)


def _write_gold_layer(spark: SparkSession, tables: str) -> EventLayer:
    gold = gold_layer(scratch_folder(spark, "gold"))
    stages.build_gold(_read_page_views(spark, tables), gold)
    return gold
