"""Queries that run the daily job and its stages on the drop files archived in ``drop_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.cleaning import classify_lines, filter_quarantined_rows
from footfall.operators.parsing import add_lineage, explode_extra_fields
from footfall.plans import stages
from footfall.plans.daily import restore_archive, run_days
from footfall.plans.summaries import write_summaries
from footfall.rules import EVENT_FIELDS, EVENT_KEY
from footfall.runtime import scratch_folder
from footfall.sources.drops import read_drops
from footfall.sources.layers import bronze_layer
from footfall.sources.tables import read_table


def daily_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full daily job for every archived day and return each day's row counts and KPIs."""
    settings, days = restore_archive(read_table(spark, tables, "drop_lines"))
    run_days(spark, settings, days)
    return settings.warehouse.completed.read(spark).drop("batch_id", "quarantine_alert")


def daily_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full daily job for every archived day and return each day's Markdown report."""
    reports_df = run_days(
        spark, *restore_archive(read_table(spark, tables, "drop_lines"))
    )
    return reports_df.select(
        "day",
        "headline",
        "pages_per_session",
        "session_minutes",
        "top_pages",
        "markdown",
    )


def executive_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily job and return each day's executive summary.

    It covers the change in sessions, the device driving it, the largest funnel drop-off and the top quarantine reason.
    """
    settings, days = restore_archive(read_table(spark, tables, "drop_lines"))
    run_days(spark, settings, days)
    return write_summaries(spark, settings.warehouse, days).drop("file_name")


def gold_extra_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full daily job and return the extra JSON keys sent by collectors, per gold event and session."""
    settings, days = restore_archive(read_table(spark, tables, "drop_lines"))
    run_days(spark, settings, days)
    return explode_extra_fields(
        settings.warehouse.gold.read(spark).select(*EVENT_KEY, "session_id", "extra")
    )


def ingest_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the drop files into bronze, quarantine malformed lines, and return the raw events."""
    settings, days = restore_archive(read_table(spark, tables, "drop_lines"))
    bronze = bronze_layer(scratch_folder(spark, "bronze"))
    quarantine = settings.warehouse.quarantine
    stages.ingest_bronze(
        spark,
        settings.drops,
        days,
        bronze,
        quarantine,
        settings.batch_id,
        settings.clock(),
    )
    return bronze.read(spark).selectExpr(
        "day", "source_file", *EVENT_FIELDS, "bigint(size(extra)) AS extra_keys"
    )


def quarantine_store(spark: SparkSession, tables: str) -> DataFrame:
    """Write each malformed or rejected line to the quarantine table with its reason, and return that table."""
    settings, days = restore_archive(read_table(spark, tables, "drop_lines"))
    lines_df = add_lineage(
        read_drops(spark, settings.drops, days), settings.batch_id, settings.clock()
    )
    settings.warehouse.quarantine.write(
        filter_quarantined_rows(classify_lines(lines_df)), days
    )
    return settings.warehouse.quarantine.read(spark).select(
        "day", "source_file", "reason", "line"
    )
