"""Cleaning, deduplication and upsert queries over ``bronze_events``, ``view_batches`` and ``page_views``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from footfall.functions.times import event_date
from footfall.operators import cleaning, dedupe, quality
from footfall.plans import stages
from footfall.rules import EVENT_FIELDS, EVENT_KEY, LINE_METADATA_FIELDS
from footfall.runtime import scratch_folder, repartition_if_needed
from footfall.sources.events import silver_layer
from footfall.sources.layers import quarantine_layer
from footfall.sources.tables import read_table


def normalize_events(spark: SparkSession, tables: str) -> DataFrame:
    """Cast and normalize the five fields of each bronze event. Invalid values become null."""
    return cleaning.normalize_events(_read_bronze(spark, tables)).select(
        "row_id", *EVENT_FIELDS
    )


def validate_events(spark: SparkSession, tables: str) -> DataFrame:
    """Return a validity flag for each bronze event, with its first rejection reason if invalid."""
    classified_df = cleaning.classify_events(_read_bronze(spark, tables))
    return classified_df.selectExpr(
        "row_id", "day", "reason IS NULL AS is_valid", "reason"
    )


def strict_url_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Return events whose validation result would change if full URLs were rejected, as a dry run of that rule."""
    return cleaning.find_strict_url_changes(read_table(spark, tables, "bronze_events"))


def dedupe_first(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate valid events, keeping the first arrival and counting the duplicates dropped."""
    valid_df = cleaning.filter_valid_events(
        cleaning.classify_events(_read_bronze(spark, tables))
    )
    events_df = valid_df.select(*EVENT_FIELDS, *cleaning.LOAD_ORDER)
    deduped_df = dedupe.dedupe_first(
        events_df, EVENT_KEY, cleaning.LOAD_ORDER, expr("count(*) - 1 AS dropped")
    )
    return deduped_df.select(*EVENT_KEY, "row_id", "referrer", "device", "dropped")


def dedupe_last(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest version of each event in the hourly batches, flagging events with conflicting versions."""
    batches_df = read_table(spark, tables, "view_batches")
    return dedupe.get_latest_versions(
        batches_df.select(*EVENT_KEY, "arrival_id", "referrer", "device", "ingest_ts")
    )


def recover_outside_day(spark: SparkSession, tables: str) -> DataFrame:
    """Return events that are missing from silver only because they arrived in another day's drop."""
    return cleaning.find_recoverable_events(_read_bronze(spark, tables))


def clean_to_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the bronze events, write the silver and quarantine tables, and return silver."""
    silver_df, _ = _run_cleaning(_read_bronze(spark, tables))
    return silver_df


def reconcile_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the bronze events, then reconcile daily row counts against the silver and quarantine tables."""
    bronze_df = _read_bronze(spark, tables)
    silver_df, quarantine_df = _run_cleaning(bronze_df)
    return quality.reconcile_counts(
        cleaning.classify_events(bronze_df), quarantine_df, silver_df
    )


def upsert_views(spark: SparkSession, tables: str) -> DataFrame:
    """Write the page views to silver, upsert the hourly batches, and return the merged table."""
    silver = silver_layer(f"{scratch_folder(spark, 'upsert')}/silver")
    silver.write(
        read_table(spark, tables, "page_views").withColumn("date", event_date("ts"))
    )
    updates_df = read_table(spark, tables, "view_batches").withColumn(
        "date", event_date("ts")
    )
    silver.merge(updates_df, EVENT_KEY, dedupe.upsert_events)
    return silver.read(spark).drop(*LINE_METADATA_FIELDS)


def _read_bronze(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, tables, "bronze_events"))


def _run_cleaning(bronze_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    spark = bronze_df.sparkSession
    output_dir = scratch_folder(spark, "cleaning")
    silver = silver_layer(f"{output_dir}/silver")
    quarantine = quarantine_layer(f"{output_dir}/quarantine")
    stages.clean_to_silver(bronze_df, silver, quarantine)
    return silver.read(spark).drop(*LINE_METADATA_FIELDS), quarantine.read(spark)
