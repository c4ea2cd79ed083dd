"""Data quality checks on the archived drop lines and the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import parsing, quality
from footfall.operators.cleaning import classify_lines
from footfall.runtime import repartition_if_needed
from footfall.sources.tables import read_table


def payload_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each day's JSON keys and their types to detect new fields and schema drift."""
    return parsing.profile_payload_keys(
        parsing.parse_lines(_read_drop_lines(spark, tables))
    )


def malformed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return lines that are not JSON objects, with source file and line ID, for the collector's maintainers."""
    malformed_df = parsing.filter_malformed_lines(
        parsing.parse_lines(_read_drop_lines(spark, tables))
    )
    return malformed_df.select("day", "source_file", "line_id", "line")


def file_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Count each drop file's lines by outcome to identify collectors that send invalid or duplicate data."""
    return quality.build_file_lineage(classify_lines(_read_drop_lines(spark, tables)))


def quarantine_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Count quarantined lines per day and reason."""
    return quality.count_quarantine_reasons(
        classify_lines(_read_drop_lines(spark, tables))
    )


def quarantine_alert(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the daily quarantine rate and flag days above 10%."""
    return quality.quarantine_alert(classify_lines(_read_drop_lines(spark, tables)))


def drop_health(spark: SparkSession, tables: str) -> DataFrame:
    """Return each calendar day's drop size, flagging drops that are missing, or under half or over twice the median."""
    lines_df = read_table(spark, tables, "drop_lines")
    return quality.check_drop_health(
        lines_df.selectExpr(
            "day", "source_file", "octet_length(line) + 1 AS size_bytes"
        )
    )


def check_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Count the page views in each day partition whose timestamp falls outside that day."""
    return quality.check_dates(read_table(spark, tables, "page_views"))


def silver_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each day was fully loaded into silver by 03:00 UTC the next day."""
    return quality.check_freshness(read_table(spark, tables, "page_views"))


def _read_drop_lines(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, tables, "drop_lines"))
