"""Write executive summaries from the daily job's output tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.metrics import compute_device_usage
from footfall.operators.sessions import build_sessions_from_gold
from footfall.operators.summary import render_executive_summary
from footfall.plans.daily import Warehouse, write_pages
from footfall.rules import SessionRules
from footfall.runtime import materialize, temporary_tables
from footfall.sources.layers import get_partition_values


def write_summaries(
    spark: SparkSession,
    warehouse: Warehouse,
    days: Collection[date],
    rules: SessionRules = SessionRules(),
) -> DataFrame:
    """Overwrite each day's Markdown summary and return the findings. The daily job must have completed all ``days``.

    The previous day's baseline is read from the current gold table, regardless of which run wrote it.
    """
    counts_df = warehouse.completed.read(spark, days)
    if missing_days := sorted(set(days) - set(get_partition_values(counts_df, "day"))):
        raise ValueError(
            f"the daily job has not completed {', '.join(map(str, missing_days))}"
        )
    comparison_days = {
        day - timedelta(days=offset) for day in days for offset in (0, 1)
    }
    with temporary_tables(spark):
        sessions_df = materialize(
            build_sessions_from_gold(
                warehouse.gold.read_arranged(spark, comparison_days), rules
            )
        )
        device_usage_df = compute_device_usage(
            warehouse.gold.read(spark, days), by=["date"]
        )
        summaries_df = render_executive_summary(
            counts_df,
            sessions_df,
            device_usage_df,
            warehouse.quarantine.read(spark, days),
            rules,
        )
        return write_pages(summaries_df, warehouse.summaries)
