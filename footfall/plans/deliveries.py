"""Incrementally merge individual deliveries into silver and quarantine, without reading the day's other drops.

Every stored row records its source file, delivery and file split. Deduplication keeps the last copy of an event by that
lineage, and splits already in quarantine are not appended again. Loads are therefore idempotent and order-independent,
and produce the same tables as the daily job.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.operators.cleaning import (
    classify_lines,
    filter_quarantined_rows,
    filter_valid_events,
)
from footfall.operators.dedupe import dedupe_last
from footfall.operators.parsing import add_lineage
from footfall.operators.skew import lookup_join
from footfall.operators.stretches import SHARD_KEY
from footfall.plans.daily import DailySettings
from footfall.rules import EVENT_KEY
from footfall.runtime import run_concurrently, materialize, temporary_tables
from footfall.sources.drops import LINE_ORDER, PART_ORDER, read_drops
from footfall.sources.events import EventLayer
from footfall.sources.layers import Layer, get_partition_values

_FILE_SPLIT_KEY = ("day", *PART_ORDER)
_SHARD_EVENT_KEY = tuple(dict.fromkeys((*SHARD_KEY, *EVENT_KEY)))


def load_deliveries(
    spark: SparkSession,
    settings: DailySettings,
    days: Collection[date],
    delivery_numbers: Collection[int],
) -> None:
    """Merge the given deliveries for any of ``days`` that contain them. No other drop files are opened."""
    lines = read_drops(
        spark, settings.drops, days, settings.file_pattern, delivery_numbers
    )
    classified = classify_lines(
        add_lineage(lines, settings.batch_id, settings.clock()), settings.cleaning
    )
    warehouse = settings.warehouse
    merge_classified_lines(
        classified, warehouse.silver, warehouse.quarantine, warehouse.completed
    )


def merge_classified_lines(
    classified: DataFrame,
    silver: EventLayer,
    quarantine: Layer,
    completed: Layer | None = None,
) -> None:
    """Merge classified lines from complete files or complete file splits, rewriting only the affected days.

    Those days are first removed from the daily job's ``completed`` table, so that a backfill refreshes their gold,
    marts and reports.
    """
    spark = classified.sparkSession
    with temporary_tables(spark):
        classified = materialize(classified)
        if completed:
            completed.clear(spark, get_partition_values(classified, "day"))
        events = filter_valid_events(classified)
        run_concurrently(
            spark,
            lambda: silver.revise(
                spark,
                get_partition_values(events, "date"),
                partial(_upsert_events, silver, events),
            ),
            lambda: quarantine.merge(
                filter_quarantined_rows(classified),
                _FILE_SPLIT_KEY,
                _dedupe_file_splits,
            ),
        )


def _upsert_events(
    silver: EventLayer, events: DataFrame, existing: DataFrame
) -> DataFrame:
    """Upsert events. Existing rows are already deduplicated within their split, so they are kept if it is reloaded.

    All duplicates of an event are in the same shard, so events are shuffled only once, into the silver buckets.
    """
    combined = existing.withColumn("is_stored", lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    return dedupe_last(
        silver.arrange(combined),
        _SHARD_EVENT_KEY,
        [*PART_ORDER, "is_stored", *LINE_ORDER],
    )


def _dedupe_file_splits(existing: DataFrame, lines: DataFrame) -> DataFrame:
    """Append lines from new file splits only. Quarantine allows identical lines, so reloads are detected by split."""
    new_lines = lookup_join(
        lines,
        existing.select(*_FILE_SPLIT_KEY).distinct(),
        _FILE_SPLIT_KEY,
        "left_anti",
    )
    return existing.union(new_lines.select(*existing.columns))
