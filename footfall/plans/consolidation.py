"""Sync gold and the daily marts with silver after incremental loads.

As the final step, each consolidated date is recorded with a fingerprint of its silver files. A date is stale when its
current fingerprint differs from the recorded one, so detecting stale dates needs only a file listing, not an event scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, regexp_extract, xxhash64

from footfall.plans.daily import Warehouse
from footfall.plans.marts import publish_daily_marts
from footfall.plans.stages import build_gold
from footfall.rules import SessionRules
from footfall.runtime import materialize, temporary_tables
from footfall.sources.layers import Layer, get_partition_values
from footfall.sources.tables import empty_table


def consolidate(
    spark: SparkSession, warehouse: Warehouse, rules: SessionRules = SessionRules()
) -> list[date]:
    """Rebuild gold and marts for the dates whose silver data or session rules have changed, and return those dates."""
    consolidated = warehouse.consolidated
    warehouse.silver.recover(spark)
    with temporary_tables(spark):
        recorded = consolidated.read(spark).withColumnRenamed("fingerprint", "recorded")
        # An emptied silver partition has no files, so its fingerprint defaults to 0.
        fingerprints = (
            _compute_partition_fingerprints(spark, warehouse.silver, rules)
            .join(recorded, "date", "full")
            .fillna(0)
        )
        stale = materialize(fingerprints.filter("fingerprint != recorded"))
        if stale_dates := get_partition_values(stale, "date"):
            build_gold(
                warehouse.silver.read_arranged(spark, stale_dates),
                warehouse.gold,
                rules,
                stale_dates,
            )
            publish_daily_marts(
                warehouse.gold.read_arranged(spark, stale_dates),
                warehouse.marts,
                stale_dates,
                rules,
            )
            consolidated.write(stale)
    return stale_dates


def _compute_partition_fingerprints(
    spark: SparkSession, silver: Layer, rules: SessionRules
) -> DataFrame:
    if not silver.partitions(spark):
        return empty_table(spark, "date date, fingerprint bigint")
    files = spark.read.format("binaryFile").load(silver.root)
    file_hash = xxhash64(
        "_metadata.file_name",
        "length",
        "modificationTime",
        lit(f"{rules.timeout_micros}{rules.steps}"),
    )
    partition_date = regexp_extract("path", r"date=([^/]+)/[^/]+\z", 1).cast("date")
    return files.groupBy(partition_date.alias("date")).agg(
        bit_xor(file_hash).alias("fingerprint")
    )
