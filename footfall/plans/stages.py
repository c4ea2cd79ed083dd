"""Standalone bronze, silver and gold jobs, for running or reprocessing one stage at a time.

Each job overwrites only the partitions for the days it processes. The bronze and silver jobs can share a
quarantine table, because each overwrites only the rejection reasons it produces.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr

from footfall.operators.cleaning import (
    LOAD_ORDER,
    OUTSIDE_DAY,
    classify_events,
    filter_quarantined_rows,
    filter_valid_events,
)
from footfall.operators.dedupe import dedupe_last
from footfall.operators.parsing import (
    INVALID_JSON,
    add_lineage,
    bronze_rows,
    filter_malformed_lines,
    parse_lines,
)
from footfall.operators.sessions import sessionize
from footfall.operators.stretches import SHARD_KEY, with_shards
from footfall.rules import EVENT_FIELDS, CleaningRules, SessionRules
from footfall.runtime import (
    cached,
    run_concurrently,
    configured,
    materialize,
    temporary_tables,
)
from footfall.sources.drops import read_drops
from footfall.sources.events import SORTED_BUCKET_SCAN_CONF, EventLayer
from footfall.sources.layers import Layer


def ingest_bronze(
    spark: SparkSession,
    drops_path: str,
    days: Collection[date],
    bronze: Layer,
    quarantine: Layer,
    batch_id: int,
    ingest_ts: datetime,
) -> None:
    """Ingest the drop files for ``days``, writing JSON objects to ``bronze`` and malformed lines to ``quarantine``."""
    parsed_df = parse_lines(
        add_lineage(read_drops(spark, drops_path, days), batch_id, ingest_ts)
    )
    with cached(
        parsed_df.withColumn("line", expr("if(payload IS NULL, line, NULL)"))
    ) as cached_df:
        run_concurrently(
            spark,
            lambda: bronze.write(bronze_rows(cached_df), days),
            lambda: quarantine.write(
                filter_malformed_lines(cached_df), days, only=[INVALID_JSON]
            ),
        )


def clean_to_silver(
    bronze_df: DataFrame,
    silver: EventLayer,
    quarantine: Layer,
    rules: CleaningRules = CleaningRules(),
    order: Sequence[str] = LOAD_ORDER,
) -> None:
    """Clean bronze events, writing valid rows to ``silver`` and rejected rows to ``quarantine``.

    The input must contain complete days. Pass ``ARRIVAL_ORDER`` as ``order`` for events read from a ``bronze_layer``.
    """
    observation = Observation()
    with temporary_tables(bronze_df.sparkSession):
        classified_df = materialize(
            classify_events(bronze_df, rules)
            .drop("raw")
            .observe(observation, collect_set("day").alias("days"))
        )
        days = observation.get["days"]
        run_concurrently(
            bronze_df.sparkSession,
            lambda: store_silver(classified_df, silver, days, order),
            lambda: quarantine.write(
                filter_quarantined_rows(classified_df),
                days,
                only=[*EVENT_FIELDS, OUTSIDE_DAY],
            ),
        )


def store_silver(
    classified_df: DataFrame,
    silver: EventLayer,
    days: Collection[date],
    order: Sequence[str],
    rules: SessionRules = SessionRules(),
) -> None:
    """Write the latest valid record for each event to silver. Deduplication reuses the bucketing shuffle.

    A heavily duplicated event makes its user a hot key (``is_busy``), so those users' events are also deduplicated
    before that shuffle to limit skew.
    """
    dedupe_key = [*SHARD_KEY, "ts", "path"]
    events_df = with_shards(filter_valid_events(classified_df), rules)
    pre_deduped_df = events_df.filter("NOT is_busy").unionByName(
        dedupe_last(events_df.filter("is_busy"), dedupe_key, order)
    )
    silver.write(dedupe_last(silver.arrange(pre_deduped_df), dedupe_key, order), days)


def build_gold(
    silver_df: DataFrame,
    gold: EventLayer,
    rules: SessionRules = SessionRules(),
    dates: Collection[date] = (),
) -> None:
    """Sessionize complete dates of silver events and write them to gold. Any ``dates`` without events are cleared.

    Input from ``read_arranged`` on a layer with the same bucket count needs no shuffle; other input is shuffled once.
    """
    with temporary_tables(silver_df.sparkSession), configured(
        silver_df.sparkSession, SORTED_BUCKET_SCAN_CONF
    ):
        gold.write(sessionize(gold.arrange(silver_df, rules), rules), dates)
