"""Queries that replay the input tables through the streaming jobs in batches, restarting after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.site import catalog_layer, store_catalog
from footfall.rules import EVENT_KEY, LINE_METADATA_FIELDS, SiteRules
from footfall.runtime import scratch_folder
from footfall.sources.drops import stream_drops, write_drops
from footfall.sources.events import silver_layer
from footfall.sources.layers import BatchLog, quarantine_layer
from footfall.sources.tables import SCHEMAS, read_table
from footfall.streaming import alerts, dedupe, notes, silver, traffic
from footfall.streaming.replay import split_into_batches, replay
from footfall.streaming.runner import Schedule
from footfall.streaming.sessions import CLOSED_SESSION_COLUMNS, SessionStream


def stream_to_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the drop files in batches, clean and merge each batch into silver, and return the silver table."""
    root, schedule = _create_stream_workspace(spark)
    drops_path = f"{root}/drops"
    silver_sink = silver_layer(f"{root}/silver")
    quarantine_sink = quarantine_layer(f"{root}/quarantine")
    for batch_df in split_into_batches(
        read_table(spark, tables, "drop_lines"), ["day", "source_file"]
    ):
        write_drops(batch_df, drops_path)
        silver.stream_to_silver(
            stream_drops(spark, drops_path), silver_sink, quarantine_sink, schedule
        ).awaitTermination()
    return silver_sink.read(spark).drop("ingest_ts", "batch_id", *LINE_METADATA_FIELDS)


def stream_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the hourly loads, keeping the first delivery of each event that arrived within three hours."""
    root, schedule = _create_stream_workspace(spark)
    emitted_sink, late_sink = (
        BatchLog(f"{root}/{name}", SCHEMAS["view_batches"])
        for name in ("emitted", "late")
    )
    deliveries_df = read_table(spark, tables, "view_batches")
    schedule = schedule.sized_for(deliveries_df.count())
    replay(
        deliveries_df,
        ["ingest_ts", "arrival_id"],
        f"{root}/feed",
        lambda stream_df: dedupe.stream_dedupe(
            stream_df, emitted_sink, late_sink, schedule
        ),
    )
    return emitted_sink.read(spark).select(
        *EVENT_KEY, "arrival_id", "referrer", "device", "ingest_ts"
    )


def stream_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize the page views that arrived within three hours, emitting each session after it closes."""
    root, schedule = _create_stream_workspace(spark)
    sessions_sink = BatchLog(f"{root}/closed", CLOSED_SESSION_COLUMNS)
    late_sink = BatchLog(f"{root}/late", SCHEMAS["page_views"])
    views_df = read_table(spark, tables, "page_views")
    job = SessionStream(sessions_sink, late_sink, schedule.sized_for(views_df.count()))
    replay(views_df, ["ingest_ts"], f"{root}/feed", job.start)
    job.close_all(spark)
    return sessions_sink.read(spark)


def stream_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally aggregate hourly views per path and daily views per device."""
    root, schedule = _create_stream_workspace(spark)
    traffic_sink = traffic.traffic_layer(f"{root}/traffic")
    views_df = read_table(spark, tables, "page_views").select(
        "ingest_ts", "ts", *traffic.WINDOWS
    )
    replay(
        views_df,
        ["ingest_ts"],
        f"{root}/feed",
        lambda stream_df: traffic.stream_traffic(stream_df, traffic_sink, schedule),
    )
    return traffic_sink.read(spark).select(
        "dimension", "window_start", "value", "views"
    )


def stream_daily_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily session, funnel and purchase counts, updating a date whenever a batch adds events for it."""
    root, schedule = _create_stream_workspace(spark)
    funnel_sink = traffic.funnel_layer(f"{root}/funnel")
    replay(
        read_table(spark, tables, "page_views"),
        ["ingest_ts"],
        f"{root}/feed",
        lambda stream_df: traffic.stream_daily_funnel(
            stream_df, funnel_sink, f"{root}/seen", schedule
        ),
    )
    return funnel_sink.read(spark)


def stream_quarantine_alert(spark: SparkSession, tables: str) -> DataFrame:
    """Flag whether the day's cumulative line quarantine rate exceeds 10% after each drop file."""
    root, schedule = _create_stream_workspace(spark)
    status_sink = alerts.status_layer(f"{root}/status")
    replay(
        read_table(spark, tables, "drop_lines"),
        ["day", "source_file"],
        f"{root}/feed",
        lambda stream_df: alerts.stream_quarantine_alert(
            stream_df, status_sink, schedule
        ),
    )
    return alerts.get_latest_status(status_sink.read(spark))


def stream_note_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Apply a stream of add, change and delete events to the catalog and return the current notes."""
    root, schedule = _create_stream_workspace(spark)
    catalog = catalog_layer(f"{root}/catalog")
    rules = SiteRules()
    store_catalog(read_table(spark, tables, "note_files"), catalog, rules)
    replay(
        read_table(spark, tables, "note_changes"),
        ["change_id"],
        f"{root}/feed",
        lambda stream_df: notes.stream_note_changes(
            stream_df, catalog, schedule, rules
        ),
    )
    current_notes_df = catalog.read(spark).filter("is_note AND NOT is_deleted")
    return current_notes_df.select(
        "file_path", "slug", "title", "is_draft", "fs_modified"
    )


def _create_stream_workspace(spark: SparkSession) -> tuple[str, Schedule]:
    root = scratch_folder(spark, "stream")
    return root, Schedule(f"{root}/checkpoint")
