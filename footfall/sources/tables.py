"""Input table schemas and readers. Each table is a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_COLUMNS = (
    "user_id string, ts timestamp, path string, referrer string, device string"
)
RAW_EVENT_COLUMNS = (
    "ts string, user_id string, path string, referrer string, device string"
)
LINEAGE_COLUMNS = "source_file string, ingest_ts timestamp, batch_id bigint"
# A line's delivery number within its day, and the part number of its source file.
DELIVERY_COLUMNS = "delivery bigint, source_part bigint"
# An event's extra JSON keys, mapped to their JSON-encoded values.
EXTRA_COLUMN = "extra map<string,string>"

SCHEMAS = {
    "drop_lines": "line_id bigint, day date, source_file string, line string",
    "bronze_events": f"row_id bigint, {RAW_EVENT_COLUMNS}, day date, {LINEAGE_COLUMNS}",
    "page_views": f"{EVENT_COLUMNS}, day date, {LINEAGE_COLUMNS}",
    "view_batches": f"arrival_id bigint, {EVENT_COLUMNS}, {LINEAGE_COLUMNS}",
    "bot_labels": "user_id string, is_bot boolean",
    "funnel_specs": "funnel_name string, steps array<string>",
    "note_files": "file_path string, body string, fs_created timestamp, fs_modified timestamp, git_modified timestamp",
    "note_changes": "change_id bigint, changed_ts timestamp, file_path string, change_type string, body string",
    "note_searches": "search_id bigint, query_text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that Catalyst prunes from any plan that uses it."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")
