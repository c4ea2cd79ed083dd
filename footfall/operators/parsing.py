"""Convert raw lines to bronze rows with strict JSON parsing and lineage metadata."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from footfall.functions import strict_json
from footfall.functions.text import strip
from footfall.operators.skew import lookup_join
from footfall.rules import EVENT_FIELDS
from footfall.runtime import evaluate_once

INVALID_JSON = "invalid_json"


def parse_lines(lines: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Strip and parse every ``line``, keeping blank and malformed lines.

    Adds ``payload``, which is null unless the line is exactly one JSON object, and one column per field,
    which is null unless the field's value is a string. For duplicate keys, the last value is used.
    ``extra`` maps every other top-level key to the JSON text of its value.
    A leading byte order mark (BOM) is removed from each line, as Spark does at the start of a file.
    """
    stripped = strip(expr("trim(LEADING '\ufeff' FROM line)"))
    payload, columns = _build_parsing_expressions(tuple(fields))
    return evaluate_once(
        lines.withColumn("line", stripped), payload=payload
    ).withColumns(columns)


def bronze_rows(parsed_lines: DataFrame) -> DataFrame:
    """Select the parsed lines that are valid JSON objects."""
    return parsed_lines.filter("payload IS NOT NULL").drop("line", "payload")


def parse_ndjson(lines: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Parse NDJSON lines into one bronze row per valid JSON object."""
    return bronze_rows(parse_lines(lines, fields))


def filter_malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed lines that are neither blank nor a JSON object, with a rejection ``reason``."""
    malformed_lines = parsed_lines.filter("payload IS NULL AND line != ''").drop(
        "payload", "extra"
    )
    return malformed_lines.withColumn("reason", lit(INVALID_JSON))


def explode_extra_fields(events: DataFrame) -> DataFrame:
    """Explode ``extra`` into one row per event and key, with ``json_key, json_type, scalar_value, json_value``.

    ``scalar_value`` holds the decoded string, or the original JSON text of a number or boolean.
    """
    exploded = events.selectExpr(
        "* EXCEPT (extra)", "explode(extra) AS (json_key, json_value)"
    )
    json_value = col("json_value")
    json_type = strict_json.json_type_name(json_value)
    scalar = when(json_type == "string", strict_json.decode_string(json_value)).when(
        json_type.isin("number", "boolean"), json_value
    )
    return exploded.select(
        *exploded.columns[:-1],
        json_type.alias("json_type"),
        scalar.alias("scalar_value"),
        json_value,
    )


def add_lineage(df: DataFrame, batch_id: int, ingest_ts: datetime) -> DataFrame:
    """Add the same batch ID and ingestion timestamp to every row of a batch."""
    return df.withColumns(
        {"ingest_ts": lit(ingest_ts), "batch_id": lit(batch_id).cast("long")}
    )


def profile_payload_keys(
    parsed_lines: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Count payloads per day, top-level key and JSON type, with their share of that day's payloads.

    Most payloads share a few shapes, so they are aggregated by shape before the keys are exploded.
    """
    payloads = parsed_lines.filter("payload IS NOT NULL")
    shape_counts = payloads.groupBy(
        "day", strict_json.payload_shape("payload").alias("shape")
    ).count()
    key_types = shape_counts.select(
        "*", explode(strict_json.get_key_types("shape")).alias("json_key", "json_type")
    )
    key_counts = key_types.groupBy("day", "json_key", "json_type").agg(
        F.sum("count").alias("lines")
    )
    daily_totals = shape_counts.groupBy("day").agg(F.sum("count").alias("objects"))
    key_shares = lookup_join(key_counts, daily_totals, "day").selectExpr(
        *key_counts.columns, "lines / objects AS share"
    )
    return key_shares.withColumn("is_extra", ~col("json_key").isin(*fields))


@cache
def _build_parsing_expressions(
    fields: tuple[str, ...],
) -> tuple[Column, dict[str, Column]]:
    """Build the payload and field expressions. Cached to avoid thousands of JVM calls in every micro-batch."""
    columns = {name: strict_json.get_string_field("payload", name) for name in fields}
    return strict_json.parse_object("line"), columns | {
        "extra": strict_json.get_unknown_fields("line", "payload", fields)
    }
