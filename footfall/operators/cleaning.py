"""Bronze-to-silver transformations: normalise, validate and deduplicate.

A *classified* table holds every input row with its normalised fields and a rejection ``reason``, which is null for
valid rows. Silver and quarantine are both derived from it, so each row is parsed once and none is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from footfall.functions.events import (
    clean_device,
    clean_path,
    clean_referrer,
    clean_text,
)
from footfall.functions.times import event_date, parse_event_time
from footfall.operators.dedupe import dedupe_last
from footfall.operators.parsing import INVALID_JSON, parse_lines
from footfall.rules import EVENT_FIELDS, EVENT_KEY, CleaningRules
from footfall.runtime import evaluate_once

BLANK = "blank"
OUTSIDE_DAY = "outside_day"
LOAD_ORDER = ("ingest_ts", "row_id")


def normalize_events(
    bronze: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Parse and normalise the five event fields. Invalid values become null; other columns pass through."""
    return evaluate_once(
        bronze,
        ts=parse_event_time(col("ts")),
        user_id=clean_text("user_id"),
        path=clean_path("path", rules.reject_urls),
        referrer=clean_referrer("referrer", rules.sources, rules.reject_urls),
        device=clean_device(col("device"), rules.devices),
    )


def first_null_field(fields: Sequence[str]) -> Column:
    """Return the name of the first null field, or null if all are populated."""
    return coalesce(*(when(isnull(name), name) for name in fields), lit(None))


def is_within_day(ts: Column | str, day: Column | str) -> Column:
    """Check whether a timestamp falls within a UTC day (start inclusive, end exclusive)."""
    return equal_null(event_date(ts), day)


def validate_events(
    events: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Add a rejection ``reason`` to normalised events: the first missing required field, or ``outside_day``."""
    outside_day_reason = when(~is_within_day("ts", "day"), OUTSIDE_DAY)
    return events.withColumn(
        "reason", coalesce(first_null_field(rules.required), outside_day_reason)
    )


def classify_events(
    bronze: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Normalise and validate bronze events, keeping original values in ``raw`` and, if rejected, as JSON in ``line``."""
    classified = validate_events(
        normalize_events(bronze.withColumn("raw", struct(*EVENT_FIELDS)), rules), rules
    )
    return classified.withColumn(
        "line", when(isnotnull("reason"), to_json("raw", {"ignoreNullFields": "false"}))
    )


def classify_lines(
    lines: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Parse and validate raw lines, also flagging ``blank`` and ``invalid_json``. Only rejected rows keep ``line``."""
    classified = validate_events(normalize_events(parse_lines(lines), rules), rules)
    reason = expr(
        f"CASE WHEN line = '' THEN '{BLANK}' WHEN payload IS NULL THEN '{INVALID_JSON}' ELSE reason END"
    )
    return (
        classified.withColumn("reason", reason)
        .withColumn("line", expr("nvl2(reason, line, NULL)"))
        .drop("payload")
    )


def filter_valid_events(classified: DataFrame) -> DataFrame:
    """Return the rows that passed validation, including duplicates, with their UTC ``date``."""
    return (
        classified.filter("reason IS NULL")
        .drop("reason", "line", "raw")
        .withColumnRenamed("day", "date")
    )


def filter_quarantined_rows(classified: DataFrame) -> DataFrame:
    """Return the rejected rows to quarantine. Blank lines and duplicates of valid events are not quarantined."""
    return classified.filter(f"reason != '{BLANK}'")


def build_silver_events(
    classified: DataFrame, order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Deduplicate valid events, keeping the last row per event key according to ``order_by``."""
    return dedupe_last(filter_valid_events(classified), EVENT_KEY, order_by)


def find_strict_url_changes(
    bronze: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return events whose classification would change if full URLs were rejected, with both reasons and the raw value."""
    url_events = bronze.filter("contains(path, '://') OR contains(referrer, '://')")
    lenient = classify_events(url_events, replace(rules, reject_urls=False))
    raw_events = lenient.selectExpr(
        "row_id", "day", "reason AS default_reason", "raw.*"
    )
    strict = classify_events(raw_events, replace(rules, reject_urls=True))
    return strict.filter("reason IS DISTINCT FROM default_reason").selectExpr(
        "row_id",
        "default_reason",
        "reason AS strict_reason",
        "if(reason = 'path', raw.path, raw.referrer) AS raw_value",
    )


def find_recoverable_events(
    bronze: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return otherwise valid events in the loaded date range that only arrived in another day's batch."""
    date_range = bronze.agg(
        struct(F.min("day").alias("first"), F.max("day").alias("last"))
    ).scalar()
    well_formed = classify_events(bronze, rules).filter(
        f"reason IS NULL OR reason = '{OUTSIDE_DAY}'"
    )
    deliveries = well_formed.select(*EVENT_FIELDS, *LOAD_ORDER, "day", "reason")
    latest = dedupe_last(
        deliveries, EVENT_KEY, LOAD_ORDER, expr("bool_or(reason IS NULL) AS in_silver")
    )
    missing = latest.filter("NOT in_silver").withColumn("date", event_date("ts"))
    return missing.filter(
        col("date").between(date_range["first"], date_range["last"])
    ).selectExpr(
        *EVENT_KEY,
        "referrer",
        "device",
        "date",
        "day AS drop_day",
        "bigint(datediff(day, date)) AS days_late",
    )
