"""Date and time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

DAY_SECONDS = 86_400
SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = DAY_SECONDS * SECOND_MICROS

_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_DATE_AND_TIME = rf"{_DATE}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for other formats and invalid times."""
    with_offset = when(
        text.rlike(rf"{_DATE_AND_TIME}(?:Z|[+-]\d\d:\d\d)\z"), text
    ).when(text.rlike(rf"{_DATE_AND_TIME}\z"), concat(text, lit("Z")))
    return with_offset.try_cast("timestamp")


def parse_date_or_time(text: Column) -> Column:
    """Parse like ``parse_event_time``, but also accept a ``YYYY-MM-DD`` date as midnight UTC."""
    return parse_event_time(regexp_replace(text, rf"{_DATE}\z", "$0T00:00:00Z"))


def event_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY_SECONDS))


def day_start(date: Column | str, plus_hours: int = 0) -> Column:
    """Return midnight UTC at the start of a date, offset by ``plus_hours``."""
    return timestamp_seconds(
        unix_date(date).cast("long") * DAY_SECONDS + plus_hours * 3_600
    )


def micros_of_day(ts: Column | str) -> Column:
    """Return the microseconds since midnight UTC."""
    return pmod(unix_micros(ts), lit(DAY_MICROS))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds between two timestamps as an integer, for exact comparisons."""
    return unix_micros(end) - unix_micros(start)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds between two timestamps."""
    return elapsed_micros(start, end) / SECOND_MICROS
