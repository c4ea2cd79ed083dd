"""Column expressions that convert site file paths and link targets to URL slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    concat_ws,
    greatest,
    lit,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    try_url_decode,
    when,
)

from footfall.functions.text import SPACE

INDEX = "index"

# Patterns for URL-unsafe characters, mapped to their replacements.
REPLACEMENTS = {SPACE: "-", "&": "-and-", "%": "-percent", "[?#]": ""}

# A link target that starts with a URL scheme is external.
SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*:"


def url_safe(text: Column | str) -> Column:
    """Replace URL-unsafe characters using ``REPLACEMENTS``, preserving case and accents."""
    for pattern, replacement in REPLACEMENTS.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def slug_of(file_path: Column | str) -> Column:
    """Convert a file path to a URL-safe slug, dropping ``.md`` or ``.html`` and mapping ``_index`` to ``index``."""
    return regexp_replace(
        url_safe(regexp_replace(file_path, r"\.(?:md|html)\z", "")),
        r"(?<![^/])_index\z",
        INDEX,
    )


def short_slug(slug: Column | str) -> Column:
    """Return the user-facing slug: ``a/index`` becomes ``a/``, and the home page becomes ``/``."""
    return regexp_replace(slug, r"(?:\A|/)index\z", "/")


def last_segment(path: Column | str) -> Column:
    """Return the path segment after the last slash."""
    return substring_index(path, "/", -1)


def folder_segments(path: Column | str) -> Column:
    """Return all path segments except the last."""
    return drop_last_segments(split(path, "/"), lit(1))


def drop_last_segments(segments: Column | str, count: Column) -> Column:
    """Drop the last ``count`` elements of an array, returning an empty array if none remain."""
    return F.slice(segments, 1, greatest(size(segments) - count, lit(0)))


def index_slug(folder: Column | str) -> Column:
    """Return the index page slug for a folder given as an array of segments."""
    return concat_ws("/", folder, lit(INDEX))


def prefixes(path: Column | str) -> Column:
    """Return all prefixes of a path: ``a/b/c`` becomes ``[a, a/b, a/b/c]``."""
    segments = split(path, "/")
    return transform(
        segments, lambda _, idx: array_join(F.slice(segments, 1, idx + 1), "/")
    )


def resolve_relative_path(folder: Column, relative_path: Column | str) -> Column:
    """Resolve a path with ``.`` and ``..`` segments against a folder, never going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        extended = when(segment == ".", acc).otherwise(array_append(acc, segment))
        return when(segment == "..", drop_last_segments(acc, lit(1))).otherwise(
            extended
        )

    return array_join(
        aggregate(
            split(relative_path, "/"), folder.cast("array<string>"), apply_segment
        ),
        "/",
    )


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes as UTF-8, preserving plus signs. Return the text unchanged if any escape is malformed."""
    encoded = regexp_replace(text, r"\+", "%2B")
    # Spark decodes invalid UTF-8 to U+FFFD. Mask existing occurrences so that any in the output indicate bad input.
    masked_decoded = try_url_decode(
        regexp_replace(encoded, "(?i)\ufffd|%EF%BF%BD", "x")
    )
    is_well_formed = ~text.rlike(r"%(?!\p{XDigit}{2})") & ~masked_decoded.contains(
        "\ufffd"
    )
    return when(text.contains("%") & is_well_formed, try_url_decode(encoded)).otherwise(
        text
    )
