"""Column expressions for normalising event fields and generating session ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    sha1,
    substring,
    substring_index,
    when,
)

from footfall.functions.text import null_if_empty, strip
from footfall.rules import CleaningRules

# The placeholder collectors send for a missing referrer, and the schemes that identify a full URL.
NOT_SET = "(not set)"
FULL_URL = r"\A(?:http|https|file)://"


def clean_text(text: Column | str) -> Column:
    """Trim and lowercase a value, returning null if the result is empty."""
    return null_if_empty(lower(strip(text)))


def clean_url_path(text: Column | str, reject_urls: bool = False) -> Column:
    """Normalise like ``clean_text``, remove the query string and collapse repeated slashes."""
    return _collapse_slashes(null_if_empty(_strip_query(text, reject_urls)))


def clean_path(text: Column | str, reject_urls: bool = False) -> Column:
    """Normalise like ``clean_url_path`` and ensure a leading slash. Fragments and trailing slashes are preserved."""
    return _ensure_leading_slash(null_if_empty(_strip_query(text, reject_urls)))


def clean_referrer(
    text: Column | str,
    sources: Sequence[str] = CleaningRules.sources,
    reject_urls: bool = False,
) -> Column:
    """Normalise a referrer: keep known traffic sources, map placeholders to null and treat the rest as paths."""
    value = _strip_query(text, reject_urls)
    return when(value.isin(*sources), value).when(
        ~value.isin("", NOT_SET), _ensure_leading_slash(value)
    )


def clean_device(
    text: Column, devices: Sequence[str] = CleaningRules.devices
) -> Column:
    """Return the normalised device name, or null if it is not in ``devices``."""
    value = lower(strip(text))
    return when(text.isin(*devices), text).when(value.isin(*devices), value)


def session_key(
    user_id: Column | str, date: Column | str, session_idx: Column | str
) -> Column:
    """Return a deterministic session id: the first 16 hex digits of the SHA-1 of ``user|YYYY-MM-DD|index``."""
    return substring(sha1(concat_ws("|", user_id, date, session_idx)), 1, 16)


def _strip_query(text: Column | str, reject_urls: bool) -> Column:
    value = substring_index(lower(strip(text)), "?", 1)
    return when(~value.rlike(FULL_URL), value) if reject_urls else value


def _collapse_slashes(path: Column) -> Column:
    return regexp_replace(path, "//+", "/")


def _ensure_leading_slash(path: Column) -> Column:
    return _collapse_slashes(concat(lit("/"), path))
