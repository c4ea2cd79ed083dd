"""Unicode-aware string helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    get,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
)

# The characters with the Unicode White_Space property, and a regex that matches any one of them.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# HTML special characters and their entities. The ampersand must be replaced first.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#039;"}


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return get(transform(array(value), func), 0)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def tokens(text: Column | str) -> Column:
    """Split text on whitespace into non-empty tokens."""
    return array_remove(split(text, f"{SPACE}+"), "")


def shorten_urls(text: Column | str) -> Column:
    """Shorten every URL in the text to its host and path."""
    return regexp_replace(text, f"https?://([^{SPACE}?]*)[^{SPACE}]*", "$1")


def escape_html(text: Column) -> Column:
    """Escape HTML special characters."""
    for char, entity in HTML_ESCAPES.items():
        text = replace(text, lit(char), lit(entity))
    return text


def to_display_text(text: Column | str) -> Column:
    """Format extracted text for display: shorten URLs, normalize whitespace and escape HTML."""
    return escape_html(trim(regexp_replace(shorten_urls(text), f"{SPACE}+", " ")))


def word_count(text: Column | str) -> Column:
    """Count the words in space-separated text."""
    return size(array_remove(split(text, " "), "")).cast("long")
