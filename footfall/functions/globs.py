"""Translate glob patterns into regular expressions.

Within a path segment, ``*`` matches any characters, ``?`` a single character, ``[ab]`` one of the listed characters,
and ``{a,b}`` either alternative. A segment ``!(p)`` matches any single segment that ``p`` does not, and ``**`` any
number of segments. Wildcards also match leading dots. All other characters are literal.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, lit, when

_WILDCARD = re.compile(r"(\*+|\?|\[[^\]]+\]|\{[^{}]*,[^{}]*\})")
_NEGATED = re.compile(r"!\((.*)\)", re.DOTALL)


def matches_glob(path: Column, pattern: str, match_ancestors: bool = False) -> Column:
    """Check whether a pattern matches the full path or, with ``match_ancestors``, any ancestor directory."""
    segments = pattern.split("/")
    # A slash is appended to the path so that every segment ends in one.
    regex = "".join(
        "(?:.*/)?" if segment == "**" else f"{_segment_to_regex(segment)}/"
        for segment in segments
    )
    return concat(path, lit("/")).rlike(
        rf"(?s)\A{regex}" + ("" if match_ancestors else r"\z")
    )


def covers_folders(pattern: str) -> bool:
    """Check whether an ignore pattern ends in a literal segment, and so applies recursively to matching directories."""
    last_segment = pattern.rpartition("/")[2]
    return not (_WILDCARD.search(last_segment) or _NEGATED.fullmatch(last_segment))


def first_matching_ignore_pattern(path: Column, patterns: Sequence[str]) -> Column:
    """Return the first ignore pattern that matches the path or names an ancestor directory, or null if none does."""
    matches = (
        when(matches_glob(path, pattern, covers_folders(pattern)), pattern)
        for pattern in patterns
    )
    return coalesce(*matches, expr("string(NULL)"))


def _segment_to_regex(pattern: str) -> str:
    if negated := _NEGATED.fullmatch(pattern):
        return f"(?!{_segment_to_regex(negated[1])}/)[^/]+"
    parts = _WILDCARD.split(pattern)
    return "".join(
        _wildcard_to_regex(part) if idx % 2 else _escape_literal(part)
        for idx, part in enumerate(parts)
    )


def _wildcard_to_regex(wildcard: str) -> str:
    if wildcard[0] == "[":
        return f"[{_escape_literal(wildcard[1:-1])}]"
    if wildcard[0] == "{":
        return f"(?:{'|'.join(map(_segment_to_regex, wildcard[1:-1].split(',')))})"
    return "[^/]" if wildcard == "?" else "[^/]*"


def _escape_literal(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9]", lambda match: rf"\x{{{ord(match[0]):X}}}", text)
