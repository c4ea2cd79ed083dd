"""Translate ``.gitignore`` patterns into regular expressions.

Only the pattern lines are sent to Python; paths are matched in the JVM.
"""

from __future__ import annotations

import re
from itertools import groupby

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

RULE_SCHEMA = "regex string, excludes boolean, folders_only boolean"

_TOKEN = re.compile(r"\\.|\[[!^]?+\]?+(?:\[:[a-z]+:\]|\\.|[^\]])*+\]|.", re.DOTALL)
_CLASS_ITEM = re.compile(r"\[:([a-z]+):\]|(\\.|.)(?:-(\\.|.))?", re.DOTALL)
# Map POSIX character class names to their Java equivalents.
_POSIX_CLASSES = {
    name.lower(): name
    for name in "Alnum Alpha Blank Cntrl Digit Graph Lower Print Punct Space Upper XDigit".split()
}
_NO_RULE = None, None, None


def parse_rule(line: Column | str) -> Column:
    """Parse a ``.gitignore`` line into a ``RULE_SCHEMA`` struct.

    The regex matches full paths relative to the file's directory, and is null if the line is not a valid pattern.
    """
    # Marked nondeterministic only to stop Catalyst from inlining the UDF into filters and evaluating it twice.
    return pandas_udf(_parse_batch, RULE_SCHEMA).asNondeterministic()(line)


def _parse_batch(lines: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(_parse, lines), columns=["regex", "excludes", "folders_only"]
    )


def _parse(line: str) -> tuple[str | None, bool | None, bool | None]:
    tokens = _TOKEN.findall(line.removesuffix("\r").removeprefix("!"))
    while tokens[-1:] == [" "]:
        tokens.pop()
    if folders_only := tokens[-1:] == ["/"]:
        tokens.pop()
    # A trailing backslash or an unclosed bracket makes the pattern invalid.
    if line.startswith("#") or not tokens or "\\" in tokens or "[" in tokens:
        return _NO_RULE

    segments = [[]] if "/" in "".join(tokens) else [["*", "*"], []]
    for token in tokens[tokens[0] == "/" :]:
        if token == "/":
            segments.append([])
        else:
            segments[-1].append(token)
    *parents, name = segments
    prefix = "".join(
        "(?:.*/)?" if _is_globstar(segment) else f"{_segment_to_regex(segment)}/"
        for segment in parents
    )
    return (
        rf"(?s)\A{prefix}{'.+' if _is_globstar(name) else _segment_to_regex(name)}\z",
        line[0] != "!",
        folders_only,
    )


def _is_globstar(segment: list[str]) -> bool:
    return len(segment) > 1 and set(segment) == {"*"}


def _segment_to_regex(tokens: list[str]) -> str:
    """Translate a path segment, matching text between ``*`` wildcards atomically to avoid catastrophic backtracking."""
    parts = [""]
    for is_star, group in groupby(tokens, "*".__eq__):
        if is_star:
            parts.append("")
        else:
            parts[-1] = "".join(map(_token_to_regex, group))
    first, *rest = parts
    middle = "".join(f"(?>[^/]*?{part})" for part in rest[:-1])
    return first + middle + "".join(f"[^/]*{part}" for part in rest[-1:])


def _token_to_regex(token: str) -> str:
    if token[0] != "[":
        return "[^/]" if token == "?" else _escape_literal(token)
    negated, members = token[1] in "!^", []
    for name, low, high in _CLASS_ITEM.findall(token[1 + negated : -1]):
        if name and name not in _POSIX_CLASSES:
            return "(?!)"
        range_suffix = (
            f"-{_escape_literal(high)}" if high and high[-1] > low[-1] else ""
        )
        members.append(
            rf"\p{{{_POSIX_CLASSES[name]}}}"
            if name
            else _escape_literal(low) + range_suffix
        )
    return f"(?!/)[{'^' * negated}{''.join(members)}]"


def _escape_literal(token: str) -> str:
    return rf"\x{{{ord(token[-1]):X}}}"
