"""Parse YAML and TOML front matter with a pandas UDF, since Spark has no built-in parser for either.

Only the front matter is sent to Python, in Arrow batches; the rest of the note stays in the JVM. PyYAML implements
YAML 1.1, so only its event stream is used, with a scanner adapted to 1.2 (see ``yaml_scanner``).
"""

from __future__ import annotations

import sys
import tomllib
from collections.abc import Iterable
from datetime import date, time
from decimal import Decimal
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_extract

from footfall.functions.markdown import FRONT_MATTER

try:
    import yaml
except ImportError:
    yaml = None
else:
    from footfall.functions import yaml_scanner
    from footfall.functions.yaml_scanner import parse_events

    # Pickle the helpers by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(yaml_scanner)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRONT_MATTER_SCHEMA = "texts map<string,string>, flags map<string,boolean>, lists map<string,array<string>>, is_bad boolean"

# Unquoted null and boolean literals in YAML 1.2. PyYAML implements 1.1, which also converts ``yes`` and dates.
_KEYWORDS = {
    **dict.fromkeys(["", "~", "null", "Null", "NULL"], None),
    **dict.fromkeys(["true", "True", "TRUE"], True),
    **dict.fromkeys(["false", "False", "FALSE"], False),
}
_KEYWORD_TAGS = ("tag:yaml.org,2002:null", "tag:yaml.org,2002:bool")


def decode_front_matter(normalized_body: Column) -> Column:
    """Parse the top-level front matter fields of a normalised note body.

    Returns a struct of ``texts`` (all scalars as strings), ``flags`` (booleans), ``lists`` (scalar list items
    as strings) and ``is_bad``, which is true if the front matter cannot be parsed as a mapping.
    """
    if yaml is None:
        raise ImportError("reading front matter needs PyYAML")
    # Marked nondeterministic only to stop Catalyst from inlining the UDF into filters and evaluating it twice.
    decode_udf = pandas_udf(_decode_batch, FRONT_MATTER_SCHEMA).asNondeterministic()
    return decode_udf(regexp_extract(normalized_body, FRONT_MATTER, 0))


def _decode_batch(blocks: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(_decode, blocks), columns=["texts", "flags", "lists", "is_bad"]
    )


def _decode(block: str) -> tuple[dict, dict, dict, bool]:
    delimiter, _, rest = block.partition("\n")
    source = rest[: rest.rfind(delimiter)]
    try:
        fields = (
            {}
            if not source.strip()
            else tomllib.loads(source) if delimiter == "+++" else _load_yaml(source)
        )
        texts = {
            key: text
            for key, value in fields.items()
            if (text := _as_text(value)) is not None
        }
        lists = {
            key: _entries(value)
            for key, value in fields.items()
            if isinstance(value, list | dict)
        }
    except (ValueError, OverflowError, RecursionError, yaml.YAMLError):
        return {}, {}, {}, True
    return (
        texts,
        {key: value for key, value in fields.items() if isinstance(value, bool)},
        lists,
        False,
    )


class _Mapping(list):
    """A YAML mapping stored as a flat list of alternating keys and values."""


def _load_yaml(source: str) -> dict[str, Any]:
    """Load the top two levels without object construction or recursion, so tags, aliases and deep nesting are safe."""
    documents = _compose(parse_events(source))
    if len(documents) != 1 or not isinstance(root := documents[0], _Mapping):
        raise ValueError("front matter is not a mapping")

    def resolve_scalar(node: Any) -> str | bool | dict | None:
        if isinstance(node, list):
            return {}
        text = node.value
        return (
            _KEYWORDS.get(text, text)
            if node.tag in _KEYWORD_TAGS or not (node.tag or node.style)
            else text
        )

    entries = [
        (key.value, node)
        for key, node in zip(root[::2], root[1::2])
        if not isinstance(key, list)
    ]
    if len(dict(entries)) < len(entries):
        raise ValueError("front matter repeats a key")
    return {
        key: (
            list(map(resolve_scalar, node))
            if type(node) is list
            else resolve_scalar(node)
        )
        for key, node in entries
    }


def _compose(events: Iterable[Any]) -> list:
    """Compose a YAML event stream into documents, represented as nested lists of scalar events."""
    anchors, stack = {}, [[]]
    for event in events:
        if isinstance(event, yaml.CollectionEndEvent):
            stack.pop()
        elif isinstance(event, yaml.AliasEvent):
            if event.anchor not in anchors:
                raise ValueError("front matter has an undefined alias")
            stack[-1].append(anchors[event.anchor])
        elif isinstance(event, yaml.ScalarEvent):
            anchors[event.anchor] = event
            stack[-1].append(event)
        elif isinstance(event, yaml.CollectionStartEvent):
            anchors[event.anchor] = node = (
                _Mapping() if isinstance(event, yaml.MappingStartEvent) else []
            )
            stack[-1].append(node)
            stack.append(node)
    return stack[0]


def _entries(value: list | dict) -> list[str]:
    return (
        [text for text in map(_as_text, value) if text]
        if isinstance(value, list)
        else []
    )


def _as_text(value: Any) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, date | time):
        return value.isoformat()
    if isinstance(value, int):
        # Use Decimal to bypass Python's digit limit on int-to-string conversion.
        return str(Decimal(value))
    return str(value) if isinstance(value, str | float) else None
