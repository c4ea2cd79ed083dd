"""Strict parsing of one JSON object per line, built on ``from_json``.

By default, ``from_json`` coerces the number 7 to the string "7" and ignores anything after the first value.
Inserting a space after every quote before parsing fixes both. Every key and string value then starts with that
*marker*, while other values do not. A line also cannot forge the unmarked *sentinel* (``seal``) appended to it, so
the parser finds the sentinel only if the line was exactly one value.

Variants would also preserve types, but they reject duplicate keys unless the session is reconfigured, and they
decode text with the JVM's default charset.

``from_json`` also fails on very long numbers and keys and on very deep nesting, and it rounds numbers. Where
either matters, ``parse_raw_members`` tokenizes and reparses the line without those limits.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_repeat,
    btrim,
    char,
    coalesce,
    concat,
    create_map,
    endswith,
    exists,
    expr,
    flatten,
    from_json,
    get,
    get_json_object,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_like,
    replace,
    reverse,
    sequence,
    shiftleft,
    size,
    sort_array,
    startswith,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from footfall.functions.text import bind_once

_STRING_MARKER = " "
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# JSON type names, keyed by the first character of a value. Anything else is a number.
_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

_SCALAR = (
    r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null"
)
_PUNCTUATION = r"[{}\[\],:]"

# The JSON grammar over the first character of each token, with tokens ordered by depth and nested values replaced by 0.
_VALUE_START = '["0-9tfn-]'
_FLATTENED_GRAMMAR = rf'\A0(?:\{{(?:":{_VALUE_START}(?:,":{_VALUE_START})*+)?+\}}|\[(?:{_VALUE_START}(?:,{_VALUE_START})*+)?+\])++\z'


def parse_object(line: Column | str) -> Column:
    """Parse a line into a *payload* struct, or return null unless the line is exactly one JSON object.

    The payload holds the marked top-level ``keys`` and ``values`` in reverse order, so looking up a duplicate key
    finds its last occurrence.
    """
    marked = line
    # Rewrite escaped backslashes and quotes as Unicode escapes, so that every remaining quote delimits a string.
    for search, replacement in (
        ("\\\\", "\\u005c"),
        ('\\"', "\\u0022"),
        ('"', f'"{_STRING_MARKER}'),
    ):
        marked = replace(marked, lit(search), lit(replacement))
    with_sentinel = concat(lit('{"pair":['), marked, lit(',{"seal":""}]}'))
    parsed = from_json(
        with_sentinel,
        "pair array<map<string,string>>, error string",
        _STRICT_JSON_OPTIONS,
    )

    def build_payload(result: Column) -> Column:
        entries = get(result["pair"], 0)
        sentinel = get(result["pair"], 1)
        is_valid = (
            isnull(result["error"]) & isnotnull(sentinel["seal"]) & isnotnull(entries)
        )
        keys = reverse(map_keys(entries))
        values = reverse(map_values(entries))
        return when(is_valid, struct(keys.alias("keys"), values.alias("values")))

    def mark_value(member: Column) -> Column:
        text = member["value"]
        return when(
            text.startswith('"'), concat(lit(_STRING_MARKER), decode_string(text))
        ).when(text != "null", text)

    def build_fallback_payload(members: Column) -> Column:
        keys = transform(
            members, lambda member: concat(lit(_STRING_MARKER), member["key"])
        )
        return when(
            isnotnull(members),
            struct(keys.alias("keys"), transform(members, mark_value).alias("values")),
        )

    return coalesce(
        bind_once(parsed, build_payload),
        bind_once(parse_raw_members(line), build_fallback_payload),
    )


def parse_raw_members(line: Column | str) -> Column:
    """Return a line's top-level members in reverse order, or null unless the line is exactly one JSON object.

    Each member has a decoded ``key`` and a raw JSON ``value`` with the whitespace between tokens removed. Everything
    is derived from the nesting depth after each token, so parsing takes a few passes over the tokens and one sort.
    """

    def extract_members(tokens: Column, depths: Column) -> Column:
        def build_member(colon_pos: Column, next_colon_pos: Column) -> Column:
            last_pos = coalesce(next_colon_pos - 3, size(tokens) - 2)
            # ``slice`` would copy all tokens for each member.
            value = array_join(
                transform(
                    sequence(colon_pos + 1, last_pos), lambda pos: get(tokens, pos)
                ),
                "",
            )
            return struct(
                decode_string(get(tokens, colon_pos - 1)).alias("key"),
                value.alias("value"),
            )

        colon_positions = _find_positions(
            tokens, lambda token, pos: (token == ":") & (get(depths, pos) == 1)
        )
        members = bind_once(
            colon_positions,
            lambda arr: transform(
                arr, lambda pos, i: build_member(pos, get(arr, i + 1))
            ),
        )
        return when(
            _flatten_by_depth(tokens, depths).rlike(_FLATTENED_GRAMMAR),
            reverse(members),
        )

    def parse_tokens(tokens: Column) -> Column:
        depths = zip_with(
            _running_count(tokens, "{["),
            _running_count(tokens, "}]"),
            lambda opened, closed: opened - closed,
        )
        return bind_once(
            depths, lambda bound_depths: extract_members(tokens, bound_depths)
        )

    has_valid_tokens = regexp_like(
        line, lit(rf"\A[ \t\n\r]*+\{{(?:[ \t\n\r]|{_PUNCTUATION}|{_SCALAR})*+\z")
    )
    is_closed = endswith(btrim(line, lit(" \t\n\r")), lit("}"))
    tokens = regexp_extract_all(line, lit(f"{_PUNCTUATION}|{_SCALAR}"), 0)
    return when(is_closed & has_valid_tokens, bind_once(tokens, parse_tokens))


def decode_string(raw_json: Column) -> Column:
    """Unquote and unescape a JSON string literal."""
    unescaped = get_json_object(concat(lit("["), raw_json, lit("]")), "$[0]")
    return when(raw_json.contains("\\"), unescaped).otherwise(
        substr(raw_json, lit(2), length(raw_json) - 2)
    )


def json_type_name(raw_json: Column) -> Column:
    """Return the type name of a raw JSON value."""
    type_names = _constant_map({**_TYPE_BY_FIRST_CHAR, '"': "string", "n": "null"})
    return coalesce(
        try_element_at(type_names, substring(raw_json, 1, 1)), lit("number")
    )


def get_string_field(payload_col: str, key: str) -> Column:
    """Return the string value of ``key`` in a payload column, or null if it is missing or not a string."""
    pos = array_position(f"{payload_col}.keys", _STRING_MARKER + key).cast("int")
    value = get(f"{payload_col}.values", pos - 1)
    return when(startswith(value, lit(_STRING_MARKER)), _strip_marker(value))


def payload_shape(payload_col: str) -> Column:
    """Truncate each value of a payload column to its first character, which is all that ``get_key_types`` needs."""
    first_chars = transform(
        f"{payload_col}.values", lambda value: substring(value, 1, 1)
    )
    return struct(f"{payload_col}.keys", first_chars.alias("values"))


def get_key_types(payload_col: str) -> Column:
    """Map each key of a payload column to the JSON type name of its value."""

    def build_entry(key: Column, value: Column) -> Column:
        return struct(
            _strip_marker(key).alias("key"),
            json_type_name(coalesce(value, lit("null"))).alias("value"),
        )

    return _to_map_keep_first(
        zip_with(f"{payload_col}.keys", f"{payload_col}.values", build_entry)
    )


def get_unknown_fields(
    line_col: str, payload_col: str, known_keys: Sequence[str]
) -> Column:
    """Map each key of a parsed line that is not in ``known_keys`` to its raw JSON value."""
    has_unknown_keys = exists(
        f"{payload_col}.keys",
        lambda key: ~key.isin([_STRING_MARKER + name for name in known_keys]),
    )
    unknown_members = F.filter(
        parse_raw_members(line_col),
        lambda member: ~member["key"].isin(list(known_keys)),
    )
    return when(has_unknown_keys, _to_map_keep_first(unknown_members)).otherwise(
        create_map()
    )


def _find_positions(
    tokens: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    return array_compact(
        transform(tokens, lambda token, pos: when(predicate(token, pos), pos))
    )


def _running_count(tokens: Column, chars: str) -> Column:
    """Return the inclusive running count of tokens that are in ``chars``, repeating each count until the next match."""

    def expand_counts(positions: Column) -> Column:
        def repeat_count(end: Column, count: Column) -> Column:
            return array_repeat(
                count, end - coalesce(get(positions, count - 1), lit(0))
            )

        return flatten(transform(concat(positions, array(size(tokens))), repeat_count))

    return bind_once(
        _find_positions(tokens, lambda token, _: token.isin(*chars)), expand_counts
    )


def _flatten_by_depth(tokens: Column, depths: Column) -> Column:
    """Concatenate the first character of each token in order of nesting depth, which flattens every container.

    Each opening bracket also emits a 0 as a placeholder for its container at the parent depth.
    """

    def pack_sort_key(depth: Column, pos: Column, char_code: Column | int) -> Column:
        return (
            shiftleft(depth.cast("long"), 40)
            + shiftleft(pos.cast("long"), 8)
            + char_code
        )

    def encode_token(token: Column, pos: Column) -> Column:
        return pack_sort_key(
            get(depths, pos) + token.isin("}", "]").cast("int"), pos, F.ascii(token)
        )

    open_positions = _find_positions(tokens, lambda token, _: token.isin("{", "["))
    placeholders = transform(
        open_positions, lambda pos: pack_sort_key(get(depths, pos) - 1, pos, ord("0"))
    )
    sorted_keys = sort_array(concat(transform(tokens, encode_token), placeholders))
    return array_join(
        transform(sorted_keys, lambda key: char(key.bitwiseAND(0xFF))), ""
    )


def _to_map_keep_first(entries: Column) -> Column:
    """Build a map from ``key, value`` structs, sorting by key and position to keep the first entry for each key."""

    def add_position(entry: Column, pos: Column) -> Column:
        return struct(
            entry["key"].alias("key"), pos.alias("place"), entry.alias("entry")
        )

    def deduplicate(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, pos: ~entry["key"].eqNullSafe(
                get(sorted_entries, pos - 1)["key"]
            ),
        )

    return map_from_entries(
        bind_once(sort_array(transform(entries, add_position)), deduplicate)["entry"]
    )


def _constant_map(entries: Mapping[str, str]) -> Column:
    return expr(
        "map({})".format(
            ", ".join(f"'{key}', '{value}'" for key, value in entries.items())
        )
    )


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(len(_STRING_MARKER) + 1))
