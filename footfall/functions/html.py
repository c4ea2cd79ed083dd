"""Regex-based HTML extraction. Tolerates malformed markup, but is not a spec-compliant parser."""

from __future__ import annotations

import json
from html import unescape
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    conv,
    decode,
    format_string,
    from_json,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from footfall.functions.text import to_display_text, bind_once, strip

_HTML_WHITESPACE = r" \t\n\f\r"
_ATTRIBUTE_NAME = rf"[^{_HTML_WHITESPACE}/>][^{_HTML_WHITESPACE}/>=]*+"
_EQUALS = rf"[{_HTML_WHITESPACE}]*+=[{_HTML_WHITESPACE}]*+"
_ATTRIBUTE = rf"""{_ATTRIBUTE_NAME}(?:{_EQUALS}(?:"[^"]*+"|'[^']*+'|[^{_HTML_WHITESPACE}>]*+))?+"""
# An unclosed tag consumes the rest of the input. Otherwise each "<" inside it would trigger another scan to the end.
_REST_OF_TAG = rf"(?:[{_HTML_WHITESPACE}/]++|{_ATTRIBUTE})*+(?:>|\z)"
ANCHOR_TAG = rf"<[Aa](?=[{_HTML_WHITESPACE}/]){_REST_OF_TAG}"

_CHAR_REFERENCE = r"&(?:#[0-9]++|#[xX][0-9A-Fa-f]++|[A-Za-z][A-Za-z0-9]*+(?!=))"
# Spark map lookups are linear scans, so put the HTML 4 entity names first.
_NAMED_ENTITIES_JSON = json.dumps(
    {
        f"&{name}": html5[name]
        for name in sorted(
            html5, key=lambda name: name2codepoint.get(name[:-1], 1 << 21)
        )
    }
)
# HTML decodes numeric references 128 to 159 as Windows-1252.
_WINDOWS_1252 = "".join(unescape(f"&#{code};") for code in range(0x80, 0xA0))


def strip_hidden_elements(html: Column | str, *elements: str) -> Column:
    """Remove comments and the given elements with their content. Unclosed ones extend to the end of the input."""
    return regexp_replace(html, _hidden_elements_pattern(*elements), "")


def visible_text(html: Column | str) -> Column:
    """Extract a page's visible text as a single HTML-escaped line. Null is treated as empty."""
    visible_html = strip_hidden_elements(
        coalesce(html, lit("")), "script", "style", "title"
    )
    return to_display_text(
        decode_entities(regexp_replace(visible_html, "<[/!]?[A-Za-z][^<>]*+>", " "))
    )


def linking_tags(html: Column | str) -> Column:
    """Extract the opening tags of link and media elements in document order.

    Comments, scripts and tags are matched in a single pass, so that no match can start inside another.
    """
    markup_pattern = rf"{_hidden_elements_pattern('script', 'style')}|<[A-Za-z][^{_HTML_WHITESPACE}/>]*+{_REST_OF_TAG}"
    return F.filter(regexp_extract_all(html, lit(markup_pattern), 0), has_destination)


def has_destination(tag: Column) -> Column:
    """Check whether an opening tag ends in ``>`` and is a link with an ``href`` or a media element with a ``src``."""
    return tag.endswith(">") & tag.rlike(_url_attribute_pattern())


def element_name(tag: Column | str) -> Column:
    """Return the lowercase element name of an opening tag."""
    return lower(regexp_extract(tag, "<([A-Za-z]+)", 1))


def destination_of(tag: Column | str) -> Column:
    """Return the decoded ``href`` or ``src`` of a tag from ``linking_tags``, using the first if it is duplicated."""
    value_pattern = (
        rf"""(?:{_EQUALS}(?:"([^"]*+)"|'([^']*+)'|([^{_HTML_WHITESPACE}>]*+)))?"""
    )
    raw_url = regexp_replace(
        tag, f"(?s){_url_attribute_pattern()}{value_pattern}.*", "$1$2$3"
    )
    return strip(decode_entities(raw_url, in_attribute=True))


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode named and numeric entities in a single pass, leaving unknown entities unchanged.

    In text, an entity must end in a semicolon. In attributes the semicolon is optional, as in browsers, unless
    the entity could be a query parameter name.
    """

    def append_decoded(prefix: Column, reference: Column) -> Column:
        named = try_element_at(
            from_json(lit(_NAMED_ENTITIES_JSON), "map<string,string>"), reference
        )
        decoded = when(
            reference.startswith("&#"), _decode_numeric_reference(reference)
        ).otherwise(coalesce(named, reference))
        return concat_ws("", prefix, decoded)

    pattern = _CHAR_REFERENCE + (";?" if in_attribute else ";")
    parts = bind_once(
        text,
        lambda col: zip_with(
            split(col, pattern),
            regexp_extract_all(col, lit(pattern), 0),
            append_decoded,
        ),
    )
    return array_join(parts, "")


def _decode_numeric_reference(reference: Column) -> Column:
    """Decode a numeric character reference. Zero, surrogates and out-of-range code points map to U+FFFD."""
    digits = regexp_extract(reference, "#[xX]?0*([0-9A-Fa-f]+)", 1)
    decimal_digits = when(reference.rlike("[xX]"), conv(digits, 16, 10)).otherwise(
        digits
    )
    code_point = when(length(digits) < 8, decimal_digits.cast("int"))
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return (
        when(
            code_point.between(0x80, 0x9F),
            substr(lit(_WINDOWS_1252), code_point - 0x7F, lit(1)),
        )
        .when(
            is_valid, decode(unhex(format_string("0000FEFF%08X", code_point)), "UTF-32")
        )
        .otherwise("\ufffd")
    )


def _hidden_elements_pattern(*elements: str) -> str:
    element_pattern = rf"({'|'.join(elements)})(?![^{_HTML_WHITESPACE}/>]).*?(?:</\1(?=[{_HTML_WHITESPACE}/>])[^>]*+>?|\z)"
    return rf"(?is)<(?:!--.*?(?:-->|\z)|{element_pattern})"


def _url_attribute_pattern() -> str:
    """Build a regex that matches from the start of a tag through the name of its URL attribute."""

    def build_pattern(elements: str, attribute: str) -> str:
        url_attr = rf"{attribute}(?=[{_HTML_WHITESPACE}/>=])"
        return rf"(?:{elements})(?=[{_HTML_WHITESPACE}/])(?:[{_HTML_WHITESPACE}/]++|(?!{url_attr}){_ATTRIBUTE})*+{url_attr}"

    return rf"(?i)\A<(?:{build_pattern('a', 'href')}|{build_pattern('img|video|audio|iframe', 'src')})"
