"""Parse every link syntax in notes, including titled links, reference links, HTML anchors and wikilinks in tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat,
    expr,
    flatten,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    transform,
    when,
)

from footfall.functions import html, markdown
from footfall.functions.text import SPACE, null_if_empty, strip
from footfall.runtime import evaluate_once

_LINK_TEXT_CHAR = r"[^\[\]\n]"
_LINK_TITLE = r""" ++(?:"[^"\n]*+"|'[^'\n]*+')"""
_INLINE_LINK = rf"\[{_LINK_TEXT_CHAR}*+\]\([^{SPACE}()]++(?:{_LINK_TITLE})?+\)"
_REFERENCE_LINK = rf"\[{_LINK_TEXT_CHAR}*+\](?:\[{_LINK_TEXT_CHAR}*+\])?+"
_LINK_DEFINITION = (
    rf"^\[({_LINK_TEXT_CHAR}++)\]: *+([^{SPACE}]++(?:{_LINK_TITLE})?+) *+$"
)
# Brackets directly before an inline link are not the first half of a reference link.
_BRACKETED_LINK = rf"!?(?:{markdown.WIKILINK}|{_INLINE_LINK}|\[{_LINK_TEXT_CHAR}*+\](?={_INLINE_LINK})|{_REFERENCE_LINK})"
_MARKDOWN_LINK_PATTERN = rf"(?md){_LINK_DEFINITION}\n|{_BRACKETED_LINK}"
_ANY_LINK_PATTERN = f"{_MARKDOWN_LINK_PATTERN}|{html.ANCHOR_TAG}"


def parse_links(notes: DataFrame) -> DataFrame:
    """Return one row per link in each note's ``prose``, in document order.

    The columns are ``file_path, position, syntax, is_embed, target, anchor, label, title, kind``, and ``syntax`` is
    ``wiki``, ``markdown``, ``reference`` or ``html``. A reference takes its destination and title from the first
    matching definition in its note (case-insensitive). Definitions and undefined references are excluded.
    """
    return explode_raw_links(
        with_raw_links(notes.select("file_path", "prose")), "file_path"
    )


def with_raw_links(notes: DataFrame) -> DataFrame:
    """Extract raw links from ``prose`` into ``written_links``, appending each reference's definition on a new line."""

    def reparse_unclosed_anchor(token: Column) -> Column:
        """Treat an unclosed anchor tag as text and extract any Markdown links inside it."""
        is_unclosed = token.startswith("<") & ~token.endswith(">")
        return when(
            is_unclosed, regexp_extract_all(token, lit(_MARKDOWN_LINK_PATTERN), 0)
        ).otherwise(array(token))

    def to_raw_link(token: Column) -> Column:
        syntax = _classify_link_syntax(token)
        return (
            when(syntax == "html", when(html.has_destination(token), token))
            .when(
                syntax == "reference",
                concat(token, lit("\n"), _resolve_reference(token)),
            )
            .when(syntax != "definition", token)
        )

    definition_pattern = f"(?md){_LINK_DEFINITION}"
    with_definitions = evaluate_once(
        notes,
        names=transform(
            regexp_extract_all("prose", lit(definition_pattern), 1),
            lambda name: lower(strip(name)),
        ),
        addresses=regexp_extract_all("prose", lit(definition_pattern), 2),
    )
    tokens = regexp_extract_all(concat("prose", lit("\n")), lit(_ANY_LINK_PATTERN), 0)
    links = array_compact(
        transform(flatten(transform(tokens, reparse_unclosed_anchor)), to_raw_link)
    )
    return evaluate_once(with_definitions, written_links=links).drop(
        "names", "addresses"
    )


def explode_raw_links(notes: DataFrame, *id_columns: str) -> DataFrame:
    """Explode the output of ``with_raw_links`` into ``id_columns`` followed by the link columns of ``parse_links``."""
    links = notes.selectExpr(
        *id_columns, "posexplode(written_links) AS (place, written)"
    ).withColumn(
        "link",
        expr(
            "if(startswith(written, '<'), written, substring_index(written, '\\n', 1))"
        ),
    )
    link, syntax = col("link"), col("syntax")
    classified = links.withColumn("syntax", _classify_link_syntax(link))
    wikilink_body = regexp_extract(
        replace(link, lit("\\|"), lit("|")), r"\[\[([^\]]*)", 1
    )
    reference_address = substring_index("written", "\n", -1)
    inline_address = regexp_extract(link, r"(?s)\]\((.*)\)", 1)
    address = when(syntax == "reference", reference_address).otherwise(inline_address)
    destination = (
        when(syntax == "html", html.destination_of(link))
        .when(syntax == "wiki", substring_index(wikilink_body, "|", 1))
        .otherwise(substring_index(address, " ", 1))
    )
    label = when(syntax == "wiki", regexp_extract(wikilink_body, r"(?s)\|(.*)", 1))
    label = label.when(syntax != "html", regexp_extract(link, r"\[([^\]]*)", 1))
    has_title = syntax.isin("markdown", "reference") & address.contains(" ")
    with_destination = evaluate_once(classified, destination=destination)
    target = null_if_empty(strip(substring_index("destination", "#", 1)))
    return with_destination.select(
        *id_columns,
        expr("place + 1L AS position"),
        "syntax",
        link.startswith("!").alias("is_embed"),
        target.alias("target"),
        null_if_empty(strip(regexp_extract("destination", "(?s)#(.*)", 1))).alias(
            "anchor"
        ),
        null_if_empty(strip(label)).alias("label"),
        when(has_title, regexp_extract(address, r"(?s) +.(.*).", 1)).alias("title"),
        markdown.link_kind(target).alias("kind"),
    )


def _classify_link_syntax(raw_link: Column) -> Column:
    return (
        when(raw_link.startswith("<"), "html")
        .when(raw_link.endswith("\n"), "definition")
        .when(raw_link.endswith("]]"), "wiki")
        .when(raw_link.endswith(")"), "markdown")
        .otherwise("reference")
    )


def _resolve_reference(reference: Column) -> Column:
    """Look up a reference's destination and title by the name in its last non-empty pair of brackets."""
    name = lower(
        strip(regexp_extract(reference, rf"\[({_LINK_TEXT_CHAR}++)\](?:\[\])?\z", 1))
    )
    return get("addresses", array_position("names", name).cast("int") - 1)
