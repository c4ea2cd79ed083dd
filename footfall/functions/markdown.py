"""Regex-based extraction from Markdown notes, evaluated in the JVM.

This extracts only what the site needs and is not a spec-compliant Markdown parser. A note's *content* is its body
without front matter and ``%%`` comments, and its *prose* is the content without code. All repeated groups use
possessive quantifiers, which Java matches iteratively, so long notes cannot cause a stack overflow.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    isnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    when,
)

from footfall.functions.slugs import SCHEME
from footfall.functions.text import SPACE, to_display_text, null_if_empty, strip

FRONT_MATTER = r"(?s)\A(---|\+\+\+)(?:\n.*?)??\n\1(?:\n|\z)"

_MULTILINE_FLAGS = "(?md)"
_FENCED_BLOCK = r"^```.*+(?:\n(?!```).*+)*+(?:\n```.*+)?"
_HEADING_MARK = "#{1,6} "

_NON_BRACKET_CHAR = r"[^\[\]\n]"
WIKILINK = rf"\[\[{_NON_BRACKET_CHAR}++\]\]"
_MARKDOWN_LINK = rf"\[{_NON_BRACKET_CHAR}*+\]\([^{SPACE}()]++\)"
LINK = f"!?(?:{WIKILINK}|{_MARKDOWN_LINK})"

# Code point ranges for Unicode's Extended_Pictographic property, which has no character class in Java 17.
_PICTOGRAPHS = "".join(
    rf"\x{{{match.start():X}}}-\x{{{match.end() - 1:X}}}"
    for match in regex.finditer(
        r"\p{Extended_Pictographic}+", "".join(map(chr, range(0x20000)))
    )
)
_TAG_SEGMENT = rf"[\p{{L}}\p{{M}}\p{{Nd}}{_PICTOGRAPHS}_-]++"


def normalize_body(body: Column | str) -> Column:
    """Trim a file's text and convert CRLF line endings to LF. Null is treated as empty."""
    return replace(strip(coalesce(body, lit(""))), lit("\r\n"), lit("\n"))


def extract_content(normalized_body: Column | str) -> Column:
    """Remove front matter and comments from a normalised body."""
    return regexp_replace(
        regexp_replace(normalized_body, FRONT_MATTER, ""), "(?s)%%.*?%%", ""
    )


def strip_fenced_blocks(content: Column | str) -> Column:
    """Remove fenced code blocks. An unclosed block extends to the end of the input."""
    return regexp_replace(content, _MULTILINE_FLAGS + _FENCED_BLOCK, "")


def extract_prose(content: Column | str) -> Column:
    """Remove fenced code blocks and inline code."""
    return regexp_replace(strip_fenced_blocks(content), r"`[^`\n]*+`", "")


def plain_text(content: Column | str) -> Column:
    """Extract the visible text, including code, as a single HTML-escaped line."""
    text = content
    for pattern, replacement in (
        (rf"{_MULTILINE_FLAGS}^```.*", ""),
        (_link_text_pattern(), "$1$2$3$4"),
        (r"</?[A-Za-z][^<>\n]*+>", ""),
        (rf"{_MULTILINE_FLAGS}^ *+(?:{_HEADING_MARK}|[-*>] )", ""),
        ("[*`]", ""),
    ):
        text = regexp_replace(text, pattern, replacement)
    return to_display_text(text)


def extract_summary(text: Column | str, target: int = 150, cap: int = 300) -> Column:
    """Return the leading sentences of plain text that fit in ``target`` characters (at least one), truncated at ``cap``."""
    parts = array_append(split(text, r"\. "), "")
    sentences = F.slice(parts, 1, (array_position(parts, "") - 1).cast("int"))
    sentence_lines = regexp_replace(
        array_join(sentences, "\n"), rf"{_MULTILINE_FLAGS}(?<=[^.])$", "."
    )
    summary = regexp_extract(
        sentence_lines, rf"{_MULTILINE_FLAGS}\A(?:(?s:.{{1,{target}}})$|.*)", 0
    )
    return regexp_replace(
        translate(summary, "\n", " "), rf"(?s)\A(.{{{cap}}}).+", "$1..."
    )


def inline_tags(prose: Column | str) -> Column:
    """Extract distinct ``#tag`` and ``#nested/tag`` names, excluding purely numeric ones."""
    tags = regexp_extract_all(
        prose, lit(rf"#(?<![^ \n]#)({_TAG_SEGMENT}(?:/{_TAG_SEGMENT})*+)")
    )
    return array_distinct(F.filter(tags, lambda tag: tag.rlike(r"[^\p{Nd}/]")))


def find_links(prose: Column | str) -> Column:
    """Extract the raw text of every wikilink, Markdown link and embed in document order."""
    return regexp_extract_all(prose, lit(LINK), 0)


def link_parts(link: Column) -> dict[str, Column]:
    """Parse a link from ``find_links`` into ``syntax, is_embed, target, anchor`` and ``label``."""
    is_wiki = link.rlike(r"\A!?\[\[")

    def extract_part(wiki_pattern: str, markdown_pattern: str) -> Column:
        wiki_part = when(is_wiki, regexp_extract(link, wiki_pattern, 1))
        return null_if_empty(
            strip(wiki_part.otherwise(regexp_extract(link, markdown_pattern, 1)))
        )

    return {
        "syntax": when(is_wiki, "wiki").otherwise("markdown"),
        "is_embed": link.startswith("!"),
        "target": extract_part(r"\[\[([^#|\]]*)", r"\]\(([^#)]*)"),
        "anchor": extract_part(r"\[\[[^#|]*#([^|\]]*)", r"\]\([^#]*#([^)]*)"),
        "label": extract_part(r"\|([^\]]*)", r"\[([^\]]*)"),
    }


def link_kind(target: Column) -> Column:
    """Classify a link target as ``same_page``, ``external`` or ``internal``."""
    return (
        when(isnull(target), "same_page")
        .when(target.rlike(SCHEME), "external")
        .otherwise("internal")
    )


def heading_lines(content: Column | str, max_level: int = 6) -> Column:
    """Extract heading lines of levels 1 to ``max_level``, ignoring fenced code blocks."""
    return regexp_extract_all(
        strip_fenced_blocks(content),
        lit(rf"{_MULTILINE_FLAGS}^#{{1,{max_level}}} .*"),
        0,
    )


def heading_level(text: Column | str) -> Column:
    """Return the level of the heading at the start of the text, or 0 if there is none."""
    return length(regexp_extract(text, r"\A(#{1,6}) ", 1))


def heading_text(text: Column | str) -> Column:
    """Return the title of the heading at the start of the text."""
    return strip(
        translate(regexp_extract(text, rf"\A{_HEADING_MARK}([^\n]*)", 1), "*`", "")
    )


def slugify_heading(text: Column | str) -> Column:
    """Convert heading text to a URL fragment."""
    return translate(
        regexp_replace(lower(text), r"[^\p{L}\p{M}\p{Nd} _-]", ""), " ", "-"
    )


def split_by_headings(content: Column | str) -> Column:
    """Split content before each heading outside fenced code blocks. Concatenating the chunks restores the input."""
    body_line = rf"(?:{_FENCED_BLOCK}|(?!{_HEADING_MARK}).*+)(?:\n|\z)"
    return regexp_extract_all(
        content,
        lit(rf"{_MULTILINE_FLAGS}^(?:{_HEADING_MARK}.*+\n?)?(?:{body_line})*+"),
        0,
    )


def block_id_candidate_lines(content: Column | str) -> Column:
    """Extract lines that may end in a ``^block`` id, ignoring fenced code blocks."""
    return regexp_extract_all(
        strip_fenced_blocks(content), lit(rf"{_MULTILINE_FLAGS}^[^\^\n]*+\^.*"), 0
    )


def _link_text_pattern() -> str:
    """Build a regex that matches any link and captures its display text in one of four groups. Embeds have none."""

    def capture_trimmed(delimiters: str) -> str:
        return rf"{SPACE}*+([^{delimiters}]*[^{delimiters}{SPACE}])"

    label, target, anchor = (
        capture_trimmed(r"\]"),
        capture_trimmed(r"#|\]"),
        capture_trimmed(r"|\]"),
    )
    embed = f"!(?:{WIKILINK}|{_MARKDOWN_LINK})"
    wikilink = rf"(?={WIKILINK})\[\[(?:[^|\]]*+\|{label}|{target}|{SPACE}*+#{anchor})?[^\]]*+\]\]"
    markdown = rf"(?={_MARKDOWN_LINK})\[(?:{label})?[^\]]*+\][^)]*+\)"
    return rf"(?=[!\[])(?:{embed}|{wikilink}|{markdown})"
