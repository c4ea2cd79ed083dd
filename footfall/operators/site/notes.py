"""Per-file metadata and content extraction, and selection of the notes to publish.

The ``with_*`` transformations add columns without a shuffle. Each documents its prerequisites.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    isnotnull,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    row_number,
    struct,
    transform,
    when,
)

from footfall.functions import markdown
from footfall.functions.front_matter import decode_front_matter
from footfall.functions.globs import first_matching_ignore_pattern
from footfall.functions.slugs import last_segment, short_slug, slug_of, url_safe
from footfall.functions.text import shorten_urls, strip, word_count
from footfall.functions.times import parse_date_or_time
from footfall.operators.ranking import top_k
from footfall.operators.site.link_forms import with_raw_links
from footfall.operators.skew import with_group_total
from footfall.rules import DATE_ORIGINS, SiteRules
from footfall.runtime import evaluate_once

# For each date column: its front matter keys in priority order, and the source column for each other origin.
DATE_SOURCES: Mapping[str, tuple[Sequence[str], Mapping[str, str]]] = {
    "created": (("created", "date"), {"filesystem": "fs_created"}),
    "modified": (
        ("modified", "lastmod", "updated", "last-modified", "created", "date"),
        {"git": "git_modified", "filesystem": "fs_modified"},
    ),
    "published": (("published", "publishDate", "date"), {}),
}


def with_ignore_status(files: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Add each file's first matching ignore glob as ``pattern``, plus the ``is_hidden`` and ``is_ignored`` flags."""
    path = col("file_path")
    matched = files.withColumns(
        {
            "pattern": first_matching_ignore_pattern(path, patterns),
            "is_hidden": path.rlike(r"(?:\A|/)\."),
        }
    )
    return matched.withColumn("is_ignored", expr("is_hidden OR pattern IS NOT NULL"))


def select_site_files(files: DataFrame, rules: SiteRules) -> DataFrame:
    """Filter out ignored files and add ``slug`` and ``is_note`` (false for assets)."""
    path = col("file_path")
    included = (
        with_ignore_status(files, rules.ignored)
        .filter("NOT is_ignored")
        .select(*files.columns)
    )
    return included.withColumns(
        {"is_note": path.endswith(".md"), "slug": slug_of(path)}
    )


def build_slug_table(files: DataFrame) -> DataFrame:
    """Return the slugs from ``select_site_files`` with their short form and the file count per slug."""
    slugs = files.select(
        "file_path", "is_note", "slug", short_slug("slug").alias("short_slug")
    )
    return with_group_total(slugs, ["slug"], "files_on_slug", salt_by="file_path")


def with_metadata(notes: DataFrame) -> DataFrame:
    """Add the decoded ``front_matter`` and its derived columns. Invalid front matter is treated as empty."""
    decoded = notes.withColumn(
        "front_matter", decode_front_matter(markdown.normalize_body("body"))
    )
    return decoded.withColumns(
        {
            "title": coalesce(
                _front_matter_text("title"),
                regexp_replace(last_segment("file_path"), r"\.md\z", ""),
            ),
            "description": _front_matter_text("description"),
            "permalink": _front_matter_text("permalink"),
            "listed_tags": array_distinct(
                array_remove(transform(_entries("tags", "tag"), url_safe), "")
            ),
            "aliases": _entries("aliases", "alias"),
            "bad_front_matter": expr("front_matter.is_bad"),
            "is_draft": expr("front_matter.texts['draft'] <=> 'true'"),
            "opted_in": expr("front_matter.texts['publish'] <=> 'true'"),
            "shows_outline": expr("nvl(front_matter.flags['enableToc'], true)"),
        }
    )


def with_known_dates(
    notes: DataFrame, order: Sequence[str] = DATE_ORIGINS
) -> DataFrame:
    """Add ``created``, ``modified``, ``published`` and ``modified_source``. Requires ``with_metadata``.

    Each date comes from the first origin in ``order`` that has a value. If that value is invalid or the epoch,
    which file systems report for unknown times, the date is null.
    """

    def date_candidate(name: str, origin: str) -> Column:
        if origin == "frontmatter":
            raw_value = col(f"_{name}_text")
            ts = parse_date_or_time(raw_value)
        else:
            raw_value = ts = expr(DATE_SOURCES[name][1].get(origin, "timestamp(NULL)"))
        return when(
            isnotnull(raw_value), struct(ts.alias("at"), lit(origin).alias("origin"))
        )

    def resolve_date(name: str) -> Column:
        return coalesce(*(date_candidate(name, origin) for origin in order))

    raw_dates = {
        f"_{name}_text": _first_front_matter_text(keys)
        for name, (keys, _) in DATE_SOURCES.items()
    }
    dates = {
        name: nullif(resolve_date(name)["at"], expr("timestamp_seconds(0)"))
        for name in DATE_SOURCES
    }
    return (
        notes.withColumns(raw_dates)
        .withColumns(dates | {"modified_source": resolve_date("modified")["origin"]})
        .drop(*raw_dates)
    )


def fill_dates(notes: DataFrame, rules: SiteRules) -> DataFrame:
    """Fill the dates that ``with_known_dates`` left null with the build time."""
    return notes.withColumns(
        {name: coalesce(name, lit(rules.build_time)) for name in DATE_SOURCES}
    )


def with_content(notes: DataFrame) -> DataFrame:
    """Add ``content``: the body without front matter and comments."""
    return notes.withColumn(
        "content", markdown.extract_content(markdown.normalize_body("body"))
    )


def with_prose(notes: DataFrame) -> DataFrame:
    """Add ``prose``: the content without code. Requires ``with_content``."""
    return evaluate_once(notes, prose=markdown.extract_prose("content"))


def with_text(notes: DataFrame) -> DataFrame:
    """Add the plain ``text``. Requires ``with_content``."""
    return evaluate_once(notes, text=markdown.plain_text("content"))


def with_summary(notes: DataFrame, target: int = 150, cap: int = 300) -> DataFrame:
    """Add ``summary``: the description or else the first sentences. Requires ``with_metadata`` and ``with_text``."""
    first_sentences = markdown.extract_summary("text", target, cap)
    return notes.withColumn(
        "summary", coalesce(shorten_urls("description"), first_sentences)
    )


def with_tags(notes: DataFrame) -> DataFrame:
    """Add ``inline_tags`` and the sorted union ``tags``. Requires ``with_metadata`` and ``with_content``."""
    tagged = notes.withColumn(
        "inline_tags", markdown.inline_tags(markdown.extract_prose("content"))
    )
    return tagged.withColumn(
        "tags", expr("sort_array(array_union(listed_tags, inline_tags))")
    )


def with_written_links(notes: DataFrame, rules: SiteRules) -> DataFrame:
    """Add ``written_links``: the raw links in each syntax enabled for the site. Requires ``with_prose``."""
    if rules.all_link_forms:
        return with_raw_links(notes)
    return evaluate_once(notes, written_links=markdown.find_links("prose"))


def with_reading_time(texts: DataFrame, words_per_minute: int = 200) -> DataFrame:
    """Add the word count (``words``) and reading time (``minutes``) of the plain ``text``."""
    counted = texts.withColumn("words", word_count("text"))
    return counted.withColumn("minutes", ceil(col("words") / words_per_minute))


def published(notes: DataFrame, rules: SiteRules) -> DataFrame:
    """Return publishable notes, deduplicated by slug by keeping the greatest path. Requires ``with_metadata``."""
    return top_k(
        notes.filter(_is_publishable(rules)), 1, [desc("file_path")], by=["slug"]
    ).drop("rank")


def with_publication_status(notes: DataFrame, rules: SiteRules) -> DataFrame:
    """Add ``is_published`` to every note. ``notes`` is read twice. Requires ``with_metadata``."""
    published_paths = published(notes, rules).selectExpr(
        "file_path", "true AS is_published"
    )
    return notes.join(published_paths, "file_path", "left").fillna(
        {"is_published": False}
    )


def explode_note_tags(notes: DataFrame) -> DataFrame:
    """Return one row per note and tag, with flags for where the tag occurs. Requires ``with_tags``."""
    # A plain explode would make Catalyst add a filter on the array, which would run tag extraction twice.
    exploded = notes.selectExpr("*", "explode_outer(tags) AS tag").filter(
        "tag IS NOT NULL"
    )
    return exploded.selectExpr(
        "file_path",
        "tag",
        "array_contains(listed_tags, tag) AS in_front_matter",
        "array_contains(inline_tags, tag) AS in_body",
    )


def build_table_of_contents(
    notes: DataFrame, max_level: int = 3, min_entries: int = 1
) -> DataFrame:
    """Build the table of contents for each note with more than ``min_entries`` headings, unless it opts out.

    Requires ``with_metadata`` and ``with_content``.
    """
    extracted = evaluate_once(
        notes.filter("shows_outline"),
        lines=markdown.heading_lines("content", max_level),
    )
    lines = extracted.filter(f"size(lines) > {min_entries}").select(
        "file_path",
        array_min(transform("lines", markdown.heading_level)).alias("top_level"),
        posexplode("lines").alias("place", "line"),
    )
    headings = lines.select(
        "file_path",
        expr("place + 1L AS position"),
        (markdown.heading_level("line") - col("top_level")).cast("long").alias("depth"),
        markdown.heading_text("line").alias("heading"),
    ).withColumn("anchor", markdown.slugify_heading("heading"))
    duplicate_idx = (
        row_number().over(Window.partitionBy("file_path", "anchor").orderBy("position"))
        - 1
    )
    return headings.withColumn(
        "anchor", concat_ws("-", "anchor", nullif(duplicate_idx, lit(0)))
    )


def _is_publishable(rules: SiteRules) -> Column:
    return expr("opted_in" if rules.opt_in else "NOT is_draft")


def _front_matter_text(key: str) -> Column:
    return expr(f"nullif(front_matter.texts['{key}'], '')")


def _first_front_matter_text(keys: Sequence[str]) -> Column:
    return coalesce(*map(_front_matter_text, keys), expr("string(NULL)"))


def _entries(*keys: str) -> Column:
    """Return the first non-null front matter value among ``keys`` as an array. A scalar is split on commas."""
    candidates = []
    for key in keys:
        candidates.append(expr(f"front_matter.lists['{key}']"))
        candidates.append(
            transform(expr(f"split(front_matter.texts['{key}'], ',')"), strip)
        )
    return array_remove(coalesce(*candidates, array()), "")
