"""Queries over the reporting site's notes (``note_files``, ``note_changes``, ``note_searches``) and HTML ``pages``."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnotnull

from footfall.functions.times import day_start
from footfall.operators import graphs
from footfall.operators.site import (
    changes,
    embeds,
    graph,
    html_pages,
    links,
    navigation,
    notes,
    search,
)
from footfall.operators.site.catalog import DATE_DETAIL_COLUMNS
from footfall.operators.site.link_forms import parse_links
from footfall.plans import publishing, site
from footfall.plans.daily import restore_archive, run_days
from footfall.plans.link_tables import build_link_tables
from footfall.plans.site import (
    SiteSettings,
    build_site,
    rebuild_site,
    store_search_index,
)
from footfall.rules import SiteRules
from footfall.runtime import materialize, scratch_folder, repartition_if_needed
from footfall.sources.layers import write_table
from footfall.sources.tables import read_table

# A fixed build time keeps the results deterministic.
RULES = SiteRules(build_time=datetime(2026, 5, 1, tzinfo=UTC))

# Glob patterns for paths excluded from the site build.
IGNORE_PATTERNS = (
    "private",
    "templates",
    ".obsidian",
    "**/private",
    "archivo 202?/**/*.{png,pdf}",
    "informes/**/!(*.md)",
    "*/*/[Pp]endientes.md",
)


def site_build(spark: SparkSession, tables: str) -> DataFrame:
    """Build and write the site's content index and listings, and return the index."""
    settings = SiteSettings(scratch_folder(spark, "site"), RULES)
    index_df = build_site(spark, read_table(spark, tables, "note_files"), settings)
    return _join_array_columns(
        index_df.drop(*DATE_DETAIL_COLUMNS), " ", "tags", "links"
    )


def site_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """Build the site, apply the file change events, and return the outcome for each slug."""
    settings = SiteSettings(scratch_folder(spark, "site"), RULES)
    build_site(spark, read_table(spark, tables, "note_files"), settings)
    updated_df = rebuild_site(read_table(spark, tables, "note_changes"), settings)
    return _join_array_columns(
        updated_df.drop("description", "modified", *DATE_DETAIL_COLUMNS),
        " ",
        "tags",
        "links",
    )


def refresh_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Write the tag and folder listings, refresh those affected by file change events, and compare all entries."""
    settings = SiteSettings(
        scratch_folder(spark, "site"), RULES, listings=("tag_pages", "folder_index")
    )
    site.build_listings(read_table(spark, tables, "note_files"), settings)
    return site.refresh_listings(read_table(spark, tables, "note_changes"), settings)


def publish_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily job and build the site with its reports, each timestamped 03:00 UTC on the following day."""
    daily_settings, days = restore_archive(read_table(spark, tables, "drop_lines"))
    run_days(spark, daily_settings, days)
    reports_df = publishing.read_reports(
        spark,
        daily_settings.warehouse.reports,
        lambda day: day_start(day, plus_hours=27),
    )
    site_settings = SiteSettings(scratch_folder(spark, "site"), RULES)
    published_df = publishing.publish_reports(
        reports_df, read_table(spark, tables, "note_files"), site_settings
    )
    return published_df.select(
        "slug", "file_path", "title", "modified", "day", "headline", "folder_rank"
    )


def apply_note_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all add, change and delete events into the file table, then write and return the result."""
    merged_df = changes.apply_changes(
        read_table(spark, tables, "note_files"),
        read_table(spark, tables, "note_changes"),
    )
    return write_table(merged_df, scratch_folder(spark, "site"), "files").drop(
        "fs_created", "git_modified"
    )


def ignored_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return each file's hidden flag and the ignore pattern, if any, that excludes it from the build."""
    return notes.with_ignore_status(
        read_table(spark, tables, "note_files").select("file_path"), IGNORE_PATTERNS
    )


def note_slugs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the site's files with their URL slugs."""
    return notes.build_slug_table(_files(spark, tables))


def note_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each note's title, description, permalink, tags and aliases from its front matter."""
    metadata_df = notes.with_metadata(_read_notes(spark, tables)).selectExpr(
        "file_path",
        "title",
        "description",
        "permalink",
        "listed_tags AS tags",
        "aliases",
        "bad_front_matter",
    )
    return _join_array_columns(metadata_df, "\n", "tags", "aliases")


def note_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each note's created, modified and published dates."""
    return _with_dates(notes.with_metadata(_read_notes(spark, tables))).select(
        "file_path", *notes.DATE_SOURCES
    )


def published_notes(spark: SparkSession, tables: str) -> DataFrame:
    """Flag whether each note is a draft, opts in to publishing, and is the note published under its slug."""
    flags_df = notes.with_metadata(_read_notes(spark, tables)).select(
        "file_path", "slug", "is_draft", "opted_in"
    )
    return notes.with_publication_status(materialize(flags_df), RULES)


def note_text(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each note to HTML-escaped plain text."""
    return notes.with_text(notes.with_content(_read_notes(spark, tables))).select(
        "file_path", "text"
    )


def note_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return a short description of each note, taken from its front matter or its first sentences."""
    summarised_df = notes.with_summary(notes.with_text(_parse_notes(spark, tables)))
    return summarised_df.select(
        "file_path",
        col("summary").alias("description"),
        isnotnull("description").alias("from_front_matter"),
    )


def reading_time(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each note's word count and reading time in minutes."""
    return notes.with_reading_time(note_text(spark, tables)).drop("text")


def note_outline(spark: SparkSession, tables: str) -> DataFrame:
    """Build each note's table of contents, with relative depths and anchors."""
    return notes.build_table_of_contents(_parse_notes(spark, tables))


def note_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each note's tags from its front matter and body."""
    return notes.explode_note_tags(notes.with_tags(_parse_notes(spark, tables)))


def note_links(spark: SparkSession, tables: str) -> DataFrame:
    """Extract every link and embed from the notes, classified as internal, external or same-page."""
    return _extract_all_links(spark, tables).drop("slug")


def written_link_forms(spark: SparkSession, tables: str) -> DataFrame:
    """Parse every link as written in the notes, including titled links, reference links and HTML anchors."""
    return parse_links(notes.with_prose(notes.with_content(_read_notes(spark, tables))))


def written_link_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Write the backlink, broken link and graph tables for all link forms, and return each note's outgoing links."""
    parsed_df = notes.with_prose(notes.with_tags(_parse_notes(spark, tables)))
    rules = replace(RULES, all_link_forms=True)
    return build_link_tables(
        parsed_df, _files(spark, tables), scratch_folder(spark, "site"), rules
    )


def resolve_links(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each internal link target to a slug under the absolute, relative and shortest rules."""
    targets_df = (
        _extract_all_links(spark, tables)
        .filter("kind = 'internal'")
        .select("file_path", "slug", "target")
    )
    return (
        links.resolve_links(targets_df, _files(spark, tables)).drop("slug").distinct()
    )


def broken_links(spark: SparkSession, tables: str) -> DataFrame:
    """Find internal links in published notes whose target is a draft or does not exist."""
    return links.find_broken_links(
        *_get_links_and_pages(spark, tables), _files(spark, tables)
    )


def unlinked_files(spark: SparkSession, tables: str) -> DataFrame:
    """Find orphan files: published notes and assets that no other published note links to."""
    return links.find_orphan_files(
        *_get_links_and_pages(spark, tables), _files(spark, tables)
    )


def backlinks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the published notes that link to each published note."""
    return links.build_backlinks(*_get_links_and_pages(spark, tables, "title"))


def link_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Return the note-to-note and note-to-tag edges, with the degree of both endpoints."""
    return graphs.with_degrees(
        graph.build_site_edges(*_get_links_and_pages(spark, tables, "tags"))
    )


def local_graphs(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the size of the one-hop ego graph displayed beside each published note."""
    links_df, pages_df = _get_links_and_pages(spark, tables, "tags")
    return graph.compute_page_graph_sizes(
        graph.build_site_edges(links_df, pages_df), pages_df
    )


def local_graph_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Return the edges of each published note's one-hop ego graph, labelled for rendering."""
    links_df, pages_df = _get_links_and_pages(spark, tables, "tags", "title")
    return graph.build_page_graph_edges(
        graph.build_site_edges(links_df, pages_df), pages_df
    )


def note_neighbourhood(spark: SparkSession, tables: str) -> DataFrame:
    """Find the notes and tags within three hops of the home page and of each section page."""
    links_df, pages_df = _get_links_and_pages(spark, tables, "tags")
    return graphs.find_neighbourhood(
        graph.build_site_edges(links_df, pages_df),
        graph.select_section_pages(pages_df),
        depth=3,
    )


def link_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each published note's connected component, to identify notes disconnected from the home page."""
    return graph.find_link_components(*_get_links_and_pages(spark, tables))


def alias_map(spark: SparkSession, tables: str) -> DataFrame:
    """Map every alias and permalink to its redirect target and flag collisions."""
    return links.alias_map(
        _materialize_published_notes(
            _parse_notes(spark, tables), "aliases", "permalink"
        )
    )


def resolve_embeds(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each embed to its target text: a whole note, a section or a block."""
    return embeds.resolve_embeds(
        *_get_links_and_pages(spark, tables, "content"), _files(spark, tables)
    )


def embed_closure(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the transitive closure of each published note's embeds and detect cycles."""
    return embeds.compute_embed_closure(*_get_links_and_pages(spark, tables))


def tag_index(spark: SparkSession, tables: str) -> DataFrame:
    """Return the note count and ten most recent notes for every tag, including parent tags."""
    return navigation.tag_index(
        _materialize_published_notes(
            notes.with_tags(_with_dates(_parse_notes(spark, tables))),
            "title",
            "modified",
            "tags",
        )
    )


def tag_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Build each tag's page, with its title, description and full note listing."""
    summarised_df = notes.with_summary(
        _with_dates(_build_searchable_notes(spark, tables))
    )
    return navigation.tag_pages(
        _materialize_published_notes(
            summarised_df, "title", "modified", "tags", "summary"
        )
    )


def folder_index(spark: SparkSession, tables: str) -> DataFrame:
    """List each folder's direct children with titles and dates, subfolders first."""
    return navigation.folder_index(
        _materialize_published_notes(
            _with_dates(_parse_notes(spark, tables)), "title", "modified"
        ),
        RULES,
    )


def note_breadcrumbs(spark: SparkSession, tables: str) -> DataFrame:
    """Build each published note's breadcrumbs from the root folder, with display names."""
    return navigation.build_breadcrumbs(
        _materialize_published_notes(
            _with_dates(_parse_notes(spark, tables)), "title", "modified"
        ),
        RULES,
    )


def recent_notes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most recent published notes for the feed. The top three form the short list."""
    recent_df = navigation.get_recent_pages(
        notes.published(_with_dates(_parse_notes(spark, tables)), RULES)
    )
    return navigation.feed(notes.with_summary(notes.with_text(recent_df)))


def search_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write the inverted index over the published notes' titles, text and tags, and return its postings."""
    return _build_search_index(spark, tables).postings


def search_notes(spark: SparkSession, tables: str) -> DataFrame:
    """Return ranked results for each search query, title matches first."""
    return search.search(
        _build_search_index(spark, tables), read_table(spark, tables, "note_searches")
    )


def search_snippets(spark: SparkSession, tables: str) -> DataFrame:
    """Build a highlighted snippet for each search hit, around the span with the highest match density."""
    pages_df = _materialize_published_notes(
        _build_searchable_notes(spark, tables), "title", "tags", "text"
    )
    searches_df = read_table(spark, tables, "note_searches")
    hits_df = search.search(
        store_search_index(pages_df, scratch_folder(spark, "site")), searches_df
    )
    return search.build_search_snippets(hits_df, searches_df, pages_df)


def html_page_links(spark: SparkSession, tables: str) -> DataFrame:
    """Extract links and media sources from the HTML documents."""
    return html_pages.extract_html_links(
        repartition_if_needed(read_table(spark, tables, "pages"))
    )


def html_page_text(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each HTML document to escaped plain text, with its word count and reading time."""
    return html_pages.extract_html_text(
        repartition_if_needed(read_table(spark, tables, "pages"))
    )


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return notes.select_site_files(read_table(spark, tables, "note_files"), RULES)


def _read_notes(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_if_needed(_files(spark, tables).filter("is_note"))


def _parse_notes(spark: SparkSession, tables: str) -> DataFrame:
    return notes.with_content(notes.with_metadata(_read_notes(spark, tables)))


def _with_dates(parsed_df: DataFrame) -> DataFrame:
    return notes.fill_dates(notes.with_known_dates(parsed_df), RULES)


def _build_searchable_notes(spark: SparkSession, tables: str) -> DataFrame:
    return notes.with_text(notes.with_tags(_parse_notes(spark, tables)))


def _build_search_index(spark: SparkSession, tables: str) -> search.SearchIndex:
    return store_search_index(
        notes.published(_build_searchable_notes(spark, tables), RULES),
        scratch_folder(spark, "site"),
    )


def _with_links(content_df: DataFrame) -> DataFrame:
    return notes.with_written_links(notes.with_prose(content_df), RULES)


def _extract_all_links(spark: SparkSession, tables: str) -> DataFrame:
    return links.extract_links(
        _with_links(notes.with_content(_read_notes(spark, tables)))
    )


def _materialize_published_notes(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Materialize selected columns of the published notes so that repeated reads do not re-parse them."""
    return materialize(
        notes.published(parsed_df, RULES).select("file_path", "slug", *columns)
    )


def _get_links_and_pages(
    spark: SparkSession, tables: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the published notes' resolved links and the published notes themselves."""
    pages_df = _materialize_published_notes(
        _with_links(notes.with_tags(_parse_notes(spark, tables))),
        "written_links",
        *columns,
    )
    return links.build_site_links(pages_df, _files(spark, tables), RULES), pages_df


def _join_array_columns(rows: DataFrame, separator: str, *columns: str) -> DataFrame:
    return rows.withColumns({name: array_join(name, separator) for name in columns})
