"""The catalog: every site file with its parsed metadata and content.

Anything that depends on multiple files, such as slug ownership or link resolution, is derived from the
catalog by joins, so an incremental update only reparses the changed notes. A deleted file keeps a
tombstone row with its delete event, so that a late-arriving older event cannot restore it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from footfall.operators.site import notes
from footfall.operators.site.changes import get_latest_changes
from footfall.operators.site.links import build_site_links
from footfall.rules import SiteRules

CATALOG_COLUMNS = (
    "file_path string, slug string, is_note boolean, fs_created timestamp, fs_modified timestamp, "
    "git_modified timestamp, changed_ts timestamp, change_id bigint, is_deleted boolean, title string, "
    "permalink string, aliases array<string>, bad_front_matter boolean, is_draft boolean, opted_in boolean, "
    "created timestamp, modified timestamp, published timestamp, tags array<string>, written_links array<string>, "
    "text string, summary string, modified_source string"
)
DATE_DETAIL_COLUMNS = ("created", "modified_source")


def build_catalog(files: DataFrame, rules: SiteRules) -> DataFrame:
    """Build the catalog from a file table."""
    snapshot = files.selectExpr(
        "*",
        "timestamp(NULL) AS changed_ts",
        "bigint(NULL) AS change_id",
        "false AS is_deleted",
    )
    return _parse_files(snapshot, rules)


def update_catalog(
    catalog: DataFrame, changes: DataFrame, rules: SiteRules
) -> DataFrame:
    """Upsert file change events into the catalog, ignoring stale and already applied events."""
    existing = catalog.selectExpr(
        "file_path",
        "fs_created",
        "git_modified",
        "struct(changed_ts, change_id) AS seen",
    )
    events = get_latest_changes(changes).join(existing, "file_path", "left")
    new_events = events.filter("seen IS NULL OR struct(changed_ts, change_id) > seen")
    parsed = _parse_files(
        new_events.withColumn("fs_modified", col("changed_ts")), rules
    )
    unchanged = catalog.join(new_events, "file_path", "left_anti")
    return unchanged.unionByName(parsed, allowMissingColumns=True).select(
        *catalog.columns
    )


def build_content_index(
    pages: DataFrame, files: DataFrame, rules: SiteRules
) -> DataFrame:
    """Return one row per published catalog page, with its distinct target slugs in ``links``."""
    if not rules.index_empty:
        pages = pages.filter("text != ''")
    internal_links = build_site_links(pages, files, rules).filter("kind = 'internal'")
    targets = internal_links.groupBy("slug").agg(
        expr("sort_array(collect_set(target_slug)) AS links")
    )
    pages_with_links = pages.join(targets, "slug", "left").withColumn(
        "links", expr("nvl(links, array())")
    )
    return pages_with_links.selectExpr(
        "slug",
        "file_path",
        "title",
        "tags",
        "links",
        "text",
        "summary AS description",
        "modified",
        *DATE_DETAIL_COLUMNS,
    )


def with_fingerprints(index: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` hash of the content index columns used for change detection."""
    return index.withColumn(
        "fingerprint",
        expr("sha2(to_json(struct(file_path, title, tags, links, text)), 256)"),
    )


def diff_content_index(previous: DataFrame, index: DataFrame) -> DataFrame:
    """Return the content index with each page's ``status`` against ``previous`` fingerprints, plus removed slugs."""
    status = """
        CASE WHEN before IS NULL THEN 'added'
             WHEN fingerprint IS NULL THEN 'removed'
             WHEN fingerprint = before THEN 'unchanged'
             ELSE 'changed'
        END AS status"""
    joined = with_fingerprints(index).join(
        previous.selectExpr("slug", "fingerprint AS before"), "slug", "full"
    )
    return joined.selectExpr("slug", status, *index.drop("slug").columns)


def _parse_files(files: DataFrame, rules: SiteRules) -> DataFrame:
    site_files = notes.select_site_files(files, rules).withColumn(
        "body", expr("if(is_note, body, NULL)")
    )
    return (
        site_files.transform(notes.with_metadata)
        .transform(notes.with_known_dates, rules.date_order)
        .transform(notes.with_content)
        .transform(notes.with_tags)
        .transform(notes.with_prose)
        .transform(notes.with_written_links, rules)
        .transform(notes.with_text)
        .transform(notes.with_summary)
    )
