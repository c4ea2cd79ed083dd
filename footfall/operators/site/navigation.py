"""Navigation listings by tag, folder and date, built from the published pages.

Pass ``only``, a DataFrame of tags or folder slugs, to build just those listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    expr,
    flatten,
    lit,
    lower,
    struct,
    transform,
    when,
)

from footfall.functions.slugs import (
    INDEX,
    folder_segments,
    index_slug,
    last_segment,
    prefixes,
)
from footfall.operators.ranking import rank_all, top_k
from footfall.operators.site.graph import TAG_PREFIX
from footfall.operators.skew import lookup_join
from footfall.rules import SiteRules
from footfall.runtime import materialize

ROOT_NAME = "Home"
TAG_HEADING = "Etiqueta: "


def get_recent_pages(pages: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most recently modified pages, with their ``rank``."""
    return top_k(pages, k, _recency_order("slug"))


def feed(recent_pages: DataFrame, short_list_size: int = 3) -> DataFrame:
    """Convert ``get_recent_pages`` output to feed entries, flagging the top ``short_list_size`` as ``in_short_list``."""
    return recent_pages.selectExpr(
        "rank",
        "slug",
        "title",
        "modified",
        "summary AS description",
        f"rank <= {short_list_size} AS in_short_list",
    )


def tag_index(
    pages: DataFrame, k: int = 10, only: DataFrame | None = None
) -> DataFrame:
    """Return each tag's ``notes`` count and ``k`` most recent pages. A page tagged ``a/b`` also counts under ``a``."""
    page_tags = _filter_listings(_explode_tags(pages), "tag", only)
    counts = page_tags.groupBy("tag").agg(expr("count(*) AS notes"))
    recent_pages = top_k(page_tags, k, _recency_order("slug"), by=["tag"])
    return recent_pages.join(counts, "tag").select(
        "tag", "rank", "slug", "title", "notes"
    )


def tag_pages(pages: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Build each tag's listing: title, description, ``notes`` count and all its pages, with index pages ranked first.

    If a ``tags/<tag>`` page exists, its summary is the description, and its title is used unless it equals the tag.
    """
    page_tags = _filter_listings(_explode_tags(pages), "tag", only).withColumn(
        "is_index", last_segment("slug") == INDEX
    )
    tag_metadata = pages.filter(col("slug").startswith(TAG_PREFIX)).selectExpr(
        f"substr(slug, {len(TAG_PREFIX) + 1}) AS tag",
        "title",
        "summary AS page_description",
    )
    headings = (
        page_tags.groupBy("tag")
        .agg(expr("count(*) AS notes"))
        .join(tag_metadata, "tag", "left")
        .selectExpr(
            "tag",
            f"if(title != tag, title, '{TAG_HEADING}' || tag) AS page_title",
            "page_description",
            "notes",
        )
    )
    ranked = rank_all(
        page_tags, [desc("is_index"), *_recency_order("slug")], by=["tag"]
    )
    return lookup_join(ranked, headings, "tag").select(
        *headings.columns, "rank", "slug", "title", "modified"
    )


def build_folders(
    pages: DataFrame, rules: SiteRules, only: DataFrame | None = None
) -> DataFrame:
    """Return one row per non-root folder, keyed by its index slug, with ``parent``, ``title`` and ``modified``.

    The title and date come from the folder's index page. Without one, they fall back to the folder name from
    the file paths and the latest date among the folder's direct entries.
    """
    levels = _with_folder_columns(pages).selectExpr(
        "*", "posexplode(folder) AS (above, segment)"
    )
    levels = _filter_listings(
        levels.withColumn("parent", index_slug(expr("slice(folder, 1, above)"))),
        "parent",
        only,
    )
    relative_depth = "size(folder) - above - 1"
    is_folder_index = f"is_index AND {relative_depth} = 0"
    is_direct_entry = f"{relative_depth} = int(is_index)"
    folders = levels.groupBy(
        index_slug(expr("slice(folder, 1, above + 1)")).alias("slug"), "parent"
    ).agg(
        expr(
            f"max(if({is_folder_index} AND title != '{INDEX}', title, NULL)) AS own_title"
        ),
        expr(f"max(if({is_folder_index}, modified, NULL)) AS own_date"),
        expr("max_by(split(file_path, '/')[above], file_path) AS spelling"),
        expr(f"max(if({is_direct_entry}, modified, NULL)) AS latest_entry"),
    )
    modified = coalesce("own_date", "latest_entry", lit(rules.build_time))
    return folders.select(
        "slug",
        "parent",
        expr("nvl(own_title, spelling) AS title"),
        modified.alias("modified"),
    )


def folder_index(
    pages: DataFrame, rules: SiteRules, only: DataFrame | None = None
) -> DataFrame:
    """Rank each folder's direct children: subfolders first, then by most recently modified."""
    subfolders = build_folders(pages, rules, only).selectExpr(
        "parent AS folder_slug",
        "slug AS child_slug",
        "true AS is_folder",
        "title",
        "modified",
    )
    notes = (
        _with_folder_columns(pages)
        .filter("NOT is_index")
        .withColumn("folder_slug", index_slug("folder"))
    )
    children = notes.selectExpr(
        "folder_slug", "slug AS child_slug", "false AS is_folder", "title", "modified"
    )
    order = [desc("is_folder"), *_recency_order("child_slug")]
    return rank_all(
        subfolders.unionByName(_filter_listings(children, "folder_slug", only)),
        order,
        by=["folder_slug"],
    )


def build_breadcrumbs(pages: DataFrame, rules: SiteRules) -> DataFrame:
    """Build each page's breadcrumb trail from the root at ``level`` 0. An index page's trail ends at its folder."""
    with_last_level = _with_folder_columns(pages).selectExpr(
        "*", "size(folder) + int(NOT is_index) AS last_level"
    )
    levels = with_last_level.selectExpr(
        "*", "explode(sequence(0L, last_level)) AS level"
    )
    crumb_slug = when(
        expr("level <= size(folder)"), index_slug(expr("slice(folder, 1, int(level))"))
    )
    breadcrumbs = levels.withColumn("crumb_slug", coalesce(crumb_slug, "slug"))
    folder_titles = build_folders(pages, rules).selectExpr(
        "slug AS crumb_slug", "title AS folder_title"
    )
    return lookup_join(breadcrumbs, folder_titles, "crumb_slug", "left").selectExpr(
        "slug",
        "level",
        "crumb_slug",
        f"if(level = 0, '{ROOT_NAME}', translate(nvl(folder_title, title), '-', ' ')) AS display_name",
        "level = last_level AS is_current",
    )


def affected_tags(pages: DataFrame) -> DataFrame:
    """Return each ``tag`` whose listing depends on any of ``pages``, as an entry or as the ``tags/<tag>`` page."""
    tags_from_slugs = pages.filter(col("slug").startswith(TAG_PREFIX)).selectExpr(
        f"substr(slug, {len(TAG_PREFIX) + 1})"
    )
    return _explode_tags(pages).select("tag").union(tags_from_slugs).distinct()


def affected_folders(pages: DataFrame) -> DataFrame:
    """Return the ``folder_slug`` of every ancestor of ``pages``, since a page can change any ancestor's date or title."""
    levels = _with_folder_columns(pages).selectExpr(
        "folder", "explode(sequence(0, size(folder))) AS depth"
    )
    return levels.select(
        index_slug(expr("slice(folder, 1, depth)")).alias("folder_slug")
    ).distinct()


def diff_listings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of listing entries (``kind, listing, slug, title, modified, rank``).

    Return every entry from either side with its new values and a ``status``: ``added``, ``removed``, ``changed``,
    ``moved`` (only the rank differs) or ``unchanged``. ``listing_changed`` is true if any entry in the listing differs.
    """
    listing_key = ["kind", "listing"]
    value_columns = ["title", "modified", "rank"]
    status = """
        CASE WHEN old IS NULL THEN 'added'
             WHEN rank IS NULL THEN 'removed'
             WHEN title != old.title OR modified != old.modified THEN 'changed'
             WHEN rank != old.rank THEN 'moved'
             ELSE 'unchanged'
        END AS status"""
    joined = after.join(
        before.select(*listing_key, "slug", struct(*value_columns).alias("old")),
        [*listing_key, "slug"],
        "full",
    )
    entries = materialize(
        joined.selectExpr(*listing_key, "slug", status, *value_columns)
    )
    changed_listings = (
        entries.filter("status != 'unchanged'")
        .selectExpr(*listing_key, "true AS listing_changed")
        .distinct()
    )
    return lookup_join(entries, changed_listings, listing_key, "left").fillna(
        {"listing_changed": False}
    )


def _filter_listings(df: DataFrame, join_key: str, only: DataFrame | None) -> DataFrame:
    return (
        df
        if only is None
        else lookup_join(df, only.toDF(join_key), join_key, "left_semi")
    )


def _explode_tags(pages: DataFrame) -> DataFrame:
    tags_with_ancestors = array_distinct(flatten(transform("tags", prefixes)))
    return pages.select(
        "slug", "title", "modified", explode(tags_with_ancestors).alias("tag")
    )


def _with_folder_columns(pages: DataFrame) -> DataFrame:
    return pages.withColumns(
        {"folder": folder_segments("slug"), "is_index": last_segment("slug") == INDEX}
    )


def _recency_order(slug_column: str) -> list[Column | str]:
    return [desc("modified"), lower("title"), slug_column]
