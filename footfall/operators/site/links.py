"""Links between notes: extraction, resolution to slugs, and derived tables.

Link targets are skewed towards a few popular pages, so joins on a target use ``lookup_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    regexp_replace,
    transform,
    when,
)

from footfall.functions import slugs
from footfall.functions.markdown import link_kind, link_parts
from footfall.operators.site.link_forms import explode_raw_links
from footfall.operators.skew import lookup_join, with_group_total
from footfall.rules import SiteRules
from footfall.runtime import evaluate_once, materialize

LINK_COLUMNS = ("position", "syntax", "is_embed", "target", "anchor", "label", "kind")


def extract_links(notes: DataFrame) -> DataFrame:
    """Explode ``written_links`` into rows with the note's ``file_path`` and ``slug`` and the ``LINK_COLUMNS``."""
    raw_links = notes.selectExpr(
        "file_path", "slug", "posexplode(written_links) AS (place, link)"
    )
    parts = link_parts(col("link"))
    with_target = evaluate_once(raw_links, target=parts.pop("target"))
    links = with_target.withColumns(
        parts | {"position": expr("place + 1L"), "kind": link_kind(col("target"))}
    )
    return links.select("file_path", "slug", *LINK_COLUMNS)


def resolve_links(links: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each link's ``target`` to a slug under each resolution rule. Targets need not exist.

    ``absolute_slug`` resolves from the site root and ``relative_slug`` from the linking note's folder.
    ``shortest_slug`` resolves a bare name to the slug in ``files`` with that last segment, if the match is unique.
    """
    decoded = evaluate_once(links, _path=slugs.percent_decode(col("target")))
    clean_path = expr(
        "array_join(filter(split(_path, '/'), segment -> segment NOT IN ('', '.', '..')), '/')"
    )
    parsed = evaluate_once(
        decoded,
        _stem=regexp_replace(slugs.slug_of(clean_path), r"\A/+", ""),
        _ups=expr("size(filter(split(_path, '/'), segment -> segment = '..'))"),
    )
    index_suffix = f"if(_stem = '' OR endswith(_path, '/'), '{slugs.INDEX}', NULL)"
    with_absolute_slug = parsed.withColumn(
        "absolute_slug", expr(f"concat_ws('/', nullif(_stem, ''), {index_suffix})")
    )

    unique_names = (
        files.groupBy(slugs.last_segment("slug").alias("absolute_slug"))
        .agg(expr("if(min(slug) = max(slug), min(slug), NULL) AS _only"))
        .filter(f"_only IS NOT NULL AND absolute_slug != '{slugs.INDEX}'")
    )
    base_segments = slugs.drop_last_segments(slugs.folder_segments("slug"), col("_ups"))
    return lookup_join(
        with_absolute_slug, unique_names, "absolute_slug", "left"
    ).select(
        *links.columns,
        "absolute_slug",
        concat_ws("/", base_segments, "absolute_slug").alias("relative_slug"),
        expr("coalesce(if(_ups = 0, _only, NULL), absolute_slug) AS shortest_slug"),
    )


def build_site_links(pages: DataFrame, files: DataFrame, rules: SiteRules) -> DataFrame:
    """Return the internal and same-page links in ``pages``, with ``target_slug`` resolved by ``rules.link_rule``."""
    if rules.all_link_forms:
        links = explode_raw_links(pages, "slug")
    else:
        links = extract_links(pages).withColumn("title", expr("string(NULL)"))
    return resolve_links(links.filter("kind != 'external'"), files).selectExpr(
        "slug",
        "position",
        "kind",
        "syntax",
        "title IS NOT NULL AS is_titled",
        "is_embed",
        "anchor",
        f"if(kind = 'internal', {rules.link_rule}_slug, slug) AS target_slug",
    )


def find_broken_links(
    links: DataFrame, pages: DataFrame, files: DataFrame
) -> DataFrame:
    """Count broken links per note and target, with a ``reason`` of ``draft`` or ``missing``."""
    broken = _count_links_by_target(links, pages, files).filter(
        "status IN ('draft', 'missing')"
    )
    return broken.selectExpr("slug", "target_slug", "occurrences", "status AS reason")


def summarize_link_targets(
    links: DataFrame, pages: DataFrame, files: DataFrame, backlinks: DataFrame
) -> DataFrame:
    """Return the target's status, link counts (total and by form) and backlink count for each note and target.

    ``status`` is the first that applies of ``note``, ``asset``, ``draft`` and ``missing``.
    """
    targets = _count_links_by_target(links, pages, files)
    backlink_counts = backlinks.groupBy(expr("slug AS target_slug")).count()
    return lookup_join(targets, backlink_counts, "target_slug", "left").selectExpr(
        *targets.columns, "nvl(count, 0) AS target_backlinks"
    )


def find_orphan_files(
    links: DataFrame, pages: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the pages and assets that no other page links to or embeds."""
    assets = files.filter("NOT is_note").select("file_path", "slug", "is_note")
    published_files = assets.unionByName(
        pages.selectExpr("file_path", "slug", "true AS is_note")
    )
    linked_slugs = (
        links.filter("target_slug != slug").selectExpr("target_slug AS slug").distinct()
    )
    return lookup_join(published_files, linked_slugs, "slug", "left_anti").select(
        *published_files.columns
    )


def build_page_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return distinct ``src, dst`` edges for the internal links between pages."""
    edges = links.filter("kind = 'internal'").selectExpr(
        "slug AS src", "target_slug AS dst"
    )
    return (
        lookup_join(edges, pages.selectExpr("slug AS dst"), "dst", "left_semi")
        .select("src", "dst")
        .distinct()
    )


def build_backlinks(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per target and source page, without collecting a popular page's sources in one partition."""
    edges_with_titles = build_page_links(links, pages).join(
        pages.selectExpr("slug AS src", "title"), "src"
    )
    sources = materialize(
        edges_with_titles.selectExpr(
            "dst AS slug", "src AS source_slug", "title AS source_title"
        )
    )
    return with_group_total(sources, ["slug"], "backlinks", salt_by="source_slug")


def alias_map(pages: DataFrame) -> DataFrame:
    """Map each alias or permalink to its page, with the number of pages declaring it and whether it shadows a page."""
    alias_slugs = transform(
        "aliases", lambda alias: slugs.slug_of(concat(alias, lit(".md")))
    )
    declared_aliases = pages.select(
        "slug", explode(array_append(alias_slugs, col("permalink"))).alias("alias")
    )
    alias = col("alias")
    resolved = when(
        alias.rlike(r"\A\.\.?/"),
        slugs.resolve_relative_path(slugs.folder_segments("slug"), alias),
    ).otherwise(alias)
    alias_map = (
        declared_aliases.dropna()
        .select(regexp_replace(resolved, r"\A/+", "").alias("alias_slug"), "slug")
        .distinct()
    )
    with_counts = with_group_total(
        alias_map, ["alias_slug"], "claimants", salt_by="slug"
    )
    page_slugs = pages.selectExpr("slug AS alias_slug", "true AS shadows_note")
    return lookup_join(with_counts, page_slugs, "alias_slug", "left").fillna(
        {"shadows_note": False}
    )


def _count_links_by_target(
    links: DataFrame, pages: DataFrame, files: DataFrame
) -> DataFrame:
    file_priorities = files.selectExpr(
        "slug AS target_slug", "if(is_note, 2, 1) AS standing"
    )
    target_priorities = file_priorities.union(pages.selectExpr("slug", "0"))
    target_statuses = target_priorities.groupBy("target_slug").agg(
        expr("array('note', 'asset', 'draft')[min(standing)] AS status")
    )
    counts = (
        links.filter("kind = 'internal'")
        .groupBy("slug", "target_slug")
        .agg(
            expr("count(*) AS occurrences"),
            expr("count_if(is_titled) AS titled_links"),
            expr("count_if(syntax = 'reference') AS reference_links"),
            expr("count_if(syntax = 'html') AS html_links"),
        )
    )
    return lookup_join(counts, target_statuses, "target_slug", "left").selectExpr(
        "slug", "target_slug", "nvl(status, 'missing') AS status", *counts.columns[2:]
    )
