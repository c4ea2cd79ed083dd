"""The site as a graph of pages and tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from footfall.functions.slugs import INDEX
from footfall.operators.graphs import (
    connected_components,
    find_ego_graph_edges,
    compute_ego_graph_sizes,
)
from footfall.operators.site.links import build_page_links
from footfall.operators.skew import lookup_join
from footfall.runtime import materialize

TAG_PREFIX = "tags/"


def build_site_edges(
    links: DataFrame,
    pages: DataFrame,
    show_tags: bool = True,
    hidden_tags: Sequence[str] = (),
) -> DataFrame:
    """Return materialised ``src, dst, kind`` edges, where ``kind`` is ``link`` (page to page) or ``tag`` (page to tag)."""
    edges = build_page_links(links, pages).withColumn("kind", lit("link"))
    if show_tags:
        page_tags = pages.selectExpr("slug", "explode(tags) AS tag").filter(
            ~col("tag").isin(*hidden_tags)
        )
        edges = edges.unionByName(
            page_tags.selectExpr(
                "slug AS src", f"'{TAG_PREFIX}' || tag AS dst", "'tag' AS kind"
            )
        )
    return materialize(edges)


def compute_page_graph_sizes(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute the size of the ego graph shown beside each page: the page, its neighbours and all edges among them."""
    sizes = compute_ego_graph_sizes(edges).withColumnRenamed("node", "slug")
    page_graph_sizes = pages.select("slug").join(sizes, "slug", "left").fillna(0)
    return page_graph_sizes.selectExpr(
        "slug", "neighbours + 1 AS nodes", "degree", "edges"
    )


def build_page_graph_edges(
    edges: DataFrame, pages: DataFrame, depth: int = 1
) -> DataFrame:
    """Return the edges of each page's ego graph, keyed by ``slug``, with labels for both endpoints."""
    labelled = edges
    for endpoint in ("src", "dst"):
        tag_label = f"'#' || substr({endpoint}, {len(TAG_PREFIX) + 1})"
        label = expr(
            f"if(startswith({endpoint}, '{TAG_PREFIX}'), {tag_label}, title) AS {endpoint}_label"
        )
        with_titles = lookup_join(
            labelled, pages.selectExpr(f"slug AS {endpoint}", "title"), endpoint, "left"
        )
        labelled = with_titles.select(*labelled.columns, label)
    seeds = pages.selectExpr("slug AS seed")
    return find_ego_graph_edges(materialize(labelled), seeds, depth).withColumnRenamed(
        "seed", "slug"
    )


def select_section_pages(pages: DataFrame) -> DataFrame:
    """Select the slugs of the home page and top-level folder index pages as ``seed``."""
    return pages.filter(col("slug").rlike(rf"\A(?:[^/]*/)?{INDEX}\z")).selectExpr(
        "slug AS seed"
    )


def find_link_components(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Find the link graph's weakly connected components. ``island`` is the minimum slug in each component."""
    components = connected_components(build_page_links(links, pages)).withColumnRenamed(
        "node", "slug"
    )
    page_components = pages.join(components, "slug", "left").selectExpr(
        "slug", "nvl(component, slug) AS component"
    )
    component_stats = page_components.groupBy("component").agg(
        expr("min(slug) AS island"),
        expr("count(*) AS island_size"),
        expr(f"bool_or(slug = '{INDEX}') AS has_home"),
    )
    return lookup_join(page_components, component_stats, "component").drop("component")
