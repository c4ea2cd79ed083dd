"""Resolve embeds to their text and compute transitive embed dependencies between pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    col,
    concat,
    expr,
    get,
    inline,
    lit,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from footfall.functions import markdown
from footfall.functions.text import strip
from footfall.operators.graphs import compute_shortest_paths
from footfall.operators.site.links import build_page_links
from footfall.operators.skew import lookup_join
from footfall.runtime import evaluate_once, materialize


def resolve_embeds(links: DataFrame, pages: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each non-asset embed from ``build_site_links`` to the note, section or block that it references.

    Each embedded page is split into addressable fragments once, no matter how often it is embedded.
    """
    file_slugs = files.groupBy(expr("slug AS target_slug")).agg(
        expr("bool_or(is_note) AS has_note")
    )
    embeds = materialize(
        lookup_join(
            links.filter("is_embed"),
            file_slugs.filter("NOT has_note"),
            "target_slug",
            "left_anti",
        )
    )
    target_anchors = embeds.selectExpr(
        "target_slug", "nvl(anchor, '') AS anchor"
    ).distinct()
    targets = pages.selectExpr("slug AS target_slug", "content")
    fragments = _extract_fragments(
        targets.join(
            embeds.select("target_slug").distinct(), "target_slug", "left_semi"
        )
    )

    is_block = "startswith(anchor, '^')"
    address = when(expr(is_block), _block_address("anchor")).when(
        expr("anchor = ''"), ""
    )
    candidates = target_anchors.withColumn(
        "address", address.otherwise(_section_address("anchor"))
    )
    embedded_text = f"if({is_block}, left(text, length(text) - length(anchor)), text)"
    matched_fragments = (
        candidates.join(fragments, ["target_slug", "address"])
        .filter(f"NOT {is_block} OR endswith(text, anchor)")
        .groupBy("target_slug", "anchor")
        .agg(strip(expr(f"min_by({embedded_text}, place)")).alias("embedded_text"))
    )
    resolved = lookup_join(
        embeds.fillna({"anchor": ""}),
        matched_fragments,
        ["target_slug", "anchor"],
        "left",
    )
    status = "CASE WHEN is_page IS NULL THEN 'no_note' WHEN embedded_text IS NULL THEN 'no_anchor' ELSE 'ok' END"
    return lookup_join(
        resolved,
        targets.selectExpr("target_slug", "true AS is_page"),
        "target_slug",
        "left",
    ).selectExpr(
        "slug", "position", "target_slug", f"{status} AS status", "embedded_text"
    )


def compute_embed_closure(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute the transitive closure of page embeds, with the minimum ``depth`` and a flag for pages on a cycle."""
    paths = compute_shortest_paths(build_page_links(links.filter("is_embed"), pages))
    cycles = paths.filter("src = dst").selectExpr("src", "true AS on_cycle")
    return lookup_join(paths, cycles, "src", "left").selectExpr(
        "src AS slug",
        "dst AS embedded_slug",
        "length AS depth",
        "nvl(on_cycle, false) AS on_cycle",
    )


def _extract_fragments(targets: DataFrame) -> DataFrame:
    """Return ``address, place, text`` rows for each page's full content, sections and candidate block ID lines."""

    def build_fragment(address: Column, index: Column, text: Column) -> Column:
        return struct(
            address.alias("address"), index.alias("place"), text.alias("text")
        )

    def build_section(chunk: Column, index: Column) -> Column:
        following_levels = F.slice("levels", index + 2, size("levels"))
        boundary_flags = array_append(
            transform(following_levels, lambda level: level <= get("levels", index)),
            True,
        )
        text = array_join(
            F.slice(
                "chunks", index + 1, array_position(boundary_flags, True).cast("int")
            ),
            "",
        )
        return build_fragment(
            _section_address(markdown.heading_text(chunk)), index, text
        )

    heading_chunks = F.filter(
        markdown.split_by_headings("content"),
        lambda chunk: markdown.heading_level(chunk) > 0,
    )
    chunked = evaluate_once(targets, chunks=heading_chunks)
    fragments = concat(
        array(build_fragment(lit(""), lit(0), col("content"))),
        transform("chunks", build_section),
        transform(
            markdown.block_id_candidate_lines("content"),
            lambda line, index: build_fragment(_block_address(line), index, line),
        ),
    )
    with_levels = evaluate_once(
        chunked, levels=transform("chunks", markdown.heading_level)
    )
    return with_levels.select("target_slug", inline(fragments))


def _section_address(heading: Column | str) -> Column:
    return concat(lit("#"), markdown.slugify_heading(heading))


def _block_address(text: Column | str) -> Column:
    return concat(lit("^"), substring_index(text, "^", -1))
