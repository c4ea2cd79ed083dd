"""Write the tables derived from the site's links: backlinks, broken links and the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.operators.graphs import with_degrees
from footfall.operators.site import links, notes
from footfall.operators.site.graph import build_site_edges
from footfall.rules import SiteRules
from footfall.runtime import run_concurrently, materialize, temporary_tables
from footfall.sources.layers import write_table


def build_link_tables(
    parsed_notes: DataFrame, files: DataFrame, output_dir: str, rules: SiteRules
) -> DataFrame:
    """Run ``store_link_tables`` from all of a site's notes, which must include metadata, ``tags`` and ``prose``."""
    with temporary_tables(parsed_notes.sparkSession):
        pages = notes.published(notes.with_written_links(parsed_notes, rules), rules)
        page_links = pages.select("file_path", "slug", "title", "tags", "written_links")
        return store_link_tables(materialize(page_links), files, output_dir, rules)


def store_link_tables(
    pages: DataFrame, files: DataFrame, output_dir: str, rules: SiteRules
) -> DataFrame:
    """Overwrite ``backlinks``, ``broken_links``, ``link_graph`` and ``link_targets``, and return ``link_targets``.

    Links in the published ``pages`` are resolved once and reused for all four tables.
    """
    spark = pages.sparkSession
    with temporary_tables(spark):
        resolved_links = materialize(links.build_site_links(pages, files, rules))

        def write_backlinks_and_targets() -> DataFrame:
            backlinks = write_table(
                links.build_backlinks(resolved_links, pages), output_dir, "backlinks"
            )
            return write_table(
                links.summarize_link_targets(resolved_links, pages, files, backlinks),
                output_dir,
                "link_targets",
            )

        return run_concurrently(
            spark,
            write_backlinks_and_targets,
            lambda: write_table(
                links.find_broken_links(resolved_links, pages, files),
                output_dir,
                "broken_links",
            ),
            lambda: write_table(
                with_degrees(build_site_edges(resolved_links, pages)),
                output_dir,
                "link_graph",
            ),
        )[0]
