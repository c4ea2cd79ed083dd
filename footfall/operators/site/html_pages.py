"""Extract links and text from HTML documents (``page_id, html``) without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode, when

from footfall.functions import html
from footfall.functions.slugs import SCHEME
from footfall.operators.site.notes import with_reading_time


def extract_html_links(pages: DataFrame) -> DataFrame:
    """Return one row per link or media source, in document order, classified as same-page, external or internal."""
    tags = pages.select(
        "page_id", posexplode(html.linking_tags("html")).alias("place", "tag")
    )
    links = tags.select(
        "page_id",
        expr("place + 1L AS position"),
        html.element_name("tag").alias("element"),
        html.destination_of("tag").alias("destination"),
    )
    destination = col("destination")
    kind = when(destination.startswith("#"), "same_page").when(
        destination.rlike(SCHEME), "external"
    )
    return links.withColumn("kind", kind.otherwise("internal"))


def extract_html_text(pages: DataFrame) -> DataFrame:
    """Extract each page's visible ``text``, with its word count (``words``) and reading time (``minutes``)."""
    return with_reading_time(
        pages.select("page_id", html.visible_text("html").alias("text"))
    )
