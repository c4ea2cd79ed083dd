"""Publish the daily job's reports to the site, where they are indexed and listed alongside its notes."""

from __future__ import annotations

import re
from collections.abc import Callable
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract, regexp_substr

from footfall.functions.slugs import INDEX
from footfall.operators.report import FILE_NAME, HEADLINE
from footfall.plans.site import SiteSettings, build_site
from footfall.runtime import materialize, temporary_tables
from footfall.sources.trees import read_documents

SECTION = "reportes"


def read_reports(
    spark: SparkSession,
    folder: str,
    timestamp_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read the daily reports in ``folder`` as site files under ``SECTION``, adding ``day``. The folder must exist.

    Timestamps default to the file's modification time. Pass ``timestamp_fn`` to derive them from the report's day
    instead, which keeps backfilled reports in chronological order.
    """
    day = regexp_extract(
        "file_path", rf"\A{_template_to_regex(FILE_NAME, '([0-9-]{10})')}\z", 1
    ).try_cast("date")
    timestamp = timestamp_fn(col("day")) if timestamp_fn else col("fs_modified")
    reports = (
        read_documents(spark, folder, gitignore=False)
        .withColumn("day", day)
        .filter("day IS NOT NULL")
    )
    site_path = expr(f"'{SECTION}/' || file_path")
    return reports.withColumns(
        {"file_path": site_path, "fs_created": timestamp, "fs_modified": timestamp}
    )


def publish_reports(
    reports: DataFrame, files: DataFrame, settings: SiteSettings
) -> DataFrame:
    """Build the site from ``files`` and the output of ``read_reports``. Reports replace files with the same path.

    Returns the written content index. Report rows also include the ``day``, the ``headline`` extracted from the
    indexed text, and the ``folder_rank`` in the section's listing.
    """
    spark = files.sparkSession
    with temporary_tables(spark) as persist_result:
        reports = materialize(reports)
        other_files = files.join(reports, "file_path", "left_anti")
        index = build_site(
            spark, other_files.unionByName(reports.select(*files.columns)), settings
        )
        section_listing = settings.stored_listings.read(spark, "folder_index").filter(
            f"folder_slug = '{SECTION}/{INDEX}'"
        )
        ranks = section_listing.selectExpr("child_slug AS slug", "rank AS folder_rank")
        headline = regexp_substr(
            "text", lit(_template_to_regex(HEADLINE, "[0-9]+"))
        ).alias("headline")
        published = index.join(reports.select("file_path", "day"), "file_path").select(
            "slug", "day", headline
        )
        return index.join(
            persist_result(published.join(ranks, "slug", "left")), "slug", "left"
        )


def _template_to_regex(template: str, field_pattern: str) -> str:
    """Convert a format template to a regex, replacing each placeholder with ``field_pattern``."""
    return "".join(
        re.escape(literal) + field_pattern * bool(name)
        for literal, name, _, _ in Formatter().parse(template)
    )
