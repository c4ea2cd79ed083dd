"""Build the reporting site's tables from its files, and keep them up to date."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.operators.site import navigation, notes
from footfall.operators.site.catalog import (
    CATALOG_COLUMNS,
    build_catalog,
    build_content_index,
    with_fingerprints,
    diff_content_index,
    update_catalog,
)
from footfall.operators.site.links import alias_map
from footfall.operators.site.repository import with_file_times
from footfall.operators.site.search import (
    ROWS_PER_TASK,
    SearchIndex,
    build_search_index,
    build_token_dictionary,
)
from footfall.plans.link_tables import store_link_tables
from footfall.plans.listings import ListingTables
from footfall.rules import SiteRules
from footfall.runtime import (
    run_concurrently,
    materialize,
    compute_num_partitions,
    repartition_if_needed,
    temporary_tables,
)
from footfall.sources.layers import Layer, with_bucket, write_table
from footfall.sources.trees import read_documents

log = logging.getLogger(__name__)

DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class SiteSettings:
    """Output location and build rules for a site's tables.

    ``buckets`` is the bucket count for the catalog and listings, and ``listings`` selects which ``LISTINGS`` to
    maintain. A rebuild must use the same values as the original build, and the same link and date rules.
    """

    output: str
    rules: SiteRules = field(default_factory=SiteRules)
    buckets: int = DEFAULT_BUCKETS
    listings: tuple[str, ...] = ("tag_index", "folder_index")

    @property
    def stored_listings(self) -> ListingTables:
        """The tables selected by ``listings``."""
        return ListingTables(self.output, self.listings, self.rules, self.buckets)

    @property
    def catalog(self) -> Layer:
        """The catalog of parsed files, persisted so that a rebuild does not reparse them."""
        return catalog_layer(f"{self.output}/catalog")

    @property
    def published(self) -> Layer:
        """The page fingerprints from the last successful build."""
        return Layer(
            f"{self.output}/published",
            "slug string, fingerprint string, edition string",
            ("edition",),
        )


def build_site(
    spark: SparkSession,
    source: DataFrame | str,
    settings: SiteSettings,
    creation_times: DataFrame | None = None,
    commits: DataFrame | None = None,
) -> DataFrame:
    """Build all tables from a file table or a folder, overwriting any previous build, and return the content index.

    Writes ``content_index``, ``content_index_json``, the listings, ``alias_map``, ``recent_notes`` and
    ``bad_front_matter`` (notes with unparseable front matter) to the output folder. A source folder's
    ``.gitignore`` files are respected. See ``with_file_times`` for ``creation_times`` and ``commits``.
    """
    if isinstance(source, str):
        files = read_documents(
            spark, source, settings.rules.ignored, creation_times, commits
        )
    else:
        files = with_file_times(source, creation_times, commits)
    store_catalog(files, settings.catalog, settings.rules, settings.buckets)
    return _publish(spark, settings, settings.stored_listings.store)


def rebuild_site(changes: DataFrame, settings: SiteSettings) -> DataFrame:
    """Apply file change events to an existing site and return the content index with each slug's ``status``.

    Listings are recomputed only where affected by the events. Safe to rerun after an interruption.
    """
    spark = changes.sparkSession
    previous_fingerprints = materialize(settings.published.read(spark))
    merge_changes(changes, settings.catalog, settings.rules, settings.buckets)
    return diff_content_index(
        previous_fingerprints,
        _publish(spark, settings, settings.stored_listings.refresh),
    )


def build_listings(files: DataFrame, settings: SiteSettings) -> None:
    """Write only the catalog and listings, as ``build_site`` does."""
    store_catalog(files, settings.catalog, settings.rules, settings.buckets)
    with temporary_tables(files.sparkSession):
        settings.stored_listings.store(
            _load_published_pages(files.sparkSession, settings)
        )


def refresh_listings(changes: DataFrame, settings: SiteSettings) -> DataFrame:
    """Update only the catalog and listings, as ``rebuild_site`` does, and return the ``diff_listings`` result."""
    spark = changes.sparkSession
    listings = settings.stored_listings
    with temporary_tables(spark) as persist_result:
        previous_entries = materialize(listings.entries(spark))
        merge_changes(changes, settings.catalog, settings.rules, settings.buckets)
        listings.refresh(_load_published_pages(spark, settings))
        return persist_result(
            navigation.diff_listings(previous_entries, listings.entries(spark))
        )


def publish_link_tables(spark: SparkSession, settings: SiteSettings) -> DataFrame:
    """Run ``store_link_tables`` from an existing site's catalog, without reparsing any notes."""
    with temporary_tables(spark):
        return store_link_tables(
            _load_published_pages(spark, settings),
            _files(spark, settings),
            settings.output,
            settings.rules,
        )


def store_search_index(
    pages: DataFrame, folder: str, rows_per_task: int = ROWS_PER_TASK
) -> SearchIndex:
    """Write the search index and token dictionary, sorted by token to enable data skipping on prefix queries.

    Rows are counted, then range-partitioned at about ``rows_per_task`` each. Frequent tokens span multiple partitions.
    """
    spark = pages.sparkSession

    def write_sorted(df: DataFrame, name: str, secondary_key: str) -> DataFrame:
        with temporary_tables(spark):
            unsorted = materialize(df)
            num_partitions = compute_num_partitions(
                spark, unsorted.count(), rows_per_task
            )
            partitioned = unsorted.repartitionByRange(
                num_partitions, "token", secondary_key
            )
            return write_table(partitioned.sortWithinPartitions("token"), folder, name)

    postings = write_sorted(build_search_index(pages), "search_index", "slug")
    return SearchIndex(
        postings,
        write_sorted(build_token_dictionary(postings), "search_tokens", "field"),
    )


def catalog_layer(root: str) -> Layer:
    """Return the catalog layer, bucketed by file path so that small updates read only the affected buckets."""
    return Layer(root, f"{CATALOG_COLUMNS}, bucket int", ("bucket",))


def store_catalog(
    files: DataFrame,
    catalog: Layer,
    rules: SiteRules,
    num_buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Parse all files into a ``catalog_layer``, overwriting its contents."""
    parsed = build_catalog(repartition_if_needed(files), rules)
    catalog.write(
        with_bucket(parsed, "file_path", num_buckets),
        catalog.partitions(files.sparkSession),
    )


def merge_changes(
    changes: DataFrame,
    catalog: Layer,
    rules: SiteRules,
    num_buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge file change events into a ``catalog_layer``, parsing only added or modified notes."""

    def apply_changes(existing: DataFrame, events: DataFrame) -> DataFrame:
        return with_bucket(
            update_catalog(existing, events, rules), "file_path", num_buckets
        )

    catalog.merge(
        with_bucket(changes, "file_path", num_buckets), ["file_path"], apply_changes
    )


def _files(spark: SparkSession, settings: SiteSettings) -> DataFrame:
    return settings.catalog.read(spark).filter("NOT is_deleted")


def _load_published_pages(spark: SparkSession, settings: SiteSettings) -> DataFrame:
    published = notes.published(
        _files(spark, settings).filter("is_note"), settings.rules
    )
    return materialize(notes.fill_dates(published, settings.rules))


def _publish(
    spark: SparkSession,
    settings: SiteSettings,
    write_listings: Callable[[DataFrame], None],
) -> DataFrame:
    with temporary_tables(spark):
        index = _write_tables(spark, settings, write_listings)
    settings.published.write(
        with_fingerprints(index).withColumn("edition", lit("latest")), ["latest"]
    )
    return index


def _write_tables(
    spark: SparkSession,
    settings: SiteSettings,
    write_listings: Callable[[DataFrame], None],
) -> DataFrame:
    rules = settings.rules
    output_dir = settings.output
    files = _files(spark, settings)
    pages = _load_published_pages(spark, settings)

    def write_index() -> DataFrame:
        # Materialize first so the old index stays in place until the new one is fully computed.
        staged = materialize(build_content_index(pages, files, rules))
        write_json = partial(
            staged.write.json, f"{output_dir}/content_index_json", mode="overwrite"
        )
        return run_concurrently(
            spark, partial(write_table, staged, output_dir, "content_index"), write_json
        )[0]

    def report_bad_front_matter() -> None:
        invalid_notes = write_table(
            files.filter("bad_front_matter").select("file_path"),
            output_dir,
            "bad_front_matter",
        )
        if count := invalid_notes.count():
            log.warning(
                "%d notes have unreadable front matter; see %s/bad_front_matter",
                count,
                output_dir,
            )

    return run_concurrently(
        spark,
        write_index,
        report_bad_front_matter,
        lambda: write_listings(pages),
        lambda: write_table(alias_map(pages), output_dir, "alias_map"),
        lambda: write_table(
            navigation.feed(navigation.get_recent_pages(pages)),
            output_dir,
            "recent_notes",
        ),
    )[0]
