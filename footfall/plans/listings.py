"""The site's tag and folder listing tables, with incremental refresh.

Listings are bucketed by tag or folder and stored with a snapshot of their source pages. A page that differs from the
snapshot invalidates its old and new tags and folders, including all their ancestors. The snapshot is overwritten last,
so an interrupted refresh is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.operators.site import navigation
from footfall.operators.skew import lookup_join
from footfall.rules import SiteRules
from footfall.runtime import run_concurrently, materialize, temporary_tables
from footfall.sources.layers import Layer, get_partition_values, with_bucket

_ENTRY_SCHEMA = "title string, modified timestamp"
_PAGE_STATE_SCHEMA = f"slug string, file_path string, {_ENTRY_SCHEMA}, tags array<string>, summary string, built timestamp"


class _ListingKind(NamedTuple):
    """A listing type: its name, key and entry columns, and a function mapping pages to the listings they affect."""

    name: str
    key: str
    entry: str
    affected_by: Callable[[DataFrame], DataFrame]


_TAG_KIND = _ListingKind("tag", "tag", "slug", navigation.affected_tags)
_FOLDER_KIND = _ListingKind(
    "folder", "folder_slug", "child_slug", navigation.affected_folders
)

# Table name -> (listing kind, schema).
LISTINGS = {
    "tag_index": (
        _TAG_KIND,
        "tag string, rank bigint, slug string, title string, notes bigint",
    ),
    "tag_pages": (
        _TAG_KIND,
        f"tag string, page_title string, page_description string, notes bigint, rank bigint, slug string, {_ENTRY_SCHEMA}",
    ),
    "folder_index": (
        _FOLDER_KIND,
        f"folder_slug string, child_slug string, is_folder boolean, {_ENTRY_SCHEMA}, rank bigint",
    ),
}


@dataclass(frozen=True)
class ListingTables:
    """A subset of the ``LISTINGS`` tables, each stored by name under ``output``."""

    output: str
    names: tuple[str, ...]
    rules: SiteRules
    buckets: int

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a listing table by name."""
        return self._layer(name).read(spark).drop("bucket")

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return ``kind, listing, slug, title, modified, rank`` for all entries, skipping the partial ``tag_index``."""

        def read_entries(name: str) -> DataFrame:
            kind, _ = LISTINGS[name]
            key_exprs = (
                f"'{kind.name}' AS kind",
                f"{kind.key} AS listing",
                f"{kind.entry} AS slug",
            )
            return self.read(spark, name).selectExpr(
                *key_exprs, "title", "modified", "rank"
            )

        return reduce(
            DataFrame.union,
            (read_entries(name) for name in ("tag_pages", "folder_index")),
        )

    def store(self, pages: DataFrame) -> None:
        """Build all listings from the published pages, replacing any existing ones."""
        spark = pages.sparkSession

        def write_listing(name: str) -> None:
            self._layer(name).write(
                self._made(name, pages), self._layer(name).partitions(spark)
            )

        for layer in map(self._layer, LISTINGS.keys() - set(self.names)):
            layer.clear(spark, layer.partitions(spark))
        run_concurrently(
            spark,
            partial(self._remember, pages),
            *(partial(write_listing, name) for name in self.names),
        )

    def refresh(self, pages: DataFrame) -> None:
        """Refresh the listings from the published pages, rewriting only buckets that contain an affected listing."""
        spark = pages.sparkSession
        snapshot = self._state.read(spark).drop("built", "edition")
        with temporary_tables(spark):
            version_counts = (
                snapshot.union(pages.select(*snapshot.columns))
                .groupBy(*snapshot.columns)
                .count()
            )
            changed_pages = materialize(
                version_counts.filter("count = 1").unionByName(
                    self._undated_folders(spark), True
                )
            )
            run_concurrently(
                spark,
                *(
                    partial(self._redo, name, pages, changed_pages)
                    for name in self.names
                ),
            )
        self._remember(pages)

    @property
    def _state(self) -> Layer:
        return Layer(
            f"{self.output}/listed_pages",
            f"{_PAGE_STATE_SCHEMA}, edition string",
            ("edition",),
        )

    def _layer(self, name: str) -> Layer:
        return Layer(
            f"{self.output}/{name}", f"{LISTINGS[name][1]}, bucket int", ("bucket",)
        )

    def _remember(self, pages: DataFrame) -> None:
        metadata_columns = {
            "built": lit(self.rules.build_time),
            "edition": lit("latest"),
        }
        self._state.write(pages.withColumns(metadata_columns), ["latest"])

    def _undated_folders(self, spark: SparkSession) -> DataFrame:
        """Return the ``slug`` of each undated folder whose ``modified`` defaulted to a previous build's timestamp."""
        previous_build = self._state.read(spark).filter(
            col("built") != lit(self.rules.build_time)
        )
        folders = self.read(spark, "folder_index").filter("is_folder")
        undated = folders.join(
            previous_build.selectExpr("built AS modified").limit(1),
            "modified",
            "left_semi",
        )
        return undated.selectExpr("child_slug AS slug")

    def _made(
        self, name: str, pages: DataFrame, listing_keys: DataFrame | None = None
    ) -> DataFrame:
        builders = {
            "tag_index": navigation.tag_index,
            "tag_pages": navigation.tag_pages,
            "folder_index": partial(navigation.folder_index, rules=self.rules),
        }
        return with_bucket(
            builders[name](pages, only=listing_keys),
            LISTINGS[name][0].key,
            self.buckets,
        )

    def _redo(self, name: str, pages: DataFrame, changed_pages: DataFrame) -> None:
        kind, _ = LISTINGS[name]
        affected_keys = materialize(kind.affected_by(changed_pages))

        def replace_affected(existing: DataFrame) -> DataFrame:
            return lookup_join(
                existing, affected_keys, kind.key, "left_anti"
            ).unionByName(self._made(name, pages, affected_keys))

        buckets = get_partition_values(
            with_bucket(affected_keys, kind.key, self.buckets), "bucket"
        )
        self._layer(name).revise(pages.sparkSession, buckets, replace_affected)
