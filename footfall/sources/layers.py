"""Partitioned Parquet tables that support partition overwrites and upserts. Concurrent writers are not supported."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial
from posixpath import dirname
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit, sort_array

from footfall.operators.skew import lookup_join
from footfall.runtime import run_concurrently, configured
from footfall.sources.storage import Folder
from footfall.sources.tables import (
    DELIVERY_COLUMNS,
    EXTRA_COLUMN,
    LINEAGE_COLUMNS,
    RAW_EVENT_COLUMNS,
    empty_table,
)

ObserveFn = Callable[[DataFrame], DataFrame]

_STAGED = "_staged"
# Opening a file has a fixed cost regardless of row count, so avoid coalescing all small partitions into one task.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


def unwatched(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged; a no-op ``ObserveFn`` that collects no metrics."""
    return rows


@dataclass(frozen=True)
class Layer:
    """A Parquet table that is read and overwritten by the values of its first partition column.

    The ``partitions`` arguments below hold these values, which are usually days. Disable ``rebalanced`` if the input
    is always grouped by partition already, to avoid a shuffle on each write.
    """

    root: str
    schema: str
    partition_by: tuple[str, ...]
    rebalanced: bool = True

    @classmethod
    def like(
        cls, rows: DataFrame, root: str, *partition_by: str, rebalanced: bool = True
    ) -> Layer:
        """Create a layer with the schema of ``rows``."""
        return cls(
            root,
            ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes),
            partition_by,
            rebalanced,
        )

    def with_columns(self, columns: str) -> Self:
        """Return this layer with additional columns, which read as null in files written without them."""
        return replace(self, schema=f"{self.schema}, {columns}")

    def read(
        self, spark: SparkSession, partitions: Collection[Any] | None = None
    ) -> DataFrame:
        """Read the whole table, or list and read only the given partitions. Missing partitions are treated as empty."""
        self._require_whole(spark)
        empty_df = empty_table(spark, self.schema)
        if not (partition_dirs := self._stored(spark, partitions)):
            return empty_df
        paths = (
            [self.root]
            if partitions is None
            else [f"{self.root}/{name}" for name in partition_dirs]
        )
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.root)
            .parquet(*paths)
            .select(*empty_df.columns)
        )

    def write(
        self,
        rows: DataFrame,
        partitions: Collection[Any] = (),
        only: Collection[str] = (),
        watch: ObserveFn = unwatched,
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others untouched. Missing columns become null.

        Partitions listed in ``partitions`` are fully overwritten, even if there are no new rows for them.
        ``only`` restricts that to the given values of the second partition column. ``watch`` can observe metrics in the
        write stage, the only stage in which Spark counts a retried task just once.
        """
        self.recover(rows.sparkSession)
        self._replace(rows, partitions, only, watch)

    def partitions(self, spark: SparkSession) -> list[str]:
        """List the values of the first partition column that have a directory, as strings."""
        return [name.partition("=")[2] for name in self._stored(spark, None)]

    def clear(self, spark: SparkSession, partitions: Collection[Any]) -> None:
        """Truncate the given partitions."""
        self.recover(spark)
        self._empty_folders_of(spark, self._file_per_folder(spark, partitions, only=()))

    def merge(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert a batch into the affected partitions. The ``keys`` columns must not contain nulls.

        ``merge_fn`` receives the existing rows that match the batch on ``keys``, and the batch. It must be idempotent
        and must not move rows between partitions. Unmatched existing rows are left unchanged.
        """
        batch_keys = batch.select(*keys).distinct()

        def upsert(existing: DataFrame) -> DataFrame:
            matched, unmatched = (
                self._conformed(lookup_join(existing, batch_keys, keys, how))
                for how in ("left_semi", "left_anti")
            )
            return unmatched.union(self._conformed(merge_fn(matched, batch)))

        self.revise(
            batch.sparkSession,
            get_partition_values(batch, self.partition_by[0]),
            upsert,
        )

    def revise(
        self,
        spark: SparkSession,
        partitions: Collection[Any],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows.

        Spark overwrites a directory by deleting it first. To survive a crash at that point, the new rows are written
        to a staging directory, and the next write starts by publishing any that are still pending.
        """
        self.recover(spark)
        if partitions:
            with Folder(spark, f"{self.root}/{_STAGED}").workspace() as staging_path:
                self._stage(
                    transform(self.read(spark, partitions)), Folder(spark, staging_path)
                )
                Folder(spark, staging_path).write_text(
                    "_SUCCESS", "\n".join(self._stored(spark, partitions))
                )
                self.recover(spark)

    def recover(self, spark: SparkSession) -> None:
        """Complete any rewrite that was staged but not published."""
        for staging_dir, partition_dirs in self._unpublished(spark):
            self._publish(
                spark, staging_dir, [name.partition("=")[2] for name in partition_dirs]
            )
            staging_dir.write_text("_PUBLISHED", "")

    def _stage(self, rows: DataFrame, staging_dir: Folder) -> None:
        self._conformed(rows).write.parquet(f"{staging_dir.path}/rows")

    def _publish(
        self, spark: SparkSession, staging_dir: Folder, partitions: Collection[str]
    ) -> None:
        self._replace(
            spark.read.schema(self.schema).parquet(f"{staging_dir.path}/rows"),
            partitions,
            (),
            unwatched,
        )

    def _unpublished(self, spark: SparkSession) -> list[tuple[Folder, list[str]]]:
        """Return each unpublished staging directory with the partition directories it replaces."""
        markers = Folder(spark, self.root).find(f"{_STAGED}/*/_SUCCESS")
        staging_dirs = (
            Folder(spark, f"{self.root}/{dirname(marker)}") for marker in markers
        )
        return [
            (folder, folder.read_text("_SUCCESS").splitlines())
            for folder in staging_dirs
            if not folder.has("_PUBLISHED")
        ]

    def _require_whole(self, spark: SparkSession) -> None:
        for _, partition_dirs in self._unpublished(spark):
            if not all(map(Folder(spark, self.root).has, partition_dirs)):
                raise RuntimeError(
                    f"a merge into {self.root} stopped while it replaced a partition; run it again"
                )

    def _replace(
        self,
        rows: DataFrame,
        partitions: Collection[Any],
        only: Collection[str],
        watch: ObserveFn,
    ) -> None:
        spark = rows.sparkSession
        old_files = self._file_per_folder(spark, partitions, only)
        self._overwrite(
            rows, watch, one_folder=len(partitions) == len(self.partition_by) == 1
        )
        # Dynamic overwrite skips partitions that receive no rows, so truncate those that still contain their old files.
        self._empty_folders_of(
            spark, list(filter(Folder(spark, self.root).has, old_files))
        )

    def _overwrite(self, rows: DataFrame, watch: ObserveFn, one_folder: bool) -> None:
        output = self._conformed(rows)
        if self.rebalanced and not one_folder:
            # Rebalance colocates each partition's rows but, unlike repartition, still splits a large day across tasks.
            output = output.hint("rebalance", *self.partition_by)
        writer = (
            watch(output)
            .write.partitionBy(*self.partition_by)
            .option("partitionOverwriteMode", "dynamic")
        )
        with configured(rows.sparkSession, _PARALLEL_WRITE_CONF):
            writer.parquet(self.root, mode="overwrite")

    def _empty_folders_of(self, spark: SparkSession, files: Sequence[str]) -> None:
        run_concurrently(
            spark,
            *(partial(self._empty_folder, spark, dirname(file)) for file in files),
        )

    def _empty_folder(self, spark: SparkSession, name: str) -> None:
        empty_table(spark, self.schema).drop(*self.partition_by).write.parquet(
            f"{self.root}/{name}", mode="overwrite"
        )

    def _conformed(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        empty_df = empty_table(rows.sparkSession, self.schema)
        missing = {
            name: lit(None).cast(dtype)
            for name, dtype in empty_df.dtypes
            if name not in rows.columns
        }
        return rows.withColumns(missing).selectExpr(*empty_df.columns, *extra_columns)

    def _file_per_folder(
        self, spark: SparkSession, partitions: Collection[Any], only: Collection[str]
    ) -> list[str]:
        root_dir = Folder(spark, self.root)
        value_glob = f"{{{','.join(only)}}}" if only else "*"
        subdir_glob = "".join(
            f"/{column}={value_glob}" for column in self.partition_by[1:]
        )
        leaf_dirs = [
            folder
            for name in self._stored(spark, partitions)
            for folder in root_dir.find(name + subdir_glob)
        ]
        return [file for file in map(root_dir.any_file, leaf_dirs) if file]

    def _stored(
        self, spark: SparkSession, partitions: Collection[Any] | None
    ) -> list[str]:
        root_dir = Folder(spark, self.root)
        column = self.partition_by[0]
        if partitions is None:
            return root_dir.find(f"{column}=*")
        return [
            name
            for name in sorted({f"{column}={value}" for value in partitions})
            if root_dir.has(name)
        ]


@dataclass(frozen=True)
class BatchLog:
    """A streaming sink table with one partition per micro-batch, so a replayed batch overwrites only its own output."""

    root: str
    schema: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch."""
        columns = empty_table(rows.sparkSession, self.schema).columns
        rows.select(*columns).write.mode("overwrite").parquet(
            f"{self.root}/micro_batch={batch_id}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows of all batches."""
        return self._layer.read(spark).drop("micro_batch")

    def retract(self, spark: SparkSession, batch_id: int) -> None:
        """Delete the rows of one batch, if any."""
        self._layer.clear(spark, [batch_id])

    @property
    def _layer(self) -> Layer:
        return Layer(self.root, f"{self.schema}, micro_batch bigint", ("micro_batch",))


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``folder`` with ``rows`` and read it back."""
    rows.write.parquet(f"{folder}/{name}", mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def get_partition_values(rows: DataFrame, column: str) -> list[Any]:
    """Collect the sorted distinct values of a partition column: one per partition, regardless of row count."""
    return rows.agg(sort_array(collect_set(column))).first()[0]


def with_bucket(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Add a ``bucket`` partition column by hashing ``key``, for data with no natural partition column."""
    return rows.withColumn("bucket", expr(f"int(pmod(xxhash64({key}), {buckets}))"))


def bronze_layer(root: str) -> Layer:
    """Return the layer of parsed raw events with their ``extra`` keys and source position, partitioned by drop day."""
    events = Layer(
        root,
        f"day date, {RAW_EVENT_COLUMNS}, {EXTRA_COLUMN}, {LINEAGE_COLUMNS}",
        ("day",),
    )
    return events.with_columns(
        f"{DELIVERY_COLUMNS}, split_start bigint, line_seq bigint"
    )


def quarantine_layer(root: str) -> Layer:
    """Return the layer of malformed lines and rejected events as raw text, partitioned by drop day and reason."""
    columns = (
        f"day date, reason string, line string, {LINEAGE_COLUMNS}, {DELIVERY_COLUMNS}"
    )
    return Layer(root, columns, ("day", "reason"))
