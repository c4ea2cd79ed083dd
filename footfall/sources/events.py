"""Silver and gold events: partitioned by date, bucketed by ``lane`` and sorted by shard key.

See ``footfall.operators.stretches`` for sharding. Bucketing takes one shuffle, which all downstream steps reuse. Spark
tracks bucketing only in its catalog, so each layer is registered as an external table with a name derived from its
location and layout. The bucket count is stored in the table directory, so the catalog need not outlive the session.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.operators.stretches import SHARD_COLUMNS, SHARD_KEY, with_shards
from footfall.rules import SessionRules
from footfall.runtime import configured, temporary_tables
from footfall.sources.layers import Layer, ObserveFn, unwatched
from footfall.sources.storage import Folder
from footfall.sources.tables import (
    DELIVERY_COLUMNS,
    EVENT_COLUMNS,
    EXTRA_COLUMN,
    LINEAGE_COLUMNS,
)

# These settings let joins on the full shard key reuse the bucketing, and avoid a sort when a scan has one file per
# bucket, as a single-date scan does.
SORTED_BUCKET_SCAN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

_BUCKET_COUNT = "_buckets"
_BUCKETED_MARKER = "_ARRANGED"
_TASK_PER_FILE_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], "1t"
)


@dataclass(frozen=True)
class EventLayer(Layer):
    """A bucketed event table with at most one file per date and bucket, sorted by user, time and path.

    ``buckets`` is the maximum parallelism per date. It takes effect only when the table is first written, and defaults
    to the session's number of shuffle partitions.
    """

    buckets: int | None = None

    def arrange(
        self, events: DataFrame, rules: SessionRules = SessionRules()
    ) -> DataFrame:
        """Repartition events to match this layer's bucketing. Spark skips the shuffle if they already match."""
        return with_shards(events, rules).repartition(
            self._bucket_count(events.sparkSession), "lane"
        )

    def read_arranged(
        self, spark: SparkSession, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Like ``read``, but include the shard columns and read through the catalog so Spark can use the bucketing."""
        self._require_whole(spark)
        table = self._table(spark)
        stored_dates = [
            date.fromisoformat(name.partition("=")[2])
            for name in self._stored(spark, dates)
        ]
        if stored_dates:
            spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(_format_partition_spec, stored_dates))}"
            )
        spark.catalog.refreshTable(table)
        return spark.table(table).filter(col("date").isin(stored_dates))

    def _stage(self, rows: DataFrame, staging_dir: Folder) -> None:
        """Stage events that have shard columns as one file per bucket, so publishing needs no shuffle."""
        if SHARD_COLUMNS.keys() <= set(rows.columns):
            self._conformed(self.arrange(rows), *SHARD_COLUMNS).write.parquet(
                f"{staging_dir.path}/rows"
            )
            staging_dir.write_text(_BUCKETED_MARKER, "")
        else:
            super()._stage(rows, staging_dir)

    def _publish(
        self, spark: SparkSession, staging_dir: Folder, partitions: Collection[str]
    ) -> None:
        if staging_dir.has(_BUCKETED_MARKER):
            with configured(spark, _TASK_PER_FILE_CONF):
                rows = spark.read.parquet(f"{staging_dir.path}/rows")
                replace(self, rebalanced=False)._replace(
                    rows, partitions, (), unwatched
                )
        else:
            super()._publish(spark, staging_dir, partitions)

    def _overwrite(self, rows: DataFrame, watch: ObserveFn, one_folder: bool) -> None:
        spark = rows.sparkSession
        table = self._table(spark)
        with temporary_tables(spark):
            sharded = self.arrange(rows) if self.rebalanced else with_shards(rows)
            output = self._conformed(sharded, *SHARD_COLUMNS).select(
                *spark.table(table).columns
            )
            watch(output).write.insertInto(table, overwrite=True)

    def _empty_folder(self, spark: SparkSession, name: str) -> None:
        table = self._table(spark)
        nulls = ", ".join("NULL" for _ in spark.table(table).drop("date").columns)
        day = date.fromisoformat(name.partition("=")[2])
        spark.sql(
            f"INSERT OVERWRITE {table} {_format_partition_spec(day)} SELECT {nulls} LIMIT 0"
        )

    def _bucket_count(self, spark: SparkSession) -> int:
        root_dir = Folder(spark, self.root)
        if not root_dir.has(_BUCKET_COUNT):
            root_dir.write_text(
                _BUCKET_COUNT,
                str(self.buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        return int(root_dir.read_text(_BUCKET_COUNT))

    def _table(self, spark: SparkSession) -> str:
        location = (
            Folder(spark, self.root).qualified.replace("\\", "\\\\").replace("'", "\\'")
        )
        shard_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in SHARD_COLUMNS.items()
        )
        definition = f"""
            ({self.schema}, {shard_schema})
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY (date)
            CLUSTERED BY (lane) SORTED BY ({", ".join(SHARD_KEY)}, ts, path) INTO {self._bucket_count(spark)} BUCKETS
            LOCATION '{location}'"""
        table = f"footfall_events_{sha256(definition.encode()).hexdigest()[:24]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {definition}")
        return table


def silver_layer(root: str, buckets: int | None = None) -> EventLayer:
    """Return the layer of cleaned, deduplicated events with lineage and ``extra`` keys, partitioned by UTC date."""
    columns = f"{EVENT_COLUMNS}, date date, {LINEAGE_COLUMNS}, {DELIVERY_COLUMNS}, {EXTRA_COLUMN}"
    return EventLayer(root, columns, ("date",), buckets=buckets)


def gold_layer(root: str, buckets: int | None = None) -> EventLayer:
    """Return the layer of sessionized events: the silver schema plus session columns."""
    return silver_layer(root, buckets).with_columns(
        "gap_min double, is_new_session boolean, session_idx bigint, session_id string"
    )


def _format_partition_spec(day: date) -> str:
    return f"PARTITION (date = '{day}')"
