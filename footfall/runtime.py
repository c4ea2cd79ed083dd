"""Spark session utilities for shared storage, lineage truncation and concurrent actions."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from threading import Lock
from typing import Any

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, inline_outer, lit, struct

from footfall.sources.storage import Folder

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)
_overridden_settings: dict[tuple[SparkSession, str, str], list[str]] = {}
_settings_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary folder is created.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="footfall-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so the result survives executor loss.

    Unlike ``DataFrame.checkpoint``, Parquet is compressed, supports column pruning and reports its actual size,
    so Spark chooses downstream broadcast joins from a measured size rather than an estimate.
    """
    return _store(df, _workspace.get())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialized in this context on exit, and clean up shuffle files after each action.

    Yields a function like ``materialize`` for results that must outlive the context.
    """
    outer_workspace = _workspace.get()
    shuffle_cleanup = configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    with Folder(spark, shared_folder(spark)).workspace() as workspace, shuffle_cleanup:
        token = _workspace.set(workspace)
        try:
            yield lambda df: _store(df, outer_workspace)
        finally:
            _workspace.reset(token)


def _store(df: DataFrame, workspace: str | None) -> DataFrame:
    table_path = (
        f"{workspace or shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    )
    df.write.parquet(table_path)
    return df.sparkSession.read.schema(df.schema).parquet(table_path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Lost partitions are recomputed.

    The cache is populated eagerly; otherwise concurrent readers would each compute it on different executors.
    """
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of the context.

    Contexts in different threads may overlap. A setting is restored when the last context using that override exits.
    """
    overrides = [(spark, name, value) for name, value in settings.items()]
    with _settings_lock:
        for override in overrides:
            _, name, value = override
            _overridden_settings.setdefault(override, []).append(spark.conf.get(name))
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for override in overrides:
                spark.conf.set(override[1], _overridden_settings[override].pop())
                if not _overridden_settings[override]:
                    del _overridden_settings[override]


@cache
def ship_package(sc: SparkContext) -> None:
    """Distribute this package to the executors' Python workers, unless it was already deployed as an archive."""
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        archive_base = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"{package_dir.name}-{uuid.uuid4().hex}",
        )
        sc.addPyFile(
            shutil.make_archive(
                str(archive_base), "zip", package_dir.parent, package_dir.name
            )
        )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, so expensive per-row work uses every core.

    Input with enough partitions is returned unchanged, which avoids shuffling large tables.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def compute_num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return enough partitions to use every core and average at most ``rows_per_task`` rows per task."""
    return max(spark.sparkContext.defaultParallelism, -(-row_count // rows_per_task))


def evaluate_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like ``withColumns``, evaluating each expensive expression once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. Generator output
    is never inlined, so wrapping the expressions in a single-row generator prevents repeated evaluation.
    """
    replaced_columns = ", ".join(name for name in input_df.columns if name in columns)
    passthrough_columns = expr(
        f"* EXCEPT ({replaced_columns})" if replaced_columns else "*"
    )
    return input_df.select(
        passthrough_columns,
        inline_outer(array(struct(*columns.values()))).alias(*columns),
    )


def create_values_df(
    spark: SparkSession, column_name: str, data_type: str, values: Iterable[Any]
) -> DataFrame:
    """Create a single-column DataFrame of the distinct ``values`` without using a Python worker."""
    values_array = lit(sorted(set(values))).cast(f"array<{data_type}>")
    return spark.range(1, numPartitions=1).select(
        explode(values_array).alias(column_name)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
