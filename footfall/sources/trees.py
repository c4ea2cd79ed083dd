"""Read a directory tree into a DataFrame of files.

Spark's file sources skip empty files and names that start with an underscore or a dot, but a site needs empty notes,
``_index.md`` and ``.gitignore``. Executors therefore list the tree breadth-first and read the files directly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from footfall.functions.globs import covers_folders, first_matching_ignore_pattern
from footfall.functions.slugs import last_segment
from footfall.operators.site.repository import (
    GITIGNORE,
    parse_gitignore_rules,
    with_file_times,
    with_gitignore_status,
)
from footfall.runtime import materialize, temporary_tables, create_values_df
from footfall.sources.storage import Folder

_READ_BATCH_SIZE = 100


def read_documents(
    spark: SparkSession,
    root: str,
    ignored: Sequence[str] = (),
    creation_times: DataFrame | None = None,
    commits: DataFrame | None = None,
    gitignore: bool = True,
) -> DataFrame:
    """Read the files under ``root`` using the ``note_files`` schema. Raise an error if the directory is missing.

    Contents are read only for ``.md`` files. Hidden entries and paths matching the ``ignored`` globs are excluded, as
    are paths ignored by the tree's ``.gitignore`` files if ``gitignore`` is set. The file system provides no commit or
    creation times, so these are null unless supplied; see ``with_file_times``.
    """
    root_dir = Folder(spark, root)
    if not root_dir.has(""):
        raise FileNotFoundError(f"there is no folder {root}")
    with temporary_tables(spark) as keep:
        listing = _list_tree(spark, root_dir.arrow_uri, ignored)
        files, gitignore_files = (
            listing.where(condition).drop("has_rules")
            for condition in ("NOT has_rules", "has_rules")
        )
        if gitignore and not gitignore_files.isEmpty():
            rules = parse_gitignore_rules(
                _with_bodies(gitignore_files, root_dir.arrow_uri, GITIGNORE)
            )
            files = with_gitignore_status(files, rules).where("NOT is_gitignored")
        file_metadata = files.selectExpr(
            "file_path",
            "timestamp(NULL) AS fs_created",
            "timestamp_micros(modified_micros) AS fs_modified",
            "timestamp(NULL) AS git_modified",
        )
        documents = keep(with_file_times(file_metadata, creation_times, commits))
    return _with_bodies(documents, root_dir.arrow_uri, ".md").select(
        "file_path", "body", *file_metadata.columns[1:]
    )


def _list_tree(spark: SparkSession, uri: str, ignored: Sequence[str]) -> DataFrame:
    """List files recursively as ``file_path``, ``modified_micros`` and ``has_rules`` (true for ``.gitignore``)."""

    def list_dirs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base_path = FileSystem.from_uri(uri)
        for prefix in (prefix for batch in batches for prefix in batch["prefix"]):
            entries = [
                (prefix + entry.base_name, entry.is_file, (entry.mtime_ns or 0) // 1000)
                for entry in fs.get_file_info(FileSelector(f"{base_path}/{prefix}"))
                if entry.type in (FileType.File, FileType.Directory)
            ]
            yield pd.DataFrame(
                entries, columns=["file_path", "is_file", "modified_micros"]
            )

    # Skip a directory if an ignore pattern matches everything under it.
    path = col("file_path")
    dir_patterns = list(filter(covers_folders, ignored))
    ignore_match = when(
        col("is_file"), first_matching_ignore_pattern(path, ignored)
    ).otherwise(first_matching_ignore_pattern(path, dir_patterns))
    is_gitignore = col("is_file") & (last_segment(path) == GITIGNORE)
    levels = []
    pending_dirs = create_values_df(spark, "prefix", "string", [""])
    while not pending_dirs.isEmpty():
        listing = pending_dirs.repartition(
            spark.sparkContext.defaultParallelism
        ).mapInPandas(
            list_dirs, "file_path string, is_file boolean, modified_micros bigint"
        )
        levels.append(
            materialize(
                listing.where(
                    is_gitignore
                    | (isnull(ignore_match) & ~last_segment(path).startswith("."))
                )
            )
        )
        pending_dirs = (
            levels[-1].where("NOT is_file").selectExpr("file_path || '/' AS prefix")
        )
    return (
        reduce(DataFrame.union, levels)
        .where("is_file")
        .withColumn("has_rules", is_gitignore)
        .drop("is_file")
    )


def _with_bodies(files: DataFrame, uri: str, suffix: str) -> DataFrame:
    """Add a ``body`` column with the contents of files whose name ends in ``suffix``, and null for the others."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)

        def read_body(file_path: str) -> str | None:
            if not file_path.endswith(suffix):
                return None
            with fs.open_input_file(f"{base_path}/{file_path}") as stream:
                return stream.read().decode("utf-8-sig", errors="replace")

        for batch in batches:
            for start in range(0, len(batch), _READ_BATCH_SIZE):
                chunk = batch.slice(start, _READ_BATCH_SIZE)
                yield chunk.append_column(
                    "body",
                    pa.array(
                        map(read_body, chunk["file_path"].to_pylist()), pa.string()
                    ),
                )

    repartitioned = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.mapInArrow(
        read_files, files.withColumn("body", expr("string(NULL)")).schema
    )
