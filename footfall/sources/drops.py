"""NDJSON drops: one directory per day, ``<root>/<YYYY-MM-DD>/[delivery=<n>/][piece=<k>/]<source_file>``.

A collector that resends a day's file under the same name puts it in a new *delivery*. Deliveries are ordered by number,
and files outside a delivery directory belong to delivery 0. A file written by multiple tasks is split into *parts*
(``piece=<k>``), which are read as one file in numeric order; in their names, characters that are special to Hadoop are
percent-encoded. Any other subdirectories are included in ``source_file``, as in ``eu/events.ndjson``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator
from datetime import date
from itertools import groupby
from operator import itemgetter
from posixpath import dirname

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    nvl2,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from footfall.functions.globs import matches_glob
from footfall.operators.skew import lookup_join
from footfall.runtime import materialize, temporary_tables
from footfall.sources.storage import Folder

PART_ORDER = ("source_file", "delivery", "source_part")
LINE_ORDER = ("split_start", "line_seq")
ARRIVAL_ORDER = (*PART_ORDER, *LINE_ORDER)

_NEXT_DELIVERY = "next"
_DAY_FOLDER_GLOB = "????-??-??"
_LINE_SCHEMA = "value string"

# Characters that make Hadoop treat a file as hidden or compressed, or reject its name.
_SPECIAL_PATH_CHARS_RE = re.compile(
    r"(?<=/)[_.]|[%:]|\.(?=(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd|_COPYING_)\Z)"
)
# Success markers and checksum files that writers create alongside their data.
_METADATA_FILE_RE = re.compile(r"/(?:_SUCCESS|\..*\.crc)\Z")


def read_lines(
    spark: SparkSession,
    root: str,
    *paths: str,
    file_pattern: str = "*",
    deliveries: Collection[int] | None = None,
) -> DataFrame:
    """Read lines from files or directories under ``root``, adding ``day`` and the ``ARRIVAL_ORDER`` columns.

    Files whose base name does not match ``file_pattern``, or that are not in ``deliveries``, are never opened.
    """
    root_dir = Folder(spark, root)
    raw = spark.read.schema(_LINE_SCHEMA).text(
        [f"{root_dir.path}/{path}" for path in paths], recursiveFileLookup=True
    )
    lines = _with_line_metadata(raw, root_dir)
    if file_pattern != "*":
        lines = lines.filter(
            matches_glob(substring_index("source_file", "/", -1), file_pattern)
        )
    if deliveries is not None:
        lines = lines.filter(col("delivery").isin(*deliveries))
    return with_line_order(lines)


def validate_drops(spark: SparkSession, root: str, days: Collection[date]) -> None:
    """Raise an error if a day's directory is missing or contains hidden files that Spark would skip."""
    root_dir = Folder(spark, root)
    day_dirs = sorted({day.isoformat() for day in days})
    if missing := [name for name in day_dirs if not root_dir.has(name)]:
        raise FileNotFoundError(f"no drop under {root} for {', '.join(missing)}")
    if day_dirs:
        _check_no_hidden_files(root_dir, f"{{{','.join(day_dirs)}}}")


def read_drops(
    spark: SparkSession,
    root: str,
    days: Collection[date],
    file_pattern: str = "*",
    deliveries: Collection[int] | None = None,
) -> DataFrame:
    """Run ``validate_drops``, then read the lines for the given days. No other directories are listed."""
    validate_drops(spark, root, days)
    return read_lines(
        spark,
        root,
        *map(str, sorted(set(days))),
        file_pattern=file_pattern,
        deliveries=deliveries,
    )


def stream_drops(
    spark: SparkSession, root: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from drop files as they arrive. Apply ``with_line_order`` to each batch if line order matters."""
    _check_no_hidden_files(Folder(spark, root), _DAY_FOLDER_GLOB)
    # Spark skips files more than maxFileAge older than the newest file, so the limit must reach back past 1970.
    reader = spark.readStream.schema(_LINE_SCHEMA).option("maxFileAge", "100000d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _with_line_metadata(
        reader.text(f"{root}/{_DAY_FOLDER_GLOB}", recursiveFileLookup=True),
        Folder(spark, root),
    )


def with_line_order(lines: DataFrame) -> DataFrame:
    """Add ``line_seq`` to order lines within a file split. Text files have no line numbers, so call before any shuffle."""
    return lines.withColumn("line_seq", monotonically_increasing_id())


def list_drop_files(spark: SparkSession, root: str) -> DataFrame:
    """Return ``day, source_file, size_bytes`` for each non-empty drop file or part, without reading its contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{root}/{_DAY_FOLDER_GLOB}")
    )
    return _with_path_metadata(files, Folder(spark, root)).selectExpr(
        "day", "source_file", "length AS size_bytes"
    )


def write_drops(
    lines: DataFrame, root: str, lines_per_part: int = 2_000_000
) -> list[date]:
    """Restore archived lines (``day, source_file, line_id, line``) as each day's next delivery; return the days.

    An optional ``delivery`` column sets the delivery instead, which must not exist yet. Each delivery is staged, then
    moved into its day's directory as a whole. Executors write the part files directly, because Spark's text sink cannot
    set file names. Each part is committed by renaming it once complete, so task retries are safe. ``lines_per_part``
    only controls the write parallelism for large files.
    """
    spark = lines.sparkSession
    special_chars_re = _SPECIAL_PATH_CHARS_RE
    root_dir = Folder(spark, root)
    if "delivery" not in lines.columns:
        lines = lines.withColumn("delivery", lit(_NEXT_DELIVERY))

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["piece"])
            texts = batch["text"].cast(pa.large_string())
            _, offsets, data = texts.buffers()
            bounds = np.frombuffer(offsets, np.int64)[texts.offset :][
                [0, *runs.run_ends.to_pylist()]
            ]
            for part_path, start, end in zip(
                runs.values.to_pylist(), bounds, bounds[1:]
            ):
                yield part_path, data[start:end]

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for part_path, chunks in groupby(iter_chunks(batches), key=itemgetter(0)):
            temp_path = f"{base_path}/{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                for _, chunk in chunks:
                    stream.write(chunk)
            fs.create_dir(f"{base_path}/{dirname(part_path)}")
            fs.move(
                temp_path,
                f"{base_path}/"
                + special_chars_re.sub(
                    lambda match: f"%{ord(match[0]):02X}", part_path
                ),
            )
            yield pa.record_batch({"piece": [part_path]})

    with Folder(
        spark, f"{root_dir.path}/_arriving"
    ).workspace() as staging_path, temporary_tables(spark):
        staging_dir = Folder(spark, staging_path)
        uri = staging_dir.arrow_uri
        sorted_lines = (
            _with_part_path(lines, lines_per_part)
            .repartition("piece")
            .sortWithinPartitions("piece", "line_id")
        )
        written = sorted_lines.select(
            "piece", concat("line", lit("\n")).alias("text")
        ).mapInArrow(write_parts, "piece string")
        written.write.format("noop").mode("append").save()
        staged_deliveries = [
            name.split("/")
            for name in sorted(staging_dir.find(f"{_DAY_FOLDER_GLOB}/*"))
        ]
        for day, delivery in staged_deliveries:
            delivery_number = (
                _get_next_delivery(root_dir, day)
                if delivery == _NEXT_DELIVERY
                else delivery
            )
            staging_dir.move(
                f"{day}/{delivery}", f"{root_dir.path}/{day}/delivery={delivery_number}"
            )
    return sorted({date.fromisoformat(day) for day, _ in staged_deliveries})


def _with_part_path(lines: DataFrame, lines_per_part: int) -> DataFrame:
    """Assign each line a part file path, ``<day>/<delivery>/piece=<k>/<source_file>``, by ``line_id`` range."""
    file_keys = ["day", "delivery", "source_file"]
    multipart_files = materialize(
        lines.groupBy(*file_keys)
        .agg(
            expr(f"ceil(count(*) / {lines_per_part}) AS pieces"),
            expr("double(min(line_id)) AS first_id"),
            expr("double(max(line_id)) - min(line_id) + 1 AS ids"),
        )
        .filter("pieces > 1")
    )
    part_number = "nvl(floor((line_id - first_id) / ids * pieces), 0)"
    return lookup_join(lines, multipart_files, file_keys, "left").selectExpr(
        f"concat_ws('/', day, delivery, 'piece=' || {part_number}, source_file) AS piece",
        "line_id",
        "line",
    )


def _with_path_metadata(files: DataFrame, root_dir: Folder) -> DataFrame:
    """Add columns parsed from the file path. They depend only on the path, so filters on them prune whole files."""
    path = col("_metadata.file_path")
    remainder = col("_rest")

    def strip_dir_prefix(text: Column, prefix: Column) -> Column:
        return substr(text, length(prefix) + 2)

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    root_with_host, root_without_host = (
        substring_index(path, "/", root_dir.depth + slashes) for slashes in (3, 1)
    )
    relative_path = strip_dir_prefix(
        path, when(path.contains("://"), root_with_host).otherwise(root_without_host)
    )
    parsed = files.select(
        "*",
        col("_metadata.file_block_start").alias("split_start"),
        relative_path.alias("_rest"),
    )
    segment = substring_index(remainder, "/", 1)
    parsed = parsed.withColumns(
        {"day": segment.cast("date"), "_rest": strip_dir_prefix(remainder, segment)}
    )
    for column, key in (("delivery", "delivery="), ("source_part", "piece=")):
        is_partition_dir = remainder.startswith(key) & remainder.contains("/")
        number = when(
            is_partition_dir, substr(segment, lit(len(key) + 1)).try_cast("long")
        )
        parsed = parsed.withColumn(column, number).withColumn(
            "_rest", nvl2(column, strip_dir_prefix(remainder, segment), remainder)
        )

    # Spark reports URI-encoded paths.
    source_file = when(
        remainder.contains("%"),
        nvl2(
            "source_part",
            percent_decode(percent_decode(remainder)),
            percent_decode(remainder),
        ),
    ).otherwise(remainder)
    return (
        parsed.withColumn("source_file", source_file)
        .drop("_rest")
        .fillna(0, ["delivery", "source_part"])
    )


def _with_line_metadata(raw: DataFrame, root_dir: Folder) -> DataFrame:
    """Add source file metadata to each line and strip invalid UTF-8 bytes."""
    valid_utf8 = expr(
        "if(is_valid_utf8(value), value, replace(make_valid_utf8(value), '\ufffd', ''))"
    )
    return (
        _with_path_metadata(raw, root_dir).withColumn("line", valid_utf8).drop("value")
    )


def _get_next_delivery(root_dir: Folder, day: str) -> int:
    numbers = (name.rpartition("=")[2] for name in root_dir.find(f"{day}/delivery=*"))
    return 1 + max(map(int, filter(str.isdecimal, numbers)), default=0)


def _check_no_hidden_files(root_dir: Folder, dir_glob: str) -> None:
    while root_dir.count(f"{dir_glob}/*"):
        if hidden := [
            name
            for name in root_dir.find(f"{dir_glob}/[_.]*")
            if not _METADATA_FILE_RE.search(name)
        ]:
            raise ValueError(
                f"Spark cannot read names that start with '_' or '.'; rename {', '.join(hidden)} in {root_dir.path}"
            )
        dir_glob += "/*"
