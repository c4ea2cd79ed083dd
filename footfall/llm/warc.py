"""Read and write deduplicated WARC archives. Each payload is stored once, and duplicates become revisit records.

A *captures* DataFrame has the columns ``page_id, url, captured, http_head, payload``. ``write_archives`` writes one,
and ``read_archives`` followed by ``resolve_revisits`` restores it, so archives can also be merged and rewritten.
Only headers are shuffled by digest. They are aggregated to one row per digest before the join, so a payload can
have any number of duplicates.

Executors stream the files through ``pyarrow.fs``, one record at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    conv,
    expr,
    format_string,
    lit,
    lpad,
    max_by,
    octet_length,
    regexp_extract_all,
    sha1,
    struct,
    transform,
    translate,
)

from footfall.llm.arrays import slice_batches
from footfall.llm.corpus import named, deduplicate_by_id
from footfall.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    WarcRecord,
    format_record,
    parse_records,
)
from footfall.operators.skew import lookup_join
from footfall.runtime import materialize, ship_package, temporary_tables
from footfall.sources.storage import Folder

_READ_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "captured": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
_READ_BATCH_BYTES = 4 << 20


def pages_to_captures(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured: datetime | None = None,
) -> DataFrame:
    """Convert pages to captures with UTF-8 HTML payloads, all timestamped ``captured`` (default: now).

    Null HTML becomes an empty payload. Null and duplicate ids are handled as in ``footfall.llm.corpus``.
    """
    rows = pages.select(
        named(id_col).cast("long").alias("page_id"),
        named(url_col).cast("string").alias("url"),
        coalesce(named(html_col).cast("string"), lit(""))
        .cast("binary")
        .alias("payload"),
    )
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return deduplicate_by_id(rows, "page_id", "payload").withColumns(
        {
            "captured": lit(captured or datetime.now(UTC).replace(microsecond=0)),
            "http_head": format_string(header_template, octet_length("payload")).cast(
                "binary"
            ),
        }
    )


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, without an algorithm prefix."""
    base32_chunks = transform(
        regexp_extract_all(sha1(payload), lit(".{10}"), 0),
        lambda hex_chunk: lpad(conv(hex_chunk, 16, 32), 8, "0"),
    )
    return translate(
        array_join(base32_chunks, ""),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_archives(
    captures: DataFrame, folder: str, min_bytes: int = 0, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write captures with unique ``page_id`` values to a new folder as ``.warc.gz`` files, one gzip member per record.

    Among identical payloads of at least ``min_bytes``, the one with the largest id becomes a response and the rest
    become revisits. All records get new ids, digests and lengths. A null URL is written as ``about:blank``. Returns the
    archive index: ``page_id, record_type, file, offset, length``. Files are moved into place once complete, and
    task retries are idempotent.
    """
    spark = captures.sparkSession
    target = Folder(spark, folder)
    if target.find("*.warc*"):
        raise FileExistsError(f"{folder} already holds archives")
    ship_package(spark.sparkContext)
    run = uuid.uuid4()
    target.write_text("_run", f"{run}\n")
    with temporary_tables(spark) as persist_result:
        headers = materialize(
            captures.select(
                "page_id",
                expr("nvl(url, 'about:blank') AS url"),
                expr("nvl(unix_micros(captured), 0) AS micros"),
                expr("nvl(octet_length(payload), 0) AS size"),
                payload_digest(expr("nvl(payload, X'')")).alias("digest"),
            )
        )
        originals = (
            headers.filter(f"size >= {min_bytes}")
            .groupBy("digest")
            .agg(
                expr("max(struct(page_id, url, micros)) AS original"),
                expr("count(*) AS copies"),
            )
        )
        resolved = lookup_join(
            headers, originals.filter("copies > 1"), "digest", "left"
        ).selectExpr(
            "page_id",
            "url",
            "micros",
            "digest",
            "if(original.page_id != page_id, original, NULL) AS original",
        )
        records = resolved.join(
            captures.select("page_id", "http_head", "payload"), "page_id"
        ).withColumn("payload", expr("nvl(if(original IS NULL, payload, NULL), X'')"))
        write_partition = partial(
            _write_files, uri=target.arrow_uri, run=run, file_bytes=file_bytes
        )
        index_schema = (
            "page_id long, record_type string, file string, offset long, length long"
        )
        return persist_result(
            records.sortWithinPartitions("page_id").mapInArrow(
                write_partition, index_schema
            )
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from all ``.warc`` and ``.warc.gz`` files in a folder.

    The result has the capture columns plus ``file, record_id, record_type, refers_to_record, payload_digest`` and
    ``payload_bytes``. ``page_id`` is null for third-party archives. Response digests are recomputed, and a
    corrupt file raises an error.
    """
    ship_package(spark.sparkContext)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    schema = ", ".join(f"{field.name} {field.type}" for field in _READ_SCHEMA)
    records = files.selectExpr("substring_index(path, '/', -1) AS name").mapInArrow(
        partial(_read_files, uri=Folder(spark, folder).arrow_uri), schema
    )
    return records.withColumns(
        {
            "page_id": expr("try_cast(page_id AS long)"),
            "captured": expr("try_cast(captured AS timestamp)"),
            "payload_bytes": expr("bigint(octet_length(payload))"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's ``payload_bytes``, ``payload`` and ``refers_to`` page id from its original response.

    Responses are matched by digest, with ties broken by the largest id. Unmatched revisits get nulls.
    ``records`` is scanned more than once, so persist it first, dropping ``payload`` if only headers are needed.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(*payload_cols)
    original = max_by(
        struct(expr("page_id AS refers_to"), *payload_cols),
        struct("page_id", "record_id"),
    )
    originals = responses.groupBy("payload_digest").agg(original.alias("original"))
    resolved = lookup_join(
        revisits,
        originals.select("payload_digest", "original.*"),
        "payload_digest",
        "left",
    )
    return responses.withColumn("refers_to", expr("bigint(NULL)")).unionByName(resolved)


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, run: uuid.UUID, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    task = TaskContext.get()
    rows = (
        row
        for batch in slice_batches(batches, column="payload")
        for row in batch.to_pylist()
    )
    for file_idx, first_row in zip(count(), rows):
        filename = f"part-{task.partitionId():06d}-{file_idx:04d}.warc.gz"
        temp_path = f"{root}/_attempt-{task.taskAttemptId()}"
        index_rows = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            offset = out.write(
                _compress_record(
                    _format_warcinfo_record(filename, first_row["micros"], run)
                )
            )
            for row in chain([first_row], rows):
                length = out.write(_compress_record(_format_capture_record(row, run)))
                record_type = "revisit" if row["original"] else "response"
                index_rows.append(
                    dict(
                        page_id=row["page_id"],
                        record_type=record_type,
                        file=filename,
                        offset=offset,
                        length=length,
                    )
                )
                offset += length
                if offset >= file_bytes:
                    break
        fs.move(temp_path, f"{root}/{filename}")
        yield pa.RecordBatch.from_pylist(index_rows)


def _compress_record(record: bytes) -> bytes:
    return gzip.compress(record, compresslevel=1, mtime=0)


def _record_id(run: uuid.UUID, name: object) -> str:
    return f"<{uuid.uuid5(run, str(name)).urn}>"


def _format_warc_date(micros: int) -> str:
    seconds, fraction = divmod(micros, 1_000_000)
    return (
        datetime.fromtimestamp(seconds, UTC)
        .replace(microsecond=fraction, tzinfo=None)
        .isoformat()
        + "Z"
    )


def _format_warcinfo_record(filename: str, micros: int, run: uuid.UUID) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(run, filename),
        "WARC-Date": _format_warc_date(micros),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: footfall\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_capture_record(row: dict, run: uuid.UUID) -> bytes:
    block = (row["http_head"] or b"HTTP/1.1 200 OK\r\n\r\n") + row["payload"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(run, row["page_id"]),
        "WARC-Date": _format_warc_date(row["micros"]),
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Page-ID": str(row["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if original := row["original"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(run, original["page_id"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": _format_warc_date(original["micros"]),
        }
    return format_record(fields, block)


def _sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    rows, buffered_bytes = [], 0
    for filename in (
        filename for batch in batches for filename in batch["name"].to_pylist()
    ):
        with fs.open_input_stream(f"{root}/{filename}", compression="detect") as stream:
            for record in parse_records(io.BufferedReader(stream, 1 << 16)):
                if record.fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_record_to_row(filename, record))
                    buffered_bytes += len(record.payload) + 1024
                if buffered_bytes >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)


def _record_to_row(filename: str, record: WarcRecord) -> dict:
    get_field = record.fields.get
    header_digest = (
        get_field("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    return {
        "file": filename,
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "page_id": get_field("page-id"),
        "url": get_field("warc-target-uri"),
        "captured": get_field("warc-date"),
        "refers_to_record": get_field("warc-refers-to"),
        "payload_digest": (
            _sha1_base32(record.payload)
            if get_field("warc-type") == "response"
            else header_digest
        ),
        "http_head": record.http_head,
        "payload": record.payload,
    }
