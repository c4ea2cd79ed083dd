"""Tests for WARC revisit records, lossless round trips and corrupt files. All pages are synthetic."""

from __future__ import annotations

import gzip
import io
from datetime import UTC, datetime

import pytest

from footfall.llm import queries
from footfall.llm.warc import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    write_archives,
)
from footfall.llm.warc_format import format_record, parse_records
from tests.llm import plain
from tests.llm.samples import make_texts_df, read_texts, rows

PAGES = {
    n: ["<p>much copied</p>", f"<p>página {n}</p>", "ab", None][n % 4]
    for n in range(60)
} | {99: "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"}


@pytest.fixture(scope="module")
def captures(spark):
    pages_df = make_texts_df(spark, PAGES, "page_id", "html").selectExpr(
        "*", "concat('https://example.com/ñ/', page_id) AS url"
    )
    return pages_to_captures(pages_df, captured=datetime(2026, 3, 16, 12, tzinfo=UTC))


@pytest.fixture(scope="module")
def archived(captures, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "with space"
    return (
        archive_dir,
        write_archives(
            captures, str(archive_dir), min_bytes=3, file_bytes=3000
        ).collect(),
    )


def test_query_matches_grouping_by_payload(spark, folder):
    assert rows(queries.warc_revisits(spark, folder)) == plain.revisits(
        read_texts(folder, "pages", "page_id", "html")
    )


def test_round_trip_preserves_all_captures(spark, captures, archived):
    restored_df = resolve_revisits(read_archives(spark, str(archived[0])))
    assert rows(restored_df, *captures.columns) == rows(captures)
    headers = rows(
        restored_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert headers == plain.revisits(PAGES, 3)


def test_index_locates_individual_records_and_revisits_have_no_payload(archived):
    archive_dir, index = archived
    records = {}
    for row in index:
        gzip_member = (archive_dir / row.file).read_bytes()[
            row.offset : row.offset + row.length
        ]
        [records[row.page_id]] = parse_records(io.BytesIO(gzip.decompress(gzip_member)))
    revisit, response = records[0], records[56]
    assert (revisit.payload, response.payload) == (b"", PAGES[56].encode())
    assert revisit.fields["warc-refers-to"] == response.fields["warc-record-id"]
    assert (
        revisit.fields["warc-refers-to-date"]
        == response.fields["warc-date"]
        == "2026-03-16T12:00:00Z"
    )
    assert len({record.fields["warc-record-id"] for record in records.values()}) == len(
        PAGES
    )
    assert len({row.file for row in index}) > 3


def test_existing_archives_are_not_overwritten(captures, archived):
    with pytest.raises(FileExistsError):
        write_archives(captures, str(archived[0]))


def test_external_revisit_without_response_has_null_payload(spark, tmp_path):
    fields = {
        "WARC-Type": "revisit",
        "WARC-Target-URI": "https://example.com/\r\nX: y",
        "WARC-Payload-Digest": "sha1:abc",
    }
    (tmp_path / "other.warc").write_bytes(
        format_record({"WARC-Type": "request"}, b"GET") + format_record(fields, b"")
    )
    actual = rows(
        resolve_revisits(read_archives(spark, str(tmp_path))),
        "url",
        "payload_digest",
        "payload",
        "refers_to",
    )
    assert actual == [("https://example.com/%0D%0AX: y", "ABC", None, None)]


@pytest.mark.parametrize(
    "damaged", [b"junk\r\n", format_record({}, b"0123456789")[:-8]]
)
def test_corrupt_files_raise_value_error(damaged):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(damaged)))
