"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Profile URI for a revisit record whose payload is identical to an earlier response's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1F\x7F]")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


class WarcRecord(NamedTuple):
    """A parsed record: header fields with lowercase names, and the block split into HTTP headers (if any) and payload."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, setting Content-Length, omitting null fields and percent-encoding control characters."""
    header_lines = [
        f"{name}: {_CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), value)}\r\n"
        for name, value in {**fields, "Content-Length": str(len(block))}.items()
        if value is not None
    ]
    return b"".join(
        [b"WARC/1.1\r\n", "".join(header_lines).encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a stream. Blocks are length-delimited, so they may contain arbitrary bytes."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a WARC record, not {line[:40]!r}")
        fields, name = {}, None
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if name and line[0] in " \t":
                fields[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(
                f"the WARC record {fields.get('warc-record-id')} is cut short"
            )
        payload_offset = 0
        if fields.get("content-type", "").startswith("application/http"):
            payload_offset = (
                header_end.end()
                if (header_end := _HTTP_HEADER_END_PATTERN.search(block))
                else length
            )
        yield WarcRecord(fields, block[:payload_offset], block[payload_offset:])
