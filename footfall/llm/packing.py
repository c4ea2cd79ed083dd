"""Pack documents into training sequences using best-fit decreasing bin packing.

A document longer than the context window is first split into full-window pieces and a remainder; other documents are
never split. Pieces are then assigned, longest first, to the open bin with the smallest remaining capacity that fits.

Pieces are hash-partitioned into shards that are packed in parallel. Every shard has the same length distribution, so
sharding adds about one extra sequence per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from footfall.llm.arrays import (
    sizes_to_offsets,
    sizes_to_run_ids,
    pack_binary,
    concat_ranges,
    slice_batches,
    unpack_binary,
)
from footfall.llm.corpus import prepare_corpus_for_udfs, python_job
from footfall.llm.tokenizing import BroadcastTokenizer
from footfall.operators.skew import lookup_join
from footfall.runtime import configured, materialize, ship_package

CONTEXT_LENGTH = 4096

# Join pieces to their assignments in at most this many passes, so only a subset is in shuffle files at any time.
_TURNS = 8
# Token ids have few repeated runs, so they only compress well with a codec that also uses entropy coding.
_ZSTD_PARQUET_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into rows of ``doc_id, start, length, doc_tokens, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only
    ``end_id``; see ``footfall.llm.corpus`` for other edge cases.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.load()
        for batch in slice_batches(batches, 2 << 20):
            ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // window)
            row_indices = sizes_to_run_ids(piece_counts)
            starts = concat_ranges(0, piece_counts) * window
            lengths = (token_counts[row_indices] - starts).clip(max=window)
            ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            columns = {
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[row_indices],
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    **columns,
                    "ids": pack_binary(ids_with_eos, sizes_to_offsets(lengths)),
                }
            )

    texts = prepare_corpus_for_udfs(docs, id_col, text_col)
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` (contiguous from 0) and an ``offset`` within that sequence.

    Pieces are keyed by ``doc_id`` and ``start``, which also break ties in ``length``, so the result does not depend on
    partitioning. Existing ``sequence_id`` and ``offset`` columns are replaced; all other columns pass through.
    """

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bin_ids, offsets = pack_best_fit(shard["length"].to_pylist(), window)
        return (
            shard.drop_columns("length")
            .append_column("number", [bin_ids])
            .append_column("offset", [offsets])
        )

    with python_job(pieces.sparkSession) as persist_result, configured(
        pieces.sparkSession, _ZSTD_PARQUET_CONF
    ):
        staged_pieces = materialize(pieces.drop("sequence_id", "offset"))
        num_shards = max(1, -(-staged_pieces.count() // shard_pieces))
        sharded = staged_pieces.selectExpr(
            f"pmod(xxhash64(doc_id, start), {num_shards}) AS shard",
            "doc_id",
            "start",
            "length",
        )
        schema = "shard long, doc_id long, start long, number long, offset long"
        packed = materialize(sharded.groupBy("shard").applyInArrow(pack_shard, schema))

        bin_counts = packed.groupBy("shard").agg(expr("max(number) + 1 AS windows"))
        shard_offsets = bin_counts.select(
            "shard",
            (F.sum("windows").over(Window.orderBy("shard")) - col("windows")).alias(
                "first"
            ),
        )
        assignments = materialize(
            lookup_join(packed, shard_offsets, "shard").selectExpr(
                "doc_id", "start", "first + number AS sequence_id", "offset"
            )
        )
        num_passes = min(_TURNS, num_shards)
        predicates = (
            f"pmod(xxhash64(doc_id, start), {num_passes}) = {pass_index}"
            for pass_index in range(num_passes)
        )
        joined = (
            staged_pieces.filter(pred).join(
                assignments.filter(pred), ["doc_id", "start"]
            )
            for pred in predicates
        )
        return reduce(DataFrame.union, map(persist_result, joined))


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Build one training row per ``sequence_id``, with ``input_ids`` and the ``doc_ids`` and ``lengths`` of its pieces.

    A sequence is padded to ``window`` tokens unless its length is a power of two.
    """

    def pad_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column="ids"):
            ids, offsets = unpack_binary(batch["ids"], "<u4")
            lengths = np.diff(offsets)
            padded_offsets = sizes_to_offsets(
                np.where(lengths & (lengths - 1), window, lengths)
            )
            padded = np.full(padded_offsets[-1], pad_id, np.int32)
            padded[concat_ranges(padded_offsets[:-1], lengths)] = ids
            yield batch.drop_columns("ids").append_column(
                "input_ids", pa.ListArray.from_arrays(padded_offsets, padded)
            )

    ship_package(packed.sparkSession.sparkContext)
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    sequences = (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
    return sequences.mapInArrow(
        pad_sequences,
        "sequence_id long, doc_ids array<long>, lengths array<long>, input_ids array<int>",
    )


def pack_best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Pack pieces in the given order using best fit, and return each piece's bin id and offset within that bin."""
    open_bins = _CapacitySegmentTree(window)
    num_bins = 0
    bin_ids, offsets = [], []
    for length in lengths:
        if not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {window}"
            )
        if best_fit := open_bins.take_tightest(length):
            bin_id, capacity = best_fit
        else:
            bin_id = num_bins
            capacity = window
            num_bins = num_bins + 1
        if capacity > length:
            open_bins.add(bin_id, capacity - length)
        bin_ids.append(bin_id)
        offsets.append(window - capacity)
    return bin_ids, offsets


class _CapacitySegmentTree:
    """A segment tree with one leaf per remaining capacity. Each node counts the open bins in its subtree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._numbers: list[list[int]] = [[] for _ in range(window)]

    def add(self, bin_id: int, capacity: int) -> None:
        self._numbers[capacity].append(bin_id)
        self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for ``length`` and return its id and remaining capacity, or None if no bin fits."""
        counts, node = self._counts, self._leaves + length
        while not counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if counts[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._count(capacity, -1)
        return self._numbers[capacity].pop(), capacity

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += delta
            node >>= 1
