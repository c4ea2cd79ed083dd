"""Encode and decode texts exactly as the sentencepiece library does, segmenting each distinct word only once.

The library replaces whitespace with a marker. A *chunk* is a run of markers plus the word that follows it. If no piece
in the model has a marker after a non-marker character, no piece can span two chunks, so a text's token ids are the
concatenation of its chunks' ids. For any other model, each whole text is one chunk.

1. Count the chunks of all texts, and segment each distinct one to build the *chunk table*.
2. Broadcast the most frequent chunks, up to a fixed byte budget. This removes the hot keys from the join.
3. Join every other occurrence to the table, and collect the ids per document in position order.
4. Join each document, encoded as three bytes per chunk, to those ids and look up the rest in the broadcast.

Chunks are compared by their bytes, and the texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from sentencepiece import SentencePieceProcessor

from footfall.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    slice_batches,
    unpack_binary,
)
from footfall.llm.corpus import prepare_corpus_for_udfs, named, python_job
from footfall.llm.words import get_worker_resource
from footfall.operators.skew import lookup_join
from footfall.runtime import materialize, ship_package, temporary_tables

WORD_BOUNDARY_MARKER = "▁"
BROADCAST_BYTES = 16 << 20

# A model file is a protocol buffer, in which later fields override earlier ones. These bytes encode a normalizer_spec
# that disables the character map, the dummy prefix and the removal of extra whitespace.
_IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")
# Width in bytes of a chunk's index into the broadcast. Index 0 marks a chunk that is resolved by the join.
_INDEX_BYTES = 3
# Size of a broadcast chunk excluding its bytes and ids. Together with the limit below, it keeps indices in range.
_CHUNK_OVERHEAD = 16
_MAX_BROADCAST_BYTES = _CHUNK_OVERHEAD << 8 * _INDEX_BYTES
# The library uses over a hundred bytes of memory per id while decoding.
_DECODED_AT_ONCE = 1 << 16


class PieceModel:
    """A sentencepiece model with normalization and segmentation as separate steps.

    ``end`` is a sentinel equal to the vocabulary size, in the smallest dtype that can hold it.
    """

    def __init__(self, content: bytes):
        model = self._model = SentencePieceProcessor(model_proto=content)
        self._segmenter = SentencePieceProcessor(
            model_proto=content + _IDENTITY_NORMALIZER_SPEC
        )
        ids = list(range(model.get_piece_size()))
        self.end = np.min_scalar_type(len(ids)).type(len(ids))
        pieces = [
            piece.lstrip(WORD_BOUNDARY_MARKER) for piece in model.id_to_piece(ids)
        ]
        self.by_word = not model.is_unknown(
            model.piece_to_id(WORD_BOUNDARY_MARKER)
        ) and not any(WORD_BOUNDARY_MARKER in piece for piece in pieces)
        is_special = np.any(
            [model.is_byte(ids), model.is_control(ids), model.is_unknown(ids)], axis=0
        )
        self._is_visible = np.array(list(map(bool, pieces))) & ~is_special

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split texts, returning the chunks and each text's offsets into them."""
        data, offsets = unpack_binary(
            pa.array(
                [self._model.normalize(text) for text in texts.to_pylist()], pa.string()
            )
        )
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        markers = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_start = np.zeros(len(data) + 1, bool)
        is_start[markers] = self.by_word
        is_start[markers + 3] = False
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return pack_binary(data, starts), np.searchsorted(starts, offsets)

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids, terminated by ``end`` and packed as binary using its dtype."""
        encoded = self._segmenter.encode(
            chunks.cast(pa.string()).to_pylist(), num_threads=1
        )
        ids = np.fromiter(chain.from_iterable(encoded), self.end.dtype)
        sizes = np.fromiter(map(len, encoded), int)
        return pack_binary(
            np.insert(ids, sizes.cumsum(), self.end), sizes_to_offsets(sizes + 1)
        )

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode token ids to text, or return None if any id is out of vocabulary.

        Decoding after a piece with visible text does not depend on what precedes that piece, so a long sequence is
        decoded in slices that overlap by one such piece.
        """
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._is_visible):
            return None
        split_points = np.flatnonzero(self._is_visible[ids])[
            _DECODED_AT_ONCE::_DECODED_AT_ONCE
        ].tolist()
        parts = []
        for start, last in pairwise([0, *split_points, len(ids)]):
            overlap = len(self._model.decode([int(ids[start])])) if start else 0
            parts.append(self._model.decode(ids[start : last + 1].tolist())[overlap:])
        return "".join(parts)


def encode_texts(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, without BOS/EOS tokens or subword sampling.

    A null or empty text has no ids. Texts and words are never truncated. See ``footfall.llm.corpus`` for null and
    duplicate ids, extra columns and empty tables. ``broadcast_bytes`` does not affect the result. ``docs`` must be
    deterministic because it is read three times, the last time when the result is evaluated.
    """
    if not 0 <= broadcast_bytes <= _MAX_BROADCAST_BYTES:
        raise ValueError(
            f"broadcast_bytes must be between 0 and {_MAX_BROADCAST_BYTES}"
        )
    spark = docs.sparkSession
    model = _broadcast_model(spark, model_path)
    texts = prepare_corpus_for_udfs(docs, id_col, text_col)
    with python_job(spark) as keep:
        # Free the disk space used by the chunk table and its join's shuffle files before the next shuffle starts.
        with temporary_tables(spark) as keep_inner:
            chunk_table = materialize(_build_chunk_table(texts, model))
            frequent = spark.sparkContext.broadcast(
                _collect_frequent_chunks(chunk_table, broadcast_bytes)
            )
            rare = texts.mapInArrow(
                partial(_extract_rare_chunks, model, frequent),
                "doc_id long, position int, chunk binary",
            )
            rare_ids = keep_inner(
                lookup_join(rare, chunk_table.select("chunk", "ids"), "chunk").drop(
                    "chunk"
                )
            )
        sorted_ids = rare_ids.repartition("doc_id").sortWithinPartitions(
            "doc_id", "position"
        )
        rare_ids_by_doc = keep(
            sorted_ids.mapInArrow(
                _concat_ids_by_document, "doc_id long, rare_ids binary"
            )
        )
    chunk_indices = texts.mapInArrow(
        partial(_encode_chunk_indices, model, frequent), "doc_id long, places binary"
    )
    joined = chunk_indices.join(rare_ids_by_doc, "doc_id", "left")
    return joined.mapInArrow(
        partial(_assemble_token_ids, model, frequent), "doc_id long, ids array<int>"
    )


def decode_ids(
    encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for every row, without a shuffle.

    A null or empty list decodes to an empty string. The text is null if any id is null or out of vocabulary.
    """
    model = _broadcast_model(encoded.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _get_cached_model(model)
        for batch in batches:
            ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            offsets = sizes_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            texts = [decoder.decode(ids[start:end]) for start, end in pairwise(offsets)]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    df = encoded.select(
        named(id_col).cast("long").alias("doc_id"),
        named(ids_col).cast("array<int>").alias("ids"),
    )
    return df.mapInArrow(decode_batches, "doc_id long, ids array<int>, text string")


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    ship_package(spark.sparkContext)
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def _get_cached_model(model: Broadcast) -> PieceModel:
    return get_worker_resource(
        (PieceModel, model.value), lambda: PieceModel(model.value)
    )


def _build_chunk_table(texts: DataFrame, model: Broadcast) -> DataFrame:
    """Return every distinct ``chunk`` with its ``occurrences`` and token ``ids``."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks, _ = _get_cached_model(model).chunks(batch["text"])
            yield pa.record_batch(
                chunks.value_counts().flatten(), ["chunk", "occurrences"]
            )

    def segment_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column="chunk"):
            yield batch.append_column(
                "ids", _get_cached_model(model).segment(batch["chunk"])
            )

    partial_counts = texts.select("text").mapInArrow(
        count_chunks, "chunk binary, occurrences long"
    )
    chunk_counts = partial_counts.groupBy("chunk").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return chunk_counts.mapInArrow(
        segment_chunks, "chunk binary, occurrences long, ids binary"
    )


def _collect_frequent_chunks(
    chunk_table: DataFrame, max_bytes: int
) -> tuple[pa.Array, pa.Array]:
    """Collect the most frequent repeated chunks and their token ids, up to ``max_bytes`` in total.

    Sizes are aggregated per frequency level before any chunk is collected. Both arrays start with an empty placeholder.
    """
    repeated = chunk_table.filter("occurrences > 1").withColumn(
        "level", expr("floor(4 * log2(occurrences))")
    )
    sizes = repeated.groupBy("level").agg(
        expr(f"sum(length(chunk) + length(ids) + {_CHUNK_OVERHEAD})")
    )
    levels = []
    for level, size in sorted(sizes.collect(), reverse=True):
        if (max_bytes := max_bytes - size) >= 0:
            levels.append(level)
    collected = (
        repeated.filter(col("level").isin(levels))
        .toArrow()
        .sort_by([("level", "descending")])
    )
    return tuple(
        pa.concat_arrays([pa.array([b""]), *collected[name].cast("binary").chunks])
        for name in ("chunk", "ids")
    )


def _look_up_chunks(
    model: Broadcast, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, chunks, document offsets and each chunk's broadcast index for every batch slice."""
    for batch in slice_batches(batches, 4 << 20):
        chunks, offsets = _get_cached_model(model).chunks(batch["text"])
        encoded = chunks.dictionary_encode()
        # Build the hash table from the batch's distinct chunks, since they are the smaller side.
        matches = pc.index_in(frequent.value[0], encoded.dictionary)
        indices = np.zeros(len(encoded.dictionary), "<u4")
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        yield batch["doc_id"], chunks, offsets, indices[encoded.indices.to_numpy()]


def _extract_rare_chunks(
    model: Broadcast, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, chunks, offsets, indices in _look_up_chunks(model, frequent, batches):
        rare = np.flatnonzero(indices == 0)
        doc_rows = np.searchsorted(offsets, rare, side="right") - 1
        positions = (rare - offsets[doc_rows]).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_rows),
                "position": positions,
                "chunk": chunks.take(rare),
            }
        )


def _encode_chunk_indices(
    model: Broadcast, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, _, offsets, indices in _look_up_chunks(model, frequent, batches):
        packed = indices.view(np.uint8).reshape(-1, 4)[:, :_INDEX_BYTES].ravel()
        yield pa.record_batch(
            {"doc_id": doc_ids, "places": pack_binary(packed, offsets * _INDEX_BYTES)}
        )


def _concat_ids_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's ``ids``. Rows must be sorted by document, and a document may span batches."""

    def merge_batches(parts: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(parts)
        runs = pc.run_end_encode(rows["doc_id"])
        data, offsets = unpack_binary(rows["ids"])
        return pa.record_batch(
            {
                "doc_id": runs.values,
                "rare_ids": pack_binary(data, offsets[np.append(0, runs.run_ends)]),
            }
        )

    pending = []
    for batch in filter(len, batches):
        doc_ids = batch["doc_id"].to_numpy()
        last_doc_start = int(np.searchsorted(doc_ids, doc_ids[-1]))
        if last_doc_start or (
            pending and pending[0]["doc_id"][0].as_py() != doc_ids[0]
        ):
            yield merge_batches([*pending, batch.slice(0, last_doc_start)])
            pending = []
        pending.append(batch.slice(last_doc_start))
    if pending:
        yield merge_batches(pending)


def _assemble_token_ids(
    model: Broadcast, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frequent_ids = frequent.value[1]
    sentinel = _get_cached_model(model).end
    for batch in slice_batches(batches, 1 << 19, "places"):
        packed, byte_offsets = unpack_binary(batch["places"])
        indices = (
            np.pad(packed.reshape(-1, _INDEX_BYTES), ((0, 0), (0, 4 - _INDEX_BYTES)))
            .view("<u4")
            .ravel()
        )
        flat_rare_ids, _ = unpack_binary(batch["rare_ids"], sentinel.dtype)
        rare_ids = pack_binary(
            flat_rare_ids, np.append(0, np.flatnonzero(flat_rare_ids == sentinel) + 1)
        )
        indices[indices == 0] = len(frequent_ids) + np.arange(len(rare_ids))
        ids, chunk_offsets = unpack_binary(
            pa.concat_arrays([frequent_ids, rare_ids]).take(indices), sentinel.dtype
        )
        doc_offsets = byte_offsets // _INDEX_BYTES
        id_lists = pa.ListArray.from_arrays(
            chunk_offsets[doc_offsets] - doc_offsets,
            ids[ids != sentinel].astype(np.int32),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})
