"""Count tokens exactly by aligning overlapping chunks.

Long documents are split into overlapping chunks that are encoded in separate tasks. Near a chunk boundary, tokens
differ from those of the full text, so each chunk reports the offsets of its splice units within the overlaps. If
adjacent chunks share a unit, their encodings can provably be spliced there (see ``footfall.llm.tokenizing``), and
tokens past the splice point are not counted. Documents with an unaligned boundary are retried with a larger overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lead

from footfall.llm.arrays import slice_batches
from footfall.llm.corpus import prepare_corpus_for_udfs, python_job
from footfall.llm.tokenizing import BroadcastTokenizer, SpliceUnits
from footfall.runtime import materialize

_WIDENING_FACTOR = 8
_MAX_TEXT_LENGTH = (1 << 31) - 1

_ENCODED_SCHEMA = "doc_id long, n_bytes long, start long, tokens long, head map<long, long>, tail map<long, long>"
_ANCHOR_MAP_TYPE = pa.map_(pa.int64(), pa.int64())


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = 1 << 15,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Return each document's ``doc_id``, UTF-8 size ``n_bytes``, token count ``n_tokens`` and ``n_chunks`` spliced.

    ``n_tokens`` matches the tokenizer library's count for the full text with no special tokens added, regardless of
    ``chunk_bytes`` and ``overlap_bytes``. Null or empty text has 0 bytes and 0 tokens; see ``footfall.llm.corpus`` for
    other edge cases. Texts are not chunked if the tokenizer's encodings cannot be spliced.
    """
    if not 0 < overlap_bytes <= chunk_bytes:
        raise ValueError("overlap_bytes must be between 1 and chunk_bytes")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)
    overlap = overlap_bytes if tokenizer.load().spliceable else _MAX_TEXT_LENGTH
    texts = pending = prepare_corpus_for_udfs(docs, id_col, text_col)
    aligned_counts = []
    with python_job(docs.sparkSession) as persist_result:
        while True:
            stride = max(chunk_bytes, overlap)
            encode = partial(
                _encode_chunks, tokenizer=tokenizer, stride=stride, overlap=overlap
            )
            counts = materialize(
                _merge_chunk_counts(
                    _split_into_chunks(pending, stride, overlap).mapInArrow(
                        encode, _ENCODED_SCHEMA
                    )
                )
            )
            aligned_counts.append(counts.filter("aligned").drop("aligned"))
            unaligned = counts.filter("NOT aligned")
            if unaligned.isEmpty():
                return persist_result(reduce(DataFrame.unionByName, aligned_counts))
            pending = texts.filter(f"octet_length(text) > {stride + overlap}").join(
                unaligned, "doc_id", "left_semi"
            )
            overlap *= _WIDENING_FACTOR


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Emit a chunk of ``stride + overlap`` bytes every ``stride`` bytes. Single-chunk documents are not shuffled."""
    chunk_size = min(stride + overlap, _MAX_TEXT_LENGTH)
    with_size = texts.selectExpr(
        "doc_id", "bigint(octet_length(text)) AS n_bytes", "binary(text) AS text"
    )
    short_docs = with_size.filter(f"n_bytes <= {chunk_size}").selectExpr(
        "doc_id", "n_bytes", "0L AS start", "text"
    )
    chunks = (
        with_size.filter(f"n_bytes > {chunk_size}")
        .selectExpr(
            "*", f"explode(sequence(0L, n_bytes - {overlap} - 1, {stride}L)) AS start"
        )
        .selectExpr(
            "doc_id",
            "n_bytes",
            "start",
            f"substring(text, int(start + 1), {chunk_size}) AS text",
        )
    )
    return short_docs.unionByName(chunks.repartition("doc_id", "start"))


def _encode_chunks(
    batches: Iterator[pa.RecordBatch],
    tokenizer: BroadcastTokenizer,
    stride: int,
    overlap: int,
) -> Iterator[pa.RecordBatch]:
    """Count the tokens in each chunk and find the anchors in its overlaps with the previous and next chunks."""
    encoder = tokenizer.load()
    for batch in slice_batches(batches):
        is_full_doc = pc.equal(
            pc.binary_length(batch["text"]), batch["n_bytes"]
        ).to_numpy(zero_copy_only=False)
        token_counts = np.zeros(len(batch), np.int64)
        token_counts[is_full_doc] = np.diff(
            encoder.encode(batch["text"].filter(is_full_doc).cast(pa.string())).bounds
        )
        heads = [[]] * len(batch)
        tails = [[]] * len(batch)
        for i in np.flatnonzero(~is_full_doc):
            chunk = batch["text"][i].as_py()
            # A chunk may start mid-character, so skip any leading UTF-8 continuation bytes.
            skipped_bytes = len(chunk) - len(chunk.lstrip(bytes(range(0x80, 0xC0))))
            units = encoder.units(chunk.decode(errors="ignore"))
            token_counts[i] = units.tokens.max(initial=0)
            heads[i] = _find_anchors(units, -skipped_bytes, overlap, encoder.margin + 3)
            tails[i] = _find_anchors(
                units, stride - skipped_bytes, overlap, encoder.margin + 3
            )
        columns = {
            "tokens": token_counts,
            "head": pa.array(heads, _ANCHOR_MAP_TYPE),
            "tail": pa.array(tails, _ANCHOR_MAP_TYPE),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "n_bytes", "start")} | columns
        )


def _find_anchors(
    units: SpliceUnits, overlap_start: int, overlap: int, margin: int
) -> list[tuple[int, int]]:
    """Return (packed offsets, cumulative token count) for each unit at least ``margin`` bytes inside the overlap."""
    starts = units.starts - overlap_start
    ends = units.ends - overlap_start
    in_overlap = (starts >= margin) & (starts < ends) & (ends <= overlap - margin)
    span_keys, first_idx, counts = np.unique(
        (starts << 32 | ends)[in_overlap], return_index=True, return_counts=True
    )
    return list(
        zip(
            span_keys[counts == 1].tolist(),
            units.tokens[in_overlap][first_idx[counts == 1]].tolist(),
        )
    )


def _merge_chunk_counts(encoded_chunks: DataFrame) -> DataFrame:
    """Sum token counts per document, splicing adjacent chunks at their first shared anchor to avoid double counting."""
    next_head = lead("head").over(Window.partitionBy("doc_id").orderBy("start"))
    with_anchors = encoded_chunks.withColumn("next_head", next_head).withColumn(
        "anchor",
        expr("array_min(array_intersect(map_keys(tail), map_keys(next_head)))"),
    )
    return with_anchors.groupBy("doc_id", "n_bytes").agg(
        expr(
            "sum(if(next_head IS NULL, tokens, tail[anchor] - next_head[anchor])) AS n_tokens"
        ),
        expr("count(*) AS n_chunks"),
        expr("every(next_head IS NULL OR anchor IS NOT NULL) AS aligned"),
    )
