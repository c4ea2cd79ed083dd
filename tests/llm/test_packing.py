"""Tests that sequence packing places every token exactly once and matches naive best-fit bin packing."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict
from posixpath import dirname

import pyarrow.parquet as pq
import pytest

from footfall.llm import queries
from footfall.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from footfall.llm.tokenizing import tokenizer_path
from tests.llm.samples import make_texts_df, prose, read_texts, rows
from tests.llm.test_tokens import load_reference_tokenizer


def test_query_packs_every_token_once(spark, folder):
    encode = load_reference_tokenizer(queries.PACKING_TOKENIZER)
    actual = rows(queries.packed_sequences(spark, folder))
    expected = []
    for doc_id, text in sorted(read_texts(folder).items()):
        ids = [*encode(text or ""), queries.END_ID]
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece),
                    zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
                    len(ids),
                )
            )
    assert [row[:5] for row in actual] == expected

    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (row[5], row[6], row[2]) for row in actual
    ):
        assert offset == sequence_lengths[sequence_id] <= 4096 - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 4096 * 1.01 + 2


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_best_fit_selects_bin_with_smallest_sufficient_capacity(window):
    lengths = random.Random(window).choices(range(1, window + 1), k=500)
    remaining_capacities = []
    for length, bin_index, offset in zip(lengths, *pack_best_fit(lengths, window)):
        best_capacity = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=None,
        )
        if best_capacity is None:
            remaining_capacities.append(window)
        assert (
            remaining_capacities[bin_index]
            == (best_capacity or window)
            == window - offset
        )
        remaining_capacities[bin_index] -= length


def test_rejects_piece_longer_than_window():
    with pytest.raises(ValueError):
        pack_best_fit([9], 8)


def test_documents_round_trip_through_sharded_packing(spark):
    rng = random.Random(0)
    tokenizer_name = queries.PACKING_TOKENIZER
    pad_id = 49407
    texts = {doc_id: prose(rng, rng.randint(0, 60)) for doc_id in range(300)}
    pieces_df = tokenize_and_split(
        make_texts_df(spark, texts), tokenizer_path(tokenizer_name), end_id=2, window=64
    )
    packed_df = pack_pieces(pieces_df, window=64, shard_pieces=100)
    assert rows(packed_df) == rows(
        pack_pieces(pieces_df.repartition(5), window=64, shard_pieces=100)
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id, window=64).collect()
    }
    restored = defaultdict(list)
    encode = load_reference_tokenizer(tokenizer_name)
    for doc_id, _, sequence_id, offset, length in rows(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        restored[doc_id] += sequences[sequence_id].input_ids[offset : offset + length]
    assert restored == {doc_id: [*encode(text), 2] for doc_id, text in texts.items()}
    for row in sequences.values():
        num_tokens = sum(row.lengths)
        assert row.input_ids[num_tokens:] == [pad_id] * (
            0 if num_tokens.bit_count() == 1 else 64 - num_tokens
        )


def test_pieces_are_written_in_batches_with_zstd_compression(spark):
    pieces_df = spark.range(400).selectExpr(
        "id AS doc_id", "0L AS start", "id % 9 + 1 AS length", "-id AS carried"
    )
    packed_df = pack_pieces(pieces_df, window=16, shard_pieces=100)
    rows_per_dir = Counter()
    assert rows(packed_df, *pieces_df.columns) == rows(pieces_df)
    for file in packed_df.inputFiles():
        footer = pq.read_metadata(file)
        rows_per_dir[dirname(file)] += footer.num_rows
        assert (
            not footer.num_rows or footer.row_group(0).column(0).compression == "ZSTD"
        )
    assert max(rows_per_dir.values()) < 150
