"""Tests for chunk-table encoding and for decoding, against the SentencePiece library run on full texts."""

from __future__ import annotations

import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from footfall.llm import queries
from footfall.llm.arrays import unpack_binary
from footfall.llm.sentence_pieces import PieceModel, decode_ids, encode_texts
from footfall.llm.tokenizing import tokenizer_path
from tests.llm.samples import (
    make_texts_df,
    make_edge_case_texts,
    prose,
    read_texts,
    rows,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(Path(path).read_bytes())


def encode_with_library(processor, texts):
    return sorted(
        (doc_id, processor.encode(text or "")) for doc_id, text in texts.items()
    )


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_query_matches_sentencepiece(spark, folder, library):
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in encode_with_library(library, read_texts(folder))
    ]
    assert rows(queries.piece_round_trip(spark, folder)) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_token_ids_are_independent_of_broadcast_size(
    spark, path, library, broadcast_bytes
):
    texts = make_edge_case_texts()
    docs_df = make_texts_df(spark, texts, "chunk", "ids")
    assert rows(
        encode_texts(docs_df, path, "chunk", "ids", broadcast_bytes)
    ) == encode_with_library(library, texts)


def test_large_text_round_trips(spark, path, library):
    text = prose(random.Random(0), 400_000)
    assert rows(
        decode_ids(encode_texts(make_texts_df(spark, {1: text}), path), path)
    ) == [(1, library.encode(text), text)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("  ▁▁\t\nthe.1é漢\x00<s>") | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding(model, library, texts):
    chunks, chunk_offsets = model.chunks(pa.array(texts))
    ids, id_offsets = unpack_binary(model.segment(chunks), model.end.dtype)
    assert [
        token_ids[token_ids != model.end].tolist()
        for token_ids in np.split(ids, id_offsets[chunk_offsets[1:-1]])
    ] == library.encode(texts)


def test_supports_model_that_removes_extra_whitespace(spark, path, tmp_path):
    # Synthetic model: the appended bytes disable add_dummy_prefix and enable remove_extra_whitespaces.
    (tmp_path / "tidy.model").write_bytes(
        Path(path).read_bytes() + bytes.fromhex("1a04 1800 2001")
    )
    processor = SentencePieceProcessor(model_file=str(tmp_path / "tidy.model"))
    assert processor.normalize(" a  b ") == "a▁b"
    encoded_df = encode_texts(
        make_texts_df(spark, make_edge_case_texts()), str(tmp_path / "tidy.model")
    )
    assert rows(encoded_df) == encode_with_library(processor, make_edge_case_texts())


def test_texts_are_not_chunked_when_a_piece_spans_words(spark, path, model, tmp_path):
    # Synthetic model: one piece is replaced by a two-word piece of the same byte length.
    model_proto = (
        Path(path)
        .read_bytes()
        .replace("\x0b▁children\x15".encode(), "\x0b▁of▁the\x15".encode())
    )
    (tmp_path / "crossing.model").write_bytes(model_proto)
    processor = SentencePieceProcessor(model_proto=model_proto)
    texts = {1: "one of the two", 2: "of the", 3: "of the"}
    assert (
        model.by_word
        and not PieceModel(model_proto).by_word
        and len(processor.encode("of the")) == 1
    )
    assert rows(
        encode_texts(make_texts_df(spark, texts), str(tmp_path / "crossing.model"))
    ) == encode_with_library(processor, texts)


def test_batched_decoding_matches_sentencepiece(model, library, monkeypatch):
    monkeypatch.setattr("footfall.llm.sentence_pieces._DECODED_AT_ONCE", 2)
    for ids in np.random.default_rng(0).integers(0, 400, (300, 30)):
        assert model.decode(ids) == library.decode(ids.tolist())


def test_decode_handles_null_empty_special_and_invalid_ids(spark, path):
    input_rows = [
        (1, None),
        (2, []),
        (3, [1, 2]),
        (4, [None]),
        (5, [-1]),
        (6, [32_000]),
    ]
    decoded_df = decode_ids(
        spark.createDataFrame(input_rows, "text long, doc_id array<int>"),
        path,
        "text",
        "doc_id",
    )
    assert rows(decoded_df, "doc_id", "text") == [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, None),
        (5, None),
        (6, None),
    ]
