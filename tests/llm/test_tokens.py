"""Tests for encoders and token counts against the reference tokenizer libraries run on full texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.token_counts import count_tokens
from footfall.llm.tokenizing import BroadcastTokenizer, tokenizer_path
from footfall.llm.words import WordCache
from tests.llm.samples import (
    make_texts_df,
    make_edge_case_texts,
    prose,
    read_texts,
    rows,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
_TEXT_FRAGMENTS = [
    *"  \n\t\r\x0b.,'aeEs19é́▁漢😀\xa0İΣ\x00",
    "   ",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
    "</s>",
]


def load_reference_tokenizer(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_query_matches_reference_tokenizer(spark, folder):
    encode = load_reference_tokenizer(queries.COUNTING_TOKENIZER)
    counts = {
        doc_id: (len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in read_texts(folder).items()
    }
    actual = rows(
        queries.token_counts(spark, folder),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert actual == sorted(
        (doc_id, num_bytes, num_tokens, num_tokens > 4096)
        for doc_id, (num_bytes, num_tokens) in counts.items()
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(3000)
    ] + list(filter(None, make_edge_case_texts().values()))
    ids, offsets = (
        BroadcastTokenizer(spark, tokenizer_path(name)).load().encode(pa.array(texts))
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(load_reference_tokenizer(name), texts)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_are_exact_with_small_chunks(spark, name):
    rng = random.Random(1)
    texts = [
        prose(rng, 2000),
        prose(rng, 300) + " " + "=" * 150 + " " * 90 + prose(rng, 600),
        "a" * 3001,
        "ab" * 999,
        "漢😀" * 500,
    ]
    texts += [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(20, 600)))
        for _ in range(150)
    ]
    actual = rows(
        count_tokens(
            make_texts_df(spark, dict(enumerate(texts))),
            tokenizer_path(name),
            chunk_bytes=101,
            overlap_bytes=90,
        )
    )
    assert [num_tokens for _, _, num_tokens, _ in actual] == [
        len(ids) for ids in map(load_reference_tokenizer(name), texts)
    ]
    assert actual[0][3] > 10


def test_overlap_grows_when_chunk_boundaries_do_not_align(spark):
    name = queries.COUNTING_TOKENIZER
    text = prose(random.Random(2), 1000)
    [(_, num_bytes, num_tokens, num_chunks)] = rows(
        count_tokens(
            make_texts_df(spark, {1: text}),
            tokenizer_path(name),
            chunk_bytes=20,
            overlap_bytes=1,
        )
    )
    assert (
        num_tokens == len(load_reference_tokenizer(name)(text))
        and 1 < num_chunks < num_bytes / 40
    )


def test_word_cache_handles_hash_collisions_and_eviction():
    rng = random.Random(3)
    cache = WordCache(
        lambda words: pa.array([word[::-1] for word in words]),
        slot_bits=4,
        max_bytes=5000,
    )
    for _ in range(20):
        words = prose(rng, 100).encode().split()
        assert cache(pa.array(words)).to_pylist() == [word[::-1] for word in words]
