"""Tests for the corpus pipeline using injected test documents. The toxic texts are synthetic."""

from __future__ import annotations

import random
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from footfall.llm.packing import assemble_sequences
from footfall.llm.queries import END_ID, PACKING_TOKENIZER
from footfall.llm.tokenizing import tokenizer_path
from footfall.runtime import materialize
from tests.llm.samples import (
    apply_random_edits,
    make_texts_df,
    prose,
    read_texts,
    rows,
    write_corpus,
)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {doc_id: prose(rng, 150) for doc_id in range(150)}
    benchmark_text = prose(rng, 20)
    dropped_by_stage = [
        {
            doc_id: f"{prose(rng, 40)} blockhead. {prose(rng, 40)} dimwit"
            for doc_id in range(200, 240)
        },
        {300: clean_texts[1], 301: clean_texts[2].replace(" ", " \n")},
        {
            400: apply_random_edits(rng, clean_texts[3], 1),
            401: clean_texts[4] + " and more",
        },
        {500: f"{prose(rng, 90)} {benchmark_text} {prose(rng, 20)}"},
    ]
    texts = clean_texts | {
        doc_id: text for dropped in dropped_by_stage for doc_id, text in dropped.items()
    }
    labels = [(doc_id, 0) for doc_id in range(100)] + [
        (doc_id, 1) for doc_id in range(200, 230)
    ]
    folder = write_corpus(tmp_path, list(texts.items()), [(1, benchmark_text)], labels)

    docs_df = original_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), dropped in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs_df = materialize(stage(spark, docs_df, folder))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped
        }
        assert docs_df.columns == original_df.columns
        assert dict(rows(docs_df, "doc_id", "text")) == texts
    assert {
        doc_id
        for (doc_id,) in rows(
            corpus_pipeline.STAGES[-1][1](spark, docs_df, folder), "doc_id"
        )
    } == set(clean_texts)


def test_packing_stage_preserves_all_tokens(spark, tmp_path):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    texts = dict(enumerate(prose(rng, num_words) for num_words in (3, 200, 6000)))
    expected = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        for doc_id, text in texts.items()
    }
    packed_df = corpus_pipeline.STAGES[-1][1](
        spark, make_texts_df(spark, texts), str(tmp_path)
    )
    assert all(
        zlib.crc32(ids) == checksum
        for ids, checksum in rows(packed_df, "ids", "ids_crc32")
    )

    sequences = dict(
        rows(assemble_sequences(packed_df, pad_id=0), "sequence_id", "input_ids")
    )
    actual = {doc_id: [] for doc_id in texts}
    for doc_id, _, sequence_id, offset, length in rows(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        actual[doc_id] += sequences[sequence_id][offset : offset + length]
    assert actual == expected


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    texts = read_texts(folder)
    output_texts = [
        texts[doc_id] or ""
        for (doc_id,) in rows(
            corpus_pipeline.run(spark, folder).filter("start = 0"), "doc_id"
        )
    ]
    assert len(output_texts) == len(set(output_texts)) and ("" in output_texts) == bool(
        texts
    )
