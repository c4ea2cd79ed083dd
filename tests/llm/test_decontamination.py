"""Tests for winnowing-based decontamination against a brute-force n-gram lookup."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import size

from footfall.llm import queries
from footfall.llm.decontamination import summarize_contamination, find_overlaps
from tests.llm import plain
from tests.llm.samples import make_texts_df, read_texts, rows


def test_query_matches_brute_force_lookup(spark, folder):
    benchmark_items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            plain.sha256(",".join(sorted(map(str, item_ids)))),
            is_contaminated,
        )
        for doc_id, num_words, num_matched, item_ids, is_contaminated in plain.contamination(
            read_texts(folder), benchmark_items
        )
    ]
    assert rows(queries.benchmark_contamination(spark, folder)) == expected


@pytest.mark.parametrize(
    "window, k, filter_bits", [(10, 7, 26), (10, 2, 6), (6, 6, 10)]
)
def test_repetitive_texts_with_tied_hashes_and_short_items(
    spark, window, k, filter_bits
):
    rng = random.Random(k)
    texts = {n: " ".join(rng.choices("aab", k=rng.randint(0, 60))) for n in range(300)}
    benchmark_items = [
        (n, " ".join(rng.choices("ab", k=rng.randint(5, 16)))) for n in range(12)
    ]
    overlaps = find_overlaps(
        make_texts_df(spark, texts),
        make_texts_df(spark, benchmark_items, "item_id"),
        window=window,
        k=k,
        filter_bits=filter_bits,
    )
    assert rows(summarize_contamination(overlaps)) == plain.contamination(
        texts, benchmark_items, window
    )


def test_extends_matches_to_full_spans_and_ignores_overlaps_shorter_than_window(spark):
    item_words = [f"w{n}" for n in range(40)]
    texts = {
        1: "x y "
        + ", ".join(item_words[3:31]).upper()
        + " z "
        + " ".join(item_words[:10]),
        2: " ".join(item_words[:9] + item_words[10:19]),
    }
    overlaps = find_overlaps(
        make_texts_df(spark, texts),
        make_texts_df(spark, {7: " ".join(item_words)}, "item_id"),
    )
    assert rows(overlaps.spans) == [(1, 7, 2, 30), (1, 7, 31, 41)]


def test_shared_passage_does_not_cross_join_documents_and_items(spark):
    instruction = " ".join(f"w{n}" for n in range(12))
    docs = make_texts_df(spark, {n: f"{instruction} document{n}" for n in range(1000)})
    overlaps = find_overlaps(
        docs,
        make_texts_df(
            spark, {n: f"{instruction} item{n}" for n in range(500)}, "item_id"
        ),
    )
    assert (overlaps.hits.count(), overlaps.windows.count()) == (3 * 1000, 4 * 500)
    assert set(
        rows(
            summarize_contamination(overlaps, n_items=size("items")), "n_hit", "n_items"
        )
    ) == {(12, 500)}
