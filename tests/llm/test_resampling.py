"""Tests for importance resampling over deduplicated lines against a reference that counts n-grams in full texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from footfall.llm import queries
from footfall.llm.resampling import HashedNgramFeatures, importance_weights, resample
from tests.llm.samples import (
    make_texts_df,
    make_edge_case_texts,
    prose,
    read_texts,
    rows,
)


def compute_reference_weights(texts, target, features):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        sizes = range(features.shortest, features.longest + 1)
        ngrams = (
            words[start : start + size]
            for size in sizes
            for start in range(len(words) - size + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % features.buckets for ngram in ngrams]

    buckets_by_doc = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    raw_counts = Counter(
        bucket for buckets in buckets_by_doc.values() for bucket in buckets
    )
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    return sorted(
        (
            doc_id,
            len(tokenize(texts[doc_id])),
            len(buckets),
            log_ratio,
            log_ratio // max(len(buckets), 1),
        )
        for doc_id, buckets in buckets_by_doc.items()
        for log_ratio in [sum(map(log_ratios.get, buckets))]
    )


def gumbel_noise(seed, doc_id):
    uniform = (
        int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
    ) / 2**32
    return math.floor(-1000 * math.log(-math.log(uniform)))


def test_query_matches_reference(spark, folder):
    target = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    weights = compute_reference_weights(
        read_texts(folder), target, HashedNgramFeatures(1, 1)
    )
    scored = [
        (doc_id, size, weight, weight + gumbel_noise(2024, doc_id))
        for doc_id, _, size, _, weight in weights
    ]
    eligible = sorted(
        (-score, doc_id) for doc_id, size, _, score in scored if size >= 20
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(eligible[: len(eligible) // 10], start=1)
    }
    assert rows(queries.importance_sample(spark, folder)) == [
        (*row, ranks.get(row[0])) for row in scored
    ]


@pytest.mark.parametrize(
    ("features", "popular_lines"),
    [
        (HashedNgramFeatures(1, 2), 0),
        (HashedNgramFeatures(1, 4, 97), 10),
        (HashedNgramFeatures(3, 3, 1 << 17), 1000),
    ],
)
def test_ngrams_span_short_blank_and_repeated_lines(spark, features, popular_lines):
    rng = random.Random(0)
    lines = [
        "",
        "--",
        "one",
        "Two words\r",
        *(prose(rng, size) for size in range(1, 12)),
    ]
    texts = make_edge_case_texts() | {
        doc_id: "\n".join(rng.choices(lines, k=rng.randrange(9)))
        for doc_id in range(100, 300)
    }
    target = [
        None,
        "",
        *[texts[101]] * 2,
        *(texts[doc_id] for doc_id in range(110, 130)),
    ]
    docs_df = make_texts_df(spark, texts, "key", "line")
    target_df = make_texts_df(spark, [(None, text) for text in target], "text", "gain")
    weights_df = importance_weights(
        docs_df, target_df, features, "key", "line", "gain", popular_lines
    )
    assert rows(weights_df) == compute_reference_weights(texts, target, features)


def test_large_text_is_not_truncated_and_empty_target_is_uniform(spark):
    texts = {
        1: prose(random.Random(1), 300_000) + "\nthe same line" * 50_000,
        2: "the same line",
    }
    assert rows(
        importance_weights(make_texts_df(spark, texts), make_texts_df(spark, {}))
    ) == compute_reference_weights(texts, [], HashedNgramFeatures())


def test_resample_prefers_texts_similar_to_target(spark):
    rng = random.Random(2)
    math_texts = [
        " ".join(rng.choices("one two three plus minus equals".split(), k=40))
        for _ in range(400)
    ]
    texts = dict(enumerate(math_texts[:30] + [prose(rng, 40) for _ in range(270)]))
    weights_df = importance_weights(
        make_texts_df(spark, texts),
        make_texts_df(spark, enumerate(math_texts[30:])),
        HashedNgramFeatures(buckets=500),
    )
    sampled = rows(
        resample(weights_df, percent=10, seed=1).filter("rank IS NOT NULL"), "doc_id"
    )
    assert len(sampled) == 30 and sum(doc_id < 30 for (doc_id,) in sampled) >= 24


def test_resample_breaks_ties_by_lowest_id_and_excludes_short_texts(spark):
    tied_rows = [
        (doc_id, doc_id, doc_id, 0, -gumbel_noise(5, doc_id)) for doc_id in range(9)
    ]
    weights_df = spark.createDataFrame(
        tied_rows, "doc_id long, n_words long, n_features long, gain long, weight long"
    )
    sampled_df = resample(weights_df, percent=50, seed=5, min_words=2)
    assert rows(sampled_df, "doc_id", "score", "rank") == [
        (n, 0, n - 1 if 2 <= n <= 4 else None) for n in range(9)
    ]
