"""Tests for toxicity scoring on held-out labels and obfuscated insults. All abusive sentences are synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from footfall.llm import queries
from footfall.llm.sentences import OVERLAP, PASSAGE, split_sentences
from footfall.llm.string_kernel import (
    DECAY,
    SUBSEQUENCE_LENGTH,
    WORD_WEIGHT,
    Landmarks,
    StringSlices,
)
from footfall.llm.toxicity import POOLING_NORM_ORDER, score_toxicity, train_toxicity
from tests.llm import plain
from tests.llm.samples import make_texts_df, prose, read_texts, rows

INSULTS = ["blockhead", "imbecile", "dimwit", "numbskull"]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    texts = {
        n: f"{prose(rng, 5)} {rng.choice(INSULTS) * (n % 4 == 0)} {prose(rng, 5)}".replace(
            ".", ""
        )
        for n in range(400)
    }
    return make_texts_df(spark, texts), spark.range(400).selectExpr(
        "id AS doc_id", "int(id % 4 = 0) AS toxic"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled, landmarks=96)


@cache
def subsequences(text):
    weights = Counter()
    for indices in combinations(range(len(text)), SUBSEQUENCE_LENGTH):
        weights["".join(text[i] for i in indices)] += DECAY ** (
            indices[-1] - indices[0] + 1 - SUBSEQUENCE_LENGTH
        )
    return weights


def compute_reference_kernel(sentence, windows, words):
    weights = subsequences(sentence)
    window_scores = [
        sum(weight * weights[key] for key, weight in subsequences(window).items())
        for window in windows
    ]
    return window_scores + [
        WORD_WEIGHT**2 * sentence.split(" ")[1:-1].count(word.strip()) for word in words
    ]


def get_predictions(spark, model, texts):
    scored_df = score_toxicity(make_texts_df(spark, dict(enumerate(texts))), model)
    return [predicted for _, predicted in rows(scored_df, "doc_id", "predicted")]


def get_sentence_texts(*texts):
    sentences, doc_indices = split_sentences(pa.array(texts, pa.string()))
    return [
        (doc_index, sentences.spelled(i)) for i, doc_index in enumerate(doc_indices)
    ]


def test_every_document_gets_a_score(spark, folder):
    actual = rows(queries.toxicity_scores(spark, folder))
    assert [row[:2] for row in actual] == [
        (doc_id, plain.assign_fold(doc_id) == 0)
        for doc_id in sorted(read_texts(folder))
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in actual
    )


def test_held_out_auc_and_accuracy_exceed_thresholds(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }
    held_out = [
        (labels[row[0]], *row[2:])
        for row in rows(queries.toxicity_scores(spark, folder))
        if row[1] and row[0] in labels
    ]
    toxic_scores, clean_scores = (
        [score for label, score, _ in held_out if label == target] for target in (1, 0)
    )
    assert np.mean(np.subtract.outer(toxic_scores, clean_scores) > 0) > 0.9
    assert np.mean([label == predicted for label, _, predicted in held_out]) > 0.97


def test_held_out_labels_do_not_leak_into_training(labelled):
    docs_df, labels_df = labelled
    flipped_df = labels_df.withColumn(
        "toxic", when(queries.in_fold(0), 1 - col("toxic")).otherwise(col("toxic"))
    )
    assert rows(queries.train_and_score_toxicity(docs_df, labels_df)) == rows(
        queries.train_and_score_toxicity(docs_df, flipped_df)
    )


def test_detects_obfuscated_insults_at_any_position(spark, model):
    rng = random.Random(1)
    obfuscated = [
        "DIMWIT",
        "d i m w i t",
        "i.m.b.e.c.i.l.e",
        "block*head",
        "numbskuull",
        "blockxhead",
        "imbe\u200bcile",
    ]
    toxic = [f"{prose(rng, 6)} {word} {prose(rng, 6)}" for word in obfuscated] + [
        f"{prose(rng, 50_000)} dimwit"
    ]
    clean = [prose(rng, word_count) for word_count in (1, 10, 100, 50_000)] + [
        "",
        None,
        "a dim light",
        "the head of the block",
    ]
    assert get_predictions(spark, model, toxic + clean) == [1] * len(toxic) + [0] * len(
        clean
    )


def test_detects_insults_split_or_embedded_in_other_words(spark, model):
    embedded = [f"{'z' * offset}imbecile{'z' * 200}" for offset in range(PASSAGE + 10)]
    texts = ["imbe cile", "imbe/cile", "youimbecileyou", "numb, skull", *embedded]
    assert get_predictions(spark, model, texts) == [1] * len(texts)


def test_multi_megabyte_text_is_not_truncated(spark, model):
    text = prose(random.Random(2), 500_000)
    assert get_predictions(spark, model, [text, f"{text} dimwit"]) == [0, 1]


def test_word_order_affects_predictions(spark):
    rng = random.Random(3)
    phrases = ["you are good not trash", "you are trash not good"]
    texts = {n: f"{prose(rng, 9)} {phrases[n % 2]} {prose(rng, 9)}" for n in range(200)}
    labels_df = spark.range(200).selectExpr("id AS doc_id", "id % 2 AS toxic")
    assert get_predictions(
        spark, train_toxicity(make_texts_df(spark, texts), labels_df), phrases
    ) == [0, 1]


def test_scores_match_brute_force_reference(spark, model):
    texts = [
        [],
        ["bace dro"],
        ["you dimwit"],
        ["you dimwit"] * 5,
        ["imbe cile", "a dim light", "numbskuull", "hen jo"],
    ]
    expected = []
    for sentences in texts:
        sentence_scores = [
            np.dot(
                compute_reference_kernel(f" {s} ", model.windows, model.words),
                model.coefficients,
            )
            for s in sentences
        ]
        pooled_score = sum(
            max(score, 0) ** POOLING_NORM_ORDER for score in sentence_scores
        ) ** (0.5 / POOLING_NORM_ORDER)
        expected.append(1 / (1 + np.exp(-model.slope * pooled_score - model.intercept)))
    scored_df = score_toxicity(
        make_texts_df(
            spark, {n: ". ".join(sentences) for n, sentences in enumerate(texts)}
        ),
        model,
    )
    assert [score for _, score in rows(scored_df, "doc_id", "score")] == pytest.approx(
        expected, abs=1e-5
    )


def test_split_sentences_normalizes_obfuscated_text():
    assert get_sentence_texts("A b c, Grö*ße! x.y.z. ab\ncd", "", "?!", "漢字") == [
        (0, " abc größe "),
        (0, " xyz "),
        (0, " ab "),
        (0, " cd "),
        (3, " 漢字 "),
    ]
    assert get_sentence_texts() == get_sentence_texts("", "...") == []


def test_overlapping_passages_cover_long_sentence():
    text = prose(random.Random(4), 300).replace(".", "")
    first, *rest = (passage for _, passage in get_sentence_texts(text))
    assert first + "".join(passage[OVERLAP:] for passage in rest) == f" {text} "


def test_model_trained_without_toxic_examples_predicts_no_positives(labelled):
    docs_df, labels_df = labelled
    assert (
        score_toxicity(docs_df, train_toxicity(docs_df, labels_df.filter("toxic = 0")))
        .filter("predicted = 1")
        .isEmpty()
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    rng = random.Random(5)
    windows = ["banana", "bananna", " nab a", "aaaaaa", "größe ", "漢字a字漢b"]
    words = [" nab ", " a "]
    texts = ["", "a", " a a nab ", "b1234a5678nana", "größße ", "漢字a字字漢b"]
    texts += ["".join(rng.choices("abn ", k=rng.randint(0, 16))) for _ in range(60)]
    expected = np.array(
        [compute_reference_kernel(text, windows, words) for text in texts]
    )
    landmarks = Landmarks(windows, words)
    assert landmarks.kernel(StringSlices.of(texts)) == pytest.approx(
        expected, rel=1e-5, abs=1e-7
    )
    coefficients = np.linspace(-1, 2, expected.shape[1])
    assert landmarks.apply(StringSlices.of(texts), coefficients) == pytest.approx(
        expected @ coefficients, abs=1e-4
    )


def test_nystrom_features_reproduce_the_kernel_between_landmarks():
    windows = ["banana", "bananna", "ananas", "banana"]
    landmarks = Landmarks(windows)
    features = landmarks.kernel(StringSlices.of(windows)) @ landmarks.projection()
    expected = [compute_reference_kernel(window, windows, []) for window in windows]
    assert features @ features.T == pytest.approx(np.array(expected), abs=1e-4)
