"""Detect personally identifiable information (PII) using weak supervision, without labelled examples.

Patterns generate candidates (``footfall.llm.pii_candidates``), on which regex, gazetteer and context labelers vote
(``footfall.llm.pii_labelers``). Expectation-maximisation estimates each labeler's accuracy from their agreement, which
converts the votes on a candidate into a probability. A logistic span classifier is then trained on these soft labels.
It also uses the candidate's kind, length and neighbouring characters as features, and makes the final prediction.

All features are low-cardinality. Spark counts every feature combination over the whole corpus, and both models are
fitted on those counts, so they train on all candidates in bounded memory. Raw PII values are never stored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    exp,
    expr,
    get,
    lit,
    transform,
    when,
)

from footfall.llm.arrays import slice_batches
from footfall.llm.corpus import prepare_corpus_for_udfs, python_job
from footfall.llm.linear import fit_logistic, sigmoid
from footfall.llm.pii_candidates import KINDS, find_candidates
from footfall.llm.pii_labelers import LABELERS
from footfall.runtime import materialize

# Probability that a candidate is PII when every labeler abstains.
PRIOR = 0.25

# A candidate's left context, matched against the reversed text: as many whole words as the longest labeler rule spans,
# or a single word character if one directly precedes the candidate.
_CONTEXT = re.compile(r"\w|(?:\W++\w*+){0,4}")
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "valid": pa.bool_(),
            "base": pa.bool_(),
            "before": pa.string(),
            "value": pa.string(),
            "after": pa.string(),
        }
    )
)
# Number of possible values per feature. Votes are shifted to 0, 1 or 2.
_FEATURE_CARDINALITIES = {"kind_no": len(KINDS), "length": 4, "left": 4, "right": 4} | {
    labeler.name: 3 for labeler in LABELERS
}


class PiiFindings(NamedTuple):
    """``documents`` has one row per ``doc_id`` with its ``spans``, sorted by start and then in ``KINDS`` order. A span
    has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``base`` and the classifier's ``probability``.
    ``accuracies`` maps each (kind, labeler name) pair to its estimated accuracy."""

    documents: DataFrame
    accuracies: dict[tuple[str, str], float]


def detect_pii(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.5,
) -> PiiFindings:
    """Return all base spans, plus any other candidates with a probability of at least ``threshold``.

    A null or empty text has no spans; see ``footfall.llm.corpus`` for other edge cases.
    """
    fields = "start long, end long, kind string, valid boolean, base boolean, before string, value string, after string"
    raw_candidates = prepare_corpus_for_udfs(docs, id_col, text_col).mapInArrow(
        _generate_candidates, f"doc_id long, found array<struct<{fields}>>"
    )
    with python_job(docs.sparkSession) as persist_result:
        candidates = materialize(
            _describe(raw_candidates.selectExpr("doc_id", "inline_outer(found)"))
        )
        combinations = (
            candidates.filter("kind IS NOT NULL")
            .groupBy(*_FEATURE_CARDINALITIES)
            .count()
            .toArrow()
        )
        combinations = combinations.sort_by(
            [(name, "ascending") for name in _FEATURE_CARDINALITIES]
        )
        counts = combinations["count"].to_numpy()
        votes = np.stack(
            [combinations[labeler.name].to_numpy() - 1 for labeler in LABELERS], axis=1
        )
        accuracies, soft_labels = {}, np.zeros(len(counts))
        # Estimate per kind: a labeler has a separate rule for each kind, so its accuracy can vary between them.
        for kind_index, kind in enumerate(KINDS):
            mask = combinations["kind_no"].to_numpy() == kind_index
            estimates, soft_labels[mask] = estimate_accuracies(
                votes[mask], counts[mask], [labeler.accuracy for labeler in LABELERS]
            )
            accuracies |= {
                (kind, labeler.name): float(accuracy)
                for labeler, accuracy in zip(LABELERS, estimates)
            }

        scored = candidates.withColumn(
            "probability", _fit_span_classifier(combinations, soft_labels, counts)
        )
        span_sql = f"if(base OR probability >= {threshold}, struct(start, kind_no, end, kind, base, probability), NULL)"
        spans = transform(
            expr(f"sort_array(collect_list({span_sql}))"),
            lambda span: span.dropFields("kind_no"),
        )
        documents = persist_result(scored.groupBy("doc_id").agg(spans.alias("spans")))
    return PiiFindings(documents, accuracies)


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    prior_accuracies: Sequence[float],
    prior: float = PRIOR,
    trust: float = 0.05,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the PII probability of each row of ``votes`` by expectation-maximisation.

    Labeler errors are assumed to be independent. ``prior_accuracies`` are weighted by a pseudo-count of 20 plus a
    fraction ``trust`` of all candidates. This resolves what agreement alone cannot: which is right when only two vote.

    Accuracies are estimated with a class prior of 0.5, so that only agreement matters. Using ``prior`` would
    underestimate the accuracy of labelers that agree whenever most of their candidates are true PII.
    """

    def compute_posterior(class_prior: float) -> np.ndarray:
        return sigmoid(
            np.log(class_prior / (1 - class_prior))
            + votes @ np.log(accuracies / (1 - accuracies))
        )

    accuracies = prior_accuracies = np.asarray(prior_accuracies)
    pseudo_count = 20 + trust * counts.sum()
    for _ in range(200):
        pii_probs = compute_posterior(0.5)
        correct_votes = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        previous, accuracies = accuracies, (
            correct_votes + pseudo_count * prior_accuracies
        ) / (counts @ (votes != 0) + pseudo_count)
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return accuracies, compute_posterior(prior)


def _generate_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def extract_with_context(text: str) -> Iterator[tuple]:
        reversed_text = text[::-1]
        for start, end, *rest in find_candidates(text):
            left_context = _CONTEXT.match(reversed_text, len(text) - start)[0][::-1]
            yield start, end, *rest, left_context, text[start:end], text[end : end + 1]

    for batch in slice_batches(batches):
        candidates = pa.array(
            [list(extract_with_context(text)) for text in batch["text"].to_pylist()],
            _CANDIDATES_TYPE,
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "found": candidates})


def _describe(candidates: DataFrame) -> DataFrame:
    """Replace each candidate's text with its features. A document without candidates keeps one row with a null kind."""

    def classify_character(character: Column) -> Column:
        is_blank, is_word_char, is_quote = (
            character.rlike(pattern) for pattern in (r"^\s?$", r"(?U)\w", r"[\"']")
        )
        return when(is_blank, 0).when(is_word_char, 1).when(is_quote, 2).otherwise(3)

    return candidates.select(
        "doc_id",
        "kind",
        "start",
        "end",
        "base",
        (array_position(lit(list(KINDS)), col("kind")) - 1)
        .cast("int")
        .alias("kind_no"),
        expr("int(least((end - start) div 12, 3)) AS length"),
        classify_character(expr("right(before, 1)")).alias("left"),
        classify_character(col("after")).alias("right"),
        *((labeler.vote() + 1).alias(labeler.name) for labeler in LABELERS),
    )


def _fit_span_classifier(
    combinations: pa.Table, soft_labels: np.ndarray, counts: np.ndarray
) -> Column:
    """Fit a logistic regression on the features and return its predicted probability as a column expression.

    Feature combinations are weighted by the square root of their count, so frequent kinds do not dominate rare ones.
    """
    one_hot = np.hstack(
        [
            np.eye(cardinality)[combinations[name].to_numpy()]
            for name, cardinality in _FEATURE_CARDINALITIES.items()
        ]
    )
    coefficients = fit_logistic(one_hot, soft_labels, np.sqrt(counts), penalty=1e-3)
    feature_coefs = np.split(
        coefficients, np.cumsum(list(_FEATURE_CARDINALITIES.values()))[:-1]
    )
    log_odds = sum(
        get(lit(coefs.tolist()), col(name))
        for name, coefs in zip(_FEATURE_CARDINALITIES, feature_coefs)
    )
    return 1 / (1 + exp(-log_odds))
