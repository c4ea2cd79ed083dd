"""Tests for PII detection. All names, numbers and credentials here are synthetic."""

from __future__ import annotations

import random
import time
from collections import Counter
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.pii import estimate_accuracies, detect_pii
from footfall.llm.pii_candidates import BASE_KINDS, find_candidates
from tests.llm import plain
from tests.llm.samples import make_texts_df, prose, read_texts, rows

PII_EXAMPLES = {
    "Please write to Dr. {} about it.": ("name", "Quilla Varnabel"),
    "We met {} on the way.": ("name", "Maria Tollivane"),
    "Her phone is {} at work.": ("phone", "(555) 010-4477"),
    "His SSN: {}.": ("ssn", "219-09-9999"),
    "Pay into account {} today.": ("iban", "GB82 WEST 1234 5698 7654 32"),
    'The setting token = "{}" leaked.': (
        "secret",
        "0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c",
    ),
    "She lives at {}, upstairs.": ("address", "12 Quillmere Street"),
    "Somebody pasted {} in the chat.": ("secret", "AKIA" + "MADEUP0KEY1234XY"),
    f"password{' ' * 80}= {{}}": ("secret", "made-up-" + "xQzw" * 20 + "7"),
}
NON_PII_TEXTS = [
    "The Great Barrier lies off the North Coast.",
    "It counted 4390698575873171 grains.",
    "Order 555-010-4477 has shipped.",
    "Use version 300.2.11.4 or later.",
    'commit: 0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c and href="docs/guide/chapter-2/setup-notes"',
]


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def test_query_reports_every_base_span(spark, folder):
    texts = read_texts(folder)
    actual = rows(queries.personal_data(spark, folder))
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, *counts, digest, spans in actual:
        base_spans = plain.base_spans(texts[doc_id])
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        ]
        assert digest == plain.sha256(format_spans(base_spans))
        assert format_spans(base_spans) == ",".join(
            span for span in spans.split(",") if span.startswith(BASE_KINDS)
        )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"@@..  -+()_aé019", "25", "256", "4111", "1111", "x.y", "1.2.", "+49 30 "]
        ),
        max_size=30,
    )
)
def test_base_spans_match_reference_patterns(parts):
    text = "".join(parts)
    actual = [
        (candidate.kind, candidate.start, candidate.end)
        for candidate in find_candidates(text)
        if candidate.base
    ]
    assert sorted(actual) == sorted(plain.base_spans(text))


def test_adversarial_inputs_take_linear_time():
    start = time.process_time()
    for fragment in ("a", "1", "1 ", "1.", "a@", "@a.", "+1 ", "=a", "Aa ", "=-"):
        find_candidates(fragment * 60_000 + "@")
    assert time.process_time() - start < 20


def test_classifier_detects_pii_without_false_positives(spark):
    texts = [
        template.format(value) for template, (_, value) in PII_EXAMPLES.items()
    ] + NON_PII_TEXTS
    findings = detect_pii(make_texts_df(spark, dict(enumerate(texts))))
    actual = [
        [(span.kind, texts[doc_id][span.start : span.end]) for span in spans]
        for doc_id, spans in rows(findings.documents)
    ]
    assert actual == [[span] for span in PII_EXAMPLES.values()] + [[]] * len(
        NON_PII_TEXTS
    )
    assert all(0.5 < accuracy < 1 for accuracy in findings.accuracies.values())


def test_classifier_precision_and_recall_per_pii_kind(spark):
    rng = random.Random(0)

    def random_string(alphabet, size):
        return "".join(rng.choices(alphabet, k=size))

    def random_iban():
        account = random_string(digits, 18)
        return f"DE{98 - int(account + '131400') % 97:02}{account}"

    def random_name():
        return random_string(["bra", "quil", "tor", "ven"], 3).title()

    generators = [
        (
            "secret",
            "see {} here",
            lambda: "AKIA" + random_string(ascii_uppercase + "234567", 16),
        ),
        (
            "secret",
            "Authorization: Bearer {}",
            lambda: rng.choice(["ghp_", ""])
            + random_string(ascii_letters + digits, 36),
        ),
        (
            "name",
            "then {} met us",
            lambda: rng.choice(["Wei Zhang", "Mohammed Khan", "Priya Patel"]),
        ),
        (
            "name",
            "ask {} first",
            lambda: rng.choice([f"{random_name()} Nguyen", f"Olga {random_name()}"]),
        ),
        ("name", "dear {}, hello", lambda: f"{random_name()} {random_name()}"),
        (
            "phone",
            "call {} now",
            lambda: f"({random_string(digits, 3)}) {random_string(digits, 3)}-{random_string(digits, 4)}",
        ),
        (
            "ssn",
            "filed as {}",
            lambda: f"{rng.randint(100, 600)}-{rng.randint(10, 99)}-{rng.randint(1000, 9999)}",
        ),
        ("iban", "send it to {}", random_iban),
        (
            "address",
            "meet at {}",
            lambda: f"{rng.randint(1, 999)} {random_name()} {rng.choice(['Road', 'Avenue'])}",
        ),
    ]
    cases = [
        (kind, template, generate()) for kind, template, generate in generators * 40
    ]
    texts = [
        f"{prose(rng, 9)} {template.format(value)} {prose(rng, 9)} {rng.choice(NON_PII_TEXTS)}"
        for _, template, value in cases
    ]
    documents = rows(detect_pii(make_texts_df(spark, dict(enumerate(texts)))).documents)
    actual = {
        (doc_id, span.kind, texts[doc_id][span.start : span.end])
        for doc_id, spans in documents
        for span in spans
    }
    expected = {(doc_id, kind, value) for doc_id, (kind, _, value) in enumerate(cases)}
    true_positives, predicted, ground_truth = (
        Counter(kind for _, kind, _ in spans)
        for spans in (actual & expected, actual, expected)
    )
    assert {
        kind: true_positives[kind]
        for kind in predicted | ground_truth
        if true_positives[kind] < 0.9 * (predicted | ground_truth)[kind]
    } == {}


def test_estimates_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    labels = np.where(rng.random(50_000) < 0.25, 1, -1)
    votes = (
        labels[:, None]
        * np.where(rng.random((len(labels), 4)) < accuracies, 1, -1)
        * (rng.random((len(labels), 4)) < 0.8)
    )
    patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    estimated, posteriors = estimate_accuracies(patterns, counts, [0.7] * 4, trust=0)
    assert estimated == pytest.approx(accuracies, abs=0.02)
    assert ((posteriors[inverse] > 0.5) == (labels > 0)).mean() > (
        (votes.sum(axis=1) > 0) == (labels > 0)
    ).mean()
