"""Tests for exact matching of base license phrases and fuzzy matching of notices. Edited notices are synthetic."""

from __future__ import annotations

import random
from itertools import combinations, product

import pytest

from footfall.llm import queries
from footfall.llm.license_templates import NOTICES, LicenseTemplate
from footfall.llm.licenses import find_license_spans, summarize_licenses
from tests.llm import plain
from tests.llm.samples import make_texts_df, prose, read_texts, rows


def scan_license_spans(spark, texts, *templates, **kwargs):
    spans_df = find_license_spans(
        make_texts_df(spark, dict(enumerate(texts))), templates, **kwargs
    )
    return [
        [
            (span.first_word, span.end_word, span.label, span.similarity)
            for span in spans
        ]
        for _, spans in rows(spans_df, "doc_id", "spans")
    ]


def test_query_finds_every_base_phrase(spark, folder):
    actual = rows(queries.license_scan(spark, folder))
    assert [row[:6] for row in actual] == plain.license_phrases(read_texts(folder))
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0.8 <= score <= 1 if labels else score == 0


def test_detects_every_notice_embedded_in_text(spark):
    rng = random.Random(0)
    texts = {
        doc_id: f"{prose(rng, 50)}\n{notice.text.upper()}\n{prose(rng, 50)}"
        for doc_id, notice in enumerate(NOTICES)
    }
    for doc_id, labels, score in rows(
        summarize_licenses(find_license_spans(make_texts_df(spark, texts))),
        "doc_id",
        "labels",
        "score",
    ):
        assert NOTICES[doc_id].label in labels.split(",") and score == 1


def test_adjacent_alignment_diagonals_are_merged_and_verified(spark):
    words = [f"w{n}" for n in range(20)]
    variants = [
        words[:6] + ["new", "words"] + words[6:],
        words[:6] + words[7:12] + ["other"] + words[13:],
        words[:8] + ["x", words[9], "y"] + words[11:],
        words[:12],
        words[10:] + words[:10],
    ]
    actual = scan_license_spans(
        spark,
        ["before " + " ".join(variant) for variant in variants],
        LicenseTemplate("own", " ".join(words)),
    )
    assert actual == [
        [(1, 23, "own", 20 / 22)],
        [(1, 20, "own", 0.9)],
        [(1, 21, "own", 0.9)],
        [],
        [],
    ]


def test_similarity_matches_optimal_alignment_for_any_edit_position(spark):
    def edit_similarity(candidate, template):
        row = range(len(template) + 1)
        for word in candidate:
            prev_row, row = row, [row[0] + 1]
            for i, template_word in enumerate(template):
                row.append(
                    min(
                        prev_row[i] + (word != template_word),
                        prev_row[i + 1] + 1,
                        row[-1] + 1,
                    )
                )
        return 1 - row[-1] / max(len(candidate), len(template))

    notices = [[f"n{size}w{n}" for n in range(size)] for size in (4, 5, 8, 11)]
    cases = [
        (
            notice,
            [
                *padding,
                *notice[:pos],
                *inserted,
                *notice[pos + num_deleted :],
                *padding,
            ],
        )
        for notice in notices
        for pos, padding in product(
            range(len(notice)), ([], ["some", "other", "words"])
        )
        for inserted, num_deleted in (
            ([], 1),
            (["new"], 1),
            (["new"], 0),
            (["new", "new"], 1),
        )
    ]
    templates = [LicenseTemplate("own", " ".join(notice)) for notice in notices]
    actual = scan_license_spans(
        spark, [" ".join(text) for _, text in cases], *templates
    )
    for (notice, text), spans in zip(cases, actual):
        best_score = max(
            edit_similarity(text[start:end], notice)
            for start, end in combinations(range(len(text) + 1), 2)
        )
        assert [span[3] for span in spans] == pytest.approx(
            [best_score] * (best_score >= 0.8)
        ), text


def test_edited_notices_and_spdx_identifiers_match_only_expected_label(spark):
    labels = {
        "Licensed under Apache License, Version 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 1.0": "",
        "see the GNU General Public License": "gpl",
        "// SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
        "# SPDX-License-Identifier: LGPL-3.0-or-later": "lgpl",
    }
    summary_df = summarize_licenses(
        find_license_spans(make_texts_df(spark, dict(enumerate(labels))))
    )
    assert rows(summary_df, "doc_id", "labels") == list(enumerate(labels.values()))


def test_reports_overlapping_matches_with_batched_templates(spark):
    actual = scan_license_spans(
        spark,
        ["la la la solo"],
        LicenseTemplate("twice", "la la", base=True),
        LicenseTemplate("once", "solo"),
        batch_words=2,
    )
    assert actual == [[(0, 2, "twice", 1.0), (1, 3, "twice", 1.0), (3, 4, "once", 1.0)]]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        scan_license_spans(spark, ["text"], LicenseTemplate("none", "..."))
