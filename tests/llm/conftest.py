"""Fixtures for realistic, edge-case and empty corpus directories."""

from __future__ import annotations

import pytest

from tests.llm.samples import make_edge_case_texts, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    texts = make_edge_case_texts()
    typical_words = texts[18].split()
    bad_id_rows = [
        (18, texts[18]),
        (13, "a different text under a repeated id"),
        (None, "a row without an id"),
    ]
    benchmark_items = [
        (9, " ".join(typical_words[5:30])),
        (10, " ".join(typical_words[25:40])),
        (10, "TWO, three!"),
        (None, "ha ha"),
        (3, None),
        (4, "?"),
    ]
    toxicity_labels = [
        (-5, 1),
        (10, 0),
        (15, None),
        (18, 0),
        (18, 0),
        (None, 1),
        (28, 1),
        (28, 0),
        (999, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        [*texts.items(), *bad_id_rows],
        benchmark_items,
        toxicity_labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["small_tables", "odd_corpus", "empty_corpus"])
def folder(request):
    return request.getfixturevalue(request.param)
