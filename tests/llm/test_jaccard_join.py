"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.arrays import sizes_to_offsets
from footfall.llm.jaccard_join import find_near_duplicate_groups, find_similar_pairs
from footfall.llm.set_partition import PartitionScheme, TokenSets, intersection_sizes
from tests.llm import plain
from tests.llm.samples import apply_random_edits, make_texts_df, prose, read_texts, rows
from tests.support import assert_rows_equal


def make_near_duplicate_texts(seed):
    """Generate near-duplicates of varying length and edit distance, a chain of edits, and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for num_words in (1, 4, 5, 6, 8, 9, 12, 17, 25, 40, 70, 130, 260):
        base = prose(rng, num_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + num_words // 25))
            for _ in range(12)
        ]
        texts += [
            f"{base} {prose(rng, extra)}"
            for extra in (1, num_words // 5, num_words // 4, num_words // 3)
        ]
    texts.append(prose(rng, 90))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    passage = prose(rng, 60)
    texts += [f"{prose(rng, rng.randint(1, 30))} {passage}" for _ in range(80)]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


def as_sets(*token_lists):
    return TokenSets(
        np.concatenate([np.sort(tokens) for tokens in token_lists]),
        sizes_to_offsets(list(map(len, token_lists))),
    )


def test_query_matches_all_pairs_reference(spark, folder):
    assert rows(queries.near_duplicates(spark, folder)) == plain.jaccard_groups(
        read_texts(folder)
    )


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
def test_pairs_query_returns_all_members_and_pairs(spark, request, tables):
    texts = read_texts(folder := request.getfixturevalue(tables))
    representatives = {
        plain.shingles(text): doc_id
        for doc_id, text in sorted(texts.items(), reverse=True)
    }
    members = [
        (
            n,
            representatives[shingles] if (shingles := plain.shingles(text)) else n,
            None,
            None,
        )
        for n, text in texts.items()
    ]
    pairs = plain.jaccard_links(
        {doc_id: texts[doc_id] for doc_id in representatives.values()}
    )
    expected = members + [
        (left, left, right, similarity) for (left, right), similarity in pairs.items()
    ]
    assert_rows_equal(queries.similar_pairs(spark, folder), expected)


def test_groups_are_complete_when_split_across_blocks(spark):
    texts = make_near_duplicate_texts(1)
    assert rows(
        find_near_duplicate_groups(make_texts_df(spark, texts), block_shingles=300)
    ) == plain.jaccard_groups(texts)


@pytest.mark.parametrize("n, percent, block_shingles", [(5, 80, 1), (2, 55, 1000)])
def test_finds_all_similar_pairs_of_distinct_sets(spark, n, percent, block_shingles):
    texts = make_near_duplicate_texts(2)
    members_df, pairs_df = find_similar_pairs(
        make_texts_df(spark, texts, "key", "body"),
        "key",
        "body",
        n,
        percent,
        block_shingles,
    )
    representatives = {
        plain.shingles(text, n): doc_id
        for doc_id, text in sorted(texts.items(), reverse=True)
    }
    expected = {
        doc_id: (
            representatives[shingles]
            if (shingles := plain.shingles(text, n))
            else doc_id
        )
        for doc_id, text in texts.items()
    }
    assert dict(rows(members_df, "doc_id", "representative")) == expected
    expected_pairs = plain.jaccard_links(
        {doc_id: texts[doc_id] for doc_id in representatives.values()}, n, percent
    )
    assert rows(pairs_df) == sorted(
        (*pair, similarity) for pair, similarity in expected_pairs.items()
    )


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_probes_find_match_at_threshold_regardless_of_posting_list_cost(percent):
    rng = np.random.default_rng(percent)
    scheme = PartitionScheme(percent)
    for num_shared in range(1, 260):
        num_differing = num_shared * (100 - percent) // percent
        tokens = rng.integers(0, 2**64, num_shared + num_differing, np.uint64)
        num_smaller_only = rng.integers(num_differing // 2 + 1)
        larger, smaller = as_sets(tokens[num_smaller_only:]), as_sets(
            tokens[: num_smaller_only + num_shared]
        )
        indexed_parts = [
            scheme.split(smaller, *placement)
            for placement in scheme.placements(smaller.sizes)
        ]
        index_keys = np.unique(
            np.concatenate(
                [
                    keys
                    for parts in indexed_parts
                    for keys in (parts.signatures(), parts.deletions() | 1)
                ]
            )
        )
        assert len(
            scheme.allocate(larger, index_keys, rng.integers(1, 100, len(index_keys)))
        )


def test_allocation_avoids_long_posting_lists():
    scheme = PartitionScheme(80)
    sets = as_sets(np.random.default_rng(0).integers(0, 2**64, 400, np.uint64))
    hot_signatures = np.sort(
        scheme.split(sets, *scheme.placements(sets.sizes)[0]).signatures()[::2]
    )
    assert not len(
        scheme.allocate(sets, hot_signatures, np.full(len(hot_signatures), 10_000))
    )


def test_intersection_sizes_are_exact():
    rng = np.random.default_rng(1)
    token_lists = [
        rng.choice(300, size, replace=False).astype(np.uint64)
        for size in (1, 5, 80, 200, 299)
    ]
    expected = [
        [len(set(left) & set(right)) for right in token_lists] for left in token_lists
    ]
    sets = as_sets(*token_lists)
    assert (
        intersection_sizes(sets, sets).tolist()
        == intersection_sizes(sets, as_sets(*token_lists)).tolist()
        == expected
    )
