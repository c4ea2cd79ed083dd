"""Tests for exact deduplication and the structure of its hash index."""

from __future__ import annotations

from footfall.llm import queries
from footfall.llm.exact_dedup import KEY_BITS, build_index, find_exact_duplicates
from tests.llm import plain
from tests.llm.samples import make_texts_df, read_texts, rows


def test_query_matches_grouping_by_text(spark, folder):
    assert rows(queries.exact_dedup(spark, folder)) == plain.exact_dedup(
        read_texts(folder)
    )


def test_hash_collisions_and_overflow_pages_do_not_merge_distinct_texts(spark):
    texts = {
        n: "much copied" if n % 3 == 0 else f"text\t{n % 70}" + " " * (n % 4)
        for n in range(600)
    }
    result_df = find_exact_duplicates(
        make_texts_df(spark, texts, "key", "a.b"),
        "key",
        "a.b",
        bucket_rows=32,
        key_bits=4,
    )
    assert rows(result_df) == plain.exact_dedup(texts)


def test_directory_doubles_until_no_bucket_exceeds_capacity(spark):
    texts = {n: f"text {n}" for n in range(1000)} | {
        n: "much copied" for n in range(1000, 1500)
    }
    index = build_index(make_texts_df(spark, texts), bucket_rows=32)
    directory = rows(index.directory)
    assert [slot for slot, _, _ in directory] == list(range(1 << index.global_depth))
    local_depths = {bucket: depth for _, bucket, depth in directory}
    assert min(local_depths.values()) < max(local_depths.values()) == index.global_depth
    assert all(
        0 <= key - bucket < 1 << KEY_BITS - local_depths[bucket]
        for bucket, key in rows(index.entries, "bucket", "key")
    )
    assert max(
        rows(index.entries.filter("pages = 1").groupBy("bucket").count(), "count")
    ) <= (32,)
    assert max(
        rows(index.entries.filter("pages > 1").groupBy("page").count(), "count")
    ) <= (32,)
