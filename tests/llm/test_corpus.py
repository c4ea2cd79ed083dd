"""Tests for filtering documents by ID without shuffling the text of unmatched documents."""

from __future__ import annotations

import pytest

from footfall.llm.corpus import split_by_bloom_filter, exclude_documents
from footfall.runtime import configured
from tests.support import assert_rows_equal


@pytest.fixture
def docs(spark):
    return spark.range(5000, numPartitions=4).selectExpr(
        "string(id) AS word", "int(id) AS doc_id", "id AS bits"
    )


def test_retained_documents_are_not_shuffled_when_broadcast_is_disabled(spark, docs):
    excluded_ids = spark.range(0, 5000, 10).toDF("doc_id")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        retained_df = exclude_documents(docs, excluded_ids.union(excluded_ids))
        assert retained_df.columns == docs.columns
        assert_rows_equal(retained_df, docs.filter("doc_id % 10 != 0"))
        assert (
            retained_df.selectExpr("*", "spark_partition_id() AS place")
            .filter("place != doc_id div 1250")
            .count()
            < 10
        )


@pytest.mark.parametrize("words", [1, 64])
def test_saturated_bloom_filter_preserves_all_documents(spark, docs, words):
    ids = spark.range(0, 5000, 10).toDF("doc_id")
    candidates_df, unmatched_df = split_by_bloom_filter(docs, ids, words)
    assert_rows_equal(candidates_df.union(unmatched_df), docs)
    assert candidates_df.count() > 500 and unmatched_df.join(ids, "doc_id").isEmpty()
