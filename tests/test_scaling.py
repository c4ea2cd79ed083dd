"""Tests for the query plan properties and runtime helpers that the jobs rely on to scale."""

from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from footfall.operators.cleaning import classify_lines, build_silver_events
from footfall.operators.ranking import rank_all, top_k
from footfall.operators.skew import lookup_join, with_group_total
from footfall.queries import sessions, site
from footfall.runtime import (
    configured,
    materialize,
    scratch_folder,
    shared_folder,
    repartition_if_needed,
    temporary_tables,
)
from footfall.sources.tables import read_table
from tests.support import assert_rows_equal, get_executed_plan


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame where a third of the rows share one key and some keys are null."""
    ids = spark.range(30_000, numPartitions=8)
    return ids.selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 1000, 1)) AS key", "hash(id) AS score"
    )


def test_session_funnel_shuffles_only_spans_and_prunes_columns(spark, small_tables):
    plan = get_executed_plan(sessions.session_funnel(spark, small_tables))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert "ReadSchema: struct<user_id:string,ts:timestamp,path:string>" in plan
    assert "Python" not in plan


def test_purchase_funnel_avoids_collect_list(spark, small_tables):
    assert "collect_list" not in get_executed_plan(
        sessions.purchase_funnel(spark, small_tables)
    )


def test_cleaning_parses_each_line_once_in_the_jvm_and_shuffles_once(
    spark, small_tables
):
    plan = get_executed_plan(
        build_silver_events(
            classify_lines(read_table(spark, small_tables, "drop_lines")), ["line_id"]
        )
    )
    assert (plan.count("from_json"), plan.count("Exchange"), plan.count("Python")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize(
    "query", [site.note_tags, site.note_outline, site.recent_notes]
)
def test_front_matter_udf_is_evaluated_once(spark, small_tables, query):
    assert get_executed_plan(query(spark, small_tables)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("query", [site.html_page_text, site.html_page_links])
def test_html_queries_avoid_python_udfs(spark, small_tables, query):
    assert "Python" not in get_executed_plan(query(spark, small_tables))


def test_lookup_join_allows_aqe_skew_join(spark, crowded):
    cluster_like_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, cluster_like_conf):
        joined = lookup_join(crowded, crowded.groupBy("key").count(), "key")
        assert "skew=true" in get_executed_plan(joined)
        assert "skew=true" in get_executed_plan(joined.distinct())


def test_group_total_matches_window_sum(crowded):
    expected = crowded.withColumn(
        "total", F.sum("score").over(Window.partitionBy("key"))
    )
    assert_rows_equal(
        with_group_total(crowded, ["key"], "total", salt_by="id", value="score"),
        expected,
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_rank_all_matches_row_number_across_range_partitions(spark, crowded, by):
    order = [desc("score"), "id"]
    expected = crowded.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(rank_all(crowded, order, by), expected)


def test_top_k_applies_group_limit_before_shuffle(crowded):
    assert (
        "WindowGroupLimit"
        in get_executed_plan(top_k(crowded, 3, ["score"], by=["key"])).rpartition(
            "Exchange"
        )[2]
    )


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(10, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_needed(df) is df


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(1)).inputFiles()
    )
    assert scratch_folder(spark, "job").startswith(checkpoint_dir)


def test_temporary_tables_are_deleted_unless_kept(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with temporary_tables(spark) as keep_outer:
        with temporary_tables(spark) as keep_inner:
            inner_df = keep_inner(materialize(spark.range(3)))
        result = keep_outer(inner_df)
    assert (
        len(set(checkpoint_dir.iterdir()) - paths_before) == 1 and result.count() == 3
    )


def test_config_is_restored_when_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.shuffle.partitions"
    with ExitStack() as first_context:
        first_context.enter_context(configured(spark, {conf_key: "3"}))
        with configured(spark, {conf_key: "3"}):
            first_context.close()
            assert spark.conf.get(conf_key) == "3"
    assert spark.conf.get(conf_key) == "8"


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
