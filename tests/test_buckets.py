"""Tests for bucketed silver and gold: downstream stages reuse the bucketing, and skewed users are still split."""

from __future__ import annotations

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall.operators.sessions import (
    build_sessions,
    sessionize,
    build_sessions_from_gold,
)
from footfall.plans.stages import build_gold, store_silver
from footfall.rules import SessionRules
from footfall.runtime import configured
from footfall.sources.events import SORTED_BUCKET_SCAN_CONF, gold_layer, silver_layer
from tests.support import DAY, assert_rows_equal, utc_timestamp, get_executed_plan

RULES = SessionRules(slice_rows=500)


@pytest.fixture(scope="module")
def events(spark):
    """One day of skewed events: a guest account has a third of all views, several per second, with two long gaps."""
    return spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'guest', string(id % 1001)) AS user_id",
        f"timestamp_millis({utc_timestamp('00:00').timestamp():.0f}000 + id * 100 + id div 10000 * 3600000) AS ts",
        "array('/', '/productos', '/carrito', '/checkout')[abs(hash(id)) % 4] AS path",
        "'direct' AS referrer",
        "'mobile' AS device",
    )


@pytest.fixture(scope="module")
def silver(events, tmp_path_factory):
    layer = silver_layer(
        str(tmp_path_factory.mktemp("buckets") / "shop's 100% silver"), buckets=6
    )
    layer.write(layer.arrange(events, RULES))
    return layer


def get_shuffle_inputs(plan):
    """Return the name of the child operator of each hash-partitioned shuffle in a physical plan."""
    return re.findall(r"Exchange hashpartitioning.*\n[^A-Za-z]*(\w+)", plan)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_bucketing_avoids_shuffling_events_for_gold_and_sessions(
    spark, silver, tmp_path, broadcast_limit
):
    gold = gold_layer(str(tmp_path), buckets=6)
    with configured(
        spark,
        {
            **SORTED_BUCKET_SCAN_CONF,
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        },
    ):
        gold_plan = get_executed_plan(
            gold.arrange(
                sessionize(gold.arrange(silver.read_arranged(spark, [DAY])), RULES)
            )
        )
        build_gold(silver.read_arranged(spark, [DAY]), gold, RULES)
        sessions_plan = get_executed_plan(
            build_sessions_from_gold(gold.read_arranged(spark, [DAY]), RULES)
        )
    for plan in (gold_plan, sessions_plan):
        assert "Bucketed: true" in plan and all(
            name.endswith("Aggregate") for name in get_shuffle_inputs(plan)
        )
    assert len(get_shuffle_inputs(sessions_plan)) == 1
    assert "Sort " not in re.search(r"(?s)Window \[lag.*?FileScan", gold_plan)[0]


def test_skewed_user_is_distributed_across_all_buckets(spark, silver):
    users_per_file = [
        pq.ParquetFile(path).read()["user_id"].to_pylist()
        for path in Path(silver.root).rglob("*.parquet")
    ]
    assert len(users_per_file) == 6 and all(
        0 < users.count("guest") < 10_000 / 3 for users in users_per_file
    )


def test_small_date_partition_is_written_as_one_file(events, tmp_path):
    silver_layer(str(tmp_path), buckets=50).write(events)
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


@pytest.mark.parametrize("timeout_min", [30, 0.004])
def test_bucketing_is_reusable_across_timeouts_and_spark_sessions(
    spark, events, silver, tmp_path, timeout_min
):
    rules = SessionRules(timeout_min)
    gold = gold_layer(str(tmp_path), buckets=4)
    build_gold(
        silver_layer(silver.root, buckets=99).read_arranged(spark.newSession()),
        gold,
        rules,
    )
    assert_rows_equal(
        build_sessions_from_gold(gold.read_arranged(spark), rules),
        build_sessions(events, rules),
    )
    assert gold.read_arranged(spark, [DAY + timedelta(days=1)]).isEmpty()


def test_deduplicates_hot_key_to_one_row(spark, tmp_path):
    classified_df = spark.range(3000).selectExpr(
        "*",
        "if(id < 2000, 'flood', string(id % 500)) AS user_id",
        f"timestamp '{utc_timestamp('10:00').isoformat()}' AS ts",
        "'/' AS path",
        f"date '{DAY}' AS day",
        "string(NULL) AS reason",
        "id AS batch_id",
    )
    layer = silver_layer(str(tmp_path))
    store_silver(classified_df, layer, [DAY], ["id"], RULES)
    assert_rows_equal(
        layer.read(spark).select("batch_id"), zip([1999, *range(2500, 3000)])
    )
