"""Tests for sessions and marts: a worked example, and checks that results do not depend on partitioning."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from footfall.operators import journeys, metrics, spans
from footfall.operators.sessions import (
    build_sessions,
    sessionize,
    sessions_across_midnight,
    build_sessions_from_gold,
    build_sessions_per_timeout,
)
from footfall.operators.stretches import SHARD_KEY, with_shards
from footfall.plans.marts import publish_marts, register_views
from footfall.rules import SessionRules
from footfall.sources.tables import EVENT_COLUMNS, read_table
from tests.support import (
    PAGES,
    assert_rows_equal,
    utc_timestamp,
    get_executed_plan,
    table,
)

VISITS = {
    ("u1", "mobile"): "R 10:00, P 10:02, C 10:03, K 10:04, C 10:06, K 10:07",
    ("u2", "desktop"): "R 11:00, P 11:03",
    ("u3", "tablet"): "R 09:00, P 09:10, R 10:00:01",
}


@pytest.fixture
def events(spark):
    rows = [
        (user, utc_timestamp(visit[2:]), PAGES[visit[0]], "direct", device)
        for (user, device), visits in VISITS.items()
        for visit in visits.split(", ")
    ]
    return table(spark, EVENT_COLUMNS, rows)


def test_marts_match_worked_example(spark, events, tmp_path):
    register_views(publish_marts(sessionize(events), str(tmp_path)))
    expected = {
        "SELECT session_id, pageviews, session_duration_sec, steps_reached, purchases_in_session FROM sessions": [
            ("ecd9ac2c8122e1ff", 6, 420, 4, 1),
            ("1ab263a3b854718a", 2, 180, 2, 0),
            ("5e08d814ea99bc12", 2, 600, 2, 0),
            ("3f386f756fa303ff", 1, 0, 1, 0),
        ],
        "SELECT step_no, sessions, rate_step, rate_overall FROM funnel": [
            (0, 4, 1, 1),
            (1, 4, 1, 1),
            (2, 3, 0.75, 0.75),
            (3, 1, 1 / 3, 0.25),
            (4, 1, 1, 0.25),
        ],
        "FROM users_stats": [
            ("u1", 1, 1, 420, 6, 1),
            ("u3", 2, 0, 300, 3, 2),
            ("u2", 1, 0, 180, 2, 3),
        ],
        "FROM top_paths": [
            (1, "/", 4),
            (2, "/productos", 3),
            (3, "/carrito", 2),
            (4, "/checkout", 2),
        ],
        "SELECT device, events FROM device_usage": [
            ("mobile", 6),
            ("tablet", 3),
            ("desktop", 2),
        ],
        "SELECT sessions FROM sessions_per_day": [(4,)],
    }
    for sql, rows in expected.items():
        assert_rows_equal(spark.sql(sql), rows)


def test_kpis_for_full_and_empty_input(events):
    sessions = build_sessions(events)
    assert_rows_equal(metrics.compute_kpis(sessions), [(3, 4, 1, 11, 2.75, 5.0)])
    assert_rows_equal(metrics.compute_kpis(sessions.limit(0)), [(0, 0, 0, 0, 0.0, 0.0)])


def test_session_continues_at_exact_timeout_and_resets_at_midnight(spark):
    timestamps = [
        utc_timestamp("22:58:59"),
        utc_timestamp("23:28:59"),
        utc_timestamp("23:59"),
        utc_timestamp("23:59") + timedelta(minutes=2),
    ]
    gold = sessionize(
        table(spark, EVENT_COLUMNS, [("u", ts, "/", None, None) for ts in timestamps])
    )
    assert_rows_equal(
        gold.select("ts", "session_idx"), zip(timestamps, [1, 1, 2, 1], strict=True)
    )


def test_sessions_span_midnight_when_split_on_day_is_disabled(spark, odd_tables):
    page_views = read_table(spark, odd_tables, "page_views")
    gold = sessionize(page_views, split_on_day=False)
    session_key = ["user_id", "session_idx", "session_id"]
    session_sizes = gold.groupBy(*session_key).agg(
        count("*"), count_if("is_new_session")
    )
    assert_rows_equal(
        session_sizes,
        sessions_across_midnight(page_views).select(*session_key, "pageviews", lit(1)),
    )
    assert_rows_equal(
        gold.filter("gap_min IS NULL").select("user_id"),
        page_views.select("user_id").distinct(),
    )


def test_timeout_and_funnel_steps_are_configurable(events):
    sessions = build_sessions(
        events, SessionRules(timeout_min=60, steps=("/productos", "/checkout"))
    )
    actual = sessions.select(
        "user_id",
        "saw_productos",
        "saw_checkout_after_productos",
        "purchases_in_session",
    )
    assert_rows_equal(
        actual, [("u1", True, True, 2), ("u2", True, False, 0), ("u3", True, False, 0)]
    )


@pytest.mark.parametrize(
    "settings",
    [{"timeout_min": 0}, {"steps": ("/",)}, {"steps": ("/", "/")}, {"slice_rows": 0}],
)
def test_invalid_session_rules_are_rejected(settings):
    with pytest.raises(ValueError):
        SessionRules(**settings)


@pytest.mark.parametrize(
    "operator",
    [
        sessionize,
        build_sessions,
        sessions_across_midnight,
        journeys.session_paths,
        journeys.journey_parts,
        journeys.page_transitions,
        journeys.top_journeys,
    ],
)
def test_results_are_independent_of_slice_size(spark, odd_tables, operator):
    page_views = read_table(spark, odd_tables, "page_views")
    assert_rows_equal(
        operator(page_views.repartition(5), SessionRules(slice_rows=7)),
        operator(page_views),
    )


@pytest.mark.parametrize("slice_rows", [3, 100_000])
def test_sessions_from_gold_match_sessions_from_events(spark, small_tables, slice_rows):
    page_views = read_table(spark, small_tables, "page_views")
    rules = SessionRules(slice_rows=slice_rows)
    assert_rows_equal(
        build_sessions_from_gold(sessionize(page_views, rules), rules),
        build_sessions(page_views),
    )


@pytest.mark.parametrize("busy_users", [1, 50])
def test_slice_size_is_bounded_for_skewed_users(spark, busy_users):
    half_hour_events = spark.range(200_000).selectExpr(
        f"if(id % 3 = 0, 'busy' || id % {busy_users}, string(id)) AS user_id",
        "timestamp_millis(id * 9) AS ts",
    )
    slice_sizes = (
        spans.with_bounded_slices(half_hour_events, SessionRules(slice_rows=200))
        .groupBy(*spans.SLICE_KEY)
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] <= 300


def test_only_users_with_traffic_bursts_are_sharded(spark):
    burst_events = spark.range(120_000).selectExpr(
        "'guest' AS user_id", "timestamp_millis(id * 5) AS ts"
    )
    crawler_events = spark.range(40 * 400).selectExpr(
        "string(id % 40) AS user_id", "timestamp_seconds(id * 5) AS ts"
    )
    rules = SessionRules(slice_rows=500)
    events = with_shards(burst_events.union(crawler_events), rules)
    assert events.filter("NOT is_busy").count() == crawler_events.count()
    shard_sizes = events.filter("is_busy").groupBy(*SHARD_KEY).count()
    assert_rows_equal(
        shard_sizes.select("user_id", "count").distinct(), [("guest", 200)]
    )


@pytest.mark.parametrize("long_chars", [1, 300])
def test_top_journeys_are_independent_of_length_threshold(spark, tables, long_chars):
    page_views = read_table(spark, tables, "page_views")
    assert_rows_equal(
        journeys.top_journeys(page_views, long_chars=long_chars),
        journeys.top_journeys(page_views),
    )


def test_journey_parts_cover_full_journey(events):
    parts = journeys.journey_parts(
        events.filter("user_id = 'u1'"), SessionRules(slice_rows=1), part_views=4
    )
    expected = [
        (1, "/ > /productos > /carrito > /checkout", 4, 2),
        (2, "/carrito > /checkout", 2, 2),
    ]
    assert_rows_equal(
        parts.select("part_no", "journey", "pageviews", "parts"), expected
    )


def test_multiple_timeouts_add_no_sort_aggregation_or_shuffle(spark, odd_tables):
    page_views = read_table(spark, odd_tables, "page_views")
    actual = build_sessions_per_timeout(
        page_views, [30, 5, 30], SessionRules(slice_rows=2)
    )
    expected_5_min, expected_30_min = (
        build_sessions(page_views, SessionRules(minutes)).select(
            lit(minutes).alias("timeout"), "*"
        )
        for minutes in (5, 30)
    )
    assert_rows_equal(actual, expected_5_min.union(expected_30_min))
    per_timeout_plan = get_executed_plan(actual).rpartition("Generate")[0]
    assert per_timeout_plan and not any(
        node in per_timeout_plan for node in ("Aggregate(", "Sort [", "Exchange")
    )
