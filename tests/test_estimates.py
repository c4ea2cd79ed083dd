"""Test sketches against exact results and models against holdout data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from footfall.operators import models, sketches
from footfall.operators.sessions import build_sessions, sessionize
from footfall.queries import estimates, sessions_sql
from footfall.sources.tables import read_table
from tests.support import assert_rows_equal, collect_rows, run_duckdb_query, table

USER_COLUMNS = ["user_id", *models.SEGMENT_FEATURES]


def sql_to_pandas(sql, tables_dir, columns):
    return pd.DataFrame(run_duckdb_query(sql, tables_dir, columns), columns=columns)


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_unique_users_are_within_five_percent(spark, tables):
    page_views = run_duckdb_query(
        "SELECT ts::date AS date, user_id FROM page_views", tables, ["date", "user_id"]
    )
    estimated = collect_rows(estimates.approx_unique_users(spark, tables))
    assert sorted(row[0] for row in estimated) == sorted(
        {date for date, _ in page_views}
    )
    for end_date, *counts in estimated:
        for count, window_days in zip(counts, [1, 7, 100_000], strict=True):
            exact = len(
                {
                    user
                    for date, user in page_views
                    if end_date - timedelta(window_days) < date <= end_date
                }
            )
            assert abs(count - exact) <= max(2, 0.05 * exact)


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    sessions_pdf = sql_to_pandas(
        sessions_sql.SESSION_SUMMARY,
        tables,
        ["device_first", "session_duration_sec", "pageviews"],
    )
    segments = dict(
        list(sessions_pdf.groupby(sessions_pdf["device_first"].fillna("(none)")))
    )
    segments |= {"(all)": sessions_pdf} if segments else {}
    estimated = collect_rows(estimates.approx_session_quantiles(spark, tables))
    assert len(estimated) == 6 * len(segments)
    for segment, metric, percentile, count, value in estimated:
        values = sorted(segments[segment][metric])
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 0.005 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def assert_heavy_hitters(estimated, events_pdf: pd.DataFrame):
    total = len(events_pdf)
    for dimension in events_pdf:
        exact = events_pdf[dimension].value_counts()
        heavy_hitters = [row[1:] for row in estimated if row[0] == dimension]
        assert set(exact[exact >= 0.002 * total].index) <= {
            value for value, *_ in heavy_hitters
        }
        for value, views, total_views in heavy_hitters:
            assert (
                exact[value] >= 0.001 * total >= abs(views - exact[value])
                and total_views == total
            )


def test_heavy_hitters(spark, tables):
    events_pdf = sql_to_pandas("FROM page_views", tables, ["path", "user_id"])
    assert_heavy_hitters(
        collect_rows(estimates.approx_heavy_hitters(spark, tables)), events_pdf
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    events_df = spark.range(400_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 3 = 0 THEN '/' WHEN id % 330 = 1 THEN '/rare' ELSE string(id) END AS path",
        "CASE WHEN id % 500 = 0 THEN 'on the line' WHEN id < 399 THEN 'below it' ELSE string(id) END AS user_id",
    )
    assert_heavy_hitters(
        collect_rows(sketches.find_heavy_hitters(events_df)),
        events_df.toArrow().to_pandas(),
    )


def test_bot_scores_beat_events_per_session_and_ignore_holdout_labels(
    spark, medium_tables
):
    scores_df = estimates.bot_classifier(spark, medium_tables)
    users_pdf = scores_df.toPandas().merge(
        sql_to_pandas(sessions_sql.USERS_STATS, medium_tables, USER_COLUMNS),
        how="outer",
    )
    assert users_pdf["bot_score"].between(0, 1).all()
    holdout_pdf = users_pdf[users_pdf["split"] == "holdout"]
    labels = holdout_pdf["label"].astype(bool)
    assert area_under_curve(labels, holdout_pdf["bot_score"]) > area_under_curve(
        labels, holdout_pdf.eval("events / sessions")
    )

    flip_holdout_expr = expr("if(sha1(user_id) RLIKE '^[0-3]', NOT is_bot, is_bot)")
    flipped_labels_df = read_table(spark, medium_tables, "bot_labels").withColumn(
        "is_bot", flip_holdout_expr
    )
    rescored_df = models.compute_bot_scores(
        build_sessions(read_table(spark, medium_tables, "page_views")),
        flipped_labels_df,
    )
    assert_rows_equal(rescored_df.drop("label"), scores_df.drop("label"))


def test_models_fall_back_when_training_data_lacks_a_class(spark, odd_tables):
    sessions_df = build_sessions(read_table(spark, odd_tables, "page_views"))
    scores_df = models.compute_bot_scores(
        sessions_df,
        read_table(spark, odd_tables, "bot_labels").where("user_id != 'u1'"),
    )
    assert_rows_equal(
        scores_df.select("label", "bot_score").distinct(), [(True, 0.5), (None, 0.5)]
    )
    assert_rows_equal(
        estimates.purchase_propensity(spark, odd_tables).where(
            "probability NOT BETWEEN 1e-6 AND 1 - 1e-6"
        ),
        [],
    )
    assert_rows_equal(
        models.predict_purchase_propensity(sessions_df, test_dates=99)
        .select("probability")
        .distinct(),
        [(0.5,)],
    )


@pytest.mark.parametrize(
    "query",
    [estimates.bot_classifier, estimates.purchase_propensity, estimates.user_segments],
)
def test_models_handle_empty_input(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()


def test_propensity_beats_base_rate_using_only_first_page_view(spark, medium_tables):
    predictions_df = estimates.purchase_propensity(spark, medium_tables)
    test_pdf = predictions_df.toPandas()
    sessions_pdf = sql_to_pandas(
        sessions_sql.SESSION_FUNNEL, medium_tables, ["date", "purchases_in_session"]
    )
    first_test_date = sorted(set(sessions_pdf["date"]))[-7]
    train_pdf = sessions_pdf[sessions_pdf["date"] < first_test_date]
    assert len(test_pdf) + len(train_pdf) == len(sessions_pdf)

    def log_loss(probability):
        return -np.log(
            np.where(test_pdf["bought"], probability, 1 - probability)
        ).mean()

    assert log_loss(test_pdf["probability"]) < log_loss(
        (train_pdf["purchases_in_session"] > 0).mean()
    )

    is_later_test_view = f"date >= '{first_test_date}' AND NOT is_new_session"
    gold_df = sessionize(read_table(spark, medium_tables, "page_views"))
    perturbed_df = gold_df.withColumns(
        {
            name: expr(f"if({is_later_test_view}, 'tablet', {name})")
            for name in ("device", "referrer")
        }
    )
    perturbed_df = perturbed_df.withColumn(
        "path", expr(f"if({is_later_test_view}, 'z' || path, path)")
    )
    rescored_df = models.predict_purchase_propensity(build_sessions(perturbed_df))
    assert_rows_equal(rescored_df.drop("bought"), predictions_df.drop("bought"))


@pytest.mark.parametrize("size", ["small", "medium"])
def test_segments_converge_with_lower_inertia_than_event_quintiles(
    spark, request, size
):
    tables_dir = request.getfixturevalue(f"{size}_tables")
    users_pdf = sql_to_pandas(sessions_sql.USERS_STATS, tables_dir, USER_COLUMNS)
    users_pdf = users_pdf.merge(
        estimates.user_segments(spark, tables_dir).toPandas(), how="outer"
    )
    users_pdf = users_pdf.sort_values(["events", "user_id"], ignore_index=True)
    log_features = np.log1p(users_pdf[list(models.SEGMENT_FEATURES)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_centroid_distances(cluster_labels):
        return np.linalg.norm(
            points - points.groupby(cluster_labels).transform("mean"), axis=1
        )

    assigned_distances = compute_centroid_distances(users_pdf["segment"])
    centroids = points.groupby(users_pdf["segment"]).mean().to_numpy()
    nearest_distances = np.min(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids], axis=0
    )
    assert set(users_pdf["segment"]) == {1, 2, 3, 4, 5}
    assert np.allclose(users_pdf["distance"], assigned_distances)
    assert np.mean(assigned_distances <= nearest_distances + 1e-9) >= 0.95
    assert np.sum(assigned_distances**2) <= np.sum(
        compute_centroid_distances(users_pdf.index * 5 // len(users_pdf)) ** 2
    )


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_segment_count_is_capped_by_distinct_points(spark, distinct):
    event_counts = [1] * 300 + [10 ** (9 * (i == 1)) + i for i in range(1, distinct)]
    schema = "user_id string, sessions bigint, purchases bigint, events bigint, avg_session_duration_sec double"
    users_df = table(
        spark,
        schema,
        [(str(user), 1, 0, count, 0.1) for user, count in enumerate(event_counts)],
    )
    segments_df = models.segment_users(users_df).select("segment").distinct()
    assert_rows_equal(segments_df, [(i + 1,) for i in range(min(distinct, 5))])
