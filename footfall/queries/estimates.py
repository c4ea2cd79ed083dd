"""Sketches and models over ``page_views``. Results are validated against error bounds rather than exact values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import models, sketches
from footfall.operators.metrics import compute_user_totals
from footfall.operators.sessions import build_sessions
from footfall.runtime import scratch_folder
from footfall.sources.layers import Layer
from footfall.sources.tables import read_table


def approx_unique_users(spark: SparkSession, tables: str) -> DataFrame:
    """Write one compact user sketch per date, then estimate daily, weekly and all-time unique users from them."""
    daily_sketches_df = sketches.build_daily_user_sketches(
        read_table(spark, tables, "page_views")
    )
    sketch_layer = Layer.like(
        daily_sketches_df, scratch_folder(spark, "user-sketches"), "date"
    )
    sketch_layer.write(daily_sketches_df)
    return sketches.estimate_unique_users(sketch_layer.read(spark))


def approx_session_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate median and tail quantiles of session duration and page views per device, which resist outliers."""
    return sketches.estimate_session_quantiles(
        build_sessions(read_table(spark, tables, "page_views"), purchases=False)
    )


def approx_heavy_hitters(spark: SparkSession, tables: str) -> DataFrame:
    """Find the paths and users with at least 0.2% of all views, without counting every distinct value."""
    return sketches.find_heavy_hitters(read_table(spark, tables, "page_views"))


def bot_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Score how closely each user's behavior matches the known bots in ``bot_labels``."""
    sessions_df = build_sessions(read_table(spark, tables, "page_views"))
    return models.compute_bot_scores(
        sessions_df, read_table(spark, tables, "bot_labels")
    )


def purchase_propensity(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the purchase probability of each session in the last seven dates, as of its first page view."""
    return models.predict_purchase_propensity(
        build_sessions(read_table(spark, tables, "page_views"))
    )


def user_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster users into five behavioral segments by sessions, purchases, events and session length."""
    return models.segment_users(
        compute_user_totals(build_sessions(read_table(spark, tables, "page_views")))
    )
