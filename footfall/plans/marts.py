"""The six reporting marts, built from the gold layer."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame

from footfall.operators import metrics
from footfall.operators.funnels import build_funnel
from footfall.operators.sessions import SUMMARY_COLUMNS, build_sessions_from_gold
from footfall.rules import SessionRules
from footfall.runtime import run_concurrently, temporary_tables
from footfall.sources.layers import Layer, ObserveFn, unwatched, write_table


def publish_marts(
    gold: DataFrame, root: str, rules: SessionRules = SessionRules()
) -> dict[str, DataFrame]:
    """Overwrite the marts under ``root`` with aggregates over all of ``gold``, and return them by name."""
    return _build_gold_marts(
        gold, rules, (), lambda name, df: write_table(df, root, name)
    )


def publish_daily_marts(
    gold: DataFrame,
    root: str,
    days: Collection[date],
    rules: SessionRules = SessionRules(),
    observers: Mapping[str, ObserveFn] = MappingProxyType({}),
) -> dict[str, DataFrame]:
    """Aggregate by date, overwrite the mart partitions for ``days`` under ``root``, and return them by mart name.

    ``observers`` maps mart names to functions that collect metrics during the write.
    """

    def write_mart(name: str, df: DataFrame) -> DataFrame:
        # No rebalance needed: sessions keep gold's bucketing, and every other mart's last shuffle groups rows by date.
        layer = Layer.like(df, f"{root}/{name}", "date", rebalanced=False)
        layer.write(df, days, watch=observers.get(name, unwatched))
        return layer.read(gold.sparkSession, days)

    return _build_gold_marts(gold, rules, ("date",), write_mart)


def register_views(marts: Mapping[str, DataFrame]) -> None:
    """Register each mart as a temporary view of the same name."""
    for name, df in marts.items():
        df.createOrReplaceTempView(name)


def _build_gold_marts(
    gold: DataFrame,
    rules: SessionRules,
    by: Sequence[str],
    write_mart: Callable[[str, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Build and write all marts. Sessions are computed once and read back by the three marts that aggregate them."""
    spark, marts = gold.sparkSession, {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        marts[name] = write_mart(name, df)
        return marts[name]

    def publish_session_marts() -> None:
        columns = [
            *SUMMARY_COLUMNS,
            "steps_reached",
            *rules.flag_names,
            "purchases_in_session",
        ]
        sessions = publish(
            "sessions", build_sessions_from_gold(gold, rules).select(*columns)
        )
        run_concurrently(
            spark,
            lambda: publish("users_stats", metrics.compute_user_stats(sessions, by)),
            lambda: publish(
                "sessions_per_day", metrics.count_sessions_per_day(sessions)
            ),
            lambda: publish("funnel", build_funnel(sessions, rules, by)),
        )

    with temporary_tables(spark):
        run_concurrently(
            spark,
            publish_session_marts,
            lambda: publish("top_paths", metrics.get_top_paths(gold, by=by)),
            lambda: publish("device_usage", metrics.compute_device_usage(gold, by)),
        )
    return dict(sorted(marts.items()))
