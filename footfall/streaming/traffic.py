"""Running traffic and funnel metrics that include every event, no matter how late it arrives.

This rules out a watermark, and without one a state store grows without bound. The metrics are stored in
date-partitioned tables instead, and each batch updates only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import event_date
from footfall.operators.funnels import build_daily_funnel
from footfall.operators.sessions import build_sessions
from footfall.operators.skew import lookup_join
from footfall.operators.spans import USER_DAY
from footfall.rules import SessionRules
from footfall.runtime import cached, run_concurrently, materialize, temporary_tables
from footfall.sources.layers import Layer, get_partition_values
from footfall.sources.tables import EVENT_COLUMNS
from footfall.streaming.runner import Schedule, to_micros

WINDOWS = MappingProxyType({"path": timedelta(hours=1), "device": timedelta(days=1)})

_TRAFFIC_KEY = ("date", "dimension", "window_start", "value")


def traffic_layer(root: str) -> Layer:
    """Return the layer of views per dimension, window and value. ``micro_batch`` is the last batch a count includes."""
    schema = "dimension string, window_start timestamp, value string, views bigint, micro_batch bigint, date date"
    return Layer(root, schema, ("date",))


def funnel_layer(root: str, rules: SessionRules = SessionRules()) -> Layer:
    """Return the layer of session, funnel step and purchase counts per date."""
    step_fields = "".join(f"`reached_{name}` bigint, " for name in rules.step_names)
    return Layer(
        root, f"date date, sessions bigint, {step_fields}purchases bigint", ("date",)
    )


def window_counts(
    events: DataFrame, windows: Mapping[str, timedelta] = WINDOWS
) -> DataFrame:
    """Count views per value of each column in ``windows``, in tumbling UTC windows of the given duration."""
    stack_args = ", ".join(
        f"'{column}', timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), {to_micros(duration)})), {column}"
        for column, duration in windows.items()
    )
    views = events.selectExpr(
        f"stack({len(windows)}, {stack_args}) AS (dimension, window_start, value)"
    )
    return (
        views.filter("value IS NOT NULL")
        .groupBy(*views.columns)
        .agg(expr("count(*) AS views"))
    )


def stream_traffic(
    events: DataFrame,
    traffic: Layer,
    schedule: Schedule,
    windows: Mapping[str, timedelta] = WINDOWS,
) -> StreamingQuery:
    """Incrementally merge ``window_counts`` into a ``traffic_layer``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_cols = {
            "date": event_date("window_start"),
            "micro_batch": lit(batch_id).cast("long"),
        }
        with cached(
            window_counts(batch_df, windows).withColumns(metadata_cols)
        ) as counts:
            traffic.merge(counts, _TRAFFIC_KEY, _merge_counts_idempotently)

    return schedule.start(events.select("ts", *windows), process_batch)


def stream_daily_funnel(
    events: DataFrame,
    metrics: Layer,
    history_root: str,
    schedule: Schedule,
    rules: SessionRules = SessionRules(),
) -> StreamingQuery:
    """Incrementally update the daily funnel metrics in a ``funnel_layer``.

    A late event can merge two sessions or change which page came first, so the metrics are not additive.
    Event history is stored under ``history_root``. Sessions are rebuilt only for the users in a batch, with and
    without that batch, and the delta is logged. Each date's metrics are the sum of its deltas.
    """
    history = Layer(
        f"{history_root}/events",
        f"{EVENT_COLUMNS}, date date, micro_batch bigint",
        ("date", "micro_batch"),
    )
    deltas = Layer(
        f"{history_root}/changes",
        f"{metrics.schema}, micro_batch bigint",
        ("date", "micro_batch"),
    )

    def sum_signed_by_date(df: DataFrame) -> DataFrame:
        metric_cols = [
            name for name in df.columns if name not in ("date", "micro_batch", "sign")
        ]
        return df.groupBy("date").agg(
            *(F.sum(col(name) * col("sign")).alias(name) for name in metric_cols)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        new_events = batch_df.withColumns(
            {"date": event_date("ts"), "micro_batch": lit(batch_id)}
        )
        dates, _ = run_concurrently(
            spark,
            lambda: get_partition_values(new_events, "date"),
            lambda: history.write(new_events),
        )
        with temporary_tables(spark):
            affected_events = materialize(
                lookup_join(
                    history.read(spark, dates),
                    new_events.select(*USER_DAY).distinct(),
                    USER_DAY,
                    "left_semi",
                )
            )
            current_funnel, previous_funnel = (
                build_daily_funnel(build_sessions(df, rules), rules).withColumn(
                    "sign", lit(sign)
                )
                for df, sign in (
                    (affected_events, 1),
                    (affected_events.filter(f"micro_batch < {batch_id}"), -1),
                )
            )
            deltas.write(
                sum_signed_by_date(current_funnel.union(previous_funnel)).withColumn(
                    "micro_batch", lit(batch_id)
                )
            )
        metrics.write(
            sum_signed_by_date(deltas.read(spark, dates).withColumn("sign", lit(1)))
        )

    return schedule.start(events, process_batch)


def _merge_counts_idempotently(
    existing_counts: DataFrame, counts: DataFrame
) -> DataFrame:
    """Add a batch's counts to the existing counts, skipping any that already include that batch."""
    new_counts = counts.selectExpr(
        *_TRAFFIC_KEY, "views AS new_views", "micro_batch AS new_batch"
    )
    return existing_counts.join(new_counts, list(_TRAFFIC_KEY), "full").selectExpr(
        *_TRAFFIC_KEY,
        "nvl(views, 0) + if(new_batch > nvl(micro_batch, -1), new_views, 0) AS views",
        "greatest(micro_batch, new_batch) AS micro_batch",
    )
