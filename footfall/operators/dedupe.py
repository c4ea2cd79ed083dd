"""Deduplicate rows by key using an explicit ordering.

``dropDuplicates`` keeps an arbitrary row. These functions aggregate instead, so the retained row is well defined and
duplicates of a hot key are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, min_by, struct

from footfall.rules import EVENT_KEY


def dedupe_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Keep the last row per key, with all its columns. ``extra_aggs`` are additional per-key aggregates."""
    return _dedupe_by(max_by, df, keys, order_by, extra_aggs)


def dedupe_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Keep the first row per key, with all its columns. ``extra_aggs`` are additional per-key aggregates."""
    return _dedupe_by(min_by, df, keys, order_by, extra_aggs)


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each event, with a ``versions`` count and a ``conflicting`` flag."""
    return dedupe_last(
        deliveries,
        EVENT_KEY,
        ["ingest_ts", "arrival_id"],
        expr("count(DISTINCT arrival_id) AS versions"),
        expr(
            "min(struct(referrer, device)) != max(struct(referrer, device)) AS conflicting"
        ),
    )


def upsert_events(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into existing events, keeping the latest ``ingest_ts``, then the highest ``arrival_id``.

    Existing rows have no arrival id, so deliveries take precedence on ties. The upsert is idempotent.
    """
    combined = existing.unionByName(deliveries, allowMissingColumns=True).select(
        *existing.columns, "arrival_id"
    )
    return dedupe_last(combined, EVENT_KEY, ["ingest_ts", "arrival_id"]).select(
        *existing.columns
    )


def _dedupe_by(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    deduped = df.groupBy(*keys).agg(
        agg_fn(non_key_struct, struct(*order_by)).alias("_winner"), *extra_aggs
    )
    return deduped.select(
        *("_winner.*" if name == "_winner" else name for name in deduped.columns)
    )
