"""Sharding of user-days into task-sized pieces, and the bucketing key for stored events.

A typical user-day is one *shard*, identified by ``stretch_start``. A *hot* user, such as a shared account, gets one shard
per second. In both cases all duplicates of an event fall into the same shard, and a user's shards are ordered in time.

Each date's shards are hashed into *lanes*, the values of the bucketing key, whose number scales with its traffic. A large
date thus fills all buckets evenly, and a small one produces one file instead of many small files. Once events are
partitioned by ``lane``, deduplication, sessionization and session summaries need no further shuffle of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    isnotnull,
    lit,
    nvl,
    nvl2,
    pmod,
    timestamp_seconds,
    unix_seconds,
    xxhash64,
)

from footfall.functions.times import day_start, event_date
from footfall.operators.skew import lookup_join
from footfall.operators.spans import USER_DAY
from footfall.rules import SessionRules
from footfall.runtime import materialize

# ``lane`` is derived from the other two columns. Including it tells Spark that each shard lies in one partition.
SHARD_KEY = ("user_id", "stretch_start", "lane")
SHARD_COLUMNS = {"stretch_start": "timestamp", "lane": "bigint", "is_busy": "boolean"}


def with_shards(events: DataFrame, rules: SessionRules = SessionRules()) -> DataFrame:
    """Add each event's UTC ``date``, hot-user flag ``is_busy``, ``stretch_start`` and ``lane``.

    A user with more than ``slice_rows`` events on a date is hot, and each date gets one lane per ``slice_rows`` events.
    Input that already has the shard columns is returned unchanged.
    """
    if SHARD_COLUMNS.keys() <= set(events.columns):
        return events
    dated = events.withColumn("date", event_date("ts"))
    counts = dated.groupingSets([USER_DAY, ["date"]], *USER_DAY).count()
    hot_keys = materialize(counts.filter(f"count > {rules.slice_rows}"))
    hot_users = hot_keys.filter("user_id IS NOT NULL").selectExpr(
        *USER_DAY, "true AS is_busy"
    )
    lane_counts = hot_keys.filter("user_id IS NULL").selectExpr(
        "date", f"ceil(count / {rules.slice_rows}) AS lanes"
    )

    shard_start = nvl2(
        "is_busy", timestamp_seconds(unix_seconds("ts")), day_start("date")
    )
    lane = xxhash64(
        "date", pmod(xxhash64("user_id", shard_start), nvl("lanes", lit(1)))
    )
    return lookup_join(
        lookup_join(dated, hot_users, USER_DAY, "left"), lane_counts, "date", "left"
    ).select(
        *dated.columns,
        shard_start.alias("stretch_start"),
        lane.alias("lane"),
        isnotnull("is_busy").alias("is_busy"),
    )
