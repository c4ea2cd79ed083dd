"""Approximate aggregations using fixed-size, mergeable sketches, where exact results would need a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from footfall.functions.times import event_date
from footfall.operators.funnels import with_device_segments

_MERGE_GROUPS = 512


def build_daily_user_sketches(events: DataFrame, precision: int = 14) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of users per date. At precision 14 it takes 8 KB and has about 1% error."""
    # Hash the ID because Spark's sketch skips empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), precision)
    return events.groupBy(event_date("ts").alias("date")).agg(sketch.alias("sketch"))


def estimate_unique_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative unique users. The windows process only one sketch per date."""

    def estimate_users_since(start_offset: int) -> Column:
        window = Window.orderBy(unix_date("date")).rangeBetween(
            start_offset, Window.currentRow
        )
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return sketches.select(
        "date",
        hll_sketch_estimate("sketch").alias("users_day"),
        estimate_users_since(-6).alias("users_7d"),
        estimate_users_since(Window.unboundedPreceding).alias("users_to_date"),
    )


def estimate_session_quantiles(
    sessions: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate session duration and page view percentiles per device segment, with rank error up to ``1 / accuracy``."""
    metrics = [
        col(name).cast("double") for name in ("session_duration_sec", "pageviews")
    ]
    values = with_device_segments(sessions).unpivot(
        "segment", metrics, "metric", "value"
    )
    summaries = values.groupBy("segment", "metric").agg(
        expr("count(*) AS sessions"),
        percentile_approx(
            "value", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("values"),
    )
    percentile_values = explode(
        map_from_arrays(lit(list(percentiles)).cast("array<long>"), "values")
    )
    exploded = summaries.select("*", percentile_values.alias("percentile", "value"))
    return exploded.select("segment", "metric", "percentile", "sessions", "value")


def find_heavy_hitters(
    events: DataFrame,
    dimensions: Sequence[str] = ("path", "user_id"),
    min_share: float = 0.002,
) -> DataFrame:
    """Find all values that account for at least ``min_share`` of the rows, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows. Sizing m for an error of
    a quarter of ``min_share`` and thresholding the estimates at three quarters of it satisfies both guarantees.
    Sketches are merged in two levels, so that no task receives one from every input split.
    """
    num_counters = ceil(3.5 * 4 / min_share)
    max_items = ceil(2 / min_share)
    values = events.unpivot(
        [], [col(name).cast("string") for name in dimensions], "dimension", "value"
    )
    groups = values.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
    partial_sketches = groups.groupBy("dimension", "merge_group").agg(
        expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
        expr("count(*) AS views"),
    )
    merged_sketches = partial_sketches.groupBy("dimension").agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        expr("sum(views) AS total_views"),
    )
    estimates = merged_sketches.selectExpr(
        "dimension",
        f"inline(approx_top_k_estimate(sketch, {max_items})) AS (value, views)",
        "total_views",
    )
    return estimates.filter(col("views") >= col("total_views") * (0.75 * min_share))
