"""Distributed ranking that avoids sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from footfall.runtime import materialize


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with a 1-based ``rank``.

    Spark limits each partition to ``k`` rows per group before the shuffle.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return (
        df.withColumn("rank", rank)
        .filter(f"rank <= {k}")
        .withColumn("rank", expr("bigint(rank)"))
    )


def rank_all(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Assign a 1-based rank to every row, overall or per group. ``order_by`` must not produce ties.

    Rows are range-partitioned, then sorted and numbered within each partition. A row's rank is that number plus
    its group's row count in preceding partitions, which requires only one count per group and partition.
    """
    partitioned = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    indexed = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(*by, "_range").agg(
        count("*").alias("size"), F.max("_id").alias("last_id")
    )
    last_rank = F.sum("size").over(Window.partitionBy(*by).orderBy("_range"))
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*by, "_range").alias("_cell")
    offsets = partition_stats.select(
        join_key, (last_rank - col("last_id")).alias("_shift")
    )
    return (
        indexed.select("*", join_key)
        .join(offsets, "_cell")
        .selectExpr(*df.columns, f"_id + _shift AS {name}")
    )
