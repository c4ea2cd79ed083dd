"""Skew-tolerant joins and group totals that stay parallel when a hot key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, struct, xxhash64

NUM_SALT_BUCKETS = 1024

_MAX_COALESCE_PARTITIONS = 1 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is under the session's broadcast threshold. Otherwise AQE splits skewed
    partitions, but not if the join shares its partitioning with an upstream or downstream operator, such as an
    aggregation on the join key. Partitioning is therefore cleared on both inputs and on the output.
    """
    return _clear_partitioning(
        _clear_partitioning(df).join(
            _clear_partitioning(lookup_df), on if isinstance(on, str) else list(on), how
        )
    )


def with_group_total(
    df: DataFrame,
    by: Sequence[str],
    output_col: str,
    salt_by: str,
    value: Column | str | None = None,
) -> DataFrame:
    """Add the group's row count, or its sum of ``value``, to each row.

    A plain window would shuffle each group into one task. Instead, groups are salted on ``salt_by`` and at most
    ``NUM_SALT_BUCKETS`` subtotals are combined per group. ``df`` is read twice, so materialize it if it is expensive.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALT_BUCKETS)))
    subtotals = salted.groupBy(*by, "_salt").agg(
        (count("*") if value is None else F.sum(value)).alias(output_col)
    )
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct("_salt", *by).alias("_cell")
    totals = subtotals.select(
        join_key, F.sum(output_col).over(Window.partitionBy(*by)).alias(output_col)
    )
    return (
        salted.select("*", join_key)
        .join(totals, "_cell")
        .select(*df.columns, output_col)
    )


def _clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner with a no-op ``coalesce`` that moves no data."""
    return df.coalesce(_MAX_COALESCE_PARTITIONS)
