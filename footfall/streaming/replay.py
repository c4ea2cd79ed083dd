"""Replay historical data through a streaming job, for example to rebuild its tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, rand, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from footfall.runtime import repartition_if_needed

_SAMPLES_PER_BATCH = 100


def split_into_batches(
    rows: DataFrame, order_by: Sequence[str], max_batches: int = 3
) -> list[DataFrame]:
    """Range-partition rows into at most ``max_batches`` batches of similar size. Equal sort keys share a batch."""
    sort_key = struct(*order_by)
    sample = (
        rows.select(sort_key.alias("key"))
        .orderBy(rand(0))
        .limit(max_batches * _SAMPLES_PER_BATCH)
    )
    keys = sample.agg(sort_array(collect_list("key"))).first()[0]
    bounds = dict.fromkeys(
        keys[len(keys) * i // max_batches] for i in range(1, max_batches) if keys
    )
    bound_literals = [
        struct(*(lit(bound[name]).alias(name) for name in order_by)) for bound in bounds
    ]
    batch_index = sum(
        ((sort_key >= bound).cast("int") for bound in bound_literals), lit(0)
    )
    return [rows.filter(batch_index == i) for i in range(len(bounds) + 1)]


def replay(
    rows: DataFrame,
    order_by: Sequence[str],
    source_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    max_batches: int = 3,
) -> None:
    """Append rows to ``source_dir`` one batch at a time, running the streaming job after each write.

    ``start_query`` receives the directory as a streaming DataFrame. It must start a query that stops once all available
    data is processed, so every batch after the first resumes from the checkpoint.
    """
    for batch in split_into_batches(rows, order_by, max_batches):
        repartition_if_needed(batch).write.mode("append").parquet(source_dir)
        start_query(
            rows.sparkSession.readStream.schema(rows.schema).parquet(source_dir)
        ).awaitTermination()
