"""Sum fixed-size arrays across all partitions of a DataFrame."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]


class TreeSum:
    """Tree aggregation over the batches of ``rows``, merging about ``fan_in`` partial sums at each node."""

    def __init__(self, rows: DataFrame, fan_in: int = 64):
        self._rows = rows
        self._partitions = rows.rdd.getNumPartitions()
        self._fan_in = fan_in

    def __call__(self, aggregator: BatchAggregator) -> np.ndarray | int:
        """Sum the results of ``aggregator`` over all batches in a single pass. Return 0 for an empty DataFrame."""
        partial_sums, num_partitions = (
            self._rows.mapInArrow(
                partial(_compute_partial_sum, aggregator), "sum binary"
            ),
            self._partitions,
        )
        while num_partitions > self._fan_in:
            num_partitions = -(-num_partitions // self._fan_in)
            partial_sums = partial_sums.repartition(num_partitions).mapInArrow(
                partial(_compute_partial_sum, _merge_partial_sums), "sum binary"
            )
        return sum(
            pickle.loads(partial_sum) for (partial_sum,) in partial_sums.collect()
        )


def _compute_partial_sum(
    aggregator: BatchAggregator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"sum": [pickle.dumps(sum(map(aggregator, batches)))]})


def _merge_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
    return sum(pickle.loads(partial_sum.as_py()) for partial_sum in batch["sum"])
