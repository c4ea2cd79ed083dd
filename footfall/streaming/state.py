"""Keyed state in Spark's state store, for jobs that must process every row no matter how late it arrives.

Rows are keyed by a hash *group*, and each group's state is one Arrow table. The watermark (also called the *horizon*)
is the time before which no more on-time events can arrive. Spark would silently drop rows behind the watermark, so the
watermark column is shifted a century ahead and the delay threshold is increased by the same amount. The watermark is
unchanged, but no row ever falls behind it.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    from_json,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from footfall.runtime import ship_package
from footfall.sources.storage import Folder
from footfall.sources.tables import empty_table
from footfall.streaming.runner import to_micros

# Takes a group's state, its new rows and the watermark. Yields the output rows and returns the new state.
StateUpdateFn = Callable[
    [pa.Table, Iterator[pa.Table], int], Generator[pa.Table, None, pa.Table]
]

# A larger offset could overflow the pandas timestamp range.
_FUTURE_OFFSET = timedelta(days=36_500)
_MIN_TIMESTAMP_MICROS = -(2**62)
_ROWS_PER_FRAME = 10_000
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def with_state_group(df: DataFrame, num_groups: int, *keys: Column | str) -> DataFrame:
    """Add a ``group`` column that assigns each row to a state group by hashing ``keys``."""
    return df.withColumn("group", pmod(xxhash64(*keys), lit(num_groups)))


def apply_with_state(
    df: DataFrame,
    watermark_col: Column,
    update_fn: StateUpdateFn,
    state_cols: list[str],
    output_cols: list[str],
) -> DataFrame:
    """Run ``update_fn`` for a ``group`` whenever it receives rows or the watermark advances.

    Args:
        watermark_col: The watermark implied by each row, in Unix microseconds. It takes effect in the next batch.
        state_cols: The columns of ``df`` to store in the state.
        output_cols: The columns of ``df`` to include in the output.
    """
    ship_package(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(df.schema)

    def update_group(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        def run_update() -> Iterator[pa.Table]:
            old_state = (
                _deserialize_state(state.get[0])
                if state.exists
                else arrow_schema.empty_table().select(state_cols)
            )
            tables = (
                pa.Table.from_pandas(pdf, arrow_schema, preserve_index=False)
                for pdf in pdf_iter
                if len(pdf)
            )
            new_state = yield from update_fn(
                old_state, tables, 1000 * watermark_ms or _MIN_TIMESTAMP_MICROS
            )
            state.update((_serialize_state(new_state),))
            state.setTimeoutTimestamp(max(watermark_ms, 1))

        watermark_ms = state.getCurrentWatermarkMs()
        return (
            pdf
            for table in run_update()
            for pdf in _iter_pandas_chunks(table.select(output_cols))
        )

    shifted_df = df.withColumn(
        "_clock", timestamp_micros(watermark_col + to_micros(_FUTURE_OFFSET))
    )
    return (
        shifted_df.withWatermark("_clock", f"{_FUTURE_OFFSET.days} days")
        .groupBy("group")
        .applyInPandasWithState(
            update_group,
            df.select(*output_cols).schema,
            "rows binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def read_state(
    spark: SparkSession,
    checkpoint: str,
    finalize_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finalize_fn`` to each group's state in a stopped stream and return rows with the given ``schema``."""
    if not Folder(spark, checkpoint).count("commits/[0-9]*"):
        return empty_table(spark, schema)
    ship_package(spark.sparkContext)

    def finalize_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for state in (state for batch in batches for state in batch["rows"]):
            yield from finalize_fn(_deserialize_state(state.as_py())).to_batches()

    state_df = spark.read.format("statestore").load(checkpoint)
    return state_df.select("value.groupState.rows").mapInArrow(finalize_states, schema)


def serialize_row() -> Column:
    """Serialize the whole row to JSON so that its types and nulls survive conversion to and from pandas."""
    return to_json(struct("*"), _LOSSLESS_JSON_OPTIONS).alias("packed")


def deserialize_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``packed`` column produced by ``serialize_row`` back into rows."""
    return df.select(
        from_json("packed", schema, _LOSSLESS_JSON_OPTIONS).alias("row")
    ).select("row.*")


def _iter_pandas_chunks(table: pa.Table) -> Iterator[pd.DataFrame]:
    """Yield a table as small pandas DataFrames, because Spark copies each one several times on output."""
    for offset in range(0, len(table), _ROWS_PER_FRAME):
        yield table.slice(offset, _ROWS_PER_FRAME).to_pandas(
            ignore_metadata=True, use_threads=False
        )


def _serialize_state(table: pa.Table) -> bytes:
    stream = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(stream, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return stream.getvalue().to_pybytes()


def _deserialize_state(state: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        bytes(state), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
