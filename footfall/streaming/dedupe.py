"""Deduplicate a stream of events."""

from __future__ import annotations

from collections.abc import Generator, Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from footfall.runtime import cached, run_concurrently
from footfall.sources.layers import BatchLog
from footfall.streaming.runner import ALLOWED_DELAY, Schedule, is_late, to_micros
from footfall.streaming.state import (
    apply_with_state,
    serialize_row,
    deserialize_rows,
    with_state_group,
)


def stream_dedupe(
    events: DataFrame,
    output_log: BatchLog,
    late_log: BatchLog,
    schedule: Schedule,
    delay: timedelta = ALLOWED_DELAY,
) -> StreamingQuery:
    """Append deduplicated on-time events to ``output_log``, and all records later than ``delay`` to ``late_log``.

    An event is emitted in the first batch that contains it, keeping the first record by ``ingest_ts`` and then
    ``arrival_id``. The state store holds a hash of its key until the watermark (the latest ingest time minus ``delay``)
    passes its event time. An event that is behind the watermark because of an out-of-order load can no longer be
    checked for duplicates, so it is also treated as late: every key reaches one of the two tables.
    """
    on_time = events.filter(~is_late(delay)).select(
        expr(
            "left(sha2(to_json(array(user_id, string(unix_micros(ts)), path)), 256), 32) AS key"
        ),
        unix_micros("ts").alias("happened"),
        unix_micros("ingest_ts").alias("loaded"),
        "arrival_id",
        serialize_row(),
        is_late(delay).alias("is_late"),
    )
    # Deduplicate map-side first, so a hot key does not send all its duplicates to one state group.
    locally_deduped = on_time.mapInArrow(
        lambda batches: map(_keep_first_deliveries, batches), on_time.schema
    )
    grouped = with_state_group(locally_deduped, schedule.state_groups, "key")
    watermark = col("loaded") - to_micros(delay)
    deduped = apply_with_state(
        grouped,
        watermark,
        _emit_unseen_events,
        ["key", "happened"],
        ["packed", "is_late"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            run_concurrently(
                batch.sparkSession,
                lambda: output_log.append(
                    deserialize_rows(batch.filter("NOT is_late"), events.schema),
                    batch_id,
                ),
                lambda: late_log.append(
                    deserialize_rows(batch.filter("is_late"), events.schema), batch_id
                ),
            )

    with schedule.state_partitions(events.sparkSession):
        return schedule.start(
            deduped.union(
                events.filter(is_late(delay)).select(serialize_row(), lit(True))
            ),
            process_batch,
        )


def _keep_first_deliveries(
    rows: pa.Table | pa.RecordBatch,
) -> pa.Table | pa.RecordBatch:
    sorted_rows = rows.sort_by(
        [(name, "ascending") for name in ("key", "loaded", "arrival_id")]
    )
    is_first = np.ones(len(rows), bool)
    is_first[1:] = pc.not_equal(sorted_rows["key"][1:], sorted_rows["key"][:-1])
    return sorted_rows.filter(is_first)


def _emit_unseen_events(
    seen: pa.Table, batches: Iterator[pa.Table], horizon: int
) -> Generator[pa.Table, None, pa.Table]:
    if tables := list(batches):
        deduped = _keep_first_deliveries(pa.concat_tables(tables))
        is_behind_watermark = pc.less(deduped["happened"], horizon)
        should_emit = pc.or_(
            is_behind_watermark, pc.invert(pc.is_in(deduped["key"], seen["key"]))
        )
        output = (
            deduped.drop_columns("is_late")
            .append_column("is_late", is_behind_watermark)
            .filter(should_emit)
        )
        yield output
        seen = pa.concat_tables([seen, output.select(seen.column_names)])
    return seen.filter(pc.greater_equal(seen["happened"], horizon))
