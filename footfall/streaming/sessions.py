"""Streaming sessionization: emit sessions as they close.

Keying by user, as ``session_window`` does, is prone to skew: a shared account would put a large share of all events in
one state row of one task. Two stateful queries therefore run in sequence (see ``footfall.streaming.state``):

1. The ``settling`` query is keyed by user and second. It buffers events until the watermark (the latest ingestion time
   minus the allowed delay) passes them and their order is final. It then aggregates each second into one span.
2. The ``chaining`` query is keyed by user and date, so a key gets at most a day's worth of spans regardless of batch
   size. It merges spans, keeps one per open session in state, and emits closed sessions.

Spark allows one such operator per query, so the spans pass through a file sink, which commits each batch exactly once.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.functions.times import DAY_MICROS
from footfall.rules import SessionRules
from footfall.runtime import cached, run_concurrently
from footfall.sources.layers import BatchLog
from footfall.streaming.runner import ALLOWED_DELAY, Schedule, is_late, to_micros
from footfall.streaming.span_tables import SpanTables
from footfall.streaming.state import (
    apply_with_state,
    serialize_row,
    read_state,
    deserialize_rows,
    with_state_group,
)

CLOSED_SESSION_COLUMNS = "user_id string, start_ts timestamp, end_ts timestamp, pageviews bigint, steps_reached bigint, purchases bigint"

_CLOSED_EARLY = -1


class SessionQueries(NamedTuple):
    """The two streaming queries of a ``SessionStream``."""

    settling: StreamingQuery
    chaining: StreamingQuery

    def awaitTermination(self) -> None:
        """Wait for both queries to terminate, raising if either fails."""
        while not all([query.awaitTermination(1) for query in self]):
            continue

    def stop(self) -> None:
        """Stop both queries."""
        for query in self:
            query.stop()


@dataclass(frozen=True)
class SessionStream:
    """Appends closed sessions to ``closed``, and events that arrive more than ``delay`` late to ``late``.

    Loads should arrive in ``ingest_ts`` order. Events from an out-of-order load that are behind the watermark
    are also treated as late.
    """

    closed: BatchLog
    late: BatchLog
    schedule: Schedule
    rules: SessionRules = SessionRules()
    delay: timedelta = ALLOWED_DELAY

    def start(self, events: DataFrame) -> SessionQueries:
        """Start or resume the stream. With no trigger interval, ``settling`` finishes before ``chaining`` starts."""
        spark = events.sparkSession
        spans_path = f"{self.schedule.checkpoint}/spans"
        self.closed.retract(spark, _CLOSED_EARLY)
        finalized_df = self._settled(events)
        with self.schedule.state_partitions(spark):
            settling = self._step("settling").start_writer(
                finalized_df.writeStream.format("parquet").option("path", spans_path)
            )
        if not self.schedule.every:
            settling.awaitTermination()

        staged_df = spark.readStream.schema(finalized_df.schema).parquet(spans_path)
        sessions = self._chained(staged_df.filter("NOT is_late"))
        output_df = sessions.unionByName(
            staged_df.filter("is_late").select("packed"), allowMissingColumns=True
        )
        with self.schedule.state_partitions(spark):
            return SessionQueries(
                settling,
                self._step("chaining").start(
                    output_df, partial(self._store, events.schema)
                ),
            )

    def close_all(self, spark: SparkSession) -> None:
        """Emit all open sessions. Call this after the stream has caught up and stopped.

        The state is not modified. If the stream resumes, these rows are retracted and the sessions reopen.
        """
        spans = SpanTables(self.rules)
        buffered_spans = read_state(
            spark, self._step("settling").checkpoint, spans.by_slice, spans.columns
        )
        open_sessions = read_state(
            spark, self._step("chaining").checkpoint, spans.by_session, spans.columns
        )
        grouped = self._by_user_day(buffered_spans.union(open_sessions)).groupBy(
            "group"
        )
        sessions = grouped.applyInArrow(
            lambda table: spans.by_session(table), spans.columns
        )
        self.closed.append(spans.described(sessions), _CLOSED_EARLY)

    def _step(self, name: str) -> Schedule:
        return replace(self.schedule, checkpoint=f"{self.schedule.checkpoint}/{name}")

    def _by_user_day(self, spans: DataFrame) -> DataFrame:
        return with_state_group(
            spans,
            self.schedule.state_groups,
            "user_id",
            expr(f"start - pmod(start, {DAY_MICROS})"),
        )

    def _settled(self, events: DataFrame) -> DataFrame:
        spans = SpanTables(self.rules)
        horizon = (unix_micros("ingest_ts") - to_micros(self.delay)).alias("horizon")
        event_spans = events.select(
            *spans.of_event(),
            horizon,
            is_late(self.delay).alias("is_late"),
            serialize_row(),
        )
        keyed_df = with_state_group(
            event_spans,
            self.schedule.state_groups,
            "user_id",
            floor(col("start") / spans.slice_micros),
        )
        output_cols = [*spans.names, "horizon", "is_late", "packed"]
        return apply_with_state(
            keyed_df,
            col("horizon"),
            partial(_finalize_events, spans),
            [*spans.names, "tie"],
            output_cols,
        )

    def _chained(self, finalized_df: DataFrame) -> DataFrame:
        spans = SpanTables(self.rules)
        keyed_df = self._by_user_day(finalized_df.select(*spans.names, "horizon"))
        return apply_with_state(
            keyed_df,
            col("horizon"),
            partial(_merge_spans, spans),
            spans.names,
            spans.names,
        )

    def _store(
        self, event_schema: StructType, batch_df: DataFrame, batch_id: int
    ) -> None:
        with cached(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.closed.append(
                    SpanTables(self.rules).described(batch_df.filter("packed IS NULL")),
                    batch_id,
                ),
                lambda: self.late.append(
                    deserialize_rows(
                        batch_df.filter("packed IS NOT NULL"), event_schema
                    ),
                    batch_id,
                ),
            )


def _finalize_events(
    spans: SpanTables,
    buffered: pa.Table,
    input_tables: Iterator[pa.Table],
    horizon: int,
) -> Generator[pa.Table, None, pa.Table]:
    for table in input_tables:
        late_mask = pc.or_(table["is_late"], pc.less(table["start"], horizon))
        yield table.drop_columns("is_late").append_column("is_late", late_mask).filter(
            late_mask
        )
        buffered = pa.concat_tables(
            [buffered, table.select(buffered.column_names).filter(pc.invert(late_mask))]
        )

    is_final = pc.less(buffered["start"], horizon)
    # A span with no page views propagates the watermark downstream even if no events were finalized.
    finalized = pa.concat_tables(
        [spans.by_slice(buffered.filter(is_final)), spans.blank()]
    )
    for name, value in {"horizon": horizon, "is_late": False, "packed": ""}.items():
        finalized = finalized.append_column(name, pa.repeat(value, len(finalized)))
    yield finalized
    return buffered.filter(pc.invert(is_final))


def _merge_spans(
    spans: SpanTables,
    open_sessions: pa.Table,
    input_tables: Iterator[pa.Table],
    horizon: int,
) -> Generator[pa.Table, None, pa.Table]:
    all_spans = pa.concat_tables(
        [open_sessions, *(table.select(spans.names) for table in input_tables)]
    )
    sessions = spans.by_session(all_spans.filter(pc.greater(all_spans["pageviews"], 0)))
    is_closed = spans.cannot_grow(sessions, horizon)
    yield sessions.filter(is_closed)
    return sessions.filter(~is_closed)
