"""Trigger and checkpoint settings for streaming queries, and their shared late-event check."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.functions.times import elapsed_micros
from footfall.runtime import configured

ALLOWED_DELAY = timedelta(hours=3)

_EVENTS_PER_GROUP = 1 << 16
_GROUPS_PER_TASK = 8


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location, trigger interval and state sizing for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. Restarting with the same directory resumes the stream.
        every: Trigger interval, such as ``"5 minutes"``. If unset, the stream processes the available data
            and stops, which suits an hourly scheduler.
        state_groups: Number of hash groups for the keys of a stateful stream. A task deserializes one group's state
            and input rows at a time; see ``sized_for``. This value must not change when resuming from an existing
            checkpoint.
    """

    checkpoint: str
    every: str | None = None
    state_groups: int = 64

    def sized_for(self, num_events: int) -> Schedule:
        """Return a copy with enough ``state_groups`` for ``num_events`` (the largest batch plus the allowed delay)."""
        return replace(
            self,
            state_groups=max(self.state_groups, -(-num_events // _EVENTS_PER_GROUP)),
        )

    def state_partitions(self, spark: SparkSession) -> AbstractContextManager[None]:
        """Return a context in which new streams get enough shuffle partitions to hold only a few state groups each.

        Spark transfers the serialized state of all groups in a partition to and from Python at once.
        """
        conf_key = "spark.sql.shuffle.partitions"
        num_partitions = max(
            int(spark.conf.get(conf_key)), -(-self.state_groups // _GROUPS_PER_TASK)
        )
        return configured(spark, {conf_key: str(num_partitions)})

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its ID."""
        return self.start_writer(stream_df.writeStream.foreachBatch(process_batch))

    def start_writer(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query from a writer whose sink is already configured."""
        triggered = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        return triggered.option("checkpointLocation", self.checkpoint).start()


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def is_late(delay: timedelta) -> Column:
    """Return whether an event was ingested more than ``delay`` after its event time."""
    return elapsed_micros("ts", "ingest_ts") > to_micros(delay)
