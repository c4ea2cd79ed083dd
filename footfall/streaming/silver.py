"""Clean incoming drop files and stream them into the silver layer."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.cleaning import classify_lines
from footfall.operators.parsing import add_lineage
from footfall.plans.deliveries import merge_classified_lines
from footfall.rules import CleaningRules, utc_now
from footfall.sources.drops import with_line_order
from footfall.sources.events import EventLayer
from footfall.sources.layers import Layer
from footfall.streaming.runner import Schedule


def stream_to_silver(
    lines: DataFrame,
    silver: EventLayer,
    quarantine: Layer,
    schedule: Schedule,
    rules: CleaningRules = CleaningRules(),
    clock: Callable[[], datetime] = utc_now,
    completed: Layer | None = None,
) -> StreamingQuery:
    """Merge lines from ``stream_drops`` into silver and quarantine using ``merge_classified_lines``.

    Deduplication keeps an event's last copy by file name, delivery and line, regardless of file arrival order.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = classify_lines(
            add_lineage(with_line_order(batch_df), batch_id, clock()), rules
        )
        merge_classified_lines(classified_df, silver, quarantine, completed)

    return schedule.start(lines, process_batch)
