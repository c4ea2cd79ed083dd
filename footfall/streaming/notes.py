"""Incrementally update the site catalog from a stream of file change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.plans.site import merge_changes
from footfall.rules import SiteRules
from footfall.sources.layers import Layer
from footfall.streaming.runner import Schedule


def stream_note_changes(
    changes: DataFrame, catalog: Layer, schedule: Schedule, rules: SiteRules
) -> StreamingQuery:
    """Merge each batch of add, change and delete events into a ``catalog_layer``.

    The catalog tracks the latest event for each file, so duplicate, late and replayed events are handled safely.
    """
    return schedule.start(
        changes, lambda batch, _: merge_changes(batch, catalog, rules)
    )
