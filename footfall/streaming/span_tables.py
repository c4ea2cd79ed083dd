"""Spans (see ``footfall.operators.spans``) represented as flat Arrow tables for use in streaming state."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    get,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from footfall.functions.funnel import count_purchases
from footfall.functions.times import DAY_MICROS, SECOND_MICROS
from footfall.operators.sessions import steps_reached
from footfall.rules import SessionRules

_NEVER = 2**62


@dataclass(frozen=True)
class SpanTables:
    """Builds and merges spans. Each has ``user_id``, ``start``, ``end``, ``pageviews`` and, per funnel step ``n``,
    a first visit time ``first_n`` and a state transition entry ``effect_n``. Times are Unix microseconds.
    """

    rules: SessionRules

    @property
    def names(self) -> list[str]:
        """The span column names."""
        return [
            "user_id",
            "start",
            "end",
            "pageviews",
            *self._per_step("first"),
            *self._per_step("effect"),
        ]

    @property
    def columns(self) -> str:
        """The span schema as a DDL string."""
        return ", ".join(
            f"{name} {'string' if name == 'user_id' else 'bigint'}"
            for name in self.names
        )

    @property
    def slice_micros(self) -> int:
        """The duration of a time slice, short enough that it cannot contain a session boundary."""
        return min(SECOND_MICROS, self.rules.timeout_micros)

    def of_event(self) -> list[Column]:
        """Return the span columns for one event, plus a ``tie`` column that breaks timestamp ties by path."""
        steps = self.rules.steps
        ts_micros = unix_micros("ts")
        path = col("path")
        transition = get(
            lit(_build_view_effects(len(steps))),
            array_position(lit(list(steps)), path).cast("int"),
        )
        values = [
            *(col("user_id"), ts_micros, ts_micros, lit(1).cast("long")),
            *(when(path == step, ts_micros).otherwise(_NEVER) for step in steps),
            *(get(transition, i).cast("long") for i in range(len(steps))),
        ]
        span_cols = (
            value.alias(name) for value, name in zip(values, self.names, strict=True)
        )
        return [*span_cols, array_position(lit(sorted(steps)), path).alias("tie")]

    def described(self, sessions: DataFrame) -> DataFrame:
        """Add ``start_ts``, ``end_ts``, ``steps_reached`` and ``purchases`` to complete sessions."""
        steps = self.rules.steps
        first_visits = {
            f"step_{i}_ts": expr(f"nullif(first_{i}, {_NEVER})")
            for i in range(len(steps))
        }
        return sessions.withColumns(first_visits).withColumns(
            {
                "start_ts": timestamp_micros("start"),
                "end_ts": timestamp_micros("end"),
                "steps_reached": steps_reached(steps),
                "purchases": count_purchases(array(*self._per_step("effect")), steps),
            }
        )

    def blank(self) -> pa.Table:
        """Return a single placeholder span with no page views."""
        return pa.table({name: ["" if name == "user_id" else 0] for name in self.names})

    def by_slice(self, events: pa.Table) -> pa.Table:
        """Aggregate events into one span per user and time slice."""
        sorted_events = events.sort_by(
            [(name, "ascending") for name in ("user_id", "start", "tie")]
        )
        return self._merged(
            sorted_events,
            np.diff(sorted_events["start"].to_numpy() // self.slice_micros) != 0,
        )

    def by_session(self, spans: pa.Table) -> pa.Table:
        """Merge each user's consecutive spans into sessions, splitting on gaps longer than the timeout."""
        sorted_spans = spans.sort_by(
            [(name, "ascending") for name in ("user_id", "start")]
        )
        gaps = (
            sorted_spans["start"].to_numpy()[1:] - sorted_spans["end"].to_numpy()[:-1]
        )
        return self._merged(sorted_spans, gaps > self.rules.timeout_micros)

    def cannot_grow(self, sessions: pa.Table, watermark: int) -> np.ndarray:
        """Return a mask of the sessions that have timed out, or whose day has ended, as of the watermark."""
        end_times = sessions["end"].to_numpy()
        return (end_times + self.rules.timeout_micros < watermark) | (
            end_times // DAY_MICROS < watermark // DAY_MICROS
        )

    def _per_step(self, prefix: str) -> list[str]:
        return [f"{prefix}_{i}" for i in range(len(self.rules.steps))]

    def _merged(self, sorted_spans: pa.Table, is_boundary: np.ndarray) -> pa.Table:
        """Merge adjacent spans with the same user and date, except where ``is_boundary`` separates them."""
        user_ids = sorted_spans["user_id"]
        is_run_start = np.ones(len(sorted_spans), bool)
        is_new_date = np.diff(sorted_spans["start"].to_numpy() // DAY_MICROS) != 0
        is_run_start[1:] = (
            is_boundary
            | is_new_date
            | np.asarray(pc.not_equal(user_ids[1:], user_ids[:-1]), bool)
        )
        run_starts = np.flatnonzero(is_run_start)

        reducers = {"start": np.minimum, "end": np.maximum, "pageviews": np.add}
        reducers |= dict.fromkeys(self._per_step("first"), np.minimum)
        aggregates = (
            reducer.reduceat(sorted_spans[name].to_numpy(), run_starts)
            for name, reducer in reducers.items()
        )
        transitions = _compose_effects_by_run(
            np.column_stack(
                [sorted_spans[name].to_numpy() for name in self._per_step("effect")]
            ),
            is_run_start,
        )
        return pa.table(
            [user_ids.take(run_starts), *aggregates, *transitions.T], self.names
        )


def _build_view_effects(num_steps: int) -> list[list[int]]:
    """Build the state transitions for a non-funnel page, the funnel's entry page and each later step."""
    states = range(-1, num_steps - 1)
    return [
        list(states),
        [0] * num_steps,
        *(
            [state + (state + 1 == step) for state in states]
            for step in range(1, num_steps)
        ),
    ]


def _compose_effects_by_run(
    transitions: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Reduce each run of rows to one by composing adjacent transitions pairwise, as in ``compose_transitions``."""
    funnel_length = transitions.shape[1] - 1
    while not is_run_start.all():
        indices = np.arange(len(is_run_start))
        is_right = (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 1
        left_idx = np.flatnonzero(is_right) - 1
        completed_steps = np.maximum(
            transitions[left_idx] - transitions[left_idx] % funnel_length, 0
        )
        transitions[left_idx] = completed_steps + np.take_along_axis(
            transitions[is_right], transitions[left_idx] - completed_steps + 1, axis=1
        )
        transitions = transitions[~is_right]
        is_run_start = is_run_start[~is_right]
    return transitions
