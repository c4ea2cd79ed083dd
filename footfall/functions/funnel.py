"""Array expressions for two funnel metrics: depth and purchases.

*Depth* uses first visits only: a step is reached if the previous step was reached and was first
visited earlier.

*Purchases* count funnel completions. Visits before the entry page are ignored; a completion then requires the
remaining steps in order, though not consecutively. Revisiting the entry page resets the current attempt, and
after a purchase the next attempt may skip the entry page.

Purchase progress is a single integer state: -1 before the entry page, otherwise the number of steps taken in
completed attempts plus the current one. The *transition* for a sequence of visits is an array mapping each
start state to its end state. Consecutive transitions compose into one of the same small size, so a session
of any length can be processed in chunks across executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    expr,
    floor,
    get,
    greatest,
    lit,
    nullif,
    size,
    transform,
    when,
    zip_with,
)


def first_position(values: Column | str, value: Column | str) -> Column:
    """Return the zero-based index of a value's first occurrence in an array, or null if it is absent."""
    return nullif(array_position(values, value), lit(0)) - 1


def funnel_depth(paths: Column | str, steps: Column | str) -> Column:
    """Count the ``steps`` reached by an ordered array of paths. Null and duplicate steps are never reached."""
    positions = transform(steps, lambda step: first_position(paths, step))
    prev_positions = array_prepend(positions, -1)
    in_order = zip_with(
        positions,
        prev_positions,
        lambda pos, prev_pos: coalesce(pos > prev_pos, lit(False)),
    )
    return array_position(in_order, False) - 1


def funnel_flags(paths: Column | str, steps: Sequence[str]) -> Column:
    """Return one boolean per step, indicating whether an ordered array of paths reaches it."""
    depth = funnel_depth(paths, lit(list(steps)))
    return array(*(depth > step_idx for step_idx in range(len(steps))))


def funnel_completions(paths: Column | str, steps: Sequence[str]) -> Column:
    """Count the purchases in an ordered array of paths."""
    visits = transform(paths, lambda path: array_position(lit(list(steps)), path) - 1)
    return count_purchases(visits_to_transition(array_remove(visits, -1), steps), steps)


def visits_to_transition(visits: Column, steps: Sequence[str]) -> Column:
    """Build the transition for an ordered array of visits, each given as a zero-based index into ``steps``."""
    cycle_length = len(steps) - 1

    def apply_visit(progress: Column, step: Column) -> Column:
        is_next = (progress >= 0) & (step == progress % cycle_length + 1)
        return (
            when(step == 0, _completed_progress(progress, cycle_length))
            .when(is_next, progress + 1)
            .otherwise(progress)
        )

    return _build_transition(visits, cycle_length, apply_visit)


def compose_transitions(transitions: Column, steps: Sequence[str]) -> Column:
    """Compose an ordered array of transitions into a single transition."""
    cycle_length = len(steps) - 1

    def apply(progress: Column, transition: Column) -> Column:
        completed = _completed_progress(progress, cycle_length)
        return completed + get(transition, (progress - completed + 1).cast("int"))

    return when(size(transitions) == 1, get(transitions, 0)).otherwise(
        _build_transition(transitions, cycle_length, apply)
    )


def count_purchases(transition: Column | str, steps: Sequence[str]) -> Column:
    """Count a session's purchases from its overall transition."""
    return floor(greatest(get(transition, 0), lit(0)) / (len(steps) - 1))


def _completed_progress(progress: Column, cycle_length: int) -> Column:
    """Return the progress from completed attempts, excluding the current attempt."""
    return greatest(progress - progress % cycle_length, lit(0))


def _build_transition(
    items: Column, cycle_length: int, advance: Callable[[Column, Column], Column]
) -> Column:
    states = expr(f"sequence(-1L, {cycle_length - 1}L)")
    # Bind the items through a single-element array so they are evaluated once, not once per start state.
    transitions = transform(
        array(items),
        lambda arr: transform(states, lambda state: aggregate(arr, state, advance)),
    )
    return get(transitions, 0)
