"""Skew-tolerant sessionization based on spans: partial aggregates that are merged into sessions.

A window over a user's events would send a shared account or a crawler to a single task. To avoid this, events are
first bucketed into time slices no longer than the session timeout. No session boundary can fall within a slice, so
the events of one user and slice reduce to one row with a plain aggregation, mostly map-side. That row is a
*span*. Only spans go through a window, and a user has at most one per slice regardless of event volume.
When a task must hold all of a slice's events at once, hot slices are split further into one-second slices.

Consecutive spans merge into a span with the same schema. A session is such a merged span, as are
sessions with a longer timeout and the open sessions of a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from footfall.functions.funnel import compose_transitions, visits_to_transition
from footfall.functions.times import (
    MINUTE_MICROS,
    SECOND_MICROS,
    elapsed_micros,
    event_date,
    micros_of_day,
)
from footfall.operators.skew import lookup_join
from footfall.rules import SessionRules
from footfall.runtime import materialize

USER_DAY = ("user_id", "date")
SLICE_KEY = (*USER_DAY, "slice_no")


def with_slices(events: DataFrame, width_micros: int) -> DataFrame:
    """Add each event's UTC ``date`` and ``slice_no``, the index of its time slice within that date."""
    return events.withColumns(
        {
            "date": event_date("ts"),
            "slice_no": floor(micros_of_day("ts") / width_micros),
        }
    )


def with_fine_grained_slices(events: DataFrame, rules: SessionRules) -> DataFrame:
    """Apply ``with_slices`` with a width of at most one second, so that even a hot user's slice fits in a task."""
    return with_slices(events, min(SECOND_MICROS, rules.timeout_micros))


def with_bounded_slices(events: DataFrame, rules: SessionRules) -> DataFrame:
    """Apply ``with_slices`` with the timeout as the width, and split hot slices into one-second slices."""
    sliced = with_slices(events, rules.timeout_micros)
    flagged = lookup_join(
        sliced,
        _find_hot_keys(sliced, SLICE_KEY, rules).withColumn("crowded", lit(True)),
        SLICE_KEY,
        "left",
    )
    second = when(col("crowded"), floor(micros_of_day("ts") / SECOND_MICROS))
    # Renumber slices by start time so that slices of different widths stay in order.
    slice_start = greatest(
        col("slice_no") * rules.timeout_micros, second * SECOND_MICROS
    )
    return flagged.withColumn("slice_no", slice_start).select(*sliced.columns)


def slice_events(
    events: DataFrame, rules: SessionRules, purchases: bool = True
) -> DataFrame:
    """Aggregate events into one span per user and slice, with its ``date``."""
    sliced = (
        with_bounded_slices(events, rules)
        if purchases
        else with_slices(events, rules.timeout_micros)
    )
    return to_spans(sliced, SLICE_KEY, rules, purchases=purchases).drop("slice_no")


def to_spans(
    events: DataFrame,
    keys: Sequence[str],
    rules: SessionRules,
    *extra_aggs: Column,
    purchases: bool = True,
) -> DataFrame:
    """Aggregate events into one span per key, including any ``extra_aggs``.

    Without ``purchases`` every aggregate has a fixed size, so a key may have any number of events.
    """
    step_conditions = [col("path") == step for step in rules.steps]
    return events.groupBy(*keys).agg(
        expr("min(ts) AS start_ts"),
        expr("max(ts) AS end_ts"),
        expr("count(*) AS pageviews"),
        expr("min(struct(ts, path, referrer)) AS first_view"),
        expr("max(struct(ts, path)) AS last_view"),
        expr("min(if(device IS NULL, NULL, struct(ts, path, device))) AS first_device"),
        count_if(step_conditions[-1]).alias("checkout_views"),
        *(
            F.min(when(is_step, col("ts"))).alias(f"step_{idx}_ts")
            for idx, is_step in enumerate(step_conditions)
        ),
        *(
            [_aggregate_funnel_transitions(rules.steps).alias("effect")]
            if purchases
            else []
        ),
        *extra_aggs,
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], rules: SessionRules, *extra_aggs: Column
) -> DataFrame:
    """Merge consecutive spans into one span per key, including any ``extra_aggs``."""
    aggs = [
        expr("min(start_ts) AS start_ts"),
        expr("max(end_ts) AS end_ts"),
        expr("sum(pageviews) AS pageviews"),
        expr("min(first_view) AS first_view"),
        expr("max(last_view) AS last_view"),
        expr("min(first_device) AS first_device"),
        expr("sum(checkout_views) AS checkout_views"),
        *(
            expr(f"min(step_{idx}_ts) AS step_{idx}_ts")
            for idx in range(len(rules.steps))
        ),
    ]
    if "effect" in spans.columns:
        ordered_transitions = expr(
            "sort_array(collect_list(struct(start_ts, effect))).effect"
        )
        aggs.append(
            compose_transitions(ordered_transitions, rules.steps).alias("effect")
        )
    return spans.groupBy(*keys).agg(*aggs, *extra_aggs)


def with_previous_ts(spans: DataFrame, within: Sequence[str] = USER_DAY) -> DataFrame:
    """Add ``previous_ts``: the timestamp of the latest event in the preceding spans."""
    window = (
        Window.partitionBy(*within)
        .orderBy("start_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("previous_ts", F.max("end_ts").over(window))


def session_index(timeout_micros: int, within: Sequence[str] = USER_DAY) -> Column:
    """Return the running count of session starts. Requires ``with_previous_ts``."""
    window = (
        Window.partitionBy(*within)
        .orderBy("start_ts")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return count_if(is_session_start("previous_ts", "start_ts", timeout_micros)).over(
        window
    )


def number_sessions(
    spans: DataFrame, timeout_micros: int, within: Sequence[str] = USER_DAY
) -> DataFrame:
    """Add ``previous_ts`` and the 1-based ``session_idx`` to each span."""
    return with_previous_ts(spans, within).withColumn(
        "session_idx", session_index(timeout_micros, within)
    )


def merge_into_sessions(
    spans: DataFrame, rules: SessionRules, within: Sequence[str] = USER_DAY
) -> DataFrame:
    """Merge spans that are no more than the timeout apart, giving one span per session."""
    return merge_spans(
        number_sessions(spans, rules.timeout_micros, within),
        [*within, "session_idx"],
        rules,
    )


def merge_sessions_per_timeout(
    spans: DataFrame, timeouts: Sequence[int], rules: SessionRules
) -> DataFrame:
    """Sessionize like ``merge_into_sessions`` for each ``timeout_min``. No timeout may be shorter than the slice width.

    Each user-day's spans, at most one per slice, are collected into an array, and each session is a contiguous range of
    that array. Spans are therefore shuffled and sorted once, regardless of the number of timeouts.
    """
    step_ts_cols = [f"step_{idx}_ts" for idx in range(len(rules.steps))]
    # Collect the view columns into a separate array so that Spark can prune it when unused.
    array_fields = {
        "figures": ["end_ts", "pageviews", "checkout_views", *step_ts_cols, "effect"],
        "views": ["first_view", "last_view", "first_device"],
    }
    array_aggs = (
        sort_array(collect_list(struct("start_ts", *fields))).alias(name)
        for name, fields in array_fields.items()
    )
    user_days = spans.repartition(*USER_DAY).groupBy(*USER_DAY).agg(*array_aggs)

    def is_boundary(idx: Column) -> Column:
        previous_span = get("figures", idx - 1)
        span = get("figures", idx)
        return is_session_start(
            previous_span["end_ts"],
            span["start_ts"],
            col("timeout_min") * MINUTE_MICROS,
        )

    per_timeout = user_days.withColumn(
        "timeout_min", explode(lit(sorted(set(timeouts))).cast("array<long>"))
    )
    with_bounds = per_timeout.withColumn(
        "bounds", F.filter(expr("sequence(0, size(figures))"), is_boundary)
    )
    session_spans = with_bounds.selectExpr(
        "*", "explode(sequence(1, size(bounds) - 1)) AS run"
    ).selectExpr(
        *USER_DAY,
        "timeout_min",
        "bigint(run) AS session_idx",
        *(
            f"slice({name}, bounds[run - 1] + 1, bounds[run] - bounds[run - 1]) AS {name}"
            for name in array_fields
        ),
    )
    session_cols = {
        "start_ts": array_min("figures.start_ts"),
        "end_ts": array_max("figures.end_ts"),
        "pageviews": expr(
            "aggregate(figures.pageviews, 0L, (total, more) -> total + more)"
        ),
        "first_view": array_min("views.first_view"),
        "last_view": array_max("views.last_view"),
        "first_device": array_min("views.first_device"),
        "checkout_views": expr(
            "aggregate(figures.checkout_views, 0L, (total, more) -> total + more)"
        ),
        **{name: array_min(f"figures.{name}") for name in step_ts_cols},
        "effect": compose_transitions(col("figures.effect"), rules.steps),
    }
    return session_spans.withColumns(session_cols).drop(*array_fields)


def is_session_start(
    previous_ts: Column | str, ts: Column | str, timeout_micros: Column | int
) -> Column:
    """Return true if there is no previous event or the gap is strictly longer than the timeout."""
    return coalesce(elapsed_micros(previous_ts, ts) > timeout_micros, lit(True))


def _find_hot_keys(
    events: DataFrame, keys: Sequence[str], rules: SessionRules
) -> DataFrame:
    """Return the keys with more than ``slice_rows`` events.

    Counts are exact, so even a very short burst is detected and other keys are unaffected. The result is
    materialized so that the planner knows how small it is.
    """
    return materialize(
        events.groupBy(*keys)
        .count()
        .filter(f"count > {rules.slice_rows}")
        .drop("count")
    )


def _aggregate_funnel_transitions(steps: Sequence[str]) -> Column:
    """Aggregate a group's funnel page visits into one state transition. Visits to other pages are not collected."""
    sorted_steps = sorted(steps)
    # Encode each visit as one integer that sorts like (ts, path), with its index in ``sorted_steps`` as the remainder.
    path_to_idx = create_map(
        *(lit(value) for idx, step in enumerate(sorted_steps) for value in (step, idx))
    )
    encoded_visits = sort_array(
        collect_list(
            micros_of_day("ts") * len(steps) + try_element_at(path_to_idx, "path")
        )
    )
    step_numbers = lit([steps.index(step) for step in sorted_steps])
    return visits_to_transition(
        transform(
            encoded_visits,
            lambda visit: get(step_numbers, (visit % len(steps)).cast("int")),
        ),
        steps,
    )
