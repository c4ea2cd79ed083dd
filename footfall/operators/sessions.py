"""Sessionization: group each user's events into sessions, splitting on gaps longer than the timeout.

Events are ordered by ``ts``, then ``path``, and must have non-null ``user_id``, ``ts`` and ``path``. Unless
stated otherwise, sessions end at UTC midnight so that each date can be processed independently. See ``spans``
for how the work is parallelised.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, expr, lag

from footfall.functions.events import session_key
from footfall.functions.funnel import count_purchases
from footfall.functions.times import elapsed_micros, elapsed_seconds, event_date
from footfall.operators import spans
from footfall.operators.spans import SLICE_KEY
from footfall.operators.stretches import SHARD_KEY, with_shards
from footfall.rules import SESSION_KEY, SessionRules

SUMMARY_COLUMNS = (
    *SESSION_KEY,
    "session_id",
    "start_ts",
    "end_ts",
    "pageviews",
    "device_first",
    "session_duration_sec",
)


def sessionize(
    events: DataFrame, rules: SessionRules = SessionRules(), split_on_day: bool = True
) -> DataFrame:
    """Build gold events by adding ``date``, ``gap_min``, ``is_new_session``, ``session_idx`` and ``session_id``.

    Windows are partitioned by shard, so events that are already partitioned by shard are not shuffled.
    If ``split_on_day`` is false, the sessions match those of ``sessions_across_midnight``.
    """
    if not split_on_day:
        return _with_event_gaps(
            _sessionize_across_midnight(
                spans.with_bounded_slices(events, rules), rules
            ),
            rules,
        )
    sharded = with_shards(events, rules)
    shard_window = Window.partitionBy(*SHARD_KEY).orderBy("ts", "path")
    timeout_count = count_if(elapsed_micros("lag_ts", "ts") > rules.timeout_micros)
    lagged = sharded.withColumn("lag_ts", lag("ts").over(shard_window)).withColumn(
        "breaks",
        timeout_count.over(
            shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    numbered = lagged.join(
        _compute_shard_start_state(sharded.filter("is_busy"), rules),
        list(SHARD_KEY),
        "left",
    ).select(
        *dict.fromkeys([*events.columns, "date"]),
        expr("nvl(lag_ts, ts_before) AS previous_ts"),
        expr("nvl(opening_idx, 1) + breaks AS new_idx"),
    )
    indexed = numbered.drop("session_idx").withColumnRenamed("new_idx", "session_idx")
    return _with_event_gaps(
        indexed.withColumn("session_id", session_key(*SESSION_KEY)), rules
    )


def build_sessions(
    events: DataFrame, rules: SessionRules = SessionRules(), purchases: bool = True
) -> DataFrame:
    """Aggregate events directly into one row per session. See ``spans_to_sessions`` for the output columns.

    Counting purchases is the expensive step; pass ``purchases=False`` to skip it.
    """
    return spans_to_sessions(_build_session_spans(events, rules, purchases), rules)


def build_sessions_from_gold(
    gold: DataFrame, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Like ``build_sessions``, but for events that are already sessionized. The timeout is not reapplied."""
    sharded = with_shards(gold, rules)
    group_keys = [*SHARD_KEY, "date", "session_idx"]
    complete_spans, partial_spans = (
        spans.to_spans(sharded.filter(user_filter), group_keys, rules).drop(
            "stretch_start", "lane"
        )
        for user_filter in ("NOT is_busy", "is_busy")
    )
    return spans_to_sessions(
        complete_spans.unionByName(
            spans.merge_spans(partial_spans, SESSION_KEY, rules)
        ),
        rules,
    )


def sessions_across_midnight(
    events: DataFrame, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Build sessions that can cross midnight, numbered over each user's full history and dated by their start.

    The per-user window runs over daily sessions, which the timeout limits to a few per day.
    """
    merged = spans.merge_into_sessions(
        _build_session_spans(events, rules), rules, within=["user_id"]
    )
    return spans_to_sessions(merged.withColumn("date", event_date("start_ts")), rules)


def build_sessions_per_timeout(
    events: DataFrame, timeouts: Sequence[int], rules: SessionRules = SessionRules()
) -> DataFrame:
    """Build sessions for each ``timeout_min`` in one pass, reusing the slices of the shortest timeout."""
    slices = spans.slice_events(events, replace(rules, timeout_min=min(timeouts)))
    return spans_to_sessions(
        spans.merge_sessions_per_timeout(slices, timeouts, rules),
        rules,
        ["timeout_min"],
    )


def spans_to_sessions(
    session_spans: DataFrame, rules: SessionRules, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert spans, one per session, into the sessions table.

    The output has the ``SUMMARY_COLUMNS``; ``entry_path``, ``entry_referrer``, ``entry_device`` and ``exit_path``;
    ``checkout_views``; ``steps_reached`` and a flag per funnel step; and, if counted, ``purchases_in_session``.
    """
    columns = {
        "session_id": session_key(*SESSION_KEY),
        "device_first": expr("first_device.device"),
        "session_duration_sec": elapsed_seconds("start_ts", "end_ts"),
        "steps_reached": steps_reached(rules.steps),
    }
    purchase_columns = (
        {"purchases_in_session": count_purchases("effect", rules.steps)}
        if "effect" in session_spans.columns
        else {}
    )
    is_entry_device = (
        "first_device.ts = first_view.ts AND first_device.path = first_view.path"
    )
    return session_spans.withColumns(columns | purchase_columns).selectExpr(
        *extra_columns,
        *SUMMARY_COLUMNS,
        "first_view.path AS entry_path",
        "first_view.referrer AS entry_referrer",
        f"if({is_entry_device}, device_first, NULL) AS entry_device",
        "last_view.path AS exit_path",
        "checkout_views",
        "steps_reached",
        *(
            f"steps_reached > {step_idx} AS `{flag}`"
            for step_idx, flag in enumerate(rules.flag_names)
        ),
        *purchase_columns,
    )


def _compute_shard_start_state(
    hot_user_events: DataFrame, rules: SessionRules
) -> DataFrame:
    """Return each hot user shard's first session index and the timestamp of the preceding event that day."""
    slices = (
        spans.with_fine_grained_slices(hot_user_events, rules)
        .groupBy(*SHARD_KEY, "date", "slice_no")
        .agg(*_bounds())
    )
    by_shard = spans.number_sessions(slices, rules.timeout_micros).groupBy(
        *SHARD_KEY, "date"
    )
    return by_shard.agg(
        expr("min(session_idx) AS opening_idx"),
        expr("min_by(previous_ts, start_ts) AS ts_before"),
    ).drop("date")


def _bounds() -> list[Column]:
    return [F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")]


def _sessionize_across_midnight(
    sliced_events: DataFrame, rules: SessionRules
) -> DataFrame:
    """Add ``previous_ts``, ``session_idx`` and ``session_id`` to sliced events, using windows partitioned by slice."""
    daily_slices = spans.number_sessions(
        sliced_events.groupBy(*SLICE_KEY).agg(*_bounds()), rules.timeout_micros
    )
    renumbered = _renumber_across_midnight(daily_slices, rules)
    # The window and the join share one shuffle and one sort of the events.
    lagged = sliced_events.withColumn(
        "lag_ts", lag("ts").over(Window.partitionBy(*SLICE_KEY).orderBy("ts", "path"))
    )
    joined = lagged.join(renumbered, list(SLICE_KEY)).withColumn(
        "previous_ts", coalesce("lag_ts", "previous_ts")
    )
    return joined.drop("slice_no", "start_ts", "end_ts", "lag_ts")


def _with_event_gaps(events: DataFrame, rules: SessionRules) -> DataFrame:
    columns = {
        "gap_min": elapsed_seconds("previous_ts", "ts") / 60,
        "is_new_session": spans.is_session_start(
            "previous_ts", "ts", rules.timeout_micros
        ),
    }
    return events.withColumns(columns).drop("previous_ts")


def _build_session_spans(
    events: DataFrame, rules: SessionRules, purchases: bool = True
) -> DataFrame:
    return spans.merge_into_sessions(
        spans.slice_events(events, rules, purchases), rules
    )


def _renumber_across_midnight(slices: DataFrame, rules: SessionRules) -> DataFrame:
    """Reassign numbered slices from daily sessions to sessions merged across midnight."""
    daily_key = ["user_id", "date", "daily_idx"]
    slices = slices.withColumnsRenamed(
        {"session_idx": "daily_idx", "previous_ts": "earlier_today"}
    )
    daily_sessions = slices.groupBy(*daily_key).agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
    )
    start_date = F.min("date").over(Window.partitionBy("user_id", "session_idx"))
    renumbered = spans.number_sessions(
        daily_sessions, rules.timeout_micros, within=["user_id"]
    ).drop("start_ts", "end_ts")
    joined = slices.join(
        renumbered.withColumn(
            "session_id", session_key("user_id", start_date, "session_idx")
        ),
        daily_key,
    )
    return joined.withColumn(
        "previous_ts", coalesce("earlier_today", "previous_ts")
    ).drop("earlier_today")


def steps_reached(steps: Sequence[str]) -> Column:
    """Count the steps whose first visits occur in funnel order. Timestamp ties are broken by path."""
    when_clauses = ["WHEN step_0_ts IS NULL THEN 0L"]
    for step_idx, (previous_step, step) in enumerate(pairwise(steps), start=1):
        comparison = ">=" if step > previous_step else ">"
        when_clauses.append(
            f"WHEN (step_{step_idx}_ts {comparison} step_{step_idx - 1}_ts) IS NOT TRUE THEN {step_idx}L"
        )
    return expr(f"CASE {' '.join(when_clauses)} ELSE {len(steps)}L END")
