"""Navigation analysis: full session journeys and page-to-page transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    lead,
    length,
    struct,
    when,
)

from footfall.functions.funnel import count_purchases
from footfall.functions.times import elapsed_seconds
from footfall.operators import spans
from footfall.operators.ranking import top_k
from footfall.operators.skew import with_group_total
from footfall.operators.spans import SLICE_KEY, USER_DAY
from footfall.rules import SESSION_KEY, SessionRules
from footfall.runtime import materialize

SEPARATOR = " > "
EXIT = "(exit)"


def journey_parts(
    events: DataFrame, rules: SessionRules = SessionRules(), part_views: int = 100
) -> DataFrame:
    """Split each session's ``journey`` into ``parts`` of up to ``part_views`` pages, with a 1-based ``part_no``.

    Store this format when a shared account makes sessions too long for a single value. A page's session position
    is its slice position plus the page views in preceding slices, so no task has to process a whole session.
    """
    sorted_paths = expr("sort_array(collect_list(struct(ts, path))).path AS paths")
    slices = spans.to_spans(
        spans.with_bounded_slices(events, rules),
        SLICE_KEY,
        rules,
        sorted_paths,
        purchases=False,
    )
    slice_paths = materialize(
        slices.select(*SLICE_KEY, "start_ts", "end_ts", "pageviews", "paths")
    )
    session_window = Window.partitionBy(*SESSION_KEY)
    slice_offsets = spans.number_sessions(
        slice_paths.drop("paths"), rules.timeout_micros
    ).select(
        *SLICE_KEY,
        "session_idx",
        (
            F.sum("pageviews").over(session_window.orderBy("start_ts"))
            - col("pageviews")
        ).alias("before"),
        ceil(F.sum("pageviews").over(session_window) / part_views).alias("parts"),
    )
    views = slice_paths.join(slice_offsets, list(SLICE_KEY)).selectExpr(
        *SESSION_KEY, "parts", "before", "posexplode(paths) AS (place, path)"
    )
    parts = views.groupBy(
        *SESSION_KEY, expr(f"(before + place) div {part_views} + 1 AS part_no")
    )
    return parts.agg(
        expr(
            f"array_join(sort_array(collect_list(struct(before + place, path))).path, '{SEPARATOR}') AS journey"
        ),
        expr("count(*) AS pageviews"),
        expr("max(parts) AS parts"),
    )


def session_paths(events: DataFrame, rules: SessionRules = SessionRules()) -> DataFrame:
    """Return each session's ordered pages as one string. Slices are sorted in parallel, then concatenated.

    A single value is limited to 2 GB; ``journey_parts`` avoids this limit.
    """
    sessions = spans.merge_spans(
        _build_journey_parts(events, rules, purchases=False),
        SESSION_KEY,
        rules,
        _concat_journey_parts("true"),
    )
    return sessions.selectExpr(
        *SESSION_KEY,
        "journey",
        "first_view.path AS entry_path",
        "last_view.path AS exit_path",
        "pageviews",
    )


def top_journeys(
    events: DataFrame,
    rules: SessionRules = SessionRules(),
    k: int = 10,
    long_chars: int = 1_000_000,
) -> DataFrame:
    """Return the ``k`` most common full journeys, separately for sessions with and without a purchase.

    Journeys longer than ``long_chars`` are concatenated only if they could rank in the top ``k``. The result is exact.
    """
    journey_length = F.sum(length("journey") + len(SEPARATOR)).over(
        Window.partitionBy(*SESSION_KEY)
    )
    parts = materialize(
        _build_journey_parts(events, rules, purchases=True).withColumn(
            "chars", journey_length
        )
    )
    while True:
        counts = materialize(_count_journeys(parts, rules, long_chars))
        top_counts = top_k(
            counts,
            k,
            [desc("sessions"), coalesce("opening", "journey"), "chars"],
            by=["bought"],
        )
        max_chars = top_counts.agg(F.max("chars")).first()[0] or 0
        if max_chars <= long_chars:
            break
        long_chars = 2 * max_chars
    totals = counts.groupBy("bought").agg(expr("sum(sessions) AS all_sessions"))
    return top_counts.join(totals, "bought").selectExpr(
        "bought",
        "rank",
        "journey",
        "sessions",
        "users",
        "sessions / all_sessions AS share",
    )


def page_transitions(
    events: DataFrame, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Compute transition count, share of page views and mean dwell time per page and next page (or ``(exit)``)."""
    sliced_events = spans.with_bounded_slices(events, rules)
    slice_window = Window.partitionBy(*SLICE_KEY).orderBy("ts", "path")
    slice_transitions = sliced_events.select(
        "ts", "path", lead(struct("ts", "path")).over(slice_window).alias("next")
    )

    # Link the last view of each slice to the first view of the next slice, unless that starts a new session.
    user_day_window = Window.partitionBy(*USER_DAY).orderBy("start_ts")
    boundaries = spans.to_spans(sliced_events, SLICE_KEY, rules, purchases=False)
    boundaries = boundaries.select(
        "last_view.*", lead("first_view").over(user_day_window).alias("next")
    )
    is_same_session = ~spans.is_session_start("ts", "next.ts", rules.timeout_micros)
    boundary_transitions = boundaries.withColumn(
        "next", when(is_same_session, struct("next.ts", "next.path"))
    )

    transitions = slice_transitions.filter("next IS NOT NULL").unionByName(
        boundary_transitions
    )
    transition_stats = transitions.groupBy(
        "path", expr(f"nvl(next.path, '{EXIT}') AS next_path")
    ).agg(
        expr("count(*) AS moves"),
        avg(elapsed_seconds("ts", "next.ts")).alias("mean_seconds"),
    )
    with_views = with_group_total(
        materialize(transition_stats),
        ["path"],
        "views",
        salt_by="next_path",
        value="moves",
    )
    return with_views.selectExpr(
        "path", "next_path", "moves", "moves / views AS share", "mean_seconds"
    )


def _build_journey_parts(
    events: DataFrame, rules: SessionRules, purchases: bool
) -> DataFrame:
    sliced_events = spans.with_bounded_slices(events, rules)
    journey = expr(
        f"array_join(sort_array(collect_list(struct(ts, path))).path, '{SEPARATOR}') AS journey"
    )
    parts = spans.to_spans(
        sliced_events, SLICE_KEY, rules, journey, purchases=purchases
    )
    return spans.number_sessions(parts, rules.timeout_micros)


def _count_journeys(
    parts: DataFrame, rules: SessionRules, long_chars: int
) -> DataFrame:
    """Count sessions and users per purchase outcome and journey.

    Long journeys are grouped by length instead of content and sorted by the group's minimum ``opening`` part. Both
    approximations can only improve their rank, so any that fall outside the top k can safely be pruned.
    """
    first_part = expr(
        f"min_by(if(chars > {long_chars}, journey, NULL), start_ts) AS opening"
    )
    full_journey = _concat_journey_parts(f"chars <= {long_chars}")
    sessions = spans.merge_spans(
        parts, [*SESSION_KEY, "chars"], rules, full_journey, first_part
    )
    return sessions.groupBy(
        (count_purchases("effect", rules.steps) > 0).alias("bought"), "chars", "journey"
    ).agg(
        expr("count(*) AS sessions"),
        expr("count(DISTINCT user_id) AS users"),
        expr("min(opening) AS opening"),
    )


def _concat_journey_parts(condition: str) -> Column:
    """Concatenate a session's parts in order, returning an empty string where ``condition`` does not hold."""
    sorted_parts = f"sort_array(collect_list(if({condition}, struct(start_ts, journey), NULL))).journey"
    return expr(f"array_join({sorted_parts}, '{SEPARATOR}') AS journey")
