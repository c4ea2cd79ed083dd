"""Conversion reports over the sessions table, and custom analyst-defined funnels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    lag,
    lit,
    sequence,
    when,
)

from footfall.functions.funnel import funnel_depth
from footfall.functions.ratios import safe_ratio
from footfall.operators import spans
from footfall.operators.ranking import top_k
from footfall.operators.skew import lookup_join
from footfall.rules import SESSION_KEY, CleaningRules, SessionRules
from footfall.runtime import materialize


def step_labels(steps: Sequence[str]) -> list[str]:
    """Return the display labels for funnel report rows, starting with the all-sessions row."""
    first, *middle, last = steps
    return [
        "Sesiones",
        f"→ con '{first}'",
        *(f"→ luego '{step}'" for step in middle),
        f"→ luego '{last}' (compra)",
    ]


def compute_funnel_counts(
    sessions: DataFrame, rules: SessionRules = SessionRules(), by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with a ``reached`` array: the total session count, then the count reaching each step."""
    counts_sql = ", ".join(
        f"count_if(steps_reached >= {step_no})"
        for step_no in range(len(rules.steps) + 1)
    )
    return sessions.groupBy(*by).agg(expr(f"array({counts_sql}) AS reached"))


def build_funnel(
    sessions: DataFrame, rules: SessionRules = SessionRules(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute session counts per group and step, with step-to-step and overall conversion rates."""
    steps = compute_funnel_counts(sessions, rules, by).selectExpr(
        "*", "posexplode(reached) AS (step_no, sessions)"
    )

    def conversion_rate(denominator: str) -> Column:
        return when(expr("step_no = 0"), 1.0).otherwise(
            safe_ratio("sessions", expr(denominator))
        )

    return steps.select(
        *by,
        expr("bigint(step_no) AS step_no"),
        get(lit(step_labels(rules.steps)), "step_no").alias("step"),
        "sessions",
        conversion_rate("get(reached, step_no - 1)").alias("rate_step"),
        conversion_rate("reached[0]").alias("rate_overall"),
    )


def with_device_segments(sessions: DataFrame) -> DataFrame:
    """Explode each session into two ``segment`` rows: its first device (``(none)`` if null) and ``(all)``."""
    return sessions.withColumn(
        "segment", expr("explode(array(nvl(device_first, '(none)'), '(all)'))")
    )


def build_funnel_by_device(
    sessions: DataFrame, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Build the funnel for each device segment and for all devices combined."""
    return build_funnel(with_device_segments(sessions), rules, by=["segment"]).drop(
        "step"
    )


def build_funnel_by_source(
    sessions: DataFrame,
    rules: SessionRules = SessionRules(),
    sources: Sequence[str] = CleaningRules.sources,
) -> DataFrame:
    """Aggregate sessions, the last two funnel steps and conversion rate by date and traffic source."""
    referrer = col("entry_referrer")
    source = (
        when(referrer.isin(*sources), referrer)
        .when(referrer.isNull(), "unknown")
        .otherwise("other")
    )
    counts = sessions.groupBy("date", source.alias("source")).agg(
        expr("count(*) AS sessions"),
        *_step_count_columns(rules)[-2:],
        expr("sum(purchases_in_session) AS purchases"),
    )
    return counts.selectExpr(
        "*",
        f"`reached_{rules.step_names[-1]}` / sessions AS conversion",
        "sessions / sum(sessions) OVER (PARTITION BY date) AS session_share",
    )


def build_daily_funnel(
    sessions: DataFrame, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Count total sessions, sessions reaching each step, and purchases per date."""
    return sessions.groupBy("date").agg(
        expr("count(*) AS sessions"),
        *_step_count_columns(rules),
        expr("sum(purchases_in_session) AS purchases"),
    )


def summarize_landing_pages(sessions: DataFrame) -> DataFrame:
    """Compute the session count, bounce rate and purchase rate per landing page."""
    return sessions.groupBy("entry_path").agg(
        expr("count(*) AS sessions"),
        expr("count_if(pageviews = 1) / count(*) AS bounce_rate"),
        expr("count_if(purchases_in_session > 0) / count(*) AS purchase_rate"),
    )


def rank_exit_pages(
    sessions: DataFrame, rules: SessionRules = SessionRules(), k: int = 10
) -> DataFrame:
    """Return the top ``k`` exit pages per step reached, for sessions that did not complete the funnel."""
    abandoned = sessions.filter(f"steps_reached < {len(rules.steps)}")
    exit_counts = abandoned.groupBy("steps_reached", "exit_path").agg(
        expr("count(*) AS sessions")
    )
    totals = exit_counts.groupBy("steps_reached").agg(
        expr("sum(sessions) AS all_sessions")
    )
    top_exits = top_k(
        exit_counts, k, [desc("sessions"), "exit_path"], by=["steps_reached"]
    )
    return top_exits.join(totals, "steps_reached").selectExpr(
        "steps_reached",
        "rank",
        "exit_path",
        "sessions",
        "sessions / all_sessions AS share",
    )


def compare_purchase_metrics(
    sessions: DataFrame, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Compare three purchase metrics per date: checkout views, counted purchases and sessions completing the funnel."""
    completed_funnel = f"steps_reached = {len(rules.steps)}"
    has_purchase = "purchases_in_session > 0"
    return sessions.groupBy("date").agg(
        expr("sum(checkout_views) AS checkout_views"),
        expr("sum(purchases_in_session) AS purchases"),
        expr("sum(checkout_views - purchases_in_session) AS uncounted_checkouts"),
        expr(f"count_if({completed_funnel}) AS funnel_sessions"),
        expr(
            f"count_if({has_purchase} AND NOT {completed_funnel}) AS bought_without_flag"
        ),
        expr(
            f"count_if({completed_funnel} AND NOT {has_purchase}) AS flag_without_purchase"
        ),
    )


def evaluate_custom_funnels(
    events: DataFrame, specs: DataFrame, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Evaluate every funnel in ``specs`` (``funnel_name, steps``) in one pass over the events.

    Funnel depth depends only on the sequence of a session's first visits to funnel pages. Sessions are counted per
    sequence, and each sequence is then matched against the funnels whose entry page it contains.
    """
    sequence_counts = materialize(_count_first_visit_sequences(events, specs, rules))
    entry_pages = sequence_counts.withColumn("entrance", explode("first_visits"))
    candidates = lookup_join(
        entry_pages, specs.withColumn("entrance", get("steps", 0)), "entrance"
    )
    step_numbers = explode(sequence(lit(1), funnel_depth("first_visits", "steps")))
    reached_steps = candidates.select(
        "funnel_name", "sessions", step_numbers.alias("step_no")
    )
    step_counts = reached_steps.groupBy("funnel_name", "step_no").agg(
        expr("sum(sessions) AS sessions")
    )

    exploded_specs = specs.selectExpr(
        "funnel_name", "posexplode(steps) AS (place, path)"
    )
    steps = exploded_specs.selectExpr("funnel_name", "place + 1L AS step_no", "path")
    report = steps.join(step_counts, ["funnel_name", "step_no"], "left").fillna(
        {"sessions": 0}
    )
    report = report.withColumn(
        "all_sessions", sequence_counts.agg(F.sum("sessions")).scalar()
    )
    previous_count = coalesce(
        lag("sessions").over(Window.partitionBy("funnel_name").orderBy("step_no")),
        "all_sessions",
    )
    rates = {
        "rate_step": safe_ratio("sessions", previous_count),
        "rate_overall": safe_ratio("sessions", "all_sessions"),
    }
    return report.withColumns(rates).drop("all_sessions")


def _count_first_visit_sequences(
    events: DataFrame, specs: DataFrame, rules: SessionRules
) -> DataFrame:
    """Count sessions per sequence of funnel pages, ordered by first visit."""
    pages = (
        specs.selectExpr("explode(steps) AS path")
        .distinct()
        .selectExpr("path", "path AS page")
    )
    sliced_events = spans.with_slices(
        lookup_join(events, pages, "path", "left"), rules.timeout_micros
    )
    visits = sliced_events.groupBy(*spans.SLICE_KEY, "page").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")
    )
    ordered_pages_sql = (
        "sort_array(collect_list(if(page IS NULL, NULL, struct(start_ts, page)))).page"
    )
    sessions = spans.number_sessions(visits, rules.timeout_micros).groupBy(*SESSION_KEY)
    sequences = sessions.agg(
        expr(f"array_distinct({ordered_pages_sql}) AS first_visits")
    )
    return sequences.groupBy("first_visits").agg(expr("count(*) AS sessions"))


def _step_count_columns(rules: SessionRules) -> list[Column]:
    return [
        expr(f"count_if(steps_reached > {index}) AS `reached_{name}`")
        for index, name in enumerate(rules.step_names)
    ]
