"""Daily batch job: process NDJSON drops into quarantine, silver, gold, marts and reports.

Days are processed in batches, but each day's result is independent of the others. A day is removed from
the ``completed`` table before any of its data is overwritten and added back as the final step, so that table
alone distinguishes complete days from partially written ones.

Events are shuffled once, into the silver buckets, and gold and sessions reuse that bucketing. All counts and KPIs
are collected as observed metrics during the writes.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.functions.ratios import exceeds_percent, safe_ratio
from footfall.operators.cleaning import classify_lines, filter_quarantined_rows
from footfall.operators.parsing import add_lineage
from footfall.operators.quality import (
    LINE_COUNT_PREDICATES,
    QUARANTINE_LIMIT_PCT,
    with_coverage_metrics,
)
from footfall.operators.report import render_daily_report
from footfall.plans.marts import publish_daily_marts
from footfall.plans.stages import build_gold, store_silver
from footfall.plans.tallies import DailyMetrics, build_metrics_table
from footfall.rules import CleaningRules, SessionRules, utc_now
from footfall.runtime import (
    run_concurrently,
    materialize,
    scratch_folder,
    temporary_tables,
)
from footfall.sources.drops import (
    ARRIVAL_ORDER,
    read_drops,
    validate_drops,
    write_drops,
)
from footfall.sources.events import EventLayer, gold_layer, silver_layer
from footfall.sources.layers import Layer, get_partition_values, quarantine_layer
from footfall.sources.storage import Folder

COMPLETED_COLUMNS = (
    "day date, batch_id bigint, bad_lines bigint, bronze_rows bigint, rejected_rows bigint, silver_rows bigint, "
    "lost_rows bigint, users bigint, sessions bigint, purchases bigint, coverage_pct double, quarantine_alert boolean"
)


@dataclass(frozen=True)
class Warehouse:
    """Output tables and folders of the daily job."""

    quarantine: Layer
    silver: EventLayer
    gold: EventLayer
    completed: Layer
    consolidated: Layer
    marts: str
    reports: str
    summaries: str

    @classmethod
    def under(
        cls,
        root: str,
        quarantine: str | None = None,
        silver: str | None = None,
        gold: str | None = None,
        reports: str | None = None,
        buckets: int | None = None,
    ) -> Warehouse:
        """Create a warehouse with each output in a subfolder of ``root``, unless its path is overridden.

        ``buckets`` is the bucket count for silver and gold; see ``EventLayer``.
        """
        return cls(
            quarantine=quarantine_layer(quarantine or f"{root}/quarantine"),
            silver=silver_layer(silver or f"{root}/silver", buckets),
            gold=gold_layer(gold or f"{root}/gold", buckets),
            completed=Layer(
                f"{root}/completed", COMPLETED_COLUMNS, ("day",), rebalanced=False
            ),
            consolidated=Layer(
                f"{root}/consolidated", "date date, fingerprint bigint", ("date",)
            ),
            marts=f"{root}/marts",
            reports=reports or f"{root}/reports",
            summaries=f"{root}/summaries",
        )


@dataclass(frozen=True)
class DailySettings:
    """Configuration for one run of the daily job.

    Attributes:
        drops: Landing folder with one subfolder of NDJSON files per day.
        warehouse: Output tables and folders.
        batch_id: Identifier added to every row the run writes.
        file_pattern: Glob selecting the files to read in each day's folder.
        clock: Returns the ingestion timestamp and the time printed on reports.
        days_at_once: Maximum number of days per batch, which bounds the size of intermediate tables.
    """

    drops: str
    warehouse: Warehouse
    batch_id: int
    file_pattern: str = "*"
    cleaning: CleaningRules = CleaningRules()
    sessions: SessionRules = SessionRules()
    clock: Callable[[], datetime] = utc_now
    days_at_once: int = 31


def run_days(
    spark: SparkSession, settings: DailySettings, days: Collection[date]
) -> DataFrame:
    """Run all stages for ``days``, overwriting only those days, and return their metrics and reports."""
    days, batch_size = sorted(set(days)), settings.days_at_once
    validate_drops(spark, settings.drops, days[batch_size:])
    batches = [
        days[start : start + batch_size]
        for start in range(0, len(days) or 1, batch_size)
    ]
    return reduce(
        DataFrame.union, (_run_batch(spark, settings, batch) for batch in batches)
    )


def load_silver(
    spark: SparkSession, settings: DailySettings, days: Collection[date]
) -> list[DailyMetrics]:
    """Ingest drops into quarantine and silver, and return the daily line counts (see ``LINE_COUNT_PREDICATES``).

    Lines are parsed once and materialized to a temporary table in the shared folder, dropped when the stage ends.
    """
    warehouse = settings.warehouse
    lines = read_drops(spark, settings.drops, days, settings.file_pattern)
    warehouse.completed.clear(spark, days)
    input_observer, quarantine_observer = (
        DailyMetrics(
            "day",
            days,
            **{name: f"int({LINE_COUNT_PREDICATES[name]})" for name in metric_names},
        )
        for metric_names in (["lines"], ["quarantined", "bad_lines"])
    )
    with temporary_tables(spark):
        classified = materialize(
            input_observer(classify_lines(lines, settings.cleaning))
        )
        with_lineage = add_lineage(classified, settings.batch_id, settings.clock())
        run_concurrently(
            spark,
            lambda: store_silver(
                with_lineage, warehouse.silver, days, ARRIVAL_ORDER, settings.sessions
            ),
            lambda: warehouse.quarantine.write(
                filter_quarantined_rows(with_lineage), days, watch=quarantine_observer
            ),
        )
    return [input_observer, quarantine_observer]


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write each day's ``markdown`` to its ``file_name`` and return the rows without recomputing them.

    Collecting to the driver is safe because there is one page per requested day, regardless of traffic volume.
    """
    arrow_table = pages.toArrow()
    output_folder = Folder(pages.sparkSession, folder)
    output_folder.create()
    for page in arrow_table.select(["file_name", "markdown"]).to_pylist():
        output_folder.write_text(page["file_name"], page["markdown"])
    return pages.sparkSession.createDataFrame(arrow_table, pages.schema)


def backfill(
    spark: SparkSession,
    settings: DailySettings,
    days: Collection[date],
    days_per_run: int = 14,
) -> list[date]:
    """Process the incomplete dates in ``days``, oldest first, and return them.

    To resume after an interruption, rerun with the same days; at most ``days_per_run`` days are reprocessed.
    """
    completed_days = get_partition_values(
        settings.warehouse.completed.read(spark, days), "day"
    )
    pending_days = sorted(set(days) - set(completed_days))
    for start in range(0, len(pending_days), days_per_run):
        run_days(spark, settings, pending_days[start : start + days_per_run])
    return pending_days


def restore_archive(
    lines: DataFrame, batch_id: int = 1
) -> tuple[DailySettings, list[date]]:
    """Stage archived lines as drop files for reprocessing. Return settings with an empty warehouse, and the days."""
    root = scratch_folder(lines.sparkSession, "daily")
    return DailySettings(f"{root}/drops", Warehouse.under(root), batch_id), write_drops(
        lines, f"{root}/drops"
    )


def _run_batch(
    spark: SparkSession, settings: DailySettings, days: Collection[date]
) -> DataFrame:
    warehouse = settings.warehouse
    rules = settings.sessions
    mart_observers = {
        "users_stats": DailyMetrics("date", days, users="1"),
        "sessions": DailyMetrics(
            "date",
            days,
            sessions="1",
            purchases="purchases_in_session",
            events="pageviews",
            seconds="session_duration_sec",
        ),
    }
    line_observers = load_silver(spark, settings, days)
    build_gold(warehouse.silver.read_arranged(spark, days), warehouse.gold, rules, days)
    marts = publish_daily_marts(
        warehouse.gold.read_arranged(spark, days),
        warehouse.marts,
        days,
        rules,
        mart_observers,
    )

    metrics = build_metrics_table(
        spark, days, *line_observers, *mart_observers.values()
    ).withColumns(
        {
            # Gold is one-to-one with silver, and each row belongs to exactly one session.
            "silver_rows": col("events"),
            "pages_per_session": safe_ratio("events", "sessions"),
            "session_minutes": safe_ratio("seconds", "sessions") / 60,
            "quarantine_alert": exceeds_percent(
                "quarantined", "lines", QUARANTINE_LIMIT_PCT
            ),
            "batch_id": lit(settings.batch_id).cast("long"),
        }
    )
    reports = write_pages(
        _build_reports(with_coverage_metrics(metrics), marts, settings),
        warehouse.reports,
    )
    warehouse.completed.write(reports)
    return reports


def _build_reports(
    figures: DataFrame, marts: dict[str, DataFrame], settings: DailySettings
) -> DataFrame:
    warehouse = settings.warehouse
    context = {
        "generated": settings.clock().isoformat(timespec="seconds"),
        "silver_root": warehouse.silver.root,
        "gold_root": warehouse.gold.root,
        "report_root": warehouse.reports,
    }
    return render_daily_report(figures, marts, context, settings.sessions)
