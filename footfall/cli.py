"""Command-line interface: ``footfall <job> ...``, or ``spark-submit footfall/__main__.py <job> ...``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.site.repository import with_file_times
from footfall.plans.consolidation import consolidate
from footfall.plans.daily import DailySettings, Warehouse, backfill, run_days
from footfall.plans.deliveries import load_deliveries
from footfall.plans.listings import LISTINGS
from footfall.plans.publishing import publish_reports, read_reports
from footfall.plans.site import (
    SiteSettings,
    build_site,
    publish_link_tables,
    rebuild_site,
)
from footfall.plans.summaries import write_summaries
from footfall.rules import (
    DATE_ORIGINS,
    LINK_RULES,
    CleaningRules,
    SessionRules,
    SiteRules,
    utc_now,
)
from footfall.sources.drops import stream_drops
from footfall.sources.tables import SCHEMAS
from footfall.sources.trees import read_documents
from footfall.streaming.runner import Schedule
from footfall.streaming.silver import stream_to_silver

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on the Spark session configured by ``spark-submit``, or on a local session."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    options.job(
        SparkSession.builder.appName(f"footfall {options.command}").getOrCreate(),
        options,
    )


def _run_daily(spark: SparkSession, options: Namespace) -> None:
    warehouse = Warehouse.under(
        options.output,
        options.quarantine,
        options.silver,
        options.gold,
        options.reports,
        options.buckets,
    )
    settings = replace(
        _build_daily_settings(options, warehouse),
        sessions=SessionRules(timeout_min=options.timeout_min),
    )
    days = _days(options)
    if options.resume:
        days = backfill(spark, settings, days)
    else:
        run_days(spark, settings, days)
    log.info("Processed %d day(s); reports are in %s", len(days), warehouse.reports)


def _run_load(spark: SparkSession, options: Namespace) -> None:
    warehouse = Warehouse.under(
        options.output, options.quarantine, options.silver, buckets=options.buckets
    )
    load_deliveries(
        spark,
        _build_daily_settings(options, warehouse),
        _days(options),
        options.deliveries,
    )


def _run_summary(spark: SparkSession, options: Namespace) -> None:
    warehouse = Warehouse.under(options.output, options.quarantine, gold=options.gold)
    write_summaries(
        spark, warehouse, _days(options), SessionRules(timeout_min=options.timeout_min)
    )
    log.info("The summaries are in %s", warehouse.summaries)


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    warehouse = Warehouse.under(
        options.output, options.quarantine, options.silver, buckets=options.buckets
    )
    stream_to_silver(
        stream_drops(spark, options.drops, options.max_files),
        warehouse.silver,
        warehouse.quarantine,
        Schedule(f"{options.output}/ingest_checkpoint", options.every),
        CleaningRules(reject_urls=options.reject_urls),
        completed=warehouse.completed,
    ).awaitTermination()


def _run_consolidate(spark: SparkSession, options: Namespace) -> None:
    warehouse = Warehouse.under(
        options.output, silver=options.silver, gold=options.gold
    )
    dates = consolidate(spark, warehouse, SessionRules(timeout_min=options.timeout_min))
    log.info("Rebuilt gold and marts for %d date(s)", len(dates))


def _run_site(spark: SparkSession, options: Namespace) -> None:
    def read_optional_table(path: str | None) -> DataFrame | None:
        return spark.read.parquet(path) if path else None

    rules = SiteRules(
        ignored=tuple(options.ignore),
        link_rule=options.link_rule,
        opt_in=options.opt_in,
        build_time=options.now,
        all_link_forms=options.all_link_forms,
        date_order=tuple(options.date_order),
    )
    settings = SiteSettings(
        options.output, rules, options.buckets, tuple(options.listings)
    )
    if options.changes:
        if options.reports or options.created or options.commits:
            raise SystemExit(
                "--reports, --created and --commits need a full build, not --changes"
            )
        rebuild_site(
            spark.read.schema(SCHEMAS["note_changes"]).parquet(options.changes),
            settings,
        )
    else:
        if options.content:
            files = read_documents(spark, options.content, rules.ignored)
        else:
            files = spark.read.schema(SCHEMAS["note_files"]).parquet(options.table)
        files = with_file_times(
            files,
            read_optional_table(options.created),
            read_optional_table(options.commits),
        )
        if options.reports:
            publish_reports(read_reports(spark, options.reports), files, settings)
        else:
            build_site(spark, files, settings)
    if options.link_tables:
        publish_link_tables(spark, settings)
    log.info("The site's tables are in %s", options.output)


def _build_daily_settings(options: Namespace, warehouse: Warehouse) -> DailySettings:
    return DailySettings(
        drops=options.drops,
        warehouse=warehouse,
        batch_id=(
            int(options.now.timestamp())
            if options.batch_id is None
            else options.batch_id
        ),
        file_pattern=options.files,
        cleaning=CleaningRules(reject_urls=options.reject_urls),
        clock=lambda: options.now,
    )


def _days(options: Namespace) -> list[date]:
    start_date = options.day or options.now.date()
    end_date = options.through or start_date
    if end_date < start_date:
        raise SystemExit("--through must not be before --day")
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="footfall", description="Clickstream analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, job: Callable[[SparkSession, Namespace], None], help_text: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=help_text)
        command.set_defaults(job=job)
        command.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        return command

    daily = add_job(
        "daily", _run_daily, "drops to quarantine, silver, gold, marts and report"
    )
    load = add_job("load", _run_load, "merge some deliveries of a day into silver")
    ingest = add_job("ingest", _run_ingest, "merge newly landed drop files into silver")
    consolidation = add_job(
        "consolidate",
        _run_consolidate,
        "rebuild gold and marts for the dates whose silver has changed",
    )
    summary = add_job(
        "summary", _run_summary, "write the executive summary of completed days"
    )
    site = add_job(
        "site", _run_site, "build or update the site's content index and listings"
    )

    for command in (daily, load, summary, site):
        command.add_argument(
            "--now",
            type=_parse_utc_time,
            default=utc_now(),
            help="the run's time in ISO 8601",
        )
    for command in (daily, load, summary):
        command.add_argument(
            "--day",
            type=date.fromisoformat,
            help="the (first) day; default: today in UTC",
        )
        command.add_argument(
            "--through", type=date.fromisoformat, help="the last day of a range"
        )
    for command in (daily, load, ingest):
        command.add_argument(
            "--drops",
            required=True,
            help="folder with one subfolder of NDJSON files per day",
        )
        command.add_argument(
            "--reject-urls",
            action="store_true",
            help="reject full URLs as path or referrer",
        )
        command.add_argument(
            "--buckets",
            type=int,
            help="files per date in new layers; default: shuffle partitions",
        )
    for command in (daily, load):
        command.add_argument(
            "--files",
            default=DailySettings.file_pattern,
            help="glob for the files to read in a drop",
        )
        command.add_argument(
            "--batch-id", type=int, help="default: the run's time in Unix seconds"
        )
    for command in (daily, load, ingest, summary):
        command.add_argument("--quarantine", help="default: OUTPUT/quarantine")
    for command in (daily, load, ingest, consolidation):
        command.add_argument("--silver", help="default: OUTPUT/silver")
    for command in (daily, consolidation, summary):
        command.add_argument("--gold", help="default: OUTPUT/gold")
        command.add_argument(
            "--timeout-min",
            type=float,
            default=SessionRules.timeout_min,
            help="session timeout",
        )

    daily.add_argument("--reports", help="default: OUTPUT/reports")
    daily.add_argument(
        "--resume", action="store_true", help="skip the days that are already complete"
    )
    load.add_argument(
        "--deliveries",
        nargs="+",
        type=int,
        required=True,
        help="their numbers; 0 is the plain files",
    )

    ingest.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    ingest.add_argument("--max-files", type=int, help="the most files per batch")

    source_group = site.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--content", help="folder tree of Markdown notes")
    source_group.add_argument("--table", help="Parquet table of files")
    source_group.add_argument(
        "--changes", help="Parquet table of file events to apply to an earlier build"
    )
    site.add_argument(
        "--ignore",
        nargs="*",
        default=SiteRules.ignored,
        help="glob patterns of what to leave out",
    )
    site.add_argument("--link-rule", choices=LINK_RULES, default=SiteRules.link_rule)
    site.add_argument(
        "--opt-in",
        action="store_true",
        help="publish only notes marked 'publish: true'",
    )
    site.add_argument(
        "--buckets",
        type=int,
        default=SiteSettings.buckets,
        help="parts of the catalogue and listings",
    )
    site.add_argument(
        "--listings", nargs="*", choices=LISTINGS, default=SiteSettings.listings
    )
    site.add_argument(
        "--all-link-forms",
        action="store_true",
        help="count titled, reference and HTML links too",
    )
    site.add_argument(
        "--link-tables",
        action="store_true",
        help="also store backlinks, broken links and the graph",
    )
    site.add_argument(
        "--reports", help="folder of the daily job's reports, to publish with the notes"
    )
    site.add_argument("--created", help="Parquet table of file_path, fs_created")
    site.add_argument("--commits", help="Parquet table of file_path, time")
    site.add_argument(
        "--date-order", nargs="+", choices=DATE_ORIGINS, default=SiteRules.date_order
    )
    return parser


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
