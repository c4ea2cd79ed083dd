"""End-to-end tests for the daily job, from input files to output files."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import timedelta

import pytest

from footfall.cli import main
from footfall.operators.parsing import explode_extra_fields
from footfall.operators.quality import count_delivery_outcomes
from footfall.operators.summary import FINDING_COLUMNS
from footfall.plans import daily
from footfall.plans.consolidation import consolidate
from footfall.plans.daily import DailySettings, Warehouse, backfill, run_days
from footfall.plans.deliveries import load_deliveries
from footfall.plans.stages import build_gold, clean_to_silver, ingest_bronze
from footfall.plans.summaries import write_summaries
from footfall.sources.drops import ARRIVAL_ORDER
from footfall.sources.events import EventLayer
from footfall.sources.layers import bronze_layer
from tests.support import (
    DAY,
    PAGES,
    assert_rows_equal,
    utc_timestamp,
    make_event_line,
    get_file_mtimes,
    get_executed_plan,
    count_spark_jobs,
    collect_rows,
    write_file,
)

DAYS = [DAY + timedelta(days=offset) for offset in range(3)]
COUNT_COLUMNS = [
    "day",
    "bad_lines",
    "bronze_rows",
    "rejected_rows",
    "silver_rows",
    "sessions",
    "purchases",
]


@pytest.fixture
def settings(tmp_path):
    """Set up two days, each with a purchase, a duplicate, an invalid event and a synthetic malformed line, plus an empty day."""
    for day in DAYS[:2]:
        session_lines = [
            make_event_line(f"10:0{minute}:00", path=PAGES[page], day=day)
            for minute, page in enumerate("RPCK")
        ]
        duplicate_line = make_event_line("10:00:00", day=day, device="tablet")
        invalid_line = make_event_line("11:00:00", user="", day=day)
        write_file(
            tmp_path / f"drops/{day}/events.ndjson",
            *session_lines,
            duplicate_line,
            invalid_line,
            "",
            "{broken",
        )
    write_file(tmp_path / f"drops/{DAYS[2]}/events.ndjson")
    return DailySettings(
        str(tmp_path / "drops"),
        Warehouse.under(str(tmp_path / "out")),
        1,
        clock=lambda: utc_timestamp("23:00"),
    )


def test_run_writes_all_layers_and_daily_reports(spark, settings, tmp_path):
    metrics_df = run_days(spark, settings, DAYS)
    assert_rows_equal(
        metrics_df.select(*COUNT_COLUMNS),
        [*((day, 1, 6, 1, 4, 1, 1) for day in DAYS[:2]), (DAYS[2], *[0] * 6)],
    )
    warehouse = settings.warehouse
    for layer in (warehouse.quarantine, warehouse.silver, warehouse.gold):
        lineage_df = (
            layer.read(spark).select("source_file", "ingest_ts", "batch_id").distinct()
        )
        assert_rows_equal(lineage_df, [("events.ndjson", utc_timestamp("23:00"), 1)])
    assert len(list(tmp_path.glob(f"out/marts/*/date={DAY}"))) == 6

    populated_report, empty_report = (
        (tmp_path / f"out/reports/{day}-reporte.md").read_text("utf-8")
        for day in (DAY, DAYS[2])
    )
    for report in (populated_report, empty_report):
        assert re.findall(r"(?m)^## (\d)\.", report) == list("12345678")
    for snippet in (
        "Usuarios únicos 1; sesiones 1; compras 1.",
        "| Minutos por sesión | 3.00 |",
        "| / | 1 |\n| /carrito | 1 |\n| /checkout | 1 |\n| /productos | 1 |",
        f"| {DAY} | 1 |",
        "| mobile | 3 | 75.0% |\n| tablet | 1 | 25.0% |",
        "| → luego '/checkout' (compra) | 1 | 1.0000 | 1.0000 |",
        "| Cobertura | 57.14% |",
        f"{warehouse.silver.root}/date={DAY}",
    ):
        assert snippet in populated_report
    assert (
        empty_report.count("_(sin datos)_") == 3
        and "| → con '/' | 0 | 0.0000 | 0.0000 |" in empty_report
    )


def test_run_has_bounded_job_count_without_caching(spark, settings, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    assert 0 < count_spark_jobs(spark, lambda: run_days(spark, settings, DAYS)) < 45


def test_run_processes_days_in_batches(spark, settings):
    metrics_df = run_days(spark, replace(settings, days_at_once=2), DAYS)
    assert_rows_equal(
        metrics_df.select(*COUNT_COLUMNS),
        [*((day, 1, 6, 1, 4, 1, 1) for day in DAYS[:2]), (DAYS[2], *[0] * 6)],
    )


def test_out_of_order_deliveries_match_daily_job(spark, settings, tmp_path):
    for delivery, device in ((2, "desktop"), (10, "mobile")):
        lines = (
            make_event_line("10:00:00", device="tablet"),
            make_event_line("10:00:00", device=device),
            *["made-up junk"] * 2,
        )
        write_file(tmp_path / f"drops/{DAY}/delivery={delivery}/events.ndjson", *lines)
    run_days(spark, settings, [DAY])
    baseline = settings.warehouse
    merged = Warehouse.under(str(tmp_path / "merged"))
    for batch_id, deliveries in enumerate([[10], [2, 10, 99]]):
        load_deliveries(
            spark,
            replace(settings, warehouse=merged, batch_id=batch_id),
            [DAY],
            deliveries,
        )
    main(
        [
            "load",
            "--drops",
            settings.drops,
            "--output",
            f"{tmp_path}/merged",
            "--day",
            str(DAY),
            "--deliveries",
            "0",
        ]
    )

    for layers in (
        (merged.silver, baseline.silver),
        (merged.quarantine, baseline.quarantine),
    ):
        assert_rows_equal(
            *(layer.read(spark).drop("batch_id", "ingest_ts") for layer in layers)
        )
        assert_rows_equal(
            layers[0].read(spark).filter("delivery = 10").select("batch_id").distinct(),
            [(0,)],
        )
    outcomes_df = count_delivery_outcomes(
        merged.silver.read(spark), merged.quarantine.read(spark)
    ).filter("delivery > 0")
    assert_rows_equal(
        outcomes_df.drop("day"),
        [(2, "invalid_json", 2), (10, "invalid_json", 2), (10, "silver", 1)],
    )


def test_summary_reports_session_change_top_device_and_data_loss(
    spark, settings, tmp_path
):
    device_by_user = {
        "a": "tablet",
        "b": "desktop",
        "c": "desktop",
        "d": "mobile",
        "e": "mobile",
    }
    lines = [
        make_event_line("09:00:00", user, day=DAYS[1], device=device)
        for user, device in device_by_user.items()
    ]
    write_file(tmp_path / f"drops/{DAYS[1]}/events.ndjson", *lines)
    with pytest.raises(ValueError, match=str(DAY)):
        write_summaries(spark, settings.warehouse, [DAY])
    run_days(spark, settings, DAYS)
    expected = [
        (DAY, 1, None, None, None, None, "invalid_json", True),
        (DAYS[1], 5, 400.0, "desktop", 2, 2, None, False),
        (DAYS[2], 0, None, None, None, None, None, False),
    ]
    assert_rows_equal(
        write_summaries(spark, settings.warehouse, DAYS).select(
            "day", *FINDING_COLUMNS
        ),
        expected,
    )

    main(["summary", "--output", str(tmp_path / "out"), "--day", str(DAYS[1])])
    summaries = [
        (tmp_path / f"out/summaries/{day}-resumen.md").read_text("utf-8")
        for day in DAYS
    ]
    assert all(
        re.findall(r"(?m)^## (\d)\.", summary) == list("12345") for summary in summaries
    )
    assert (
        "| user_id | 1 |" in summaries[0] and "Nada requiere atención" in summaries[2]
    )
    for snippet in (
        "+400.0% frente",
        "desktop (+2)",
        "| Compras | 0 | 1 | -100.0% |",
        "| tablet | 20.0% | 1 | 1 |",
    ):
        assert snippet in summaries[1]


def test_rerun_removes_stale_data_and_preserves_other_partitions(
    spark, settings, tmp_path
):
    run_days(spark, settings, DAYS[:2])
    mtimes_before = get_file_mtimes(tmp_path / "out", str(DAYS[1]))
    write_file(tmp_path / f"drops/{DAY}/events.ndjson")
    run_days(spark, replace(settings, batch_id=2), [DAY])

    warehouse = settings.warehouse
    assert all(
        layer.read(spark, [DAY]).isEmpty()
        for layer in (warehouse.quarantine, warehouse.silver, warehouse.gold)
    )
    for mart in tmp_path.glob("out/marts/*"):
        assert_rows_equal(
            spark.read.parquet(str(mart)).select("date").distinct(), [(DAYS[1],)]
        )
    assert "sesiones 0;" in (tmp_path / f"out/reports/{DAY}-reporte.md").read_text(
        "utf-8"
    )
    assert get_file_mtimes(tmp_path / "out", str(DAYS[1])) == mtimes_before


def test_backfill_reprocesses_only_incomplete_days(
    spark, settings, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    expected_counts = collect_rows(
        run_days(spark, settings, DAYS[:2]).select(*COUNT_COLUMNS)
    )
    mtimes_before = get_file_mtimes(tmp_path / "out", str(DAY))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(daily, "build_gold", raise_interrupted)
        run_days(spark, replace(settings, batch_id=2), DAYS[1:2])

    assert (
        backfill(spark, replace(settings, batch_id=3), DAYS, days_per_run=1) == DAYS[1:]
    )
    assert backfill(spark, replace(settings, batch_id=4), DAYS) == []
    warehouse = settings.warehouse
    assert_rows_equal(
        warehouse.completed.read(spark, DAYS[:2]).select(*COUNT_COLUMNS),
        expected_counts,
    )
    assert_rows_equal(
        warehouse.gold.read(spark).select("date", "batch_id").distinct(),
        [(DAY, 1), (DAYS[1], 3)],
    )
    assert get_file_mtimes(tmp_path / "out", str(DAY)) == mtimes_before


def test_missing_drop_fails_before_writing(spark, settings, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_days(spark, settings, [DAY, DAY - timedelta(days=1)])
    assert not (tmp_path / "out").exists()


def test_bronze_and_quarantine_account_for_all_non_blank_lines(
    spark, settings, tmp_path
):
    bronze = bronze_layer(str(tmp_path / "bronze"))
    quarantine = settings.warehouse.quarantine
    ingest_bronze(
        spark, settings.drops, [DAY], bronze, quarantine, 7, utc_timestamp("23:00")
    )
    assert bronze.read(spark).filter("batch_id = 7").count() == 6
    assert_rows_equal(
        quarantine.read(spark),
        [
            (
                DAY,
                "invalid_json",
                "{broken",
                "events.ndjson",
                utc_timestamp("23:00"),
                7,
                0,
                0,
            )
        ],
    )


def test_running_stages_individually_matches_daily_job(spark, settings, tmp_path):
    run_days(spark, settings, [DAY])
    bronze = bronze_layer(str(tmp_path / "bronze"))
    staged = Warehouse.under(str(tmp_path / "staged"))
    ingest_bronze(
        spark,
        settings.drops,
        [DAY],
        bronze,
        staged.quarantine,
        settings.batch_id,
        settings.clock(),
    )
    clean_to_silver(
        bronze.read(spark), staged.silver, staged.quarantine, order=ARRIVAL_ORDER
    )
    build_gold(staged.silver.read(spark), staged.gold)
    assert_rows_equal(staged.gold.read(spark), settings.warehouse.gold.read(spark))
    assert_rows_equal(
        staged.quarantine.read(spark).drop("line"),
        settings.warehouse.quarantine.read(spark).drop("line"),
    )


def test_backfill_after_ingest_syncs_gold_with_silver(spark, settings, tmp_path):
    run_days(spark, settings, [DAY])
    write_file(tmp_path / f"drops/{DAY}/late.ndjson", make_event_line("20:00:00"))
    main(["ingest", "--drops", settings.drops, "--output", str(tmp_path / "out")])
    warehouse = settings.warehouse
    assert warehouse.quarantine.read(spark, [DAY]).count() == 2
    assert backfill(spark, settings, [DAY]) == [DAY]
    assert (
        warehouse.gold.read(spark, [DAY]).count()
        == warehouse.silver.read(spark, [DAY]).count()
        == 5
    )


def test_consolidation_reprocesses_only_changed_silver_partitions(
    spark, settings, tmp_path
):
    output_args = ["--output", str(tmp_path / "out")]
    warehouse = settings.warehouse
    main(["ingest", "--drops", settings.drops, *output_args])
    main(["consolidate", *output_args])
    mtimes_before = get_file_mtimes(tmp_path / "out", str(DAYS[1]))
    write_file(
        tmp_path / f"drops/{DAY}/late.ndjson",
        make_event_line("10:00:00", device="desktop"),
    )
    main(["ingest", "--drops", settings.drops, *output_args])
    assert [consolidate(spark, warehouse) for _ in range(2)] == [[DAY], []]
    assert warehouse.gold.read(spark).filter("device = 'desktop'").count() == 1
    warehouse.silver.clear(spark, [DAY])
    assert [consolidate(spark, warehouse) for _ in range(2)] == [[DAY], []]
    assert warehouse.gold.read(spark, [DAY]).isEmpty()
    assert get_file_mtimes(tmp_path / "out", str(DAYS[1])) == mtimes_before


def test_extra_fields_are_preserved_in_gold(spark, settings, tmp_path):
    extra_json = r'"n":0.12345678901234567890123, "session_id":"7", "a":1, "a":[1e999, {"b": null}], "t":"\n", "z":null}'
    duplicate_line = f"{make_event_line('10:00:00')[:-1]}, {extra_json}"
    write_file(
        tmp_path / f"drops/{DAY}/events.ndjson",
        make_event_line("10:00:00", superseded=1),
        duplicate_line,
    )
    run_days(spark, settings, [DAY])
    fields_df = explode_extra_fields(
        settings.warehouse.gold.read(spark).selectExpr(
            "length(session_id) AS size", "extra"
        )
    )
    expected = [
        (16, "n", "number", "0.12345678901234567890123", "0.12345678901234567890123"),
        (16, "session_id", "string", "7", '"7"'),
        (16, "a", "array", None, '[1e999,{"b":null}]'),
        (16, "t", "string", "\n", r'"\n"'),
        (16, "z", "null", None, "null"),
    ]
    assert_rows_equal(fields_df, expected)


def test_command_line(spark, settings, tmp_path):
    path_args = ["--drops", settings.drops, "--output", str(tmp_path / "out")]
    main(["ingest", *path_args, "--max-files", "2"])
    assert settings.warehouse.silver.read(spark).count() == 8
    main(
        [
            "daily",
            *path_args,
            "--day",
            str(DAY),
            "--through",
            str(DAYS[1]),
            "--timeout-min",
            "0.5",
            "--batch-id",
            "9",
        ]
    )
    completed_df = settings.warehouse.completed.read(spark).select(
        "batch_id", "sessions", "quarantine_alert"
    )
    assert_rows_equal(completed_df, [(9, 4, True)] * 2)


def test_delivery_merges_into_silver_with_one_shuffle(
    spark, settings, tmp_path, monkeypatch
):
    silver = settings.warehouse.silver
    original_conformed = EventLayer._conformed
    plans = []

    def capture_plan(layer, df, *args):
        plans.append(get_executed_plan(df))
        return original_conformed(layer, df, *args)

    load_deliveries(spark, settings, [DAY], [0])
    lines = make_event_line("10:00:00", device="desktop"), make_event_line(
        "12:00:00", device="tablet"
    )
    write_file(tmp_path / f"drops/{DAY}/delivery=1/events.ndjson", *lines)
    monkeypatch.setattr(EventLayer, "_conformed", capture_plan)
    load_deliveries(spark, settings, [DAY], [1])
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1, 0]
    assert_rows_equal(
        silver.read(spark).select("delivery", "device"),
        [*[(0, "mobile")] * 3, (1, "desktop"), (1, "tablet")],
    )
