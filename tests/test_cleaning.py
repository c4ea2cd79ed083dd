"""Example-based tests for parsing and cleaning raw lines into silver events."""

from __future__ import annotations

import json

from footfall.operators.cleaning import (
    classify_events,
    classify_lines,
    filter_quarantined_rows,
    build_silver_events,
)
from footfall.operators.parsing import filter_malformed_lines, parse_lines, parse_ndjson
from footfall.operators.quality import (
    with_coverage_metrics,
    count_lines,
    reconcile_counts,
)
from footfall.rules import EVENT_FIELDS, CleaningRules
from footfall.sources.tables import SCHEMAS
from tests.support import DAY, assert_rows_equal, utc_timestamp, make_event_line, table

RAW_EVENTS = [
    ("2025-11-08T10:00:00Z", " U1 ", " / ", "Google", "Mobile"),
    ("2025-11-08T10:05:00Z", "u1", "/productos", "direct", "tablet"),
    ("2025-11-08T10:05:00Z", "u1", "/productos", "direct", "desktop"),
    ("2025-11-08T10:40:00Z", "u2", "contacto", "(not set)", "tablet"),
    ("2025-11-09T01:00:00Z", "u3", "/carrito", "facebook", "MOBILE"),
    (None, "u4", "/x", "??", "unknown"),
    ("2025-11-08T12:00:00Z", "", "/y?utm=1", "site.com", "desktop"),
]


def validate_sample_events(spark):
    rows = [
        (row_id, *event, DAY, "events.ndjson", utc_timestamp("23:00"), 1)
        for row_id, event in enumerate(RAW_EVENTS)
    ]
    return classify_events(table(spark, SCHEMAS["bronze_events"], rows))


def test_each_row_is_loaded_to_silver_quarantined_or_deduplicated(spark):
    classified_df = validate_sample_events(spark)
    assert_rows_equal(
        build_silver_events(classified_df).select(*EVENT_FIELDS),
        [
            (utc_timestamp("10:00"), "u1", "/", "google", "mobile"),
            (utc_timestamp("10:05"), "u1", "/productos", "direct", "desktop"),
        ],
    )
    expected_reasons = [(3, "referrer"), (4, "outside_day"), (5, "ts"), (6, "user_id")]
    assert_rows_equal(
        filter_quarantined_rows(classified_df).select("row_id", "reason"),
        expected_reasons,
    )


def test_quarantined_rows_preserve_raw_values(spark):
    line = (
        filter_quarantined_rows(validate_sample_events(spark))
        .filter("reason = 'ts'")
        .first()
        .line
    )
    assert json.loads(line) == dict(zip(EVENT_FIELDS, RAW_EVENTS[5], strict=True))


def test_reconciliation_detects_missing_row(spark):
    classified_df = validate_sample_events(spark)
    counts_df = reconcile_counts(
        classified_df,
        filter_quarantined_rows(classified_df),
        build_silver_events(classified_df).filter("path = '/'"),
    )
    assert_rows_equal(counts_df, [(DAY, 7, 4, 1, 1, 1, False)])


def test_coverage_denominator_includes_malformed_lines(spark):
    classified_df = table(
        spark,
        "day date, reason string",
        [(DAY, reason) for reason in ["invalid_json"] * 9 + ["ts"] * 40],
    )
    counts_df = count_lines(
        classified_df.union(
            table(spark, "day date, reason string", [(DAY, None)] * 463)
        )
    )
    coverage_df = with_coverage_metrics(
        counts_df.selectExpr("*", "460L AS silver_rows")
    ).select(
        "day",
        "bad_lines",
        "bronze_rows",
        "rejected_rows",
        "silver_rows",
        "lost_rows",
        "coverage_pct",
    )
    assert_rows_equal(coverage_df, [(DAY, 9, 503, 40, 460, 43, 89.84375)])


def test_preserves_extra_field_values(spark):
    line = make_event_line(
        "10:00:00",
        lang="es",
        wave=2,
        off=None,
        campaign={"name": 'a" b\\', "ids": ["1", 2]},
    )
    extra = parse_ndjson(table(spark, "line string", [(line,)])).first().extra
    assert json.loads(extra.pop("campaign")) == {"name": 'a" b\\', "ids": ["1", 2]}
    assert extra == {"lang": '"es"', "wave": "2", "off": "null"}


def test_malformed_lines_exclude_blanks_and_valid_json_objects(spark):
    lines_df = table(
        spark, "line string", [(" ",), ("{}",), (' {"a": NaN} ',), ('{"a": 1,}',)]
    )
    assert_rows_equal(
        filter_malformed_lines(parse_lines(lines_df)).select("line"),
        [('{"a": NaN}',), ('{"a": 1,}',)],
    )


def test_cleaning_rules_are_configurable(spark):
    rules = CleaningRules(
        devices=("kiosk",),
        sources=("mail",),
        required=("ts", "user_id", "path", "device"),
    )
    overrides = [
        {"device": "Kiosk", "referrer": "Mail"},
        {"device": "kiosk", "referrer": None},
        {"referrer": "google"},
    ]
    lines_df = table(
        spark,
        "day date, line string",
        [(DAY, make_event_line("10:00:00", **fields)) for fields in overrides],
    )
    classified_df = classify_lines(lines_df, rules).select("referrer", "reason")
    assert_rows_equal(
        classified_df, [("mail", None), (None, None), ("/google", "device")]
    )
