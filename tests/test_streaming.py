"""Tests for streaming behavior across micro-batches: late data, state, restarts and batch replay."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest

from footfall.sources.drops import stream_drops, write_drops
from footfall.sources.events import silver_layer
from footfall.sources.layers import BatchLog, quarantine_layer
from footfall.sources.tables import EVENT_COLUMNS, SCHEMAS
from footfall.streaming import traffic
from footfall.streaming.alerts import (
    get_latest_status,
    status_layer,
    stream_quarantine_alert,
)
from footfall.streaming.dedupe import stream_dedupe
from footfall.streaming.runner import Schedule
from footfall.streaming.sessions import CLOSED_SESSION_COLUMNS, SessionStream
from footfall.streaming.silver import stream_to_silver
from footfall.streaming.state import read_state
from tests.support import (
    DAY,
    PAGES,
    assert_rows_equal,
    utc_timestamp,
    make_event_line,
    table,
    write_file,
)

LOAD_COLUMNS = f"{EVENT_COLUMNS}, ingest_ts timestamp, arrival_id bigint"


class Feed:
    """A Parquet directory that serves as a streaming source of event batches."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.path = str(folder)
        self.arrivals = 0

    def land(self, ingest_time: str, *events):
        """Append a batch of (user ID, timestamp, page code) events and return a stream over the directory."""
        rows = [
            (
                user_id,
                ts,
                PAGES[page_code],
                None,
                "mobile",
                utc_timestamp(ingest_time),
                self.arrivals + i,
            )
            for i, (user_id, ts, page_code) in enumerate(events)
        ]
        self.arrivals += len(rows)
        table(self.spark, LOAD_COLUMNS, rows).write.mode("append").parquet(self.path)
        return self.spark.readStream.schema(LOAD_COLUMNS).parquet(self.path)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path / "feed")


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "checkpoint"))


def run_with_simulated_crash(start_stream, schedule: Schedule) -> None:
    """Run a stream, delete each query's latest commit to simulate a crash, and restart to replay that batch."""
    start_stream().awaitTermination()
    commit_dirs = Path(schedule.checkpoint).rglob("commits")
    latest_commits = [
        max(commit_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for commit_dir in commit_dirs
    ]
    for commit in latest_commits:
        commit.unlink()
        commit.with_name(f".{commit.name}.crc").unlink()
    start_stream().awaitTermination()
    assert latest_commits and all(commit.exists() for commit in latest_commits)


def test_silver_prefers_later_file_regardless_of_arrival_order(
    spark, schedule, tmp_path
):
    silver = silver_layer(str(tmp_path / "silver"))
    quarantine = quarantine_layer(str(tmp_path / "quarantine"))
    lines_by_file = {
        "delivery=1/piece=1/b.ndjson": [
            make_event_line("10:00:00"),
            make_event_line("10:00:00", device="tablet"),
            "?",
            "?",
        ],
        "delivery=1/piece=0/b.ndjson": [
            make_event_line("10:00:00", device="desktop"),
            "?",
        ],
        "a.ndjson": [
            make_event_line("10:00:00", device="desktop"),
            make_event_line("09:00:00"),
        ],
    }
    write_file(tmp_path / "drops/docs/readme.txt", "Not a drop.")
    for i, (name, lines) in enumerate(lines_by_file.items()):
        write_file(file := tmp_path / f"drops/{DAY}/{name}", *lines)
        # Give each file an earlier modification time than the previous one, ending at the Unix epoch.
        mtime = file.stat().st_mtime * (1 - i / 2)
        os.utime(file, (mtime, mtime))
        drops_df = stream_drops(spark, str(tmp_path / "drops"))
        run_with_simulated_crash(
            lambda df=drops_df: stream_to_silver(df, silver, quarantine, schedule),
            schedule,
        )
    expected = [
        (utc_timestamp("09:00"), "mobile", "a.ndjson"),
        (utc_timestamp("10:00"), "tablet", "b.ndjson"),
    ]
    assert_rows_equal(
        silver.read(spark).select("ts", "device", "source_file"), expected
    )
    assert_rows_equal(
        quarantine.read(spark).select("reason", "line"), [("invalid_json", "?")] * 3
    )


def test_redelivered_file_quarantines_malformed_lines_from_both_deliveries(
    spark, schedule, tmp_path
):
    silver = silver_layer(str(tmp_path / "silver"))
    quarantine = quarantine_layer(str(tmp_path / "quarantine"))
    drops_path = str(tmp_path / "drops")
    for device in ("tablet", "desktop"):
        lines = enumerate(
            [
                make_event_line("10:00:00", device=device),
                f"made-up junk from a {device}",
            ]
        )
        write_drops(
            table(
                spark,
                SCHEMAS["drop_lines"],
                [(n, DAY, "events.ndjson", line) for n, line in lines],
            ),
            drops_path,
        )
        run_with_simulated_crash(
            lambda: stream_to_silver(
                stream_drops(spark, drops_path), silver, quarantine, schedule
            ),
            schedule,
        )
    assert_rows_equal(silver.read(spark).select("delivery", "device"), [(2, "desktop")])
    assert_rows_equal(
        quarantine.read(spark).selectExpr("delivery", "right(line, 6)"),
        [(1, "tablet"), (2, "esktop")],
    )


def test_quarantine_alert_fires_and_clears_per_file(spark, schedule, tmp_path):
    status = status_layer(str(tmp_path / "status"))
    drops_path = str(tmp_path / "drops")
    valid_line = make_event_line("10:00:00")
    for lines_by_file in (
        {"0": [""], "1": [valid_line, "junk"]},
        {"piece=0/2": [valid_line] * 5},
        {"piece=1/2": [valid_line] * 3},
    ):
        for name, lines in lines_by_file.items():
            write_file(tmp_path / f"drops/{DAY}/{name}", *lines)
        run_with_simulated_crash(
            lambda: stream_quarantine_alert(
                stream_drops(spark, drops_path), status, schedule
            ),
            schedule,
        )
    expected = [("0", 0, 0, False), ("1", 2, 1, True), ("2", 10, 1, False)]
    assert_rows_equal(get_latest_status(status.read(spark)).drop("day"), expected)


def test_dedupe_emits_immediately_logs_late_rows_and_evicts_expired_keys(
    spark, feed, schedule, tmp_path
):
    output_log, late_log = (
        BatchLog(str(tmp_path / name), LOAD_COLUMNS) for name in ("emitted", "late")
    )

    def run_and_count_state_keys(events_df) -> int:
        run_with_simulated_crash(
            lambda: stream_dedupe(events_df, output_log, late_log, schedule), schedule
        )
        return read_state(
            spark, schedule.checkpoint, lambda rows: rows.select(["key"]), "key string"
        ).count()

    duplicate_event = ("u", utc_timestamp("09:00"), "R")
    future_event = ("u", utc_timestamp("09:00") + timedelta(days=7), "R")
    assert (
        run_and_count_state_keys(
            feed.land("10:00", duplicate_event, duplicate_event, future_event)
        )
        == 2
    )
    assert_rows_equal(output_log.read(spark).select("arrival_id"), [(0,), (2,)])
    assert (
        run_and_count_state_keys(
            feed.land(
                "12:00",
                duplicate_event,
                ("u", utc_timestamp("08:59:59"), "P"),
                ("v", utc_timestamp("09:00"), "R"),
            )
        )
        == 3
    )
    assert (
        run_and_count_state_keys(feed.land("20:00", duplicate_event, future_event)) == 1
    )
    assert_rows_equal(output_log.read(spark).select("arrival_id"), [(0,), (2,), (5,)])
    assert_rows_equal(late_log.read(spark).select("arrival_id"), [(4,), (6,)])

    out_of_order_df = feed.land(
        "11:00", ("w", utc_timestamp("10:30"), "R"), ("w", utc_timestamp("17:00"), "R")
    )
    assert run_and_count_state_keys(out_of_order_df) == 2
    assert_rows_equal(
        output_log.read(spark).filter("user_id = 'w'").select("ts"),
        [(utc_timestamp("17:00"),)],
    )
    assert_rows_equal(
        late_log.read(spark).filter("user_id = 'w'").select("ts"),
        [(utc_timestamp("10:30"),)],
    )


def test_sessions_are_emitted_once_finalized(spark, feed, schedule, tmp_path):
    closed_sessions = BatchLog(str(tmp_path / "closed"), CLOSED_SESSION_COLUMNS)
    job = SessionStream(
        closed_sessions, BatchLog(str(tmp_path / "late"), LOAD_COLUMNS), schedule
    )

    def run_and_read_sessions(events_df):
        run_with_simulated_crash(lambda: job.start(events_df), schedule)
        return closed_sessions.read(spark).select("user_id", "pageviews", "purchases")

    first_batch = [
        ("u", utc_timestamp("08:00"), "R"),
        ("u", utc_timestamp("08:50"), "C"),
        ("v", utc_timestamp("07:00"), "x"),
    ]
    assert_rows_equal(run_and_read_sessions(feed.land("10:00", *first_batch)), [])
    assert_rows_equal(
        run_and_read_sessions(
            feed.land(
                "11:25",
                ("u", utc_timestamp("08:25"), "P"),
                ("v", utc_timestamp("07:10"), "x"),
            )
        ),
        [("v", 1, 0)],
    )
    job.close_all(spark)
    assert closed_sessions.read(spark).count() == 2
    assert_rows_equal(
        run_and_read_sessions(feed.land("12:20", ("u", utc_timestamp("09:20"), "K"))),
        [("v", 1, 0)],
    )
    assert_rows_equal(
        run_and_read_sessions(feed.land("20:00", ("w", utc_timestamp("19:00"), "R"))),
        [("v", 1, 0), ("u", 4, 1)],
    )
    assert_rows_equal(
        job.late.read(spark).select("user_id", "ts"), [("v", utc_timestamp("07:10"))]
    )
    buffered_events_df, open_sessions_df = (
        read_state(
            spark,
            f"{schedule.checkpoint}/{query_name}",
            lambda rows: rows.select(["user_id"]),
            "user_id string",
        )
        for query_name in ("settling", "chaining")
    )
    assert_rows_equal(buffered_events_df.union(open_sessions_df), [("w",)])


def test_running_session_stream_shards_skewed_user_and_logs_out_of_order_batch_as_late(
    spark, feed, schedule, tmp_path
):
    closed_sessions = BatchLog(str(tmp_path / "closed"), CLOSED_SESSION_COLUMNS)
    job = SessionStream(
        closed_sessions,
        BatchLog(str(tmp_path / "late"), LOAD_COLUMNS),
        replace(schedule, every="1 second"),
    )
    events = [
        ("guest", utc_timestamp("09:00") + timedelta(seconds=i / 7), "RPCK"[i % 4])
        for i in range(8000)
    ]

    def process_all_available():
        for query in queries:
            query.processAllAvailable()

    queries = job.start(feed.land("10:00", *reversed(events)))
    try:
        process_all_available()
        settling_checkpoint = f"{schedule.checkpoint}/settling"
        state_sizes_df = read_state(
            spark,
            settling_checkpoint,
            lambda rows: pa.table({"n": [len(rows)]}),
            "n long",
        )
        assert max(size for (size,) in state_sizes_df.collect()) < len(events) / 20
        feed.land("20:00", ("u", utc_timestamp("19:00"), "R"))
        process_all_available()
        feed.land("11:00", ("guest", utc_timestamp("09:30"), "R"))
        process_all_available()
    finally:
        queries.stop()
    assert_rows_equal(
        closed_sessions.read(spark).select("user_id", "pageviews", "purchases"),
        [("guest", 8000, 2000)],
    )
    assert_rows_equal(
        job.late.read(spark),
        [
            (
                "guest",
                utc_timestamp("09:30"),
                "/",
                None,
                "mobile",
                utc_timestamp("11:00"),
                8001,
            )
        ],
    )


def test_traffic_counts_each_batch_exactly_once_regardless_of_lateness(
    spark, feed, schedule, tmp_path
):
    traffic_sink = traffic.traffic_layer(str(tmp_path / "traffic"))
    for views, (ingest_time, event_time) in enumerate(
        [("02:00", "01:00"), ("23:00", "01:59:59")], start=1
    ):
        events_df = feed.land(ingest_time, ("u", utc_timestamp(event_time), "R"))
        run_with_simulated_crash(
            lambda df=events_df: traffic.stream_traffic(df, traffic_sink, schedule),
            schedule,
        )
        expected = [
            ("path", utc_timestamp("01:00"), "/", views),
            ("device", utc_timestamp("00:00"), "mobile", views),
        ]
        assert_rows_equal(
            traffic_sink.read(spark).drop("date", "micro_batch"), expected
        )


def test_stream_with_trigger_interval_keeps_running(spark, feed, schedule, tmp_path):
    traffic_sink = traffic.traffic_layer(str(tmp_path / "traffic"))
    events_df = feed.land("02:00", ("u", utc_timestamp("01:00"), "R"))
    query = traffic.stream_traffic(
        events_df,
        traffic_sink,
        replace(schedule, every="1 second"),
        {"path": timedelta(minutes=5)},
    )
    try:
        query.processAllAvailable()
        feed.land("03:00", ("u", utc_timestamp("01:07"), "R"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        traffic_sink.read(spark).select("window_start", "views"),
        [(utc_timestamp("01:00"), 1), (utc_timestamp("01:05"), 1)],
    )


def test_late_event_can_reduce_daily_session_count(spark, feed, schedule, tmp_path):
    funnel_sink = traffic.funnel_layer(str(tmp_path / "funnel"))

    def run_and_read_funnel(events_df):
        run_with_simulated_crash(
            lambda: traffic.stream_daily_funnel(
                events_df, funnel_sink, str(tmp_path / "seen"), schedule
            ),
            schedule,
        )
        return funnel_sink.read(spark).drop("date")

    events_with_gap = [
        ("u", utc_timestamp("08:00"), "R"),
        ("u", utc_timestamp("08:50"), "C"),
        ("u", utc_timestamp("08:51"), "K"),
    ]
    assert_rows_equal(
        run_and_read_funnel(feed.land("09:00", *events_with_gap)), [(2, 1, 0, 0, 0, 0)]
    )
    assert_rows_equal(
        run_and_read_funnel(feed.land("23:00", ("u", utc_timestamp("08:25"), "P"))),
        [(1, 1, 1, 1, 1, 1)],
    )


def test_session_state_is_compact_and_partitioned_by_volume_and_date(
    spark, feed, schedule, tmp_path
):
    closed_sessions = BatchLog(str(tmp_path / "closed"), CLOSED_SESSION_COLUMNS)
    job = SessionStream(
        closed_sessions,
        BatchLog(str(tmp_path / "late"), LOAD_COLUMNS),
        schedule.sized_for(5_000_000),
    )
    timestamps = [
        utc_timestamp("09:00") + timedelta(days=day, microseconds=i)
        for day in range(4)
        for i in range(2000)
    ]
    events_df = feed.land(
        "10:00", *(("guest", ts, "RPCK"[i % 4]) for i, ts in enumerate(timestamps))
    )
    job.start(events_df).awaitTermination()

    def read_state_store(query_name):
        return spark.read.format("statestore").load(
            f"{schedule.checkpoint}/{query_name}"
        )

    assert (
        read_state_store("settling")
        .selectExpr("max(length(value.groupState.rows))")
        .first()[0]
        < 2000 * 30
    )
    job.start(feed.land("20:00", ("u", utc_timestamp("19:00"), "R"))).awaitTermination()
    job.close_all(spark)
    assert_rows_equal(
        closed_sessions.read(spark).select("pageviews", "purchases"),
        [*[(2000, 500)] * 4, (1, 0)],
    )
    for query_name in ("settling", "chaining"):
        assert (
            len(list(Path(schedule.checkpoint, query_name).glob("state/0/[0-9]*")))
            == 10
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    spans_df = (
        spark.read.parquet(feed.path)
        .filter("user_id = 'guest'")
        .selectExpr("user_id", "unix_micros(ts) AS start")
    )
    assert job._by_user_day(spans_df).select("group").distinct().count() == 4
