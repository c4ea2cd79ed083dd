"""Tests for reading and writing drop files and partitioned storage layers."""

from __future__ import annotations

import gzip
import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from footfall.functions.times import event_date
from footfall.operators.dedupe import upsert_events
from footfall.operators.quality import check_drop_health
from footfall.rules import EVENT_KEY
from footfall.runtime import configured
from footfall.sources import layers
from footfall.sources.drops import (
    ARRIVAL_ORDER,
    list_drop_files,
    read_drops,
    stream_drops,
    write_drops,
)
from footfall.sources.events import silver_layer
from footfall.sources.layers import Layer
from footfall.sources.tables import SCHEMAS, read_table
from tests.support import (
    DAY,
    assert_rows_equal,
    get_file_mtimes,
    collect_rows,
    table,
    write_file,
)

NEXT_DAY = DAY + timedelta(days=1)
SCHEMA = "day date, kind string, value int"


def highest(existing, batch):
    return (
        existing.unionByName(batch)
        .groupBy("day", "kind")
        .agg(F.max("value").alias("value"))
    )


def test_read_drops_reads_only_requested_days_and_raises_on_missing_day(
    spark, tmp_path
):
    write_file(tmp_path / f"{DAY}/events.ndjson", "wanted")
    write_file(tmp_path / f"{DAY}/notes.txt", "other file")
    write_file(tmp_path / "2025-01-01/events.ndjson", "other day")
    lines = read_drops(spark, str(tmp_path), [DAY], file_pattern="*.ndjson")
    assert_rows_equal(
        lines.select("day", "source_file", "line"), [(DAY, "events.ndjson", "wanted")]
    )
    with pytest.raises(FileNotFoundError, match=str(NEXT_DAY)):
        read_drops(spark, str(tmp_path), [DAY, NEXT_DAY])


def test_read_drops_decompresses_gzip_and_skips_undecodable_bytes(spark, tmp_path):
    (tmp_path / str(DAY)).mkdir()
    # The invalid UTF-8 byte is synthetic test data.
    (tmp_path / f"{DAY}/events.ndjson.gz").write_bytes(
        gzip.compress(b"a\xffb\r\n" + "ñ\ufffd".encode())
    )
    assert_rows_equal(
        read_drops(spark, str(tmp_path), [DAY]).select("line"), [("ab",), ("ñ\ufffd",)]
    )


@pytest.mark.parametrize(("piece_lines", "files"), [(10_000, 1), (1_000, 5)])
def test_line_order_is_preserved_across_part_files_and_input_splits(
    spark, tmp_path, piece_lines, files
):
    root = tmp_path / "drops 100%"
    archive = spark.range(5_000).selectExpr(
        "id * 3 AS line_id",
        f"date '{DAY}' AS day",
        "'e.ndjson' AS source_file",
        "string(id) AS line",
    )
    write_drops(archive.repartition(4), str(root), piece_lines)
    assert len(get_file_mtimes(root)) == files
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = (
            read_drops(spark, str(root), [DAY], "*.ndjson")
            .orderBy(*ARRIVAL_ORDER)
            .select("source_file", "line")
        )
        assert collect_rows(lines) == [("e.ndjson", str(i)) for i in range(5_000)]


def test_special_file_names_round_trip(spark, tmp_path):
    file_names = [
        "events-10-eu.part-1.ndjson",
        "_retry.ndjson",
        ".hidden",
        "10:00 5%+ñ.ndjson.gz",
        "a._COPYING_",
    ]
    archive = table(
        spark,
        SCHEMAS["drop_lines"],
        [(line_id, DAY, name, name) for line_id, name in enumerate(file_names)],
    )
    assert write_drops(archive, str(tmp_path)) == [DAY]
    assert_rows_equal(
        read_drops(spark, str(tmp_path), [DAY]).select("day", "source_file", "line"),
        archive.drop("line_id"),
    )
    assert_rows_equal(
        read_drops(spark, str(tmp_path), [DAY], "_*.{json,ndjson}").select("line"),
        [("_retry.ndjson",)],
    )


def test_deliveries_are_ordered_numerically_and_read_recursively(spark, tmp_path):
    source_by_path = {
        "e.ndjson": ("e.ndjson", 0),
        "delivery=9/e.ndjson": ("e.ndjson", 9),
        "delivery=10/piece=2/e.ndjson": ("e.ndjson", 10),
        "delivery=10/piece=10/e.ndjson": ("e.ndjson", 10),
        "eu/2020-01-01/e 1%.ndjson": ("eu/2020-01-01/e 1%.ndjson", 0),
        "delivery=1/eu/e.ndjson": ("eu/e.ndjson", 1),
    }
    root = tmp_path / "2019-01-01/delivery=7"
    for path in source_by_path:
        write_file(root / f"{DAY}/{path}", path)
    lines = read_drops(spark, str(root), [DAY], "e*.ndjson").orderBy(*ARRIVAL_ORDER)
    expected = [(DAY, path, *source) for path, source in source_by_path.items()]
    assert (
        collect_rows(lines.select("day", "line", "source_file", "delivery")) == expected
    )

    archive = table(spark, SCHEMAS["drop_lines"], [(1, DAY, "e.ndjson", "newest")])
    write_drops(archive, str(root))
    assert_rows_equal(
        read_drops(spark, str(root), [DAY], deliveries=[11]).select("line"),
        [("newest",)],
    )
    with pytest.raises(FileExistsError):
        write_drops(archive.withColumn("delivery", lit(9)), str(root))


def test_read_drops_opens_only_requested_deliveries(spark, tmp_path):
    write_file(
        tmp_path / f"{DAY}/delivery=1/events.ndjson.gz",
        "made up, and not compressed as its name says",
    )
    write_file(tmp_path / f"{DAY}/delivery=2/events.ndjson", "wanted")
    assert_rows_equal(
        read_drops(spark, str(tmp_path), [DAY], deliveries=[2]).select("line"),
        [("wanted",)],
    )


@pytest.mark.parametrize("folder", ["", "delivery=1/eu/"])
def test_readers_raise_on_data_file_hidden_from_spark(spark, tmp_path, folder):
    write_file(tmp_path / f"{DAY}/_SUCCESS")
    assert read_drops(spark, str(tmp_path), [DAY]).isEmpty()
    write_file(tmp_path / f"{DAY}/{folder}_retry.ndjson", "{}")
    with pytest.raises(ValueError, match="_retry.ndjson"):
        read_drops(spark, str(tmp_path), [DAY])
    with pytest.raises(ValueError, match="_retry.ndjson"):
        stream_drops(spark, str(tmp_path))


def test_drop_health_from_file_listing_with_explicit_end_date(spark, tmp_path):
    days = [DAY + timedelta(days=offset) for offset in range(6)]
    for day, num_lines in zip(days, [4, 4, 9, 1, 8], strict=False):
        write_file(tmp_path / f"{day}/events.ndjson", *["{}"] * num_lines)
    health = check_drop_health(list_drop_files(spark, str(tmp_path)), last=days[-1])
    assert_rows_equal(
        health.select("day", "status"),
        zip(days, ["ok", "ok", "large", "small", "ok", "missing"], strict=True),
    )


def test_write_fully_overwrites_only_target_day_partitions(spark, tmp_path):
    layer = Layer(str(tmp_path), SCHEMA, ("day", "kind"))
    layer.write(
        table(spark, SCHEMA, [(DAY, "a", 1), (DAY, "b", 2), (NEXT_DAY, "a", 3)])
    )
    mtimes_before = get_file_mtimes(tmp_path, str(NEXT_DAY))

    layer.write(table(spark, SCHEMA, [(DAY, "a", 4)]), [DAY])
    assert_rows_equal(layer.read(spark), [(DAY, "a", 4), (NEXT_DAY, "a", 3)])
    layer.write(table(spark, SCHEMA, []), [DAY])
    assert_rows_equal(spark.read.parquet(str(tmp_path)).select("value"), [(3,)])
    assert_rows_equal(layer.read(spark, [DAY]), [])
    assert get_file_mtimes(tmp_path, str(NEXT_DAY)) == mtimes_before


def test_event_files_are_ordered_by_user_time_and_path(spark, odd_tables, tmp_path):
    silver_layer(str(tmp_path)).write(
        read_table(spark, odd_tables, "page_views").withColumn("date", event_date("ts"))
    )
    arrow_tables = [
        pq.read_table(path, columns=list(EVENT_KEY))
        for path in tmp_path.rglob("*.parquet")
    ]
    assert arrow_tables and all(
        tbl == tbl.sort_by([(name, "ascending") for name in EVENT_KEY])
        for tbl in arrow_tables
    )


def test_large_day_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(100_000, numPartitions=8).selectExpr(
        f"date '{DAY}' AS day", "'a' AS kind", "int(id) AS value"
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}):
        Layer(str(tmp_path), SCHEMA, ("day",)).write(df)
    assert len(list(tmp_path.rglob("*.parquet"))) >= 4


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, small_tables, tmp_path
):
    page_views, batches = (
        read_table(spark, small_tables, name).withColumn("date", event_date("ts"))
        for name in ("page_views", "view_batches")
    )
    silver = silver_layer(str(tmp_path))
    silver.write(page_views)
    unaffected_date = str(
        min(
            set(layers.get_partition_values(page_views, "date"))
            - set(layers.get_partition_values(batches, "date"))
        )
    )
    mtimes_before = get_file_mtimes(tmp_path, unaffected_date)

    silver.merge(batches, EVENT_KEY, upsert_events)
    rows_after_first_merge = collect_rows(silver.read(spark))
    silver.merge(batches, EVENT_KEY, upsert_events)
    assert_rows_equal(silver.read(spark), rows_after_first_merge)
    assert get_file_mtimes(tmp_path, unaffected_date) == mtimes_before
    assert not get_file_mtimes(tmp_path, "_staged")


def test_merge_failure_before_commit_preserves_existing_rows(spark, tmp_path):
    def fail_merge(existing, batch):
        return batch.filter(raise_error("stopped").isNull())

    layer = Layer(str(tmp_path / "layer 100%"), SCHEMA, ("day",))
    layer.write(table(spark, SCHEMA, [(DAY, "a", 1), (DAY, "b", 1)]))
    batch = table(spark, SCHEMA, [(DAY, "a", 2), (NEXT_DAY, "c", 2)])
    with pytest.raises(Exception, match="stopped"):
        layer.merge(batch, ["kind"], fail_merge)
    assert_rows_equal(layer.read(spark).select("kind", "value"), [("a", 1), ("b", 1)])
    layer.merge(batch, ["kind"], highest)
    assert_rows_equal(
        layer.read(spark).select("kind", "value"), [("a", 2), ("b", 1), ("c", 2)]
    )


def test_merge_recovers_from_interrupted_partition_overwrite_without_data_loss(
    spark, tmp_path, monkeypatch
):
    def delete_partition_and_fail(*_, **__):
        shutil.rmtree(tmp_path / f"day={DAY}")
        raise InterruptedError

    layer = Layer(str(tmp_path), SCHEMA, ("day",))
    layer.write(
        table(spark, SCHEMA, [(DAY, "a", 1), (DAY, "kept", 1), (NEXT_DAY, "b", 1)])
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Layer, "_overwrite", delete_partition_and_fail)
        layer.merge(
            table(spark, SCHEMA, [(DAY, "a", 2), (NEXT_DAY, "b", 2)]), ["kind"], highest
        )
    with pytest.raises(RuntimeError, match="run it again"):
        layer.read(spark)
    for value in (3, 4):
        layer.merge(
            table(spark, SCHEMA, [(DAY, f"c{value}", value)]), ["kind"], highest
        )
    assert_rows_equal(
        layer.read(spark).select("kind", "value"),
        [("a", 2), ("b", 2), ("kept", 1), ("c3", 3), ("c4", 4)],
    )
