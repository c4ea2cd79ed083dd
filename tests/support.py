"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import inspect
import json
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, date, datetime
from io import StringIO
from pathlib import Path
from types import ModuleType
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.tables import SCHEMAS

DAY = date(2025, 11, 8)
PAGES = {"R": "/", "P": "/productos", "C": "/carrito", "K": "/checkout", "x": "/blog"}


def utc_timestamp(time: str, day: date = DAY) -> datetime:
    """Return the UTC timestamp for a time of day on the given date."""
    return datetime.fromisoformat(f"{day}T{time}").replace(tzinfo=UTC)


def make_event_line(
    time: str, user: str = "u1", path: str = "/", day: date = DAY, **overrides
) -> str:
    """Build a valid NDJSON event line."""
    event = {
        "ts": f"{day}T{time}Z",
        "user_id": user,
        "path": path,
        "referrer": "direct",
        "device": "mobile",
    }
    return json.dumps(event | overrides)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows and a Spark DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to a directory as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_file(path: Path, *lines: str) -> None:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def get_file_mtimes(folder: Path, substring: str = "") -> dict[Path, int]:
    """Return the modification time of each file under ``folder`` whose path contains ``substring``."""
    return {
        path: path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file() and substring in str(path)
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def list_queries(module: ModuleType) -> list[Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in a query module."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return [
        query
        for name, query in functions
        if query.__module__ == module.__name__ and not name.startswith("_")
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, with timestamps converted to UTC."""
    columns = df.toArrow().columns
    return _convert_to_utc(
        zip(*(column.to_pylist() for column in columns), strict=True)
    )


def run_duckdb_query(sql: str, folder: str, columns: Sequence[str]) -> list[tuple]:
    """Run SQL in DuckDB against the input tables in ``folder`` and return the given columns."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        select_list = ", ".join(f'"{column}"' for column in columns)
        return _convert_to_utc(
            conn.execute(f"SELECT {select_list} FROM ({sql})").fetchall()
        )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, other in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(other) and all(
            map(_close, row, other)
        ), f"got {row}, expected {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _convert_to_utc(rows: Iterable[Sequence]) -> list[tuple]:
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]


def _sort_key(row: tuple) -> list[str]:
    return [
        (
            f"{value:.6g}"
            if isinstance(value, float) and not value.is_integer()
            else _format_value(value)
        )
        for value in row
    ]


def _format_value(value) -> str:
    return str(int(value) if isinstance(value, float) else value)


def _close(value, other) -> bool:
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
