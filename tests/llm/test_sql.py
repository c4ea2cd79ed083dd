"""Tests that queries with a SQL equivalent return the same results as DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from footfall.llm import queries, queries_sql
from tests.llm.samples import rows


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.importance_sample,
    ],
)
def test_query_matches_sql(spark, medium_tables, query):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{medium_tables}/{table_name}.parquet'"
            )
        expected = conn.sql(getattr(queries_sql, query.__name__.upper()))
        assert rows(query(spark, medium_tables), *expected.columns) == sorted(
            expected.fetchall()
        )
