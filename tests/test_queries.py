"""Test every exact query against an independent reference implementation: SQL or the pure-Python site model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from footfall.queries import (
    cleaning,
    cleaning_sql,
    drops,
    drops_sql,
    quality,
    quality_sql,
    sessions,
    sessions_sql,
    site,
    streams,
    streams_sql,
)
from tests.site_model import SiteModel
from tests.support import (
    assert_rows_equal,
    list_queries,
    collect_rows,
    run_duckdb_query,
)

site_model = cache(SiteModel.from_folder)

SEPARATELY_TESTED_QUERIES = (
    drops.daily_report,
    drops.executive_summary,
    drops.gold_extra_fields,
    streams.stream_note_changes,
)
REFERENCE_SQL_BY_QUERY = {
    query: getattr(sql_module, query.__name__.upper())
    for query_module, sql_module in [
        (cleaning, cleaning_sql),
        (drops, drops_sql),
        (quality, quality_sql),
        (sessions, sessions_sql),
        (streams, streams_sql),
    ]
    for query in list_queries(query_module)
    if query not in SEPARATELY_TESTED_QUERIES
}
MODEL_TESTED_QUERIES = [
    *(query for query in list_queries(site) if query is not site.publish_reports),
    streams.stream_note_changes,
]


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Yield a (columns, rows) future for each selected query.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def run_query(query, tables_dir):
        result_df = query(spark, tables_dir)
        return result_df.columns, collect_rows(result_df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    cases = [
        (params["query"], request.getfixturevalue(f"{params['tables']}_tables"))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_sql(outcomes, tables, query):
    columns, rows = outcomes[query, tables].result()
    assert_rows_equal(
        rows, run_duckdb_query(REFERENCE_SQL_BY_QUERY[query], tables, columns)
    )


@pytest.mark.parametrize("query", MODEL_TESTED_QUERIES)
def test_query_matches_site_model(outcomes, tables, query):
    _, rows = outcomes[query, tables].result()
    assert_rows_equal(rows, getattr(site_model(tables), query.__name__)())


@pytest.mark.parametrize("query", [drops.executive_summary])
def test_summary_findings_match_sql(outcomes, tables, query):
    columns, rows = outcomes[query, tables].result()
    assert_rows_equal(
        [row[:-1] for row in rows],
        run_duckdb_query(drops_sql.SUMMARY_FINDINGS, tables, columns[:-1]),
    )
    assert all(row[-1].count("\n## ") == 5 for row in rows)


@pytest.mark.parametrize("query", [site.publish_reports])
def test_published_reports_match_sql_and_site_model(outcomes, tables, query):
    headlines = run_duckdb_query(drops_sql.REPORT_FIGURES, tables, ["day", "headline"])
    assert_rows_equal(
        outcomes[query, tables].result()[1],
        site_model(tables).publish_reports(headlines),
    )


def test_report_metrics_match_sql(spark, odd_tables):
    metrics_df = drops.daily_report(spark, odd_tables).drop("markdown")
    assert_rows_equal(
        metrics_df,
        run_duckdb_query(drops_sql.REPORT_FIGURES, odd_tables, metrics_df.columns),
    )


def test_extra_keys_in_gold_match_sql(spark, small_tables):
    keys_df = drops.gold_extra_fields(spark, small_tables).drop(
        "scalar_value", "json_value"
    )
    assert_rows_equal(
        keys_df,
        run_duckdb_query(drops_sql.GOLD_EXTRA_KEYS, small_tables, keys_df.columns),
    )
