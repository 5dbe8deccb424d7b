"""Tests that every query with a SQL equivalent matches DuckDB, under both small-input and large-input plans."""

import re

import pytest

from haulsight.plans.catalog import QUERIES, SQL_STATEMENTS
from tests.comparison import assert_matches_sql, get_query_plan, collect_rows, run_sql


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_sample_data(spark, small_dir, name):
    assert_matches_sql(QUERIES[name](spark, small_dir), SQL_STATEMENTS[name], small_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_edge_cases_without_broadcasts(
    spark, awkward_dir, large_plans, name
):
    result_df = QUERIES[name](spark, awkward_dir)
    assert_matches_sql(result_df, SQL_STATEMENTS[name], awkward_dir)
    assert not re.search(
        "CartesianProduct|BroadcastExchange|BatchEvalPython", get_query_plan(result_df)
    )


@pytest.mark.parametrize(
    "name, sort_columns",
    [
        ("dealer_warranty_risk", ["warranty_pct", "dealer_name", "region"]),
        ("extraction_report", ["document_type", "model_number"]),
        (
            "sort_multi_key",
            ["document_type", "model_number", "relative_path", "chunk_index"],
        ),
        ("top_k", ["service_amount", "service_id"]),
    ],
)
def test_report_sort_order_matches_sql(spark, awkward_dir, name, sort_columns):
    expected = run_sql(SQL_STATEMENTS[name], awkward_dir).select(sort_columns)
    assert collect_rows(
        QUERIES[name](spark, awkward_dir).toArrow().select(sort_columns)
    ) == collect_rows(expected)
