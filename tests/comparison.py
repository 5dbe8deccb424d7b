"""Helpers for comparing query results with expected results from DuckDB or plain Python."""

import io
import json
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from haulsight.search.index import SearchIndex
from haulsight.sources.dataset import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(query).to_arrow_table()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return run_sql(f"FROM {name}", data_dir).to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples. JSON columns are canonicalized, since whitespace and key order are not significant."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            [_canonicalize_json(value) for value in column.to_pylist()]
            if name.endswith("_json")
            else column.to_pylist()
        )
        for name, column in zip(table.column_names, table.columns)
    ]
    return list(zip(*columns))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates; floats are compared with a tolerance."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result has the same column names, column types and rows as the DuckDB query."""
    expected = run_sql(query, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(result, collect_rows(expected))


def assert_index_equal(actual: SearchIndex, expected: SearchIndex) -> None:
    assert (actual.entry_count, actual.term_count) == (
        expected.entry_count,
        expected.term_count,
    )
    assert_rows_equal(actual.entries, collect_rows(expected.entries))
    assert_rows_equal(actual.postings, collect_rows(expected.postings))


def _canonicalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _sort_key(row: tuple) -> tuple:
    non_float_values = ["" if isinstance(value, float) else value for value in row]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right
