"""Helpers for collecting results as plain Python values and comparing them."""

from decimal import Decimal
from math import isclose
from pathlib import Path

import duckdb

from yieldline import sql_statements

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def collect_records(df):
    """Collect the rows as dicts, preserving their order."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect rows as tuples, or as scalars if one column is given. Decimals become strings."""
    rows = [
        tuple(
            str(value) if isinstance(value, Decimal) else value
            for value in row.values()
        )
        for row in collect_records(df.select(*columns or df.columns))
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_reference_sql(query_name, data_dir):
    """Run a reference query in DuckDB on the tables in ``data_dir``; return its schema and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    result = connection.sql(sql_statements.load_statement(query_name))
    duckdb_types = [str(dtype).lower() for dtype in result.types]
    types = {
        column: _SPARK_TYPES.get(dtype, dtype)
        for column, dtype in zip(result.columns, duckdb_types)
    }
    return types, [dict(zip(types, row)) for row in result.fetchall()]


def assert_matches_sql(df, query_name, data_dir):
    assert_result_matches_sql(
        dict(df.dtypes), collect_records(df), query_name, data_dir
    )


def assert_result_matches_sql(types, rows, query_name, data_dir):
    expected_types, expected_rows = run_reference_sql(query_name, data_dir)
    assert types == expected_types, f"{types} != {expected_types}"
    assert_same_rows(rows, expected_rows)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def _non_float_sort_key(row):
    return [repr(row[name]) for name in sorted(row) if not isinstance(row[name], float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected
