"""Helpers to compare results as multisets of rows, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from motionlake.sources.dataset import TABLE_SCHEMAS

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: Sequence) -> tuple:
    """Return a sort key with non-float values first, so rounding errors cannot misalign rows."""
    exact_values = [
        repr(value) if not isinstance(value, float) else ""
        for value in map(_normalize_value, row)
    ]
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact_values, rounded_floats


def _normalize_value(value):
    return value.timestamp() if hasattr(value, "tzinfo") else value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(to_tuples(result), to_tuples(expected))
