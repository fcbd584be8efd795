"""Run DuckDB SQL against a directory of Parquet tables and compare results across engines."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from takerate.crosscheck import prepend_common_ctes


def run_sql(source: str, statement: str) -> pa.Table:
    """Run a standalone SQL statement and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def query_rows(source: str, statement: str) -> list[tuple]:
    """Run a statement with the shared typed-table CTEs prepended and return its rows."""
    return collect_rows(run_sql(source, prepend_common_ctes(statement)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, preserving row order and timestamp time zones."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    table = actual.toArrow()
    assert _columns(table) == _columns(expected)
    assert_rows(collect_rows(table), collect_rows(expected))


def assert_rows(
    actual: DataFrame | Sequence[tuple], expected: DataFrame | Sequence[tuple]
) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    left, right = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left_row, right_row in zip(left, right, strict=False):
        rows_match = len(left_row) == len(right_row) and all(
            map(_is_close, left_row, right_row)
        )
        assert rows_match, f"got {left_row}, expected {right_row}"
    assert len(left) == len(right), f"got {len(left)} rows, expected {len(right)}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_floats, [round(value, 4) for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right
