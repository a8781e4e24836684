"""Helpers for comparing results regardless of row order and running SQL on Parquet tables."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(
    statement: str, data_dir: str | None = None, **tables: pa.Table
) -> pa.Table:
    """Run a DuckDB query on the Parquet tables in `data_dir` and any Arrow tables passed by name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def as_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        )
        assert is_equal, f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, column types and rows."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    columns, expected_columns = (
        [(f.name, f.type) for f in t.schema] for t in (table, expected)
    )
    assert columns == expected_columns, f"got {columns}, expected {expected_columns}"
    assert_same_rows(table, expected)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
