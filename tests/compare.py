"""Helpers for comparing query results against DuckDB and expected rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row


def parametrize_queries(*queries: Callable) -> pytest.MarkDecorator:
    """Parametrize a test by query. The ``result`` fixture provides each query's output."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def to_spark_rows(table: pa.Table) -> list[Row]:
    """Convert an Arrow table to Spark rows."""
    return [Row(**row) for row in table.to_pylist()]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats to 9 digits."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def assert_rows(
    df: DataFrame, expected: Sequence[tuple], tolerance: float = 1e-6
) -> None:
    """Assert that ``df`` has the expected rows in any order, with floats within ``tolerance``."""

    def sort_key(row: tuple) -> list:
        return [(value is not None, value) for value in row]

    actual = sorted(map(tuple, df.collect()), key=sort_key)
    assert actual == [
        pytest.approx(row, abs=tolerance) for row in sorted(expected, key=sort_key)
    ]
