"""Assertion helpers for comparing query results."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a relative tolerance of 1e-9."""
    actual, expected = sorted(to_sorted_rows(result), key=_sort_key), sorted(
        map(tuple, expected), key=_sort_key
    )
    assert actual == [tuple(map(_with_tolerance, row)) for row in expected]


def _with_tolerance(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query's output."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, to_sorted_rows(expected))


def assert_loads_without_package(*objects) -> None:
    """Assert that the objects unpickle in a process that cannot import this library, such as an executor."""
    loader_script = "import pickle, sys; sys.modules['threadmill'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", loader_script],
        input=cloudpickle.dumps(objects),
        check=True,
    )
