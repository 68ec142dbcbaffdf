"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.plain_sql import with_dependencies

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch(sql: str, data_dir: str) -> list[tuple]:
    """Run a query and return its rows. It may reference tables in ``data_dir`` and the library's plain SQL queries."""
    with connect(data_dir) as connection:
        return connection.execute(with_dependencies(sql)).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the query's, ignoring row order. Return the row count."""
    with connect(data_dir) as connection:
        schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected = connection.execute(sql).fetchall()
    assert result.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in schema
    ]
    assert_same_rows(result.collect(), expected)
    return len(expected)


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_cells_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (cell is None, round(cell, 6) if isinstance(cell, float) else cell)
        for cell in row
    )


def _cells_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
