"""Helpers for comparing a DataFrame with expected rows or the result of a reference SQL query."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return its (name, Spark type) columns and its rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        result = conn.sql(sql)
        spark_types = (
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, spark_types)), result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order. Floats use a tolerance because sums depend on summation order."""
    actual_rows = sorted(collect_rows(df), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``sql``."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        df.dtypes == expected_dtypes
    ), f"found {df.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(df, expected_rows)


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(dt.UTC).replace(tzinfo=None)
        if isinstance(value, dt.datetime)
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], [
        float(f"{value:.9g}") for value in floats
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
