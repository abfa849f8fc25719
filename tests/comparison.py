"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from zonemeter.sources.tables import SCHEMAS


def plain(value):
    """Normalize a value for comparison: convert structs and arrays to tuples, and timestamps to naive UTC."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(plain(element) for element in value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(_sort_key(element) for element in value))
    if value is None or value != value:
        return (0, value is None)
    return (1, float(f"{value:.7g}") if isinstance(value, float) else value)


def _values_match(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            one != one and other != other
        )
    return one == other


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(plain, df.toArrow().to_pylist()), key=_sort_key)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual, expected = collect_sorted_rows(df), sorted(
        map(plain, expected), key=_sort_key
    )
    mismatches = [
        pair for pair in zip(actual, expected, strict=False) if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows of {df.columns} differ; found and expected: {mismatches[:2]}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows(df, expected.to_pylist())
