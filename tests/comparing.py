"""Test helpers for order-insensitive table comparison with floating-point tolerance."""

from __future__ import annotations

import math
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wattloom.sources.tables import SCHEMAS


@contextmanager
def changed_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Convert a DataFrame or Arrow table to a list of dictionaries."""
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def read_records(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dictionaries without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert the same rows in any order, including duplicates. If both are tables, column names must also match."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    if not isinstance(expected, list):
        expected = expected if isinstance(expected, pa.Table) else expected.toArrow()
        assert actual.column_names == expected.column_names
        expected = [tuple(row.values()) for row in to_records(expected)]
    float_mask = [pa.types.is_floating(field.type) for field in actual.schema]

    def sort_key(row: tuple) -> tuple:
        exact = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact, [
            -math.inf if value is None else value
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    actual_rows = sorted(
        (tuple(row.values()) for row in to_records(actual)), key=sort_key
    )
    for got, wanted in zip(actual_rows, sorted(expected, key=sort_key)):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual_rows) == len(
        expected
    ), f"got {len(actual_rows)} rows, expected {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
