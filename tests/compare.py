"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    result_df: DataFrame, sql: str, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = result_df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    for ours, theirs in zip(actual.schema, expected.schema, strict=True):
        assert (
            pa.types.is_nested(ours.type) or ours.type == theirs.type
        ), f"{ours} != {theirs}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for ours, theirs in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert ours == theirs or all(
            map(_values_match, ours, theirs)
        ), f"{ours} != {theirs}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_key_mask = [not pa.types.is_floating(field.type) for field in table.schema]
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [
            repr(v) for v, is_key in zip(row, sort_key_mask, strict=True) if is_key
        ],
    )


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-11)
    return ours == theirs
