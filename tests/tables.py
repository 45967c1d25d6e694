"""Helpers for building small test tables and inspecting results."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialwright.sources.schemas import ExportSchema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def create_export_table(export: ExportSchema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the export's schema.

    Omitted values default to null, except for ``src_order`` and ``loaded_at``.
    """
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in export.columns.items()]
    )
    rows_with_defaults = [
        {"src_order": row_number, "loaded_at": datetime(2026, 1, 1), **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def create_export_df(
    spark: SparkSession, export: ExportSchema, rows: Iterable[Mapping]
) -> DataFrame:
    """Return the result of ``create_export_table`` as a DataFrame."""
    return spark.createDataFrame(
        create_export_table(export, rows), StructType.fromDDL(export.schema)
    )


def write_export(directory: Path, export: ExportSchema, rows: Iterable[Mapping]) -> str:
    """Write the result of ``create_export_table`` to a Parquet file and return its path."""
    path = directory / f"{export.name}.parquet"
    pq.write_table(create_export_table(export, rows), path)
    return str(path)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def read_csv_records(directory: Path) -> list[dict[str, str]]:
    """Read records from a directory's CSV part files in file name order, without Spark."""
    records = []
    for part in sorted(directory.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            records.extend(csv.DictReader(file))
    return records


def count_scans(plans: Iterable[str], *columns: str) -> int:
    """Count the scans in formatted query plans that read all of the given columns."""
    schemas = (
        schema for plan in plans for schema in re.findall("ReadSchema: (.*)", plan)
    )
    return sum(set(columns) <= set(re.findall(r"(\w+):", schema)) for schema in schemas)
