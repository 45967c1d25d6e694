"""CSV, Parquet and text sinks with full or per-partition overwrite.

In both modes, a failed write leaves existing data intact: the new output is staged next to the
old one, which is retained after the swap.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dialwright.functions.lookups import column
from dialwright.sources import files
from dialwright.sources.staging import (
    recover_interrupted_swap,
    find_pending_partitions,
    resolve_read_path,
    staged,
    staged_partitions,
)

_SCHEMA_FILE = "_schema.json"
_BYTES_PER_TASK = 128 << 20

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null is written as an empty field and the empty string as "". By default Spark reads both as null;
# a nullValue sentinel containing Unicode noncharacters preserves the distinction.
_CSV_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": True, "nullValue": "\ufdd0null\ufdd0"}


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the folder with CSV part files, including headers, and return the stored rows.

    Sort order is preserved across part files in file name order. The schema is saved in a sidecar
    file so that ``read_stored_csv`` round-trips the data exactly.
    """
    spark = rows.sparkSession
    # Casting to string matches the CRM's timestamp format: fractional seconds only when nonzero.
    timestamp_columns = [
        name for name, data_type in rows.dtypes if data_type == "timestamp_ntz"
    ]
    formatted = rows.withColumns(
        {name: column(name).cast("string") for name in timestamp_columns}
    )
    with _stage_output_if_exists(spark, path) as folder:
        formatted.write.mode("append").options(**_CSV_WRITE_OPTIONS).csv(folder)
        files.write_text(spark, f"{folder}/{_SCHEMA_FILE}", rows.schema.json())
    return read_stored_csv(spark, path)


def is_stored_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_csv`` finished writing this folder."""
    return files.exists(spark, f"{path}/{_SCHEMA_FILE}")


def read_stored_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by ``write_csv``."""
    path = resolve_read_path(spark, path)
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{path}/{_SCHEMA_FILE}"))
    )
    return spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return the stored rows."""
    with _stage_output_if_exists(rows.sparkSession, path) as folder:
        rows.write.mode("append").parquet(folder)
    return read_stored_table(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition: str) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``rows``."""
    with _stage_partitions_if_exists(rows.sparkSession, path) as folder:
        rows.write.mode("append").partitionBy(partition).parquet(folder)


def replace_text_partitions(
    rows: DataFrame, path: str, partition: str, text: str
) -> None:
    """Write one UTF-8 document per partition, overwriting only the partitions in ``rows``."""
    with _stage_partitions_if_exists(rows.sparkSession, path) as folder:
        rows.select(partition, text).write.mode("append").partitionBy(partition).text(
            folder
        )


def read_stored_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table in schema column order, or return an empty DataFrame if it is missing.

    If a run crashed while publishing partitions, the table is read as if that run had completed.
    """

    def read_parquet(table_path: str, *partitions: str) -> DataFrame:
        reader = spark.read.schema(schema).options(
            **{"basePath": table_path} if partitions else {}
        )
        paths = [f"{table_path}/{name}" for name in partitions] or [table_path]
        return reader.parquet(*paths).select(*_to_struct_type(schema).names)

    path = resolve_read_path(spark, path)
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    if not (pending := find_pending_partitions(spark, path)):
        return read_parquet(path)
    staging_path, updated = pending
    unchanged = set(files.list_folders(spark, path)).difference(updated)
    return read_parquet(staging_path, *updated).union(
        read_parquet(path, *unchanged) if unchanged else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    )
    return spark.range(1).select(*null_columns).limit(0)


def repartition_for_write(
    rows: DataFrame, columns: Sequence[str], size_bytes: int
) -> DataFrame:
    """Range-partition rows for writing, based on data size and with at least one task per core.

    Many small table partitions are then written in parallel, and a large one by several tasks.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(
        max(size_bytes // _BYTES_PER_TASK + 1, parallelism), *columns
    )


def _stage_output_if_exists(
    spark: SparkSession, path: str
) -> AbstractContextManager[str]:
    """Stage the write if ``path`` has existing data; otherwise Spark's commit protocol suffices."""
    recover_interrupted_swap(spark, path)
    return staged(spark, path) if files.list_names(spark, path) else nullcontext(path)


def _stage_partitions_if_exists(
    spark: SparkSession, path: str
) -> AbstractContextManager[str]:
    return (
        staged_partitions(spark, path)
        if files.list_names(spark, path)
        else nullcontext(path)
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
