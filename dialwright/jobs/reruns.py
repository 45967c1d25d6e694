"""Jobs that show what a rerun changed in an output, to help decide whether to keep or roll it back."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dialwright.operators.changes import diff_by_key
from dialwright.plans.compensation import adjustments
from dialwright.sources.exports import require_columns
from dialwright.sources.sinks import (
    is_stored_csv,
    read_stored_csv,
    read_stored_table,
    write_table,
)
from dialwright.sources.staging import (
    recover_interrupted_swap,
    publish_partitions,
    list_previous_versions,
)

_STATEMENT_SCHEMA = "rep_name string, territory string, total_commission double"


def write_rerun_changes(
    spark: SparkSession,
    path: str,
    key_columns: Sequence[str],
    output_path: str,
    table: str | None = None,
) -> DataFrame:
    """Write and return the ``diff_by_key`` between an output and its previous version.

    Args:
        spark: The Spark session.
        path: A CSV or Parquet output, or a partition of one, that has been overwritten at least once.
        key_columns: The columns that identify a row.
        output_path: Where the diff is written as Parquet.
        table: The table to compare, if the output folder contains several.

    Raises:
        FileNotFoundError: The output has no previous version.
        MissingColumnsError: Either version is missing key columns.
    """

    def read_version(folder: str) -> DataFrame:
        folder = f"{folder}/{table}" if table else folder
        is_csv = is_stored_csv(spark, folder)
        df = read_stored_csv(spark, folder) if is_csv else spark.read.parquet(folder)
        require_columns(df, key_columns, folder)
        return df

    previous_paths = list_previous_versions(spark, path)
    if not previous_paths:
        raise FileNotFoundError(f"{path} has no earlier output to compare with")
    return write_table(
        diff_by_key(read_version(previous_paths[-1]), read_version(path), key_columns),
        output_path,
    )


def write_commission_adjustments(
    spark: SparkSession, statements_path: str, period: str, output_path: str
) -> DataFrame:
    """Write and return the payroll adjustments for each version of a month's commission statement.

    The ``adjustments`` are computed from the stored statements, so they reflect what was actually
    paid, whether it changed because of late-arriving sales, a corrected log or a different plan. An
    interrupted swap is completed first. A restored statement becomes the latest version. A month
    with no statement has no adjustments.
    """
    partition_path = f"{statements_path}/period={period}"
    publish_partitions(spark, statements_path)
    recover_interrupted_swap(spark, partition_path)
    folders = [*list_previous_versions(spark, partition_path), partition_path]
    version_dfs = (
        read_stored_table(spark, folder, _STATEMENT_SCHEMA).withColumn(
            "version", lit(version)
        )
        for version, folder in enumerate(folders, 1)
    )
    statements_df = reduce(DataFrame.union, version_dfs).withColumn(
        "period", lit(period)
    )
    return write_table(adjustments(statements_df, len(folders)), output_path)
