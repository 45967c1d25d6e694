"""Assign row numbers in source file order without sorting or shuffling the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, when

from dialwright.operators.sequences import running_total, scan_groups
from dialwright.operators.skew import HotKeys
from dialwright.sources.workspace import materialize, materialize_with_metrics

POSITION_COLUMN = "_place_in_files"


def with_split_metadata(scan_df: DataFrame) -> DataFrame:
    """Add each row's source path (``_file``) and its split's starting byte offset (``_split``)."""
    return scan_df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
    )


def number_in_file_order(df: DataFrame, header_rows: int = 0) -> DataFrame:
    """Add a 1-based ``POSITION_COLUMN``, ordered by file name and then by position in the file.

    The input must have the columns added by ``with_split_metadata``. Spark assigns consecutive IDs
    within a split, so each split only needs an offset. The rows are materialized because split
    boundaries can differ between scans. The first ``header_rows`` of each file are not counted.
    """
    materialized_df = materialize(
        df.withColumn("_row", monotonically_increasing_id()), "export"
    )
    row_count = count("*") - when(col("_split") == 0, header_rows).otherwise(0)
    return assign_global_positions(
        materialized_df, ["_file", "_split"], col("_row"), row_count
    )


def assign_global_positions(
    df: DataFrame, group_cols: list[str], local_index: Column, row_count: Column
) -> DataFrame:
    """Convert consecutive per-group row indices into a global, 1-based ``POSITION_COLUMN``.

    Args:
        df: Rows that are materialized, or whose indices are otherwise stable across scans.
        group_cols: The columns that identify and order the groups.
        local_index: A row's index within its group, which may start at any value.
        row_count: An aggregate giving how many rows to number, counted from the end of each group.
    """
    sizes_df = df.groupBy(*group_cols).agg(
        F.max(local_index).alias("last"), row_count.alias("size")
    )
    sizes_df, (n_groups,) = materialize_with_metrics(sizes_df, "splits", count("*"))
    hot_keys = HotKeys.of(sizes_df, [], at_most=n_groups)
    cumulative_df = scan_groups(
        sizes_df, hot_keys, group_cols, through=running_total(col("size"))
    )
    offsets_df = cumulative_df.select(
        *group_cols, (col("through") - col("last")).alias("_shift")
    )
    return (
        df.join(offsets_df, group_cols)
        .withColumn(POSITION_COLUMN, local_index + col("_shift"))
        .drop("_shift")
    )
