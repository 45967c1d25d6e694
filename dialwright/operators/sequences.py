"""Running totals and lag/lead values over ordered groups of any size.

A window function processes a whole group in one task, so only non-skewed groups use one directly.
Groups with hot keys are range-partitioned into consecutive slices. Each slice is scanned
independently, and the values carried between slices come from a table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from dialwright.operators.skew import HotKeys, broadcast_if_small, join_null_safe
from dialwright.sources.workspace import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowScan:
    """A window calculation, decomposed so that it can be evaluated per slice.

    Attributes:
        within: Computes the result over the ordered rows of a group or slice.
        summary: Aggregates a slice to one value, given the rows' sort key.
        inherited: Computes a slice's carry value from the ordered summaries of its group.
        combine: Merges ``within`` and ``inherited`` into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_total(value: Column) -> WindowScan:
    """Build a scan for the cumulative sum of a non-null value, including the current row."""
    return WindowScan(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.sum(value),
        inherited=lambda summary, window: F.sum(summary).over(_preceding_rows(window)),
        combine=lambda partial_sum, carry: partial_sum + coalesce(carry, lit(0)),
    )


def position() -> WindowScan:
    """Build a scan for the 1-based row number within each group, as a bigint."""
    return running_total(lit(1))


def previous_non_null(value: Column) -> WindowScan:
    """Build a scan for the last non-null value before the current row."""
    return WindowScan(
        within=lambda window: last(value, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        inherited=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        combine=coalesce,
    )


def next_value(value: Column) -> WindowScan:
    """Build a scan for the next row's value. ``value`` may be null only on a group's first row."""
    return WindowScan(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        inherited=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


def scan_groups(
    df: DataFrame,
    hot: HotKeys,
    order_by: Sequence[str],
    *,
    copies_matter: bool = True,
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per scan, partitioned by ``hot.keys``.

    Args:
        df: The rows to scan.
        hot: The grouping keys and their skew, measured on ``df`` or on a cheaper upstream table.
        order_by: Columns that uniquely order the rows of a group, ascending with nulls first.
        copies_matter: Pass False if exact duplicates can be dropped. Range partitioning cannot
            split identical rows, so groups with hot keys are then deduplicated before slicing.
        scans: The window calculations, keyed by output column name.
    """
    window = Window.partitionBy(*hot.keys).orderBy(*order_by)
    window_cols = {name: scan.within(window) for name, scan in scans.items()}
    if not hot:
        return df.withColumns(window_cols)
    hot_df, regular_df = hot.split(df)
    if not copies_matter:
        hot_df = hot_df.distinct()
    sliced_df = scan_in_slices(hot_df, hot.keys, order_by, **scans)
    return regular_df.withColumns(window_cols).unionByName(sliced_df)


def scan_in_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Like ``scan_groups``, but treat every key as hot. Use when groups are typically large."""
    # Each job resamples the range bounds, so materialize the slices before reading them twice.
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, spark_partition_id()
        ),
        "slices",
    )
    slice_keys = [*keys, _SLICE]
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE)
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    carries = {f"_carry_{name}": scan for name, scan in scans.items()}

    # One row per group, plus at most one per shuffle partition.
    carry_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            *(
                scan.summary(struct(*order_by)).alias(name)
                for name, scan in carries.items()
            )
        )
        .withColumns(
            {
                name: scan.inherited(col(name), summary_window)
                for name, scan in carries.items()
            }
        )
    )
    result_cols = {
        name: scan.combine(scan.within(slice_window), col(f"_carry_{name}"))
        for name, scan in scans.items()
    }
    return (
        join_null_safe(sliced_df, broadcast_if_small(carry_df), slice_keys, "inner")
        .withColumns(result_cols)
        .drop(_SLICE, *carries)
    )
