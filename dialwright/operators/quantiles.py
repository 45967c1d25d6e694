"""Exact quantiles of groups that are too large for one task.

Spark's built-in aggregates hold all of a group's distinct values, or one sketch per input task, in
a single task. This module counts each value and derives quantiles from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from dialwright.operators.sequences import running_total, scan_groups
from dialwright.operators.skew import HotKeys, join_lookup
from dialwright.sources.workspace import materialize_with_metrics


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    size_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's row count as ``size_col``, plus one column per named quantile.

    Each quantile is the lowest non-null value whose cumulative share of rows reaches its fraction.
    """
    quantile_cols = (
        F.min(when(col("_through") >= fraction * col("_size"), col(value_col))).alias(
            name
        )
        for name, fraction in quantiles.items()
    )
    return (
        _cumulative_counts(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.max("_size").alias(size_col), *quantile_cols)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of a non-null column per group; even counts average the middle two."""
    cum_count = col("_through")
    size = col("_size")
    is_middle = (2 * cum_count >= size) & (2 * (cum_count - col("_rows")) <= size)
    middle_values = _cumulative_counts(df, keys, value_col).filter(is_middle)
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(output_col))


def _cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count ``_rows``, cumulative count ``_through`` and group ``_size`` per value."""
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    counts, (n_values,) = materialize_with_metrics(value_counts, "counts", count("*"))
    hot_keys = HotKeys.of(counts, keys, at_most=n_values)
    cumulative = scan_groups(
        counts, hot_keys, [value_col], _through=running_total(col("_rows"))
    )
    return join_lookup(
        cumulative, counts.groupBy(*keys).agg(F.sum("_rows").alias("_size")), hot_keys
    )
