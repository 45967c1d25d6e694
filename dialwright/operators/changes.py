"""Column-level diff between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    greatest,
    inline_outer,
    lit,
    when,
)

from dialwright.functions.lookups import column


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key, ``change``, ``column_name``, ``old_value`` and ``new_value`` per difference.

    An ``added`` or ``removed`` key produces one row, and a ``changed`` key one row per differing
    column. Values are compared and reported as strings. The comparison is null-safe, and a column
    missing from one version is treated as null there.

    Identical rows cancel out in an aggregation rather than a join, so keys may be null or
    duplicated. ``rows_removed`` and ``rows_added`` count each key's unmatched rows; if there are
    several, the one that sorts first on each side is reported.
    """
    value_cols = [
        name for name in dict.fromkeys([*new.columns, *old.columns]) if name not in keys
    ]
    retyped_keys = [
        name for name in keys if old.schema[name].dataType != new.schema[name].dataType
    ]
    key_exprs = [column(name) for name in keys]

    def to_signed_rows(df: DataFrame, sign: int) -> DataFrame:
        aligned_df = df.withColumns(
            {name: column(name).cast("string") for name in retyped_keys}
        )
        values = (
            column(name) if name in df.columns else lit(None) for name in value_cols
        )
        str_values = array(*(value.cast("string") for value in values)).cast(
            "array<string>"
        )
        return aligned_df.select(
            *key_exprs, str_values.alias("_values"), lit(sign).alias("_net")
        )

    net = col("_net")
    before = col("_before")
    after = col("_after")
    unmatched_df = (
        to_signed_rows(old, -1)
        .union(to_signed_rows(new, 1))
        .groupBy(*key_exprs, "_values")
        .agg(F.sum(net).alias("_net"))
        .filter(net != 0)
        .groupBy(*key_exprs)
        .agg(
            F.min(when(net < 0, col("_values"))).alias("_before"),
            F.min(when(net > 0, col("_values"))).alias("_after"),
            F.sum(greatest(-net, lit(0))).alias("rows_removed"),
            F.sum(greatest(net, lit(0))).alias("rows_added"),
        )
    )
    change = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    cells = arrays_zip(
        lit(value_cols).cast("array<string>").alias("column_name"),
        before.alias("old_value"),
        after.alias("new_value"),
    )
    diffs = F.filter(
        cells, lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"])
    )
    return unmatched_df.select(
        *key_exprs,
        change.alias("change"),
        inline_outer(diffs),
        "rows_removed",
        "rows_added",
    )
