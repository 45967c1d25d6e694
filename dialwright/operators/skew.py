"""Hot key detection and skew-aware joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

from dialwright.sources.workspace import materialize_with_metrics

HOT_GROUP_SETTING = "spark.dialwright.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 500_000

BROADCAST_SETTING = "spark.dialwright.broadcastRows"
DEFAULT_BROADCAST_ROWS = 100_000

# Only the most frequent keys are treated as hot; any other key has under 1/2,000 of all rows.
MAX_HOT_KEYS = 2_000
_SAMPLED_ROWS_PER_HOT_GROUP = 200
# Approximate number of pairs a join can compare in the time it takes to shuffle and sort one row.
_PAIRS_PER_SORTED_ROW = 200

_LOAD = "_load"


def local_copy_if_small(df: DataFrame) -> DataFrame | None:
    """Return the DataFrame as a local relation, or None if it exceeds the broadcast row limit."""
    limit = _broadcast_limit(df)
    head = df.limit(limit + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(head, df.schema)
        if head.num_rows <= limit
        else None
    )


def _broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the row limit. Assumes narrow rows."""
    local_df = local_copy_if_small(df)
    return df if local_df is None else broadcast(local_df)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


@dataclass(frozen=True)
class HotKeys:
    """Grouping key values with too many rows to process in a single task.

    Hot keys are estimated from a sample. The estimate only selects between two exact execution
    strategies, so it never affects results.

    Attributes:
        keys: The grouping columns.
        values: The hot keys and the estimated number of tasks each needs; None if there are none.
    """

    keys: tuple[str, ...]
    values: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        *,
        at_most: int | None = None,
        paired: bool = False,
    ) -> HotKeys:
        """Detect hot keys with a single scan of the key columns.

        Args:
            df: The DataFrame to check for skew.
            keys: The grouping columns; if empty, all rows form one group.
            at_most: A known upper bound on the row count; a low enough bound skips the scan.
            paired: Whether rows are compared pairwise within a group, making its cost quadratic.
        """
        spark = df.sparkSession
        threshold = int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))
        if paired:
            threshold = min(threshold, math.isqrt(threshold * _PAIRS_PER_SORTED_ROW))
        if at_most is not None and at_most <= threshold:
            return cls(tuple(keys), None)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / threshold)
        load = F.pow(count("*") / (threshold * fraction), 2 if paired else 1)
        top_keys = (
            df.select(*keys)
            .sample(fraction, seed=1)
            .groupBy(*keys)
            .agg(load.alias(_LOAD))
            .filter(col(_LOAD) > 1)
            .orderBy(desc(_LOAD))
            .limit(MAX_HOT_KEYS)
        )
        arrow_table = top_keys.toArrow()
        values = (
            spark.createDataFrame(arrow_table, top_keys.schema)
            if arrow_table.num_rows
            else None
        )
        return cls(tuple(keys), values)

    @classmethod
    def across(cls, dfs: Sequence[DataFrame], keys: Sequence[str]) -> HotKeys:
        """Detect hot keys in the union of several DataFrames."""
        return cls.of(reduce(DataFrame.union, (df.select(*keys) for df in dfs)), keys)

    def __bool__(self) -> bool:
        return self.values is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the DataFrame into hot key rows and all other rows, without a shuffle."""
        if not self.keys:
            return df, df.limit(0)
        values = broadcast(self.values)
        return (
            join_null_safe(df, values, self.keys, "left_semi"),
            join_null_safe(df, values, self.keys, "left_anti"),
        )


def join_lookup(df: DataFrame, lookup: DataFrame, hot: HotKeys) -> DataFrame:
    """Left-join a lookup table with at most one row per key, using null-safe equality.

    Lookup rows for hot keys (at most ``MAX_HOT_KEYS``) are broadcast to avoid shuffling the skewed
    rows. All other rows use a regular join.
    """
    if not hot:
        return join_null_safe(df, lookup, hot.keys, "left")
    hot_rows, other_rows = hot.split(df)
    hot_lookup, _ = hot.split(lookup)
    return join_null_safe(other_rows, lookup, hot.keys, "left").unionByName(
        join_null_safe(hot_rows, broadcast(hot_lookup), hot.keys, "left")
    )


def materialize_and_join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    entries: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Materialize and measure a computed lookup table of unknown size, then left-join it.

    A small lookup is broadcast to avoid shuffling ``df``; a larger one uses ``join_lookup``.

    Args:
        df: The left side of the join.
        lookup: The lookup table, with at most one row per key.
        keys: The join keys.
        entries: The size of a lookup row in narrow-row equivalents, if it contains an array.
        keys_from: A DataFrame with the same keys as ``df`` that is cheaper to scan for hot keys.
    """
    row_weight = lit(1) if entries is None else entries
    materialized, (size,) = materialize_with_metrics(
        lookup, "lookup", F.sum(row_weight)
    )
    if (size or 0) <= _broadcast_limit(df):
        return join_null_safe(df, broadcast(materialized), keys, "left")
    return join_lookup(
        df, materialized, HotKeys.of(df if keys_from is None else keys_from, keys)
    )


def join_salted(
    left: DataFrame, right: DataFrame, hot: HotKeys, also_on: Sequence[str] = ()
) -> DataFrame:
    """Run a many-to-many inner join on ``hot.keys`` and ``also_on``, salting the hot keys.

    Left rows of a hot key are hashed into salt buckets according to its load, and right rows are
    replicated to each bucket. A sort-merge join is always forced because the planner
    underestimates the size of exploded tables.
    """
    keys = [*hot.keys, *also_on]
    if not hot:
        return left.hint("merge").join(right, keys)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = least(coalesce(ceil(_LOAD), lit(1)), lit(num_partitions))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = join_null_safe(df, broadcast(hot.values), hot.keys, "left")
        return joined.withColumn("_salt", salt).drop(_LOAD)

    salted_left = with_salt(left, pmod(F.hash(*left.columns), num_salts))
    replicated_right = with_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return (
        salted_left.hint("merge").join(replicated_right, [*keys, "_salt"]).drop("_salt")
    )
