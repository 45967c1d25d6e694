"""Deduplication, top-N and ranking that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
)

from dialwright.operators.sequences import position, scan_groups
from dialwright.operators.skew import HotKeys, join_lookup, local_copy_if_small
from dialwright.sources.workspace import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Null keys form one group.

    Spark applies the window group limit both before and after the shuffle, so each map task emits
    at most one row per key regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    limit: int | None = None,
) -> DataFrame:
    """Number each group's rows from 1 in ascending order, and keep the first ``limit`` if given.

    A small limit is applied before the shuffle, as in ``keep_first_per_key``. Otherwise, groups
    with hot keys are numbered in range-partitioned slices.
    """
    if limit is not None and limit < int(
        df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)
    ):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        numbered = df.withColumn(output_col, row_number)
    else:
        numbered = scan_groups(
            df, HotKeys.of(df, keys), order_by, **{output_col: position()}
        )
    return numbered if limit is None else numbered.filter(col(output_col) <= limit)


def with_dense_rank(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add the global dense rank of a non-null score, in descending order.

    Only distinct scores are ranked. If a size check finds few of them, as expected for rounded
    scores, the ranks are broadcast; otherwise they are numbered in slices and joined back.
    """
    scores = df.select(score_col).distinct()
    local_scores = local_copy_if_small(scores)
    if local_scores is not None:
        ranks = local_scores.agg(
            sort_array(collect_list(score_col), asc=False).alias("scores")
        ).select(posexplode("scores").alias("_above", score_col))
        ranked = df.join(broadcast(ranks), score_col, "left").withColumn(
            output_col, col("_above") + 1
        )
    else:
        scores = materialize(scores.withColumn("_negated", -col(score_col)), "scores")
        ranks = with_row_number(scores, [], ["_negated"], output_col)
        ranked = join_lookup(df, ranks, HotKeys.of(df, [score_col]))
    return ranked.to(df.withColumn(output_col, lit(None).cast("int")).schema)
