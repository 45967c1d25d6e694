"""Select a classifier's decision threshold from its error rates on labelled data.

Scores are counted into a fixed number of bins before any cumulative sum or sort, so the result is
exact for every threshold on that grid, regardless of the number of rows or ties.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, nullifzero, sqrt

from dialwright.llm.sampling import get_consistent_labels, join_labels

THRESHOLD_STEPS = 1000


def compute_error_rates(
    scores_df: DataFrame, labels_df: DataFrame, label_col: str, confidence: float = 0.95
) -> DataFrame:
    """Compute error rates of ``score >= cut_off`` for each multiple of ``1 / THRESHOLD_STEPS``.

    Each row has the counts of true positives (``caught``) and false positives (``false_alarms``),
    and the corresponding rates, ``recall`` and ``false_alarm_rate``. A small negative sample cannot
    establish a low false positive rate, so ``false_alarm_bound`` gives its Wilson upper bound.

    Rows without an id, a score in [0, 1] or a consistent label are excluded. Duplicate rows in
    ``scores_df`` are each counted. The rates for a class with no rows are null.

    Args:
        scores_df: Rows of ``(doc_id, score)``.
        labels_df: Rows of ``doc_id`` and the label, held out from model training.
        label_col: Name of the label column, such as ``toxic``; 1 is positive and 0 is negative.
        confidence: One-sided confidence level for the upper bound.
    """
    score = col("score")
    step = col("step")
    fp = col("false_alarms")
    valid_df = scores_df.filter(score.between(0, 1)).select(
        col("doc_id").cast("bigint"), score
    )
    labelled_df = join_labels(valid_df, get_consistent_labels(labels_df, label_col))
    nearest_step = F.round(score * THRESHOLD_STEPS).cast("bigint")
    floor_step = nearest_step - (score < nearest_step / THRESHOLD_STEPS).cast("bigint")
    grid_df = scores_df.sparkSession.range(THRESHOLD_STEPS + 1).select("id", lit(None))
    bins = (
        labelled_df.select(floor_step.alias("step"), label_col)
        .union(grid_df)
        .groupBy(step)
    )

    cumulative_window = Window.orderBy(step.desc())
    global_window = Window.partitionBy()
    negatives, positives = (
        F.sum(count_if(col(label_col) == value)) for value in (0, 1)
    )
    counts_df = bins.agg(
        positives.over(cumulative_window).alias("caught"),
        negatives.over(cumulative_window).alias("false_alarms"),
        nullifzero(positives.over(global_window)).alias("ones"),
        nullifzero(negatives.over(global_window)).alias("zeros"),
    )
    fpr = fp / col("zeros")
    z = NormalDist().inv_cdf(confidence)
    upper_bound = (fp + z**2 / 2 + z * sqrt(fp * (1 - fpr) + z**2 / 4)) / (
        col("zeros") + z**2
    )
    return counts_df.select(
        (step / THRESHOLD_STEPS).alias("cut_off"),
        "caught",
        fp,
        (col("caught") / col("ones")).alias("recall"),
        fpr.alias("false_alarm_rate"),
        upper_bound.alias("false_alarm_bound"),
    )


def select_threshold(rates_df: DataFrame, max_false_alarm_rate: float) -> float:
    """Return the highest-recall threshold whose false positive rate bound is within the limit.

    ``rates_df`` is the output of ``compute_error_rates``.

    Raises:
        ValueError: No threshold qualifies, due to too many false positives or too few negatives.
    """
    eligible_df = rates_df.filter(col("false_alarm_bound") <= max_false_alarm_rate)
    (threshold,) = eligible_df.agg(F.min("cut_off")).first()
    if threshold is None:
        raise ValueError(
            f"no cut-off is shown to keep false alarms within {max_false_alarm_rate}"
        )
    return threshold
