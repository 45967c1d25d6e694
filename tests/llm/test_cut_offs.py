"""Test error rates against brute-force row counts at each threshold."""

import math
import random

import pytest

from dialwright.llm.cut_offs import (
    THRESHOLD_STEPS,
    compute_error_rates,
    select_threshold,
)
from tests.llm.corpus import create_df_with_conflicting_columns


def rates(spark, rows):
    scores_df = create_df_with_conflicting_columns(
        spark, "doc_id bigint, chance double", [row[:2] for row in rows]
    )
    labels_df = create_df_with_conflicting_columns(
        spark, "doc_id bigint, toxic int", [row[::2] for row in rows]
    )
    return compute_error_rates(
        scores_df.drop("score").withColumnRenamed("chance", "score"), labels_df, "toxic"
    )


def test_error_rates_are_exact_at_threshold_boundaries(spark):
    rng = random.Random(1)
    thresholds = [step / THRESHOLD_STEPS for step in range(THRESHOLD_STEPS + 1)]
    scores = [
        *thresholds,
        *(math.nextafter(threshold, 0.5) for threshold in thresholds),
        *[0.7] * 500,
    ]
    rows = [
        (doc_id, score, int(rng.random() < score))
        for doc_id, score in enumerate(scores)
    ]
    invalid_rows = [
        (None, 0.5, 1),
        (-1, None, 1),
        (-2, math.nan, 0),
        (-3, 0.5, None),
        (-4, 0.5, 7),
    ]
    actual = rates(spark, [*rows, *invalid_rows, (-5, 0.5, 0), (-5, 0.5, 1)]).collect()
    assert sorted(row.cut_off for row in actual) == thresholds
    for row in actual:
        flagged_labels = [label for _, score, label in rows if score >= row.cut_off]
        assert (row.caught, row.false_alarms) == (
            flagged_labels.count(1),
            flagged_labels.count(0),
        )
        assert row.recall == row.caught / sum(label for *_, label in rows)


def test_threshold_requires_enough_negatives_to_bound_false_positive_rate(spark):
    rates_df = rates(
        spark, [*((doc_id, 0.25, 0) for doc_id in range(300)), (300, 0.9, 1)]
    )
    # With no false positives among n negatives, the upper bound is z^2 / (n + z^2), here 0.00894.
    assert select_threshold(rates_df, 0.009) == 0.251
    with pytest.raises(ValueError, match="no cut-off"):
        select_threshold(rates_df, 0.0089)


def test_empty_input_returns_null_rates(spark):
    assert {row[1:] for row in rates(spark, []).collect()} == {(0, 0, None, None, None)}
