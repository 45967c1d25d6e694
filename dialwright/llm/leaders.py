"""Top-k selection for many rankings at once: first within each task, then across tasks.

Every step orders by score descending and breaks ties by the smaller id, so results do not depend
on how the rows are tiled or partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, floor, row_number

# Sentinel that is lower than any real score and can be negated without overflow.
NO_SCORE = -(2**63 - 1)
# Maximum number of partial top-k lists merged per ranking in one step.
FAN_IN = 256


class TopKTracker:
    """Track the running top ``k`` rows for each of several rankings.

    Attributes:
        floors: The minimum score a row needs to enter each ranking.
    """

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.floors = np.maximum(min_scores, NO_SCORE + 1)
        self._k = k
        self._scores = np.full((len(min_scores), k), NO_SCORE)
        self._ids = np.zeros((len(min_scores), k), np.int64)

    def offer(self, ranking_idx: np.ndarray, tile: np.ndarray, ids: np.ndarray) -> None:
        """Merge a score tile with one row per ranking and one column per id; ids must ascend."""
        is_candidate = tile >= self.floors[ranking_idx, None]
        has_candidates = is_candidate.any(axis=1)
        ranking_idx = ranking_idx[has_candidates]
        tile = np.where(is_candidate[has_candidates], tile[has_candidates], NO_SCORE)
        columns = _top_k_columns(tile, min(self._k, len(ids)))

        merged_scores = np.hstack(
            [self._scores[ranking_idx], np.take_along_axis(tile, columns, 1)]
        )
        merged_ids = np.hstack([self._ids[ranking_idx], ids[columns]])
        order = np.lexsort([merged_ids, -merged_scores])[:, : self._k]
        self._scores[ranking_idx] = np.take_along_axis(merged_scores, order, 1)
        self._ids[ranking_idx] = np.take_along_axis(merged_ids, order, 1)
        self.floors[ranking_idx] = np.maximum(
            self.floors[ranking_idx], self._scores[ranking_idx, -1]
        )

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ranking index, id and score of every current top-k row."""
        is_filled = self._scores > NO_SCORE
        return np.nonzero(is_filled)[0], self._ids[is_filled], self._scores[is_filled]


def _top_k_columns(tile: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, breaking ties by lower index."""
    kth_score = np.partition(tile, -k, axis=1)[:, [-k]]
    is_above = tile > kth_score
    is_tied = tile == kth_score
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(is_above | (is_tied & (is_tied.cumsum(axis=1) <= n_remaining)))[
        1
    ].reshape(-1, k)


def merge_top_k(
    candidates: DataFrame,
    group_keys: Sequence[str],
    id_col: str,
    k: int,
    n_senders: int,
) -> DataFrame:
    """Merge partial top-k lists into the top ``k`` rows per group, with a 1-based ``rank``.

    Each row needs a ``score`` and a ``sender`` id below ``n_senders``; a sender contributes at most
    ``k`` rows per group. A tree merge limits each window partition to ``FAN_IN`` lists.
    """

    def keep_top_k(df: DataFrame, *extra_keys: Column) -> DataFrame:
        window = Window.partitionBy(*group_keys, *extra_keys).orderBy(
            desc("score"), id_col
        )
        return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)

    bucket_size = FAN_IN
    while bucket_size < n_senders:
        candidates = keep_top_k(candidates, floor(col("sender") / bucket_size))
        bucket_size *= FAN_IN
    return keep_top_k(candidates.drop("sender"))
