"""An inverted multi-index (Babenko and Lempitsky, CVPR 2012) with exact bounds on inner products.

Each vector is split into two subvectors, and each is assigned to the nearest codeword in its own
codebook. The pair of codewords identifies the vector's cell. Every subvector is within its
codeword's radius, so for a query q every inner product in a cell is within ``|q1| r1 + |q2| r2`` of
``q1 c1 + q2 c2``.

These bounds determine the probe order and when a search can stop. However, a single outlier inflates
its codewords' radii for hundreds of cells, so a candidate cell is probed only if the bounds from its
own, tighter radii also overlap the score range, and if it may contain a requested label.

Cells are concatenated and split into equal-sized shards, so a skewed cell, such as one holding a
million duplicates of a vector, spans many shards. The driver holds only the codebooks and a few
statistics per cell, both of which are bounded in size.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from dialwright.llm.batches import bit_mask, map_batches, to_padded_matrix
from dialwright.llm.sampling import bounded_sample
from dialwright.sources.workspace import materialize

MAX_CODEWORDS = 512
_LLOYD_STEPS = 10
# Tolerance relative to the magnitude of a bound's terms; well above any rounding error.
_EPSILON = 1e-9


@dataclass(frozen=True)
class CellLabels:
    """Per-cell label statistics: minimum, maximum and a bitmask of the labels modulo 64."""

    least: np.ndarray
    greatest: np.ndarray
    bits: np.ndarray

    def may_have(self, label: int, cell: int) -> bool:
        """Return whether the cell may contain the label. There are no false negatives."""
        is_bit_set = (self.bits[cell] >> (label % 64)) % 2 == 1
        return is_bit_set and self.least[cell] <= label <= self.greatest[cell]

    def has_other(self, label: int, cell: int) -> bool:
        """Return whether a non-empty cell contains a row with a different label."""
        return not self.least[cell] == label == self.greatest[cell]


@dataclass(frozen=True)
class CellMetadata:
    """Index metadata used to select the cells to probe for a query.

    Attributes:
        codewords: Codeword vectors, indexed by subspace and codeword.
        radii: Codeword radii, indexed by subspace and codeword.
        sizes: Row count per cell. With K codewords per subspace, cell ``i * K + j`` has
            codewords i and j.
        starts: Row offset of each cell, i.e. the total size of all preceding cells.
        shard_rows: Number of rows per shard.
        own_radii: Maximum distance from subvector to codeword, indexed by cell and subspace.
        labels: Label statistics per cell.
    """

    codewords: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    shard_rows: int
    own_radii: np.ndarray
    labels: CellLabels

    @property
    def width(self) -> int:
        """The combined dimension of the two subvectors."""
        return 2 * self.codewords.shape[2]

    def visit(
        self,
        query: np.ndarray,
        min_score: int,
        max_score: int,
        offset: int,
        row_budget: int,
        cell_filter: Callable[[int], bool] = lambda cell: True,
    ) -> tuple[list[int], int | None]:
        """Select the next cells that may contain a score between ``min_score`` and ``max_score``.

        Skips the first ``offset`` cells in probe order and any that ``cell_filter`` rejects, and
        stops once the selected cells hold at least ``row_budget`` rows. Also returns the offset to
        resume from, or None if no later cell can reach ``min_score``, which guarantees that the
        score range is fully covered.
        """
        subvectors = query.reshape(2, -1)
        norms = np.linalg.norm(subvectors, axis=1, keepdims=True)
        scores = np.einsum("hkc,hc->hk", self.codewords, subvectors)
        norm_bounds = np.linalg.norm(self.codewords, axis=2) + self.radii
        tolerances = norms * _EPSILON * norm_bounds
        first_lower, second_lower = (scores - tolerances).tolist()
        first_upper, second_upper = (scores + tolerances).tolist()
        flat_norms = norms.ravel().tolist()

        selected = []
        candidates = enumerate(
            multi_sequence(*(scores + tolerances + norms * self.radii))
        )
        for rank, (upper_bound, i, j) in islice(candidates, offset, None):
            if upper_bound < min_score:
                break
            if row_budget <= 0:
                return selected, rank
            cell = i * len(second_lower) + j
            if not self.sizes[cell] or not cell_filter(cell):
                continue
            margin = math.sumprod(flat_norms, self.own_radii[cell].tolist())
            cell_lower = first_lower[i] + second_lower[j] - margin
            if (
                cell_lower <= max_score
                and first_upper[i] + second_upper[j] + margin >= min_score
            ):
                selected.append(cell)
                row_budget -= self.sizes[cell]
        return selected, None

    def shards_of(self, cells: list[int]) -> dict[int, list[int]]:
        """Group the given cells by shard. A cell is listed under every shard that it spans."""
        first_shards = self.starts[cells] // self.shard_rows
        last_shards = (self.starts[cells] + self.sizes[cells] - 1) // self.shard_rows
        cells_by_shard: dict[int, list[int]] = {}
        for cell, first, last in zip(
            cells, first_shards.tolist(), last_shards.tolist(), strict=True
        ):
            for shard in range(first, last + 1):
                cells_by_shard.setdefault(shard, []).append(cell)
        return cells_by_shard


@dataclass(frozen=True)
class CellIndex:
    """The indexed rows, with ``cell`` and ``shard`` columns, and their cell metadata."""

    rows: DataFrame
    cells: CellMetadata

    @property
    def n_shards(self) -> int:
        """The number of shards."""
        return math.ceil(self.cells.sizes.sum() / self.cells.shard_rows)


def multi_sequence(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int, int]]:
    """Lazily yield every ``(first[i] + second[j], i, j)`` in descending order of the sum."""
    rows, columns = (
        np.argsort(-scores, kind="stable").tolist() for scores in (first, second)
    )
    row_keys = (-first[rows]).tolist()
    column_keys = (-second[columns]).tolist()
    heap = [(row_keys[0] + column_keys[0], 0, 0)]
    while heap:
        negated_sum, row, column = heapq.heappop(heap)
        yield -negated_sum, rows[row], columns[column]
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(heap, (row_keys[row + 1] + column_keys[0], row + 1, 0))
        if column + 1 < len(columns):
            heapq.heappush(
                heap, (row_keys[row] + column_keys[column + 1], row, column + 1)
            )


def build_cell_index(
    df: DataFrame,
    n_rows: int,
    width: int,
    *,
    cell_rows: int,
    shard_rows: int,
    sample_rows: int,
) -> CellIndex:
    """Build an index over a materialized DataFrame of vectors.

    Args:
        df: Non-empty input with a unique ``vec_id``, a ``vector`` and a ``label``. Any other
            columns are preserved.
        n_rows: Number of rows in ``df``.
        width: Length of the longest vector; shorter vectors are treated as zero-padded.
        cell_rows: Target mean number of rows per cell.
        shard_rows: Number of rows per shard.
        sample_rows: Maximum number of rows used to train the codebooks; radii cover all rows.
    """
    width = 2 * max(math.ceil(width / 2), 1)
    sample = _split_subvectors(
        bounded_sample(df, "vec_id", sample_rows).toArrow()["vector"], width
    )
    n_codewords = min(
        math.ceil(math.sqrt(n_rows / cell_rows)), MAX_CODEWORDS, sample.shape[1]
    )
    codewords = np.stack([_k_means(points, n_codewords) for points in sample])

    def assign_cells(batch: pa.RecordBatch) -> list:
        subvectors = _split_subvectors(batch["vector"], width)
        first_codes, second_codes = codes = np.stack(
            list(map(_assign_codewords, subvectors, codewords))
        )
        distances = np.linalg.norm(subvectors - codewords[np.c_[:2], codes], axis=2)
        return [*batch.columns, first_codes * n_codewords + second_codes, *distances]

    output_ddl = f"{df.schema.toDDL()}, cell int, first double, second double"
    assigned_df = materialize(
        map_batches(df, "vector", assign_cells, output_ddl), "cells"
    )
    cells = _compute_cell_metadata(assigned_df, codewords, shard_rows)

    nonempty = np.flatnonzero(cells.sizes).astype(np.int32)
    cell_ranges = pa.table(
        {
            "cell": nonempty,
            "start": cells.starts[nonempty],
            "size": cells.sizes[nonempty],
        }
    )
    row_offset = col("start") + pmod(xxhash64("vec_id"), "size")
    shard = call_function("div", row_offset, lit(shard_rows)).alias("shard")
    joined_df = assigned_df.join(
        broadcast(df.sparkSession.createDataFrame(cell_ranges)), "cell"
    )
    return CellIndex(joined_df.select(*df.columns, "cell", shard), cells)


def _compute_cell_metadata(
    assigned_df: DataFrame, codewords: np.ndarray, shard_rows: int
) -> CellMetadata:
    k, label = codewords.shape[1], col("label")
    label_aggs = F.min(label), F.max(label), bit_or(bit_mask(label))
    # Safe to collect: at most MAX_CODEWORDS ** 2 rows.
    stats_df = assigned_df.groupBy("cell").agg(
        count("*"), F.max("first"), F.max("second"), *label_aggs
    )
    cell_ids, *stats = (column.to_numpy() for column in stats_df.toArrow())

    def to_dense(values: np.ndarray) -> np.ndarray:
        dense = np.zeros(k**2, values.dtype)
        dense[cell_ids] = values
        return dense

    sizes, first_radii, second_radii, *label_stats = map(to_dense, stats)
    return CellMetadata(
        codewords,
        np.stack(
            [
                first_radii.reshape(k, -1).max(axis=1),
                second_radii.reshape(k, -1).max(axis=0),
            ]
        ),
        sizes,
        np.cumsum(sizes) - sizes,
        shard_rows,
        np.column_stack([first_radii, second_radii]),
        CellLabels(*label_stats),
    )


def _split_subvectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.stack(np.hsplit(to_padded_matrix(vectors, width), 2))


def _assign_codewords(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    return (2 * points @ codewords.T - (codewords**2).sum(axis=1)).argmax(axis=1)


def _k_means(points: np.ndarray, n_codewords: int) -> np.ndarray:
    """Fit codewords to points given in random order. An empty cluster keeps its centroid."""
    codewords = points[:n_codewords].copy()
    for _ in range(_LLOYD_STEPS):
        codes = _assign_codewords(points, codewords)
        sums = np.zeros_like(codewords)
        np.add.at(sums, codes, points)
        cluster_sizes = np.bincount(codes, minlength=n_codewords)[:, None]
        np.divide(sums, cluster_sizes, out=codewords, where=cluster_sizes > 0)
    return codewords
