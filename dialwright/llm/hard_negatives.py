"""Exact hard negative mining for contrastive training, using an inverted multi-index.

Finding an anchor's positives and finding each positive's negatives are both top-k searches within
a score window. A search runs in waves. Each anchor pops cells from its multi-sequence heap, highest
upper bound first, and is routed only to the shards that hold them. The hits raise the lower bounds
of its windows. Once the next cell's upper bound is below all of them, the results are final and the
anchor stops searching; until then each wave scans many times more rows than the previous one.

Pruning by these bounds never affects recall. Its effectiveness depends on the vectors: it saves
little if they are uniformly distributed, and nearly all the work if they are clustered.

Duplicate vectors tie for every anchor, so no bound can separate them. Since ties are broken by the
smaller id, only the first few duplicates per label can ever be returned. Only those are indexed,
so an anchor is scored against a few rows of a duplicate group regardless of its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from dialwright.llm.batches import (
    MAX_WIDTH,
    arrow_schema,
    map_batches,
    to_padded_matrix,
)
from dialwright.llm.cell_index import CellIndex, build_cell_index
from dialwright.llm.leaders import NO_SCORE, TopKTracker, merge_top_k
from dialwright.operators.ranking import with_row_number
from dialwright.operators.skew import materialize_and_join_lookup
from dialwright.sources.sinks import empty_table
from dialwright.sources.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

_WAVE_GROWTH = 32
_MAX_EXACT_DOUBLE = 2**53
_TILE_SCORES = 1 << 19

_PROBES_SCHEMA = "probes array<struct<shard: bigint, cells: array<int>>>"
_HITS_SCHEMA = "anchor_id bigint, window bigint, vec_id bigint, score bigint"
_TRIPLETS_SCHEMA = """anchor_id bigint, positive_id bigint, rank int, negative_id bigint,
    positive_score bigint, negative_score bigint"""


@dataclass(frozen=True)
class MiningRule:
    """Selection criteria for positives and hard negatives.

    Attributes:
        positives: Number of top-scoring rows with the same label to pair with each anchor.
        negatives: Number of rows with a different label to select per anchor-positive pair.
        least_percent: Negatives below this percentage of the positive's score are too easy.
        most_percent: Negatives above this percentage are likely mislabeled positives.
        scale: Each component x is quantized to ``floor(scale * x)``, so scores are integers.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be positive")
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("the percentages must ascend, from 0 to 100")


@dataclass(frozen=True)
class SearchSizes:
    """Partitioning and batch sizes. These affect performance only, not results.

    Attributes:
        cell_rows: Target mean number of rows per cell.
        shard_rows: Approximate maximum number of indexed rows a task holds at once.
        block_rows: Approximate maximum number of anchors a task holds at once.
        first_wave_rows: Number of rows scanned per anchor before its lower bounds are first raised.
        sample_components: Total number of vector components sampled to train the codebooks.
    """

    cell_rows: int = 256
    shard_rows: int = 8192
    block_rows: int = 4096
    first_wave_rows: int = 2048
    sample_components: int = 1 << 20


DEFAULT_RULE = MiningRule()
DEFAULT_SIZES = SearchSizes()


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: DataFrame,
    rule: MiningRule = DEFAULT_RULE,
    sizes: SearchSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Return the top negatives within the rule's score window for each anchor-positive pair.

    The output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``. A score is the exact inner product with the anchor,
    and ties are broken by the smaller id. Pairs with no negative in their window are omitted.

    Rows with a null id, label or vector, or a null or non-finite component, are ignored. Duplicate
    ids are resolved by keeping the greatest label, then the greatest vector. Shorter vectors,
    including empty ones, are zero-padded. Empty input produces an empty result.

    Args:
        embeddings: Rows of ``(vec_id, embedding, label)``, with integer labels.
        anchors: The ``vec_id`` of each anchor. Unknown and duplicate ids are ignored.
        rule: Selection criteria for positives and negatives.
        sizes: Partitioning and batch sizes.

    Raises:
        ValueError: Multiple vectors are longer than ``MAX_WIDTH``, or a score may overflow 64 bits.
    """
    mine = partial(_mine, embeddings, anchors, rule, sizes)
    return materialize_with_cleanup(embeddings.sparkSession, mine, "negatives")


def _mine(
    embeddings: DataFrame, anchor_ids: DataFrame, rule: MiningRule, sizes: SearchSizes
) -> DataFrame:
    vectors, width = _prepare_integer_vectors(embeddings, rule.scale)
    if width is None:
        return empty_table(embeddings.sparkSession, _TRIPLETS_SCHEMA)
    # Keep positives + 1 duplicates, since the anchor itself may be one of them.
    index = _build_index(vectors, width, max(rule.positives + 1, rule.negatives), sizes)
    selected = vectors.join(anchor_ids.select("vec_id").distinct(), "vec_id", "semi")
    anchors = materialize(
        selected.selectExpr("vec_id AS anchor_id", "label", "vector"), "anchors"
    )

    peer_counts = vectors.groupBy("label").agg((F.count("*") - 1).alias("at_most"))
    unbounded_windows = materialize_and_join_lookup(
        anchors.drop("vector"), peer_counts, ["label"]
    ).select(
        "anchor_id", *_score_window(lit(0), lit(NO_SCORE), lit(-NO_SCORE)), "at_most"
    )
    positives = _search(
        index, anchors, unbounded_windows, rule.positives, sizes, same_label=True
    )

    def percent_of_score(percent: int) -> Column:
        return col("score").cast("decimal(20,0)") * percent / 100

    low = ceil(percent_of_score(rule.least_percent))
    high = floor(percent_of_score(rule.most_percent))
    unknown_count = lit(None).cast("bigint").alias("at_most")
    windows = positives.select(
        "anchor_id", *_score_window(col("vec_id"), low, high), unknown_count
    )
    negatives = _search(
        index, anchors, windows, rule.negatives, sizes, same_label=False
    )
    pairs = positives.selectExpr(
        "anchor_id", "vec_id AS window", "score AS positive_score"
    )
    return negatives.join(pairs, ["anchor_id", "window"]).select(
        "anchor_id",
        col("window").alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _score_window(window_id: Column, low: Column, high: Column) -> list[Column]:
    fields = {"window": window_id, "low": low, "high": high}
    return [value.cast("bigint").alias(field) for field, value in fields.items()]


def _prepare_integer_vectors(
    embeddings: DataFrame, scale: int
) -> tuple[DataFrame, int | None]:
    """Return valid, deduplicated, quantized vectors and their width (None if fewer than two)."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
        "vector"
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    vectors, (n_rows, max_squared_norm) = materialize_with_metrics(
        embeddings.filter(isnotnull("vec_id") & isnotnull("label") & is_finite)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(
            F.max(struct(col("label").cast("bigint").alias("label"), vector)).alias(
                "row"
            )
        )
        .select("vec_id", "row.*"),
        "vectors",
        F.count("*"),
        F.max(squared_norm),
    )
    if n_rows < 2:
        return vectors, None
    # Truncate to the second-longest length: components beyond it are only ever multiplied by zero.
    lengths = vectors.select(size("vector").alias("length")).orderBy(desc("length"))
    (width,) = lengths.take(2)[1]
    if width > MAX_WIDTH:
        raise ValueError(
            f"vectors have {width} components; at most {MAX_WIDTH} can be indexed"
        )
    if max_squared_norm >= 2**62:
        raise ValueError(f"at a scale of {scale}, the scores may not fit 64 bits")
    return vectors.withColumn("vector", F.slice("vector", 1, width)), width


def _build_index(
    vectors: DataFrame, width: int, max_copies: int, sizes: SearchSizes
) -> CellIndex:
    """Build the cell index, keeping the ``max_copies`` smallest ids per label and vector."""
    candidates, (n_rows,) = materialize_with_metrics(
        with_row_number(
            vectors, ["label", "vector"], ["vec_id"], "copy", max_copies
        ).drop("copy"),
        "vectors",
        F.count("*"),
    )
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    return build_cell_index(
        candidates,
        n_rows,
        width,
        cell_rows=sizes.cell_rows,
        shard_rows=min(sizes.shard_rows, math.ceil(n_rows / (2 * cores))),
        sample_rows=math.ceil(sizes.sample_components / max(width, 1)),
    )


def _search(
    index: CellIndex,
    anchors: DataFrame,
    windows: DataFrame,
    k: int,
    sizes: SearchSizes,
    *,
    same_label: bool,
) -> DataFrame:
    """Rank the top ``k`` rows per ``(anchor_id, window, low, high)``, excluding the anchor itself.

    A window with a known maximum row count, ``at_most``, is complete once it has that many hits.
    Otherwise, an anchor whose label has fewer than ``k`` other rows would scan the whole index.
    """
    spark = anchors.sparkSession
    window_keys = ["anchor_id", "window"]
    cells_bc = spark.sparkContext.broadcast(index.cells)
    top_k = empty_table(spark, f"{_HITS_SCHEMA}, rank int")
    active_anchors = anchors.withColumn("visited", lit(0))
    for wave in count():
        # The bound is inclusive: a row tied with the k-th score can still win on its id.
        kth_score = F.max(when(col("rank") == k, col("score"))).alias("score")
        progress = top_k.groupBy(window_keys).agg(
            kth_score, F.count("*").alias("n_found")
        )
        open_windows = (
            windows.join(progress, window_keys, "left")
            .filter(~coalesce("n_found", lit(0)).eqNullSafe(col("at_most")))
            .withColumn("low", greatest("low", "score"))
            .filter(col("low") <= col("high"))
            .groupBy("anchor_id")
            .agg(collect_list(struct("window", "low", "high")).alias("windows"))
        )
        wave_rows = sizes.first_wave_rows * _WAVE_GROWTH**wave
        routed, (n_active,) = materialize_with_metrics(
            _assign_probes(
                active_anchors.join(open_windows, "anchor_id"),
                cells_bc,
                wave_rows,
                same_label,
            ),
            "routes",
            F.count("visited"),
        )
        hits = _scan_shards(index, routed, k, sizes.block_rows, same_label)
        previous_hits = top_k.drop("rank").withColumn("sender", lit(index.n_shards))
        merged = merge_top_k(
            hits.union(previous_hits), window_keys, "vec_id", k, index.n_shards + 1
        )
        top_k = materialize(merged, "found")
        if not n_active:
            break
        active_anchors = routed.filter(isnotnull("visited")).select(
            *active_anchors.columns
        )
    return top_k


def _assign_probes(
    anchors: DataFrame, cells_bc: Broadcast, wave_rows: int, same_label: bool
) -> DataFrame:
    """Add each anchor's next ``probes`` and advance ``visited`` (null once its search is done)."""
    passthrough_schema = anchors.drop("visited").schema

    def route_batch(batch: pa.RecordBatch) -> list:
        grid, cursors, probes = cells_bc.value, [], []
        vectors = to_padded_matrix(batch["vector"], grid.width)
        label_filter = grid.labels.may_have if same_label else grid.labels.has_other
        states = (
            batch[name].to_pylist() for name in ("label", "low", "high", "visited")
        )
        for vector, label, *state in zip(vectors, *states, strict=True):
            cells, cursor = grid.visit(
                vector, *state, wave_rows, partial(label_filter, label)
            )
            cursors.append(cursor)
            probes.append(list(grid.shards_of(cells).items()))
        return [*(batch[name] for name in passthrough_schema.names), cursors, probes]

    # Count probes toward the batch size: they are Python lists and can be far larger than a vector.
    n_cells = len(cells_bc.value.sizes)
    n_rows = int(cells_bc.value.sizes.sum())
    probe_weight = 8 * (
        min(wave_rows, n_cells) + min(wave_rows, n_rows) // cells_bc.value.shard_rows
    )
    with_bounds = anchors.withColumns(
        {
            "low": array_min("windows.low"),
            "high": array_max("windows.high"),
            "weight": size("vector") + lit(probe_weight).cast("bigint"),
        }
    )
    return map_batches(
        with_bounds,
        "weight",
        route_batch,
        f"{passthrough_schema.toDDL()}, visited int, {_PROBES_SCHEMA}",
    )


def _scan_shards(
    index: CellIndex, routed: DataFrame, k: int, block_rows: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` rows per window and probed shard, with the shard id as ``sender``.

    Each shard is replicated once per ``block_rows`` anchors routed to it, or skipped if none are.
    """
    width = index.cells.width
    output_ddl = f"{_HITS_SCHEMA}, sender bigint"
    schema = arrow_schema(output_ddl)

    def scan_shard(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            return schema.empty_table()
        hits = _top_k_in_cells(rows, anchors, width, k, same_label)
        return pa.table(
            [*hits, np.full(len(hits[0]), rows["shard"][0].as_py())], schema=schema
        )

    probes = routed.select("anchor_id", "label", "vector", "windows", inline("probes"))
    n_blocks = ceil(F.count("*") / block_rows).alias("blocks")
    blocks_per_shard = probes.groupBy("shard").agg(n_blocks)
    salted_probes = materialize_and_join_lookup(
        probes, blocks_per_shard, ["shard"]
    ).withColumn("block", pmod(xxhash64("anchor_id"), "blocks"))
    replicated_shards = index.rows.join(blocks_per_shard, "shard").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    cogrouped = replicated_shards.groupBy("shard", "block").cogroup(
        salted_probes.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(scan_shard, output_ddl)


def _top_k_in_cells(
    rows: pa.Table, anchors: pa.Table, width: int, k: int, same_label: bool
) -> list[np.ndarray]:
    """Score each cell against only the anchors that probe it; return ``_HITS_SCHEMA`` columns."""
    rows = rows.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    ids, labels, cells = (rows[name].to_numpy() for name in ("vec_id", "label", "cell"))
    anchor_ids, anchor_labels = (
        anchors[name].to_numpy() for name in ("anchor_id", "label")
    )
    vectors, queries = (
        to_padded_matrix(table["vector"], width) for table in (rows, anchors)
    )
    if (
        max((matrix**2).sum(axis=1).max() for matrix in (vectors, queries))
        >= _MAX_EXACT_DOUBLE / 2
    ):
        vectors, queries = vectors.astype(np.int64), queries.astype(np.int64)

    windows, probed_cells = (
        anchors[name].combine_chunks() for name in ("windows", "cells")
    )
    window_ids, lows, highs = (
        field.to_numpy() for field in windows.flatten().flatten()
    )
    window_anchors, probe_anchors = (
        pc.list_parent_indices(arr).to_numpy() for arr in (windows, probed_cells)
    )
    probed_cells, tracker = probed_cells.flatten().to_numpy(), TopKTracker(lows, k)
    for cell in np.intersect1d(probed_cells, cells):
        cell_slice = slice(*np.searchsorted(cells, [cell, cell + 1]))
        window_idx = np.flatnonzero(
            np.isin(window_anchors, probe_anchors[probed_cells == cell])
        )
        n_tiles = math.ceil(len(window_idx) * len(ids[cell_slice]) / _TILE_SCORES)
        for tile_windows in np.array_split(window_idx, n_tiles):
            anchor_idx, inverse = np.unique(
                window_anchors[tile_windows], return_inverse=True
            )
            scores = (queries[anchor_idx] @ vectors[cell_slice].T).astype(np.int64)
            is_eligible = (
                anchor_labels[anchor_idx, None] == labels[cell_slice]
            ) == same_label
            is_eligible &= anchor_ids[anchor_idx, None] != ids[cell_slice]
            scores = np.where(is_eligible, scores, NO_SCORE)[inverse]
            scores[scores > highs[tile_windows, None]] = NO_SCORE
            tracker.offer(tile_windows, scores, ids[cell_slice])
    window_idx, hit_ids, scores = tracker.rows()
    return [
        anchor_ids[window_anchors[window_idx]],
        window_ids[window_idx],
        hit_ids,
        scores,
    ]
