"""Nearest-neighbour search by inner product, using multi-index hashing of learned binary codes.

Vectors are encoded and hash-partitioned by id into shards of bounded size, so duplicate vectors do
not cause skew. Queries are partitioned into bounded blocks. A task handles one shard and one block:
it indexes the shard's codes, retrieves all codes within a Hamming radius of each query, and reranks
them by exact inner product. Nothing that grows with the data is broadcast or collected.

The radius needs no per-dataset tuning. The current neighbours bound the angle of any better one,
and the radius grows one bit at a time until the target recall is reached for a code at that angle.

Shards are searched in waves that grow eightfold. Each query carries its current k-th neighbour into
the next wave as a cutoff, which narrows the radius and ensures only better rows are returned. The
number of candidates shuffled per query is therefore logarithmic in the number of shards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
)

from dialwright.llm.batches import (
    MAX_WIDTH,
    arrow_schema,
    map_batches,
    to_padded_matrix,
)
from dialwright.llm.binary_codes import (
    CODE_BITS,
    BinaryQuantizer,
    MultiIndex,
    fit_quantizer,
)
from dialwright.llm.sampling import bounded_sample
from dialwright.sources.sinks import write_table
from dialwright.sources.workspace import (
    materialize,
    materialize_with_metrics,
    create_temp_folder,
    short_lived_folders,
)

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_WAVE_GROWTH = 8


@dataclass(frozen=True)
class VectorIndex:
    """Persisted ``(vec_id, embedding, code)`` rows, with their row count and quantizer."""

    rows: DataFrame
    size: int
    coder: BinaryQuantizer


def build_index(
    vectors: DataFrame, *, sample_rows: int = 10_000, seed: int = 0
) -> VectorIndex:
    """Build an index over the valid ``(vec_id, embedding)`` rows.

    A row is dropped if its id is null, or if its vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. Shorter vectors are treated as zero-padded.

    Args:
        vectors: The rows to index.
        sample_rows: The maximum number of rows sampled to learn the rotation.
        seed: Seed for the initial rotation.

    Raises:
        ValueError: A vector has more than ``MAX_WIDTH`` components. The message includes its id.
    """
    spark = vectors.sparkSession
    folder = create_temp_folder(spark, "index")
    with short_lived_folders(spark):
        length = F.size("embedding")
        valid_vectors, (n_vectors, width, longest_id) = materialize_with_metrics(
            _clean_vectors(vectors),
            "vectors",
            count("*"),
            F.max(length),
            max_by("vec_id", length),
        )
        if n_vectors and width > MAX_WIDTH:
            raise ValueError(
                f"vector {longest_id} has {width} components; the most is {MAX_WIDTH}"
            )
        sampled = bounded_sample(valid_vectors, "vec_id", sample_rows).toArrow()[
            "embedding"
        ]
        sample_matrix = (
            to_padded_matrix(sampled, width)
            if len(sampled)
            else np.zeros((1, width or 1))
        )
        quantizer = fit_quantizer(sample_matrix, seed)

        def encode_batch(batch: pa.RecordBatch) -> list:
            codes = quantizer.codes(
                to_padded_matrix(batch["embedding"], width) - quantizer.centre
            )
            return [*batch.columns, codes.view(np.int64)]

        encoded = map_batches(
            valid_vectors,
            "embedding",
            encode_batch,
            f"{valid_vectors.schema.toDDL()}, code bigint",
        )
        return VectorIndex(write_table(encoded, folder), n_vectors, quantizer)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.95,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``(query_id, rank, vec_id, score)``.

    The score is the double-precision inner product of the original vectors. Ranks start at 1, ties
    go to the smaller id, and a query's own id is excluded. Queries are ``(vec_id, embedding)`` rows
    cleaned as in ``build_index``. The result is empty if the queries or the index are empty.

    Args:
        index: The index to search.
        queries: The query vectors.
        k: The number of neighbours per query.
        recall: The probability of retrieving a row at the top-k boundary; higher-scoring rows are
            more likely to be retrieved. At 1 the search is exhaustive and exact.
        shard_rows: The approximate number of indexed rows a task holds in memory.
        block_rows: The approximate maximum number of queries a task holds in memory.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    valid_queries, (n_queries,) = materialize_with_metrics(
        _clean_vectors(queries), "queries", count("*")
    )
    n_shards = max(math.ceil(index.size / shard_rows), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    sharded = index.rows.withColumn("shard", _hash_bucket(n_shards))

    def search_wave(wave: range, wave_queries: DataFrame) -> DataFrame:
        n_blocks = max(
            math.ceil(n_queries / block_rows), math.ceil(parallelism / len(wave))
        )
        indexed = sharded.filter(col("shard").between(wave[0], wave[-1]))
        return _search_cells(
            indexed.withColumn("block", _explode_range(range(n_blocks))),
            wave_queries.withColumn("block", _hash_bucket(n_blocks)).withColumn(
                "shard", _explode_range(wave)
            ),
            index.coder,
            k,
            recall,
        )

    wave = range(min(_WAVE_GROWTH, n_shards))
    null_cutoff = lit(None).cast("struct<vec_id: bigint, score: double>")
    neighbours = _ranked(
        search_wave(wave, valid_queries.withColumn("rival", null_cutoff)), k
    )
    while wave := range(wave.stop, min(wave.stop * _WAVE_GROWTH, n_shards)):
        neighbours = materialize(neighbours, "neighbours")
        cutoffs = neighbours.filter(col("rank") == k).select(
            "query_id", struct("vec_id", "score")
        )
        candidates = search_wave(
            wave, valid_queries.join(cutoffs.toDF("vec_id", "rival"), "vec_id", "left")
        )
        neighbours = _ranked(neighbours.drop("rank").unionByName(candidates), k)
    return neighbours


def measure_recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were found, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(*join_keys).join(
        found.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    n_hits, n_exact = hits.agg(count("hit"), count("*")).first()
    return n_hits / n_exact if n_exact else 1.0


def _search_cells(
    indexed: DataFrame,
    queries: DataFrame,
    quantizer: BinaryQuantizer,
    k: int,
    recall: float,
) -> DataFrame:
    """Return each query's top rows per shard that outrank the cutoff in its ``rival`` column."""
    schema = arrow_schema(_HITS_SCHEMA)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return schema.empty_table()
        ids = block["vec_id"].to_numpy()
        vectors = to_padded_matrix(block["embedding"], len(quantizer.centre))
        # Centring the indexed rows shifts a query's scores equally, so queries are not centred.
        query_args = zip(
            ids,
            vectors,
            quantizer.codes(vectors),
            block["rival"].to_pylist(),
            strict=True,
        )
        # A zero-variance shard gives no finite bounds and falls back to an exhaustive search.
        with np.errstate(all="ignore"):
            shard_index = _Shard(shard, quantizer)
            neighbour_ids, scores = zip(
                *(shard_index.best(*q, k, recall) for q in query_args), strict=True
            )
        query_ids = np.repeat(ids, [len(hits) for hits in neighbour_ids])
        return pa.table(
            [query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)],
            schema=schema,
        )

    cogrouped = indexed.groupBy("shard", "block").cogroup(
        queries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_shard, _HITS_SCHEMA)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(F.hash("vec_id"), lit(n_buckets))


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]), lit(values[-1])))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return (
        vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and scores by descending score, breaking ties by smaller id."""
    if len(ids) > k:
        is_candidate = ~(scores < np.partition(scores, -k)[-k])
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort([ids, -scores])[:k]
    return ids[order], scores[order]


def _hamming_radius(cosine: float, recall: float) -> int:
    """Return the Hamming radius that achieves ``recall`` for rows with at least this cosine."""
    if recall == 1:
        return CODE_BITS
    flip_prob = math.acos(min(max(cosine, -1), 1)) / math.pi
    stddev = math.sqrt(CODE_BITS * flip_prob * (1 - flip_prob))
    return min(
        round(CODE_BITS * flip_prob + NormalDist().inv_cdf(recall) * stddev), CODE_BITS
    )


class _Shard:
    """In-memory index that retrieves rows by code, prefilters in float32 and scores in float64."""

    def __init__(self, rows: pa.Table, quantizer: BinaryQuantizer) -> None:
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = to_padded_matrix(rows["embedding"], len(quantizer.centre))
        self._tables = MultiIndex(rows["code"].to_numpy().view(np.uint64))
        self._centre = quantizer.centre
        centred = self._vectors - quantizer.centre
        self._longest = np.linalg.norm(centred, axis=1).max()
        self._rough = (centred / self._longest).astype(np.float32)
        # The tolerance exceeds rounding error in either precision, so the prefilter loses no match.
        offset = np.linalg.norm(quantizer.centre) / self._longest
        self._slack = (len(quantizer.centre) + 2) * (2**-22 + offset * 2**-51)

    def best(
        self,
        query_id: int,
        query: np.ndarray,
        code: np.uint64,
        cutoff: dict | None,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top rows that outrank the cutoff from another shard."""
        query_norm = np.linalg.norm(query)
        score_offset = query @ self._centre
        unit_query = (query / query_norm).astype(np.float32)

        def compute_bounds(scores: np.ndarray) -> tuple[float, int]:
            """Return the minimum cosine needed to enter the top k, and its search radius."""
            cosine = (
                (scores[-1] - score_offset) / (query_norm * self._longest)
                if len(scores) == k
                else np.nan
            )
            min_cosine = cosine - self._slack if math.isfinite(cosine) else -math.inf
            return min_cosine, _hamming_radius(min_cosine, recall)

        ids, scores = self._ids[:0], np.empty(0)
        if cutoff:
            # Fill all k slots with the cutoff neighbour, so only better rows can replace it.
            ids, scores = np.full(k, cutoff["vec_id"]), np.full(k, cutoff["score"])
        min_cosine, max_radius = compute_bounds(scores)
        for radius, rows in enumerate(self._tables.rings(code)):
            if len(rows):
                rows = rows[~(self._rough.take(rows, 0) @ unit_query < min_cosine)]
                rows = rows[self._ids[rows] != query_id]
            if len(rows):
                # Unlike a matrix product, einsum gives duplicate vectors exactly the same score.
                products = np.einsum("rc,c->r", self._vectors.take(rows, 0), query)
                ids, scores = _top_k(
                    np.append(ids, self._ids[rows]), np.append(scores, products), k
                )
                min_cosine, max_radius = compute_bounds(scores)
            if radius >= max_radius:
                break
        in_shard = ids != cutoff["vec_id"] if cutoff else slice(None)
        return ids[in_shard], scores[in_shard]
