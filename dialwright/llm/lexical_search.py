"""Batched ranked retrieval for many query items, using dense integer matrix products.

Scores are fixed-point BM25: the sum, over an item's terms, of the term's weight times its impact in
the document. Items are processed in bounded-size blocks. For each block:

1. Documents are reduced map-side to their term frequencies for the block's vocabulary.
2. Corpus statistics are aggregated from those counts; only one row per term and task is shuffled.
3. The items are split into tiles, each restricted to the terms its own items use. Every task
   multiplies these by tiles of its documents' impacts and keeps each item's top-k documents.
4. The per-task results are combined with a tree merge. The counts are searched in growing waves of
   files, and a task emits only documents that outrank an item's current k-th result. The number of
   rows to merge therefore grows logarithmically with corpus size, not with the number of tasks.

Neither texts nor postings are shuffled, so a term that occurs in every document costs no more than
a rare one. BLAS uses doubles, which are exact below 2**53, so a tile's terms are split into slices
whose sums provably stay below that limit, and the partial sums are accumulated as 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnotnull,
    length,
    lit,
    pmod,
    size,
    spark_partition_id,
    xxhash64,
)

from dialwright.llm.batches import (
    arrow_schema,
    select_id_and_text,
    to_list_array,
    map_batches,
    whole_text,
)
from dialwright.llm.leaders import TopKTracker, merge_top_k
from dialwright.llm.words import split_words
from dialwright.operators.sequences import running_total, scan_groups
from dialwright.operators.skew import HotKeys
from dialwright.sources.sinks import empty_table
from dialwright.sources.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

_SEPARATORS = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())
_WEIGHT_SCALE, _IMPACT_SCALE = 1000, 1_000_000
_MAX_EXACT_DOUBLE = 2**53
_TILE_ITEMS = 64
_TILE_TERMS = 4096
_TILE_DOCUMENTS = 256
# Memory overhead per item term (excluding its text) and per entry in an item's top-k list.
_TERM_BYTES, _LEADER_BYTES = 16, 16
_FIRST_WAVE_FILES_PER_CORE, _WAVE_GROWTH = 4, 32

_TERM_COUNTS_SCHEMA = (
    "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"
)
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"
_RANKED_SCHEMA = "item_id bigint, rank int, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """The BM25 parameters k1 and b, as scaled integers.

    Given N documents with at least one term and L terms in total, a term with document frequency df
    has the weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of n terms has the length
    norm ``m = 100 - b_percent + b_percent * n * N // L``, and a term with frequency tf in it has
    the impact ``10**9 * tf // (1000 * tf + k1_tenths * m)``.

    Attributes:
        k1_tenths: Term frequency saturation (k1), in tenths. Higher values saturate more slowly.
        b_percent: Strength of document length normalization (b), as a percentage.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )


DEFAULT_BM25 = Bm25()


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 50,
    bm25: Bm25 = DEFAULT_BM25,
    *,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for each item's top ``k`` hits scoring above 0.

    Texts of any length are tokenized on ASCII punctuation, whitespace and control characters, with
    A-Z lowercased. A null or empty text has no terms and never matches, as an item or a document.
    Ranks are 1-based, and ties are broken by the smaller id.

    Each row of ``documents`` is a separate document, so duplicates can occupy several ranks. Those
    with a null id count toward corpus statistics but are not returned. Rows of ``items`` with the
    same id, including null, are merged into one item. If either input is empty, so is the result.

    Args:
        documents: Rows of ``(doc_id, text)``.
        items: Rows of ``(item_id, text)``; terms are deduplicated per item.
        k: Maximum number of documents to return per item.
        bm25: BM25 scoring parameters.
        block_bytes: Size of each broadcast block of items, exceeded by at most one item.
            Each block requires one pass over the documents. Does not affect results.
    """
    if min(k, block_bytes) < 1:
        raise ValueError("k and block_bytes must be positive")
    spark = documents.sparkSession
    item_blocks, (block_ids,) = materialize_with_metrics(
        _assign_item_blocks(items, k, block_bytes), "items", collect_set("block")
    )
    searches = (
        partial(
            _search_block,
            documents,
            item_blocks.filter(col("block") == block_id),
            k,
            bm25,
        )
        for block_id in sorted(block_ids)
    )
    results = (materialize_with_cleanup(spark, search, "ranked") for search in searches)
    return reduce(DataFrame.unionByName, results, empty_table(spark, _RANKED_SCHEMA))


def _assign_item_blocks(items: DataFrame, k: int, block_bytes: int) -> DataFrame:
    """Return ``(item_id, terms, block)`` for each item with at least one term."""

    def tokenize(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"], _SEPARATORS)
        return [batch["item_id"], to_list_array(words.values, words.offsets)]

    texts = items.select(col("item_id").cast("bigint"), whole_text("text"))
    item_bytes = F.sum(length("term") + _TERM_BYTES) + k * _LEADER_BYTES
    sized_items, (n_items,) = materialize_with_metrics(
        map_batches(texts, "text", tokenize, "item_id bigint, terms array<binary>")
        .select("item_id", explode("terms").alias("term"))
        .distinct()
        .groupBy("item_id")
        .agg(collect_list("term").alias("terms"), item_bytes.alias("size")),
        "items",
        count("*"),
    )
    global_group = HotKeys.of(sized_items, [], at_most=n_items)
    with_offsets = scan_groups(
        sized_items, global_group, ["item_id"], end=running_total(col("size"))
    )
    block_id = call_function("div", col("end") - col("size"), lit(block_bytes))
    return with_offsets.select("item_id", "terms", block_id.alias("block"))


def _search_block(
    documents: DataFrame, block: DataFrame, k: int, bm25: Bm25
) -> DataFrame:
    item_ids, terms = (
        column.combine_chunks() for column in block.drop("block").toArrow()
    )
    encoded = terms.flatten().cast(pa.large_binary()).dictionary_encode()
    counts, (n_documents, n_terms) = materialize_with_metrics(
        _count_terms(documents, encoded.dictionary),
        "counts",
        count("*"),
        F.sum("n_terms"),
    )
    weights = _compute_term_weights(counts, len(encoded.dictionary), n_documents)
    tiles = _build_item_tiles(
        to_list_array(encoded.indices, terms.offsets.to_numpy()), weights
    )

    # Use decimal: in a large corpus this product overflows 64 bits, though the quotient does not.
    scaled_length = col("n_terms").cast("decimal(18,0)") * (
        bm25.b_percent * n_documents
    )
    length_norm = (
        100 - bm25.b_percent + call_function("div", scaled_length, lit(n_terms or 1))
    )
    top_k = None
    thresholds = _TopKThresholds.lowest(len(item_ids))
    for wave in _waves(counts):
        if top_k is not None:
            top_k = materialize(top_k, "found")
            thresholds = _TopKThresholds.set_by(
                top_k.filter(col("rank") == k).toArrow(), item_ids
            )
        candidates = wave.filter(isnotnull("doc_id") & (size("terms") > 0)).select(
            "doc_id", (bm25.k1_tenths * length_norm).alias("damping"), "terms", "counts"
        )
        task_hits = _task_leaders(candidates, item_ids, tiles, thresholds, k)
        hits, (max_sender,) = materialize_with_metrics(
            task_hits.withColumn("sender", spark_partition_id() + 1),
            "found",
            F.max("sender"),
        )
        if top_k is not None:
            hits = hits.unionByName(top_k.drop("rank").withColumn("sender", lit(0)))
        top_k = merge_top_k(hits, ["item_id"], "doc_id", k, (max_sender or 0) + 1)
    return top_k


def _waves(df: DataFrame) -> Iterator[DataFrame]:
    """Split a materialized table by file into one or more waves of exponentially growing size."""
    n_files = max(len(df.inputFiles()), 1)
    file_bucket = pmod(xxhash64("_metadata.file_name"), lit(n_files))
    start = 0
    end = _FIRST_WAVE_FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    while start < n_files:
        yield df.filter((file_bucket >= start) & (file_bucket < end))
        start, end = end, end * _WAVE_GROWTH


class _TopKThresholds(NamedTuple):
    """The score and document id that a candidate must outrank to enter each item's top k."""

    scores: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def lowest(cls, n_items: int) -> _TopKThresholds:
        return cls(np.zeros(n_items, np.int64), np.zeros(n_items, np.int64))

    @classmethod
    def set_by(cls, kth_hits: pa.Table, item_ids: pa.Array) -> _TopKThresholds:
        thresholds = cls.lowest(len(item_ids))
        item_idx = pc.index_in(kth_hits["item_id"], item_ids).to_numpy()
        thresholds.scores[item_idx] = kth_hits["score"].to_numpy()
        thresholds.doc_ids[item_idx] = kth_hits["doc_id"].to_numpy()
        return thresholds

    def beaten_by(
        self, items: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        return scores + (doc_ids < self.doc_ids[items]) > self.scores[items]


def _count_terms(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Compute the length and vocabulary term frequencies of each document that has terms."""
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch_terms(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"], _SEPARATORS)
        vocab_size = len(vocab_bc.value)
        term_idx = pc.index_in(words.values, vocab_bc.value).fill_null(-1).to_numpy()
        doc_idx = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
        flat_idx, term_freqs = np.unique(
            (doc_idx * vocab_size + term_idx)[term_idx >= 0], return_counts=True
        )
        offsets = np.searchsorted(flat_idx, np.arange(len(batch) + 1) * vocab_size)
        list_arrays = (
            to_list_array(values.astype(np.int32), offsets)
            for values in (flat_idx % vocab_size, term_freqs)
        )
        return [batch["doc_id"], np.diff(words.offsets), *list_arrays]

    return map_batches(
        select_id_and_text(documents), "text", count_batch_terms, _TERM_COUNTS_SCHEMA
    ).filter(col("n_terms") > 0)


def _compute_term_weights(
    counts: DataFrame, vocab_size: int, n_documents: int
) -> np.ndarray:
    """Compute the IDF weight of each vocabulary term, or 0 if no document contains it."""
    doc_freqs = (
        counts.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    weights = np.zeros(vocab_size, np.int64)
    weights[doc_freqs["term"].to_numpy()] = [
        math.floor(_WEIGHT_SCALE * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs["count"].to_pylist()
    ]
    return weights


class _TermSlice(NamedTuple):
    """A slice of a tile's terms, with their weights and sparse item-term coordinates."""

    terms: np.ndarray
    items: np.ndarray
    places: np.ndarray
    weights: np.ndarray


class _ItemTile(NamedTuple):
    items: np.ndarray
    runs: list[_TermSlice]


def _build_item_tiles(item_terms: pa.ListArray, weights: np.ndarray) -> list[_ItemTile]:
    """Split the items into tiles, each with its own vocabulary. Zero-weight terms are dropped."""
    # Impacts never exceed _IMPACT_SCALE, so a partial sum over this many terms is exact in doubles.
    slice_size = min(
        _TILE_TERMS, (_MAX_EXACT_DOUBLE - 1) // (max(weights.max(), 1) * _IMPACT_SCALE)
    )
    tiles = []
    for offset in range(0, len(item_terms), _TILE_ITEMS):
        chunk = item_terms[offset : offset + _TILE_ITEMS]
        terms = chunk.flatten().to_numpy()
        item_idx = np.repeat(np.arange(len(chunk)), chunk.value_lengths().to_numpy())
        has_weight = weights[terms] > 0
        vocabulary, term_idx = np.unique(terms[has_weight], return_inverse=True)
        slices = []
        for start in range(0, len(vocabulary), slice_size):
            slice_terms = vocabulary[start : start + slice_size]
            in_slice = (term_idx - start) // slice_size == 0
            coords = item_idx[has_weight][in_slice], term_idx[in_slice] - start
            slices.append(
                _TermSlice(
                    slice_terms,
                    *(axis.astype(np.int32) for axis in coords),
                    weights[slice_terms],
                )
            )
        tiles.append(_ItemTile(np.arange(offset, offset + len(chunk)), slices))
    return [tile for tile in tiles if tile.runs]


def _task_leaders(
    candidates: DataFrame,
    item_ids: pa.Array,
    tiles: list[_ItemTile],
    bars: _TopKThresholds,
    k: int,
) -> DataFrame:
    """Return each item's top ``k`` documents per task that outrank its threshold in ``bars``."""
    items_bc = candidates.sparkSession.sparkContext.broadcast((item_ids, tiles, bars))
    schema = arrow_schema(_HITS_SCHEMA)

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, item_tiles, thresholds = items_bc.value
        tracker = TopKTracker(np.maximum(thresholds.scores, 1), k)
        for batch in batches:
            for offset in range(0, len(batch), _TILE_DOCUMENTS):
                impacts = _ImpactTile(batch.slice(offset, _TILE_DOCUMENTS))
                for tile in item_tiles:
                    tracker.offer(tile.items, impacts.scores(tile), impacts.doc_ids)
        hits = np.stack(tracker.rows())
        item_idx, doc_ids, scores = hits.compress(thresholds.beaten_by(*hits), axis=1)
        yield pa.record_batch([ids.take(item_idx), doc_ids, scores], schema=schema)

    return candidates.mapInArrow(rank_partition, _HITS_SCHEMA)


class _ImpactTile:
    """BM25 impacts of the vocabulary terms for a small batch of documents, sorted by id."""

    def __init__(self, documents: pa.RecordBatch) -> None:
        documents = documents.sort_by("doc_id")
        self.doc_ids = documents["doc_id"].to_numpy()
        self._terms = documents["terms"].flatten().to_numpy()
        self._owners = pc.list_parent_indices(documents["terms"]).to_numpy()
        scaled_tf = 1000 * documents["counts"].flatten().to_numpy().astype(np.int64)
        damping = documents["damping"].to_numpy()[self._owners]
        self._impacts = _IMPACT_SCALE * scaled_tf // (scaled_tf + damping)

    def scores(self, tile: _ItemTile) -> np.ndarray:
        """Compute the exact score of each document for each item in the tile."""
        scores = np.zeros((len(tile.items), len(self.doc_ids)), np.int64)
        for term_slice in tile.runs:
            weights = np.zeros((len(tile.items), len(term_slice.terms)))
            weights[term_slice.items, term_slice.places] = term_slice.weights[
                term_slice.places
            ]
            scores += (weights @ self._dense(term_slice.terms)).astype(np.int64)
        return scores

    def _dense(self, terms: np.ndarray) -> np.ndarray:
        term_to_row = np.full(max(terms[-1], self._terms.max()) + 1, -1, np.int16)
        term_to_row[terms] = np.arange(len(terms))
        # All other terms map to an extra last row, which is dropped.
        dense = np.zeros((len(terms) + 1, len(self.doc_ids)))
        dense[term_to_row[self._terms], self._owners] = self._impacts
        return dense[:-1]
