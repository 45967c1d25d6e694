"""Find the shingles each document shares with others, sorted by ascending document frequency.

Shingles far outnumber documents and most occur only once, so they are counted in packed arrays
instead of being exploded into rows. Documents are hash-partitioned into blocks of a few megabytes,
and ``packed_counts`` returns the corpus-wide counts of each block's shingles.

Counters are indexed by bucket plus 32 additional bits. A hash collision overestimates the frequency
of both shingles, which can add a comparison but never causes a missed match.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from xxhash import xxh3_128_digest

from dialwright.llm.batches import arrow_schema, select_id_and_text, split_batches
from dialwright.llm.packed_counts import (
    MAX_COUNT,
    COUNTS_SCHEMA,
    CountingNetwork,
    unpack_totals,
)
from dialwright.llm.words import HASH_MULTIPLIER, shingle_sets

_BLOCK_BYTES = 4 << 20

_PROFILE_SCHEMA = """doc_id bigint, n_shingles bigint, digest binary, shared binary,
    twins_link boolean, reach bigint, first_key bigint, second_key bigint"""


def shingle_profiles(
    documents: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return one profile row per document, with ``doc_id`` and ``n_shingles``.

    A document can meet the Jaccard threshold only if at least that fraction of its shingles occurs
    in other documents. Otherwise the remaining columns are null:

    - ``shared`` holds the shared shingles as packed 64-bit hashes, in a consistent global order.
    - ``digest`` hashes ``shared`` and the set size. Documents with the same digest are equivalent:
      they differ only in shingles unique to each, so they match the same documents.
    - ``twins_link`` is whether equivalent documents also match each other, as exact duplicates do.
    - ``reach`` is the highest document frequency in the prefix, i.e. the rarest shingles, of which
      any matching document must contain at least one.
    - ``first_key`` and ``second_key`` are MinHash values of the more frequent shingles.
      Near-duplicates tend to share them regardless of any content unique to each.
    """
    spark = documents.sparkSession
    (total_bytes,) = documents.agg(F.sum(octet_length("text"))).first()
    n_blocks = max(
        math.ceil((total_bytes or 0) / _BLOCK_BYTES),
        2 * spark.sparkContext.defaultParallelism,
    )
    network = CountingNetwork.between(n_blocks)
    profile_schema = arrow_schema(_PROFILE_SCHEMA)

    def extract_shingles(block: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        batches = split_batches(block.to_batches(), "text")
        sets = [
            shingles
            for batch in batches
            for shingles in shingle_sets(batch["text"], shingle_size)
        ]
        return sets, (np.concatenate(sets) >> 1) % np.uint64(network.n_counters)

    def count_shingles(block: pa.Table) -> pa.Table:
        counter_ids, counts = np.unique(extract_shingles(block)[1], return_counts=True)
        return network.tallies(block["block"][0].as_py(), counter_ids, counts)

    def build_profiles(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        sets, counter_ids = extract_shingles(block)
        _, inverse_indices = np.unique(counter_ids, return_inverse=True)
        counts = unpack_totals(global_counts)[inverse_indices]
        counts_per_doc = np.split(
            counts, np.cumsum([len(shingles) for shingles in sets])[:-1]
        )
        rows = zip(block["doc_id"].to_pylist(), sets, counts_per_doc, strict=True)
        return pa.Table.from_pylist(
            [_build_profile(*row, threshold) for row in rows], profile_schema
        )

    # The counting and profiling passes reuse a single shuffle of the texts.
    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    blocks = (
        select_id_and_text(documents).withColumn("block", block_id).groupBy("block")
    )
    global_counts = network.replies(blocks.applyInArrow(count_shingles, COUNTS_SCHEMA))
    return blocks.cogroup(global_counts.groupBy("sender")).applyInArrow(
        build_profiles, _PROFILE_SCHEMA
    )


def _build_profile(
    doc_id: int | None, shingles: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> dict:
    row = {"doc_id": doc_id, "n_shingles": len(shingles)}
    min_overlap = math.ceil(threshold * len(shingles))
    n_shared = int(np.count_nonzero(counts > 1))
    if not 0 < min_overlap <= n_shared:
        return row
    order = np.argsort(counts, kind="stable")
    frequent_shingles = shingles[order[-min_overlap:]]
    max_prefix_count = int(counts[order[-min_overlap]])
    shared_bytes = shingles[order[-n_shared:]].tobytes()
    return row | {
        "digest": xxh3_128_digest(shared_bytes + len(shingles).to_bytes(8)),
        "shared": shared_bytes,
        "twins_link": n_shared >= threshold * (2 * len(shingles) - n_shared),
        "reach": (
            max_prefix_count if max_prefix_count < MAX_COUNT else np.iinfo(np.int64).max
        ),
        "first_key": frequent_shingles.view(np.int64).min(),
        "second_key": (frequent_shingles * HASH_MULTIPLIER).view(np.int64).min(),
    }
