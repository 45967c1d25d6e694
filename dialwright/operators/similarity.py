"""Fuzzy join of two tables on a name column.

Names are compared by the Jaccard similarity of their character trigrams. Candidates come from
MinHash with banding (Broder 1997; Indyk and Motwani 1998), are pruned by a bitmap filter with no
false negatives (Sandes, Teodoro and Melo 2020), and are then verified exactly. There are no false
positives, identical trigram sets always match, and other true matches are found with high recall.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    bit_count,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    trim,
    when,
    xxhash64,
)

from dialwright.functions.generators import evaluate_once
from dialwright.operators.skew import HotKeys, join_salted
from dialwright.sources.workspace import materialize, materialize_with_metrics

# Probability of finding a pair exactly at the threshold. Recall rises steeply above it.
RECALL_AT_THRESHOLD = 0.99
# Approximate similarity of unrelated names that share an industry term and a legal suffix.
_BACKGROUND_SIMILARITY = 0.2

_SIDES = ("_left", "_right")


def normalize_name(name: Column) -> Column:
    """Lowercase a name, replace each run of non-alphanumeric characters with a space, and trim."""
    return trim(regexp_replace(lower(name), r"[^\p{L}\p{N}]+", " "))


def trigram_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two names' sets of code point trigrams."""
    trigrams = [
        regexp_extract_all(name, lit("(?=(...))."), 1) for name in (left, right)
    ]
    jaccard = size(array_intersect(*trigrams)) / size(array_union(*trigrams))
    return when(left == right, 1.0).otherwise(jaccard)


def join_similar(
    left: DataFrame, right: DataFrame, name_col: str, threshold: float
) -> DataFrame:
    """Join rows whose ``name_col`` similarity is at least ``threshold``.

    Returns the other columns of both sides, plus ``similarity``. Only distinct names are hashed
    and compared; rows that share a name are joined back at the end.
    """
    output_cols = {
        "_left": left.drop(name_col).columns,
        "_right": right.drop(name_col).columns,
    }
    combined_df = _prepare_names(left, name_col, "_left").unionByName(
        _prepare_names(right, name_col, "_right"), allowMissingColumns=True
    )
    df, (n_rows,) = materialize_with_metrics(combined_df, "named", count("*"))
    sketch = _minhash_sketch(col("_name"), *choose_lsh_bands(threshold, n_rows))
    distinct_names = (
        df.select("_side", "_name").distinct().withColumn("id", xxhash64("_name"))
    )
    sketches = materialize(distinct_names.withColumn("sketch", sketch), "names")

    pairs = _find_candidate_pairs(sketches, threshold)
    for side in _SIDES:
        pairs = pairs.join(
            _select_side(sketches, side, col("id").alias(f"{side}_id")), f"{side}_id"
        )
    similarity = evaluate_once(trigram_similarity(*map(col, _SIDES))).alias(
        "similarity"
    )
    matches = pairs.select(*_SIDES, similarity).filter(col("similarity") >= threshold)
    for side in reversed(_SIDES):
        side_df = _select_side(df, side, *output_cols[side])
        matches = join_salted(
            side_df, matches, HotKeys.of(side_df, [side], at_most=n_rows)
        )
    return matches.select(*output_cols["_left"], *output_cols["_right"], "similarity")


def choose_lsh_bands(threshold: float, n_names: int) -> tuple[int, int]:
    """Return the number of bands and hashes per band needed to reach ``RECALL_AT_THRESHOLD``.

    Hashes per band grow logarithmically with the number of names, which keeps collisions to about
    one unrelated name per bucket regardless of table size.
    """
    if not 0 < threshold < 1:
        raise ValueError(
            f"the similarity threshold must lie between 0 and 1, not {threshold}"
        )
    band_size = max(1, round(math.log(n_names + 1, 1 / _BACKGROUND_SIMILARITY)))
    return (
        math.ceil(math.log(1 - RECALL_AT_THRESHOLD, 1 - threshold**band_size)),
        band_size,
    )


def _prepare_names(df: DataFrame, name_col: str, side: str) -> DataFrame:
    normalized = df.withColumn(
        "_name", evaluate_once(normalize_name(col(name_col)))
    ).drop(name_col)
    return normalized.filter(length("_name") >= 3).withColumn("_side", lit(side))


def _select_side(df: DataFrame, side: str, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from one side of the join, plus ``_name`` aliased to ``side``."""
    return df.filter(col("_side") == side).select(*columns, col("_name").alias(side))


def _find_candidate_pairs(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs of name IDs that share an LSH bucket and pass the bitmap filter.

    Near-duplicate names hash to the same buckets and cause skew, so the join is salted.
    """
    banded = sketches.withColumn("band", explode("sketch.bands"))
    left, right = (
        banded.filter(col("_side") == side)
        .select("band", "id", "sketch.size", "sketch.parity")
        .toDF("band", f"{side}_id", f"{side}_size", f"{side}_parity")
        for side in _SIDES
    )
    # Each trigram flips one bit, so the Hamming distance between the bitmaps is a lower bound on
    # the size of the sets' symmetric difference.
    hamming_distance = bit_count(col("_left_parity").bitwiseXOR(col("_right_parity")))
    max_distance = (col("_left_size") + col("_right_size")) * (
        (1 - threshold) / (1 + threshold)
    )
    return (
        join_salted(left, right, HotKeys.of(banded, ["band"], paired=True))
        .filter(hamming_distance < max_distance + 1e-6)
        .select("_left_id", "_right_id")
        .distinct()
    )


def _minhash_sketch(name: Column, n_bands: int, band_size: int) -> Column:
    """Compute a name's distinct trigram count, parity bitmap and one bucket key per band.

    This is the library's only Python UDF: computing hundreds of hashes per trigram is far cheaper
    on NumPy arrays than with Spark expressions.
    """
    rng = np.random.default_rng(0)
    multipliers = rng.integers(2**64, size=(n_bands, band_size), dtype=np.uint64) | 1

    @arrow_udf("size bigint, parity bigint, bands array<bigint>")
    def sketch(names: pa.Array) -> pa.Array:
        # Pack each trigram's three 21-bit code points into one integer, then hash it.
        texts = names.to_pylist()
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        row_ids = np.repeat(np.arange(len(texts)), [len(text) - 2 for text in texts])
        starts = np.arange(len(row_ids)) + 2 * row_ids
        packed = (
            code_points[starts] << 42
            | code_points[starts + 1] << 21
            | code_points[starts + 2]
        )
        vocabulary, vocab_ids = np.unique(packed, return_inverse=True)
        for mix_constant in multipliers.flat[:2]:
            vocabulary *= mix_constant
            vocabulary ^= vocabulary >> 32

        # Keep each name's distinct trigrams contiguous so that reduceat aggregates per name.
        _, unique_idx = np.unique(
            row_ids * len(vocabulary) + vocab_ids, return_index=True
        )
        trigrams = vocabulary[vocab_ids[unique_idx]]
        sizes = np.bincount(row_ids[unique_idx])
        row_offsets = np.cumsum(sizes) - sizes
        parities = np.bitwise_xor.reduceat(
            np.uint64(1) << (trigrams >> 58), row_offsets
        )
        band_keys = np.zeros((n_bands, len(texts)), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            band_keys[band] += np.minimum.reduceat(trigrams * multiplier, row_offsets)

        list_offsets = np.arange(len(texts) + 1, dtype=np.int32) * n_bands
        band_lists = pa.ListArray.from_arrays(
            list_offsets, band_keys.T.ravel().view(np.int64)
        )
        fields = [pa.array(sizes), pa.array(parities.view(np.int64)), band_lists]
        return pa.StructArray.from_arrays(fields, ["size", "parity", "bands"])

    return sketch(name)
