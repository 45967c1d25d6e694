"""Fuzzy document fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A text is split wherever a rolling hash of its last few bytes falls below a threshold, and each chunk
is hashed to one character. An edit changes only the characters of the affected chunks, so similar
texts have signatures with a small edit distance. The fingerprint format is ``block:fine:coarse``:
a block size derived from the text's length, the signature at that size, and the signature at twice
that size. Both public functions return column expressions: they need no shuffle, read only their
input columns, and produce no rows for empty input.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    coalesce,
    exists,
    greatest,
    levenshtein,
    lit,
    sequence,
    split,
    substring,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from dialwright.llm.batches import BATCH_BYTES
from dialwright.llm.words import HASH_MULTIPLIER

_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_WINDOW_BYTES = 8
_MIN_BLOCK_SIZE = 2
_BLOCKS_PER_TEXT = 96
# Chunk sizes stay within this factor of the block size, even for repetitive text. A signature
# therefore covers the whole text in at most 384 characters and is never truncated.
_PIECE_SPREAD = 4
# Any similarity between signatures with no common substring of this length is coincidental.
_MIN_COMMON_SUBSTRING = 4


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a whole text of any length. Null is treated as empty (``2::``).

    The result depends only on the text, so equal texts and duplicate rows get equal fingerprints.
    """

    @arrow_udf("string")
    def piecewise_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py()) for value in texts], pa.string()
        )

    return piecewise_hash(coalesce(text, lit("")).cast("binary"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    Similarity is one minus the signatures' edit distance divided by the longer signature's length,
    maximized over the block sizes they share. Equal fingerprints score 1. Fingerprints whose block
    sizes differ by more than a factor of two cannot be compared and score 0.
    """
    left_parts = split(left, ":")
    right_parts = split(right, ":")
    block_ratio = right_parts[0].cast("bigint") / left_parts[0].cast("bigint")

    def get_signatures(parts: Column, is_finer: Column) -> Column:
        return F.slice(parts, when(is_finer, 3).otherwise(2), 2)

    scores = zip_with(
        get_signatures(left_parts, block_ratio > 1),
        get_signatures(right_parts, block_ratio < 1),
        _signature_similarity,
    )
    return (
        when(left == right, 1.0)
        .when(block_ratio.between(0.5, 2), array_max(scores))
        .when(block_ratio.isNotNull(), 0.0)
    )


def _signature_similarity(signature: Column, other: Column) -> Column:
    length = F.length(signature)
    has_common_substring = exists(
        sequence(lit(1), length - _MIN_COMMON_SUBSTRING + 1),
        lambda start: other.contains(
            substring(signature, start, _MIN_COMMON_SUBSTRING)
        ),
    )
    distance = levenshtein(signature, other) / greatest(length, F.length(other))
    return when(
        (length >= _MIN_COMMON_SUBSTRING) & has_common_substring, 1 - distance
    ).otherwise(0.0)


def _compute_fingerprint(text: bytes) -> str:
    block_size = _MIN_BLOCK_SIZE
    while block_size * _BLOCKS_PER_TEXT < len(text):
        block_size *= 2

    # Overlapping 64-bit reads give all states of a base-256 rolling hash at once.
    padded = bytes(_WINDOW_BYTES) + text
    windows = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    fine, coarse = bytearray(), bytearray()
    for start in range(0, len(windows), BATCH_BYTES):
        hashes = windows[start : start + BATCH_BYTES] * HASH_MULTIPLIER
        fine += (hashes < 2**64 // block_size).tobytes()
        coarse += (hashes < 2**63 // block_size).tobytes()
    return f"{block_size}:{_compute_signature(text, fine, block_size)}:{_compute_signature(text, coarse, 2 * block_size)}"


def _compute_signature(text: bytes, triggers: bytearray, block_size: int) -> str:
    """Hash each chunk to a character; ``triggers[i]`` is 1 if a chunk may end after ``i`` bytes."""
    min_size = max(block_size // _PIECE_SPREAD, 1)
    max_size = block_size * _PIECE_SPREAD
    characters, start = [], 0
    while start < len(text):
        end = triggers.find(1, start + min_size, start + max_size)
        if end < 0:
            end = start + max_size
        characters.append(
            _ALPHABET[xxh3_64_intdigest(text[start:end]) % len(_ALPHABET)]
        )
        start = end
    return "".join(characters)
