"""Vectorized word tokenization and shingling for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from dialwright.llm.batches import to_binary_array, byte_view, objects, sorted_distinct

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The word tokens of a batch of texts, in order.

    Attributes:
        values: Each token's bytes, with ASCII letters lowercased.
        starts: Each token's byte offset in the concatenated texts.
        offsets: The boundaries of each text's tokens, as indices into ``values``.
    """

    values: pa.Array
    starts: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts into non-empty tokens on the given ASCII separators."""
    data, text_offsets = byte_view(texts)
    raw = data.tobytes()
    is_token_byte = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    follows_boundary = np.ones(len(raw) + 1, bool)
    follows_boundary[1:] = ~is_token_byte
    follows_boundary[text_offsets] = True
    is_token_start = is_token_byte & follows_boundary[:-1]

    token_bytes = raw.translate(None, separators).lower()
    values = to_binary_array(
        token_bytes,
        np.append(np.flatnonzero(is_token_start[is_token_byte]), len(token_bytes)),
    )
    starts = np.flatnonzero(is_token_start)
    return TokenizedTexts(values, starts, np.searchsorted(starts, text_offsets))


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    A text with fewer words has one shingle, and a text without words has none.
    """
    tokens = split_words(texts, WHITE_SPACE)
    encoded = tokens.values.dictionary_encode()
    hashes = np.fromiter(map(xxh3_64_intdigest, objects(encoded.dictionary)), np.uint64)

    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.insert(
        hashes[encoded.indices.to_numpy()],
        np.repeat(tokens.offsets[1:], shingle_size),
        0,
    )
    shingles = np.zeros(len(padded), np.uint64)
    for shift in range(shingle_size):
        shingles[: len(padded) - shift] += padded[shift:]
        shingles *= HASH_MULTIPLIER

    text_starts = tokens.offsets[:-1] + shingle_size * np.arange(len(texts))
    n_words = np.diff(tokens.offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    return [
        sorted_distinct(shingles[start : start + n])
        for start, n in zip(text_starts, n_shingles, strict=True)
    ]
