"""Learned 64-bit binary codes for vectors, and a per-shard multi-index for Hamming search."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np

CODE_BITS = 64
_SUBSTRINGS = 8
_SUBSTRING_BITS = CODE_BITS // _SUBSTRINGS
_TABLES = np.arange(_SUBSTRINGS)
_BUCKETS = np.arange(1 << _SUBSTRING_BITS)
_ROTATION_STEPS = 30


class BinaryQuantizer(NamedTuple):
    """Encodes a vector as the signs of its components after centring and rotation."""

    centre: np.ndarray
    rotation: np.ndarray

    def codes(self, centred_vectors: np.ndarray) -> np.ndarray:
        """Return one code per row. Two codes differ in about ``angle / pi`` of their bits."""
        return (
            np.packbits(centred_vectors @ self.rotation > 0, axis=1).view("<u8").ravel()
        )


def fit_quantizer(sample: np.ndarray, seed: int) -> BinaryQuantizer:
    """Fit a rotation that minimizes quantization error (iterative quantization; Gong and Lazebnik, 2011)."""
    centre = sample.mean(axis=0)
    centred = sample - centre

    def orthogonalize(matrix: np.ndarray) -> np.ndarray:
        u, _, vt = np.linalg.svd(matrix, full_matrices=False)
        return u @ vt

    rotation = orthogonalize(
        np.random.default_rng(seed).normal(size=(len(centre), CODE_BITS))
    )
    for _ in range(_ROTATION_STEPS):
        # Regularize with the previous rotation to resolve directions where the sample has zero variance.
        rotation = orthogonalize(
            centred.T @ np.sign(centred @ rotation) + 1e-9 * rotation
        )
    return BinaryQuantizer(centre, rotation)


class MultiIndex:
    """Multi-index hashing with one hash table per code byte (Norouzi, Punjani and Fleet, 2012).

    Each bucket is a bitmap of rows. The union of the buckets within a probe radius is computed on
    first use and cached, so a probe costs one lookup per table however many buckets it covers.
    Each of the nine probe radii uses 256 bytes per row.
    """

    def __init__(self, codes: np.ndarray) -> None:
        byte_index, bit_index = np.divmod(np.arange(len(codes))[:, None], 8)
        tables = np.zeros((_SUBSTRINGS, len(_BUCKETS), len(codes) // 8 + 1), np.uint8)
        np.bitwise_or.at(
            tables,
            (_TABLES, _split_codes(codes), byte_index),
            np.uint8(128 >> bit_index),
        )
        self._codes = codes
        self._tables_by_reach = [tables]

    def rings(self, code: np.uint64) -> Iterator[np.ndarray]:
        """Yield the row indices at each Hamming distance from ``code``: 0, 1, 2 and so on.

        By the pigeonhole principle, a code at distance r has a byte that differs in at most
        ``r // 8`` bits, so the tables are probed only up to that radius.
        """
        for radius in range(CODE_BITS + 1):
            probe_radius, remainder = divmod(radius, _SUBSTRINGS)
            if not remainder:
                candidates = self._probe(code, probe_radius)
                distances = np.bitwise_count(self._codes.take(candidates) ^ code)
                match_indices = np.flatnonzero(distances // _SUBSTRINGS == probe_radius)
                candidates = candidates.take(match_indices)
                distances = distances.take(match_indices)
            yield candidates.compress(distances == radius)

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the sorted row indices within Hamming distance ``radius`` of ``code``."""
        return np.sort(np.concatenate(list(islice(self.rings(code), radius + 1))))

    def _probe(self, code: np.uint64, probe_radius: int) -> np.ndarray:
        """Return the rows with any byte within ``probe_radius`` bits of the corresponding byte of ``code``."""
        while len(self._tables_by_reach) <= probe_radius:
            previous_tables = self._tables_by_reach[-1]
            flipped = (
                previous_tables[:, _BUCKETS ^ (1 << bit)]
                for bit in range(_SUBSTRING_BITS)
            )
            self._tables_by_reach.append(
                reduce(np.bitwise_or, flipped, previous_tables)
            )
        buckets = self._tables_by_reach[probe_radius][_TABLES, _split_codes(code)[0]]
        return np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(buckets)).view(bool))


def _split_codes(codes: np.ndarray | np.uint64) -> np.ndarray:
    return np.ascontiguousarray(codes, "<u8").view(np.uint8).reshape(-1, _SUBSTRINGS)
