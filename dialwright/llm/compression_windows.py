"""Score sliding windows of text by comparing compressed sizes under two Zstandard dictionaries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from dialwright.llm.batches import byte_view, objects

# Zstandard skips entropy coding below 64 literals, so in windows this short a match saves whole
# bytes in any language. Adjacent windows overlap by the length of a long word.
WINDOW_BYTES, WINDOW_STRIDE = 60, 48
MATCH_BYTES = 6
# A window that barely compresses is stored raw, which would hide a small saving. This padding
# always compresses, and does so equally under both dictionaries.
_PADDING = bytes(32)
# Zstandard does not index the ends of a dictionary.
_MARGIN = b"\n" * 8

_SEPARATOR_TO_SPACE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
)


class Dictionaries(NamedTuple):
    """The raw content of the two compression dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def of(cls, toxic_words: Sequence[str], lookalikes: Iterable[str]) -> Dictionaries:
        """Build the dictionaries from toxic words and the ordinary words that resemble them.

        Toxic text also contains ordinary words, so both dictionaries end with them and matching one
        costs the same in either. A lookalike is included only if it covers a toxic n-gram that no
        earlier one does. For example, "scumble" prevents false positives on its substring "scum".
        """
        toxic_entries = list(map(_dictionary_entry, toxic_words))
        uncovered_ngrams = {
            ngram for entry in toxic_entries for ngram in _byte_ngrams(entry)
        }
        ordinary_entries = []
        for entry in map(_dictionary_entry, lookalikes):
            if shared_ngrams := uncovered_ngrams.intersection(_byte_ngrams(entry)):
                ordinary_entries.append(entry)
                uncovered_ngrams -= shared_ngrams
        ordinary = b"\n".join([_MARGIN, *ordinary_entries, _MARGIN])
        return cls(b"\n".join([_MARGIN, *toxic_entries, ordinary]), ordinary)


def _dictionary_entry(word: str) -> bytes:
    return f" {word} ".encode()


def _byte_ngrams(entry: bytes) -> Iterator[bytes]:
    """Yield every byte n-gram of at least ``MATCH_BYTES``, the minimum match length."""
    for end in range(MATCH_BYTES, len(entry) + 1):
        yield from (entry[start:end] for start in range(end - MATCH_BYTES + 1))


def shares_toxic_ngram(words: pa.Array, toxic_words: Sequence[str]) -> np.ndarray:
    """Return whether each word shares an n-gram of ``MATCH_BYTES`` bytes with any toxic word."""

    def encode_ngrams(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = byte_view(
            pc.binary_join_element_wise("", terms.cast(pa.string()), "", " ")
        )
        word_ids = np.repeat(np.arange(len(terms)), np.diff(offsets))
        starts = np.flatnonzero(
            np.arange(len(data)) + MATCH_BYTES <= offsets[word_ids + 1]
        )
        codes = sum(
            data[starts + i].astype(np.int64) << 8 * i for i in range(MATCH_BYTES)
        )
        return codes, word_ids[starts]

    (codes, word_ids), (toxic_codes, _) = encode_ngrams(words), encode_ngrams(
        pa.array(toxic_words, pa.string())
    )
    is_shared = np.asarray(pc.is_in(codes, pa.array(toxic_codes)))
    return np.bincount(word_ids[is_shared], minlength=len(words)) > 0


def normalize_words(texts: pa.Array) -> list[bytes]:
    """Normalize each non-null text to lowercase words separated and surrounded by single spaces."""
    return [
        b" ".join([b"", *masked.split(), b""]) for masked in mask_non_word_chars(texts)
    ]


def mask_non_word_chars(texts: pa.Array) -> Iterator[bytes]:
    """Lowercase each non-null text and replace every non-word code point with a space."""
    lowered = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    return (
        text.translate(_SEPARATOR_TO_SPACE)
        for text in objects(lowered.cast(pa.large_binary()))
    )


def window_spans(
    masked: bytes, first_windows: np.ndarray, last_windows: np.ndarray
) -> np.ndarray:
    """Return the start and end code point offsets of the words overlapping each window range."""
    data = np.frombuffer(masked, np.uint8)
    word_spans = np.flatnonzero(
        np.diff(data != ord(" "), prepend=False, append=False)
    ).reshape(-1, 2)
    if not len(word_spans):
        return np.zeros((len(first_windows), 2), np.int64)
    sizes = word_spans[:, 1] - word_spans[:, 0]
    normalized_ends = np.cumsum(sizes + 1)
    first_words = np.searchsorted(
        normalized_ends, first_windows * WINDOW_STRIDE, "right"
    )
    last_words = (
        np.searchsorted(
            normalized_ends - sizes, last_windows * WINDOW_STRIDE + WINDOW_BYTES
        )
        - 1
    )
    byte_spans = np.column_stack(
        [word_spans[first_words, 0], word_spans[last_words, 1]]
    )
    return byte_spans - np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), byte_spans)


class WindowScorer:
    """Per-task scorer that holds one compressor for each dictionary."""

    def __init__(self, dictionaries: Dictionaries) -> None:
        self._as_toxic, self._as_ordinary = map(_build_compressor, dictionaries)

    def savings(self, normalized: bytes) -> np.ndarray:
        """Return the bytes the toxic dictionary saves per window (at least one window per text)."""
        compress_toxic = self._as_toxic
        compress_ordinary = self._as_ordinary
        starts = range(
            0, max(len(normalized) - WINDOW_BYTES + WINDOW_STRIDE, 1), WINDOW_STRIDE
        )
        windows = (
            normalized[start : start + WINDOW_BYTES] + _PADDING for start in starts
        )
        return np.array(
            [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ]
        )


def _build_compressor(content: bytes) -> Callable[[bytes], bytes]:
    table_log = max(len(content).bit_length(), 10)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=MATCH_BYTES,
        search_log=5,
        window_log=table_log + 1,
        hash_log=table_log + 1,
        chain_log=table_log,
        write_content_size=False,
        write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
