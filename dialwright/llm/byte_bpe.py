"""Byte-level BPE encoding and decoding over Arrow batches, using the tokenizers library.

The library operates on characters, so each byte is mapped to a printable character and the rank
file is converted to that alphabet. Encoding and decoding are row-wise and require no shuffle.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from dialwright.llm.batches import (
    arrow_schema,
    to_binary_array,
    byte_view,
    select_id_and_text,
    to_list_array,
    map_batches,
    objects,
    sizes_to_offsets,
    split_batches,
)

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_TO_CODE_POINT = dict(
    zip((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), count(256))
)
_BYTE_TO_CHARACTER = [
    _NON_PRINTABLE_TO_CODE_POINT.get(byte, byte) for byte in range(256)
]
_CHARACTER_TO_BYTE = {
    character: byte for byte, character in enumerate(_BYTE_TO_CHARACTER)
}

_IS_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
# Per-task memory limit for the encoded word cache, and the overhead per cache entry.
_MEMO_BYTES, _MEMO_ENTRY_BYTES = 96 << 20, 140


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary, small enough to be serialized with each task.

    Attributes:
        definition: The tokenizer, serialized in the tokenizers library's JSON format.
        tokens: The bytes of each token, indexed by token id.
    """

    definition: str
    tokens: pa.Array

    @classmethod
    def from_ranks(cls, path: str | None = None) -> Vocabulary:
        """Load a file with one base64 token and its rank per line, by default from ``$TOKENIZER_DIR``.

        Ranks are used as token ids, and the pair that forms the lowest-ranked token is merged first.
        Text is pre-tokenized with the GPT-2 pattern. There are no special tokens, so all input is
        treated as ordinary text.
        """
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        ranks = {
            _bytes_to_characters(base64.b64decode(token)): int(rank)
            for token, rank in batched(rank_file.read_bytes().split(), 2)
        }
        sorted_tokens = sorted(ranks, key=ranks.get)
        has_all_bytes = sum(len(token) == 1 for token in ranks) == 256
        if not has_all_bytes or [ranks[token] for token in sorted_tokens] != list(
            range(len(ranks))
        ):
            raise ValueError(
                f"{rank_file} must rank all 256 bytes, and count from 0 without gaps"
            )
        splits = (
            (token[:i], token[i:])
            for token in sorted_tokens
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in splits if left in ranks and right in ranks
        ]

        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        tokens = [
            token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
            for token in sorted_tokens
        ]
        return cls(tokenizer.to_str(), pa.array(tokens, pa.large_binary()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Return the concatenated token bytes for each list of ids, without decoding them as UTF-8."""
        data, token_offsets = byte_view(self.tokens.take(ids.flatten()).fill_null(b""))
        return to_binary_array(
            data,
            token_offsets[
                sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )


class Encoder:
    """A per-task tokenizer. Most words repeat, so their ids are cached to avoid re-tokenizing them."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._model = self._tokenizer.model
        data, offsets = byte_view(vocabulary.tokens)
        is_continuation_byte = (data & 0xC0) == 0x80
        self._token_bytes = np.diff(offsets)
        self._characters_begun = np.add.reduceat(
            ~is_continuation_byte, offsets[:-1], dtype=np.int32
        )
        self._starts_in_character = is_continuation_byte[offsets[:-1]]
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must be non-null."""
        data, text_offsets = byte_view(texts)
        # These splits are safe because no match of the pre-tokenizer pattern crosses from a visible
        # character into whitespace, or from an alphanumeric character into a non-alphanumeric one.
        is_boundary = np.zeros(len(data) + 1, bool)
        before, after = data[:-1], data[1:]
        is_alphanumeric = np.frombuffer(
            data.tobytes().translate(_IS_ALPHANUMERIC), bool
        )
        is_boundary[1:-1] = (
            (before > 0x20) & (before < 0x7F) & ((after == 0x20) | (after == 0x0A))
        )
        is_boundary[1:-1] |= (
            is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (after < 0x80)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        packed, packed_offsets = byte_view(
            self._packed_ids(objects(words.dictionary)).take(words.indices)
        )
        return to_list_array(
            packed.view(np.int32),
            packed_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def spans(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the start and end of each token from ``encode`` within its text, in code points."""
        flat_ids = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        char_offsets = sizes_to_offsets(self._characters_begun[flat_ids])
        text_starts = np.repeat(char_offsets[offsets[:-1]], np.diff(offsets))
        starts = char_offsets[:-1] - text_starts - self._starts_in_character[flat_ids]
        ends = char_offsets[1:] - text_starts
        return to_list_array(starts.astype(np.int32), offsets), to_list_array(
            ends.astype(np.int32), offsets
        )

    def _packed_ids(self, words: list[bytes]) -> pa.Array:
        """Return each word's token ids as packed 32-bit integers."""
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        get_cached = self._memo.get
        return pa.array(
            [get_cached(word) or self._learn(word) for word in words], pa.large_binary()
        )

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        # An all-letter word is a single pre-token, so skip pre-tokenization, which costs more than merging.
        if text.removeprefix(" ").isalpha():
            ids = [
                token.id for token in self._model.tokenize(_bytes_to_characters(word))
            ]
        else:
            ids = self._tokenizer.encode(text).ids
        packed = self._memo[word] = array("i", ids).tobytes()
        self._memo_bytes += len(word) + len(packed) + _MEMO_ENTRY_BYTES
        return packed


def _bytes_to_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row into ``(doc_id, n_tokens, ids)``.

    Texts are never truncated, and null or empty texts produce no tokens. Each input row produces one
    output row, even if its ``doc_id`` is null or duplicated. Empty input produces empty output.

    Args:
        documents: The documents to tokenize.
        vocabulary: The BPE vocabulary to use.
        offsets: Add ``starts`` and ``ends``, each token's span in code points. If a token contains
            only part of a character, its span includes the whole character.
        round_trip: Add ``decoded``, the bytes that the ids decode to, in the same pass.
    """
    schema_ddl = "doc_id bigint, n_tokens bigint, ids array<int>"
    if offsets:
        schema_ddl += ", starts array<int>, ends array<int>"
    if round_trip:
        schema_ddl += ", decoded binary"
    schema = arrow_schema(schema_ddl)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in split_batches(batches, "text"):
            ids = encoder.encode(batch["text"])
            columns = [batch["doc_id"], pc.list_value_length(ids), ids]
            if offsets:
                columns.extend(encoder.spans(ids))
            if round_trip:
                columns.append(vocabulary.decode(ids))
            yield pa.record_batch(columns, schema=schema)

    return select_id_and_text(documents).mapInArrow(encode_partition, schema_ddl)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row into ``(doc_id, decoded, text)``: the exact bytes and their text.

    Characters split across tokens are reassembled. Incomplete characters, such as those at a window
    boundary, become U+FFFD in ``text``. Null lists and null ids decode to empty bytes. An
    out-of-vocabulary id raises an error.
    """
    decoded_df = map_batches(
        encoded_df.select(col("doc_id").cast("bigint"), col("ids").cast("array<int>")),
        "ids",
        lambda batch: [batch["doc_id"], vocabulary.decode(batch["ids"])],
        "doc_id bigint, decoded binary",
    )
    return decoded_df.withColumn("text", make_valid_utf8(col("decoded").cast("string")))
