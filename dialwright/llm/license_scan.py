"""Detect license notices with an exact set-similarity join (PPJoin; Xiao et al., WWW 2008).

Tokens are word bigrams, so matching is sensitive to word order. A text block matches a template if
it contains a given fraction of the template's tokens. Tokens are sorted by ascending corpus
frequency, and the length, prefix and positional filters prune only pairs that cannot reach the
threshold. Texts are read once and never shuffled; only their template tokens are passed downstream.

Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. A block ends at
a line that is blank or ends a sentence, so a line-wrapped notice stays in one block. A block
boundary never splits a bigram that occurs in a template.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from dialwright.llm.batches import (
    byte_view,
    select_id_and_text,
    to_list_array,
    map_batches,
    objects,
    to_struct_array,
)
from dialwright.llm.license_templates import STANDARD_TEMPLATES, Template
from dialwright.llm.words import split_words
from dialwright.sources.workspace import materialize

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_BLOCK_END = re.compile(rb"[.!?\n][^\w\x80-\xff]{0,8}\n")
_SCAN_SCHEMA = """doc_id bigint, n_words bigint, blocks array<struct<
    block_start: bigint, block_words: bigint, pairs: array<struct<word: bigint, token: int>>>>"""

_Token = tuple[bytes, bytes]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return license matches as ``(doc_id, n_words, matches)`` for each ``(doc_id, text)`` row.

    ``matches`` lists every matching block-template pair in text order: ``block_start`` (a 0-based
    word offset), ``block_words``, the ``template`` index, its ``label``, the ``containment`` score
    from 0 to 1, and, for a verbatim template, its start offsets in ``places``.

    Texts are never truncated; a null or empty text has no words and no matches. Each input row
    produces one output row, even if its id is null or duplicated. Empty input gives empty output.

    Args:
        documents: The documents to scan.
        templates: The templates to match. They are broadcast and do not grow with the corpus.
        threshold: The minimum fraction of a template's tokens that a block must contain.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    sequences = [_word_bigrams(template.text) for template in templates]
    if not sequences or not all(sequences):
        raise ValueError("there must be templates, each of two or more words")
    tokens = sorted({token for sequence in sequences for token in sequence})

    scanned = materialize(
        _scan(documents, tokens).withColumn("row", monotonically_increasing_id()),
        "blocks",
    )
    blocks = scanned.select("row", inline("blocks"))
    ranks = _frequency_ranks(blocks, len(tokens))
    rank_by_token = dict(zip(tokens, ranks, strict=True))
    ranked_templates = pa.Table.from_pylist(
        [
            _build_template_row(
                index, template, [rank_by_token[token] for token in sequence], threshold
            )
            for index, (template, sequence) in enumerate(
                zip(templates, sequences, strict=True)
            )
        ]
    )
    matches = _containment_join(
        _rank_block_tokens(blocks, ranks),
        documents.sparkSession.createDataFrame(ranked_templates),
    )

    match = struct(*matches.drop("row").columns)
    row_matches = matches.groupBy("row").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    return scanned.join(row_matches, "row", "left").select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _word_bigrams(text: str) -> list[_Token]:
    return list(pairwise(objects(split_words(pa.array([text]), _SEPARATORS).values)))


def _scan(documents: DataFrame, tokens: list[_Token]) -> DataFrame:
    """Return each document's blocks that contain any of the tokens, with the token positions."""
    word_to_id = {
        word: i for i, word in enumerate({word for token in tokens for word in token})
    }
    vocabulary = pa.array(list(word_to_id), pa.large_binary())
    bigram_codes = pa.array(
        [
            word_to_id[first] * len(word_to_id) + word_to_id[second]
            for first, second in tokens
        ]
    )

    def find_indices(values: pa.Array | np.ndarray, value_set: pa.Array) -> np.ndarray:
        return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()

    def scan_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"], _SEPARATORS)
        is_block_start = np.zeros(len(words.starts) + 1, bool)
        is_block_start[words.offsets] = True

        word_ids = find_indices(words.values, vocabulary).astype(np.int64)
        positions = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & ~is_block_start[1:-1]
        )
        token_ids = find_indices(
            word_ids[positions] * len(vocabulary) + word_ids[positions + 1],
            bigram_codes,
        )
        positions = positions[token_ids >= 0]
        token_ids = token_ids[token_ids >= 0]

        line_ends = [
            match.end() for match in _BLOCK_END.finditer(byte_view(batch["text"])[0])
        ]
        is_block_start[np.searchsorted(words.starts, line_ends)] = True
        is_block_start[positions + 1] = False
        boundaries = np.flatnonzero(is_block_start)
        block_ids, first_indices = np.unique(
            np.searchsorted(boundaries, positions, "right") - 1, return_index=True
        )

        text_start = words.offsets[
            np.searchsorted(words.offsets, positions, "right") - 1
        ]
        blocks = to_struct_array(
            block_start=boundaries[block_ids] - text_start[first_indices],
            block_words=boundaries[block_ids + 1] - boundaries[block_ids],
            pairs=to_list_array(
                to_struct_array(word=positions - text_start, token=token_ids),
                np.append(first_indices, len(positions)),
            ),
        )
        blocks_per_doc = to_list_array(
            blocks, np.searchsorted(boundaries[block_ids], words.offsets)
        )
        return [batch["doc_id"], np.diff(words.offsets), blocks_per_doc]

    return map_batches(select_id_and_text(documents), "text", scan_batch, _SCAN_SCHEMA)


def _frequency_ranks(blocks: DataFrame, n_tokens: int) -> list[int]:
    """Rank each token by the number of blocks that contain it, rarest first."""
    block_tokens = blocks.select(explode(array_distinct("pairs.token")).alias("token"))
    counts = np.zeros(n_tokens, np.int64)
    # Safe to collect: at most one row per template token.
    for token, count in block_tokens.groupBy("token").count().collect():
        counts[token] = count
    return np.argsort(np.argsort(counts, kind="stable")).tolist()


def _build_template_row(
    index: int, template: Template, sequence: list[int], threshold: float
) -> dict:
    distinct_tokens = sorted(set(sequence))
    min_containment = 1 if template.verbatim else Fraction(str(threshold))
    return {
        "template": index,
        "label": template.label,
        "verbatim": template.verbatim,
        "sequence": sequence,
        "wanted": distinct_tokens,
        "needed": math.ceil(min_containment * len(distinct_tokens)),
    }


def _rank_block_tokens(blocks: DataFrame, ranks: list[int]) -> DataFrame:
    """Replace token ids with their ranks and add each block's sorted token set as ``held``."""
    rank_lookup = from_json(lit(json.dumps(ranks)), "array<bigint>")
    ranked_pairs = transform(
        "pairs", lambda pair: pair.withField("token", rank_lookup[pair["token"]])
    )
    return blocks.withColumn("pairs", ranked_pairs).withColumn(
        "held", sort_array(array_distinct("pairs.token"))
    )


def _containment_join(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    block_keys = ["row", "block_start"]
    min_overlap = col("needed")

    def build_postings(df: DataFrame, tokens_col: str, *keys: str) -> DataFrame:
        """Explode each token set to one row per token, with the number of tokens that follow it."""
        size = F.size(tokens_col).alias(f"n_{tokens_col}")
        exploded = df.select(*keys, size, posexplode(tokens_col).alias("at", "token"))
        suffix_length = col(f"n_{tokens_col}") - col("at") - 1
        return exploded.withColumn(f"{tokens_col}_after", suffix_length).drop("at")

    # Sorted sets with enough overlap share a token followed by at least min_overlap - 1 in both.
    prefixes = build_postings(templates, "wanted", "template", "needed").filter(
        col("wanted_after") >= min_overlap - 1
    )
    length_filter = col("n_held") >= min_overlap
    prefix_filter = col("held_after") >= min_overlap - 1
    overlap_upper_bound = F.count("*") + least(
        F.min("held_after"), F.min("wanted_after")
    )
    candidates = (
        build_postings(blocks, "held", *block_keys)
        .join(broadcast(prefixes), "token")
        .filter(length_filter & prefix_filter)
        .groupBy(*block_keys, "template")
        .agg((overlap_upper_bound >= F.min(min_overlap)).alias("positional_filter"))
        .filter("positional_filter")
    )

    overlap = F.size(array_intersect("held", "wanted"))
    joined = blocks.join(candidates, block_keys).join(broadcast(templates), "template")
    return (
        joined.filter(overlap >= min_overlap)
        .withColumn("containment", overlap / F.size("wanted"))
        .withColumn(
            "places", when(col("verbatim"), _verbatim_starts()).otherwise(array())
        )
        .filter(~col("verbatim") | (F.size("places") > 0))
        .select(
            *block_keys, "block_words", "template", "label", "containment", "places"
        )
    )


def _verbatim_starts() -> Column:
    """Return the word offsets at which a template's exact token sequence starts in a block."""

    def get_candidate_starts(token: Column, offset: Column) -> Column:
        occurrences = F.filter("pairs", lambda pair: pair["token"] == token)
        return transform(occurrences, lambda pair: pair["word"] - offset)

    candidate_starts = transform("sequence", get_candidate_starts)
    return aggregate(candidate_starts, col("pairs.word"), array_intersect)
