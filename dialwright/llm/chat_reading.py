"""Reconstruct conversations from their prefix trees, as a model would see them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    inline,
    length,
    lit,
    nullif,
    sequence,
)

from dialwright.llm.batches import (
    arrow_schema,
    to_list_array,
    map_batches,
    objects,
    sizes_to_offsets,
)
from dialwright.llm.byte_bpe import Vocabulary
from dialwright.llm.chat_template import MARKERS, parse_turns, unescape
from dialwright.llm.chat_trees import PrefixTrees
from dialwright.operators.skew import HotKeys, join_salted

# Bin size, in tokens, for the range join between intervals and the nodes they contain.
_BLOCK_TOKENS = 1024
_DIGEST_BATCH_SIZE = 4096

_TURNS_SCHEMA = """conv_id bigint, position bigint, formatted string, role string, text string,
    loss_text string"""
_DIGESTS_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string,
    loss_chars bigint, loss_sha256 string, formatted_chars bigint"""


def read_turns(trees: PrefixTrees, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per turn of each conversation, resolving shared turns through its intervals.

    The columns are ``conv_id``, the ``position`` of the turn's first token, its ``formatted`` text,
    the ``role`` and ``text`` parsed from that, and ``loss_text``, the unescaped text selected by
    the loss mask.
    """
    all_tokens = pa.concat_arrays(
        [vocabulary.tokens, pa.array(MARKERS, pa.large_binary())]
    )
    decoder = Vocabulary("", all_tokens)

    def detokenize(ids: pa.ListArray) -> list[str]:
        return objects(decoder.decode(ids).cast(pa.large_string()))

    def decode_batch(batch: pa.RecordBatch) -> list:
        ids = batch["token_ids"]
        mask = np.asarray(batch["loss_mask"].flatten())
        offsets = sizes_to_offsets(mask)[
            sizes_to_offsets(ids.value_lengths().to_numpy())
        ]
        formatted = detokenize(ids)
        loss_texts = detokenize(to_list_array(ids.flatten().filter(mask), offsets))
        turns = (turn for text in formatted for turn in parse_turns(text))
        return [
            *batch.columns[:2],
            formatted,
            *zip(*turns, strict=True),
            list(map(unescape, loss_texts)),
        ]

    def select_tokens(df: DataFrame) -> DataFrame:
        first_position = col("position_ids")[0].alias("position")
        return df.select("conv_id", first_position, "token_ids", "loss_mask")

    tokens_df = select_tokens(trees.nodes).union(
        select_tokens(_expand_shared_nodes(trees))
    )
    return map_batches(tokens_df, "token_ids", decode_batch, _TURNS_SCHEMA)


def _expand_shared_nodes(trees: PrefixTrees) -> DataFrame:
    """Replicate each shared node for every conversation that contains it, except its owner."""

    def block_index(offset: Column) -> Column:
        return call_function("div", offset, lit(_BLOCK_TOKENS))

    span_start = col("since")
    span_end = col("until")
    node_start = col("start")
    spans_df = trees.members.select(
        "conv_id", "tree", inline("spans").alias("since", "until")
    )
    spans_df = spans_df.withColumn(
        "block", explode(sequence(block_index(span_start), block_index(span_end - 1)))
    )
    shared_df = trees.nodes.filter(col("weight") > 1).withColumnRenamed(
        "conv_id", "owner"
    )
    hot_keys = HotKeys.of(spans_df, ["tree", "block"])
    joined_df = join_salted(
        spans_df, shared_df.withColumn("block", block_index(node_start)), hot_keys
    )
    is_non_owner = ~col("conv_id").eqNullSafe(col("owner"))
    return joined_df.filter(
        (span_start <= node_start) & (node_start < span_end) & is_non_owner
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Hash each conversation from ``read_turns`` for comparison with the source or another run.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and
    ``loss_sha256`` covers all loss text. ``n_turns``, ``loss_chars`` and ``formatted_chars`` give
    sizes. SHA-256 is sequential, so a conversation's turns stream through one task, batch by batch.
    """
    schema = arrow_schema(_DIGESTS_SCHEMA)

    def compute_digest(conv_id: int | None, turn_rows: Iterable[tuple]) -> tuple:
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for _, role, text, loss_override, formatted_length in turn_rows:
            loss_text = text if loss_override is None else loss_override
            turns_hash.update(f"{role}\n{text}\n".encode())
            loss_hash.update(loss_text.encode())
            n_turns += 1
            loss_chars += len(loss_text)
            formatted_chars += formatted_length
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        digests = (
            compute_digest(*conversation)
            for conversation in groupby(rows, itemgetter(0))
        )
        for chunk in batched(digests, _DIGEST_BATCH_SIZE):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)

    # Null out loss text that equals the turn's text, as an assistant's should, to shuffle it once.
    loss_override = nullif("loss_text", "text").alias("other_loss")
    projected_df = turns.select(
        "conv_id", "role", "text", loss_override, length("formatted"), "position"
    )
    sorted_df = projected_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_df.drop("position").mapInArrow(digest_partition, _DIGESTS_SCHEMA)
