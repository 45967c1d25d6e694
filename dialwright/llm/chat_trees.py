"""Merge conversations into prefix trees so that training processes shared turns only once.

Each turn is a node identified by a hash of its full path, so conversations with a common prefix map
to the same nodes regardless of where their rows are stored. All trees share one table with a row per
node. No conversation or tree is ever collected in one place: positions and hashes are running
totals, and a node's depth-first offset is derived from the sizes of the preceding subtrees. Results
are unaffected by partitioning and by the size of a turn, conversation or tree.

A node's subtrees are ordered largest first. Descending into any other subtree at least halves the
remaining tokens, so a node's ancestors form at most 64 intervals at any depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from dialwright.llm.batches import (
    arrow_schema,
    to_list_array,
    objects,
    sizes_to_offsets,
    split_batches,
    whole_text,
)
from dialwright.llm.byte_bpe import Encoder, Vocabulary
from dialwright.llm.chat_template import (
    ASSISTANT,
    MARKERS,
    OTHER_ROLE_MARKERS,
    ROLE_MARKERS,
    escape,
)
from dialwright.operators.sequences import (
    next_value,
    position,
    previous_non_null,
    running_total,
    scan_groups,
)
from dialwright.operators.skew import HotKeys, materialize_and_join_lookup
from dialwright.sources.workspace import materialize, materialize_with_cleanup

_NO_ID = -(2**63)
_TURN_CONTENT_COLUMNS = ["role", "text"]


@dataclass(frozen=True)
class PrefixTrees:
    """Prefix trees of turns. Each ``tree`` is one token sequence, and its intervals are half-open.

    Attributes:
        nodes: One row per distinct path, with its ``tree``, ``node`` and ``parent``; the ``start``
            offset of its last turn in the tree; that turn's ``token_ids``, their ``position_ids``
            along the path and their ``loss_mask``; the intervals of its ``ancestors``, the only
            other nodes it may attend to; the number of conversations that contain it as
            ``weight``; and their minimum id as ``conv_id``.
        members: One row per conversation, with its ``conv_id``, ``tree`` and last ``node``, and its
            token intervals as ``spans``.
    """

    nodes: DataFrame
    members: DataFrame


def build_prefix_trees(turns: DataFrame, vocabulary: Vocabulary) -> PrefixTrees:
    """Format rows of ``(conv_id, turn, role, text)`` and merge them into prefix trees.

    The loss mask covers assistant text. Template markers get the ids after the last vocabulary id.
    Turns are ordered by number (nulls last), then by role and text; a duplicate row counts as an
    additional turn. A null role or text is treated as empty, a text of any length is one node, and
    rows with a null id form one conversation. Empty input produces no trees.
    """
    spark = turns.sparkSession
    encoded_df = materialize_with_cleanup(
        spark, partial(_encode_turns, turns, vocabulary), "steps"
    )
    steps = _with_absolute_positions(encoded_df)
    layout_df = materialize_with_cleanup(spark, partial(_layout, steps), "layout")
    # Only conversations that share a prefix have layout rows; the rest default to a zero shift.
    joined_df = materialize_and_join_lookup(
        steps, layout_df, ["key", "position"], entries=F.size("runs")
    ).withColumns(
        {
            "runs": coalesce("runs", _zero_shifts()),
            "conv_id": nullif("key", lit(_NO_ID)),
        }
    )
    turn_start = col("position")
    size = col("size")
    current_run = element_at(
        F.filter("runs", lambda run: run["position"] <= turn_start), -1
    )
    marker_mask = array(lit(False))
    nodes_df = joined_df.filter(coalesce("owner", "key") == col("key")).select(
        "tree",
        "node",
        "parent",
        (turn_start + current_run["shift"]).alias("start"),
        "token_ids",
        sequence(turn_start, turn_start + size - 1).alias("position_ids"),
        concat(marker_mask, array_repeat("learned", size - 2), marker_mask).alias(
            "loss_mask"
        ),
        _intervals_before(turn_start).alias("ancestors"),
        coalesce("weight", lit(1)).alias("weight"),
        "conv_id",
    )
    spans = _intervals_before(turn_start + size).alias("spans")
    return PrefixTrees(
        nodes_df, joined_df.filter("is_last").select("conv_id", "tree", "node", spans)
    )


def pack_trees(trees: PrefixTrees, row_tokens: int = 8192) -> DataFrame:
    """Pack each tree's tokens depth-first into rows of up to ``row_tokens`` tokens.

    A row has its ``tree``, ``start`` offset, ``token_ids``, ``position_ids`` and ``loss_mask``, and
    the ``nodes`` that overlap it. The split affects storage only: a node's ``start``, ``end`` and
    ``ancestors`` are offsets from the beginning of the tree and may point into other rows.
    """
    if row_tokens < 1:
        raise ValueError("row_tokens must be positive")
    start = col("start")
    end = col("start") + F.size("token_ids")
    row_start = col("row_start")
    array_columns = ("token_ids", "position_ids", "loss_mask")

    def slice_node(row_offset: Column) -> Column:
        slice_start = greatest(start, row_offset)
        slice_end = least(end, row_offset + row_tokens)
        slice_args = (slice_start - start + 1).cast("int"), (
            slice_end - slice_start
        ).cast("int")
        sliced = (F.slice(name, *slice_args).alias(name) for name in array_columns)
        return struct(row_offset.alias("row_start"), *sliced)

    row_offsets = sequence(
        start - start % row_tokens, end - 1, lit(row_tokens).cast("bigint")
    )
    node = struct(start, end.alias("end"), "ancestors", "weight").alias("node")
    slices_df = trees.nodes.select(
        "tree", node, inline(transform(row_offsets, slice_node))
    )
    sorted_slices = sort_array(collect_list(struct("node", *array_columns))).alias(
        "pieces"
    )
    flattened = (flatten(f"pieces.{name}").alias(name) for name in array_columns)
    return (
        slices_df.groupBy("tree", row_start.alias("start"))
        .agg(sorted_slices)
        .select("tree", "start", *flattened, col("pieces.node").alias("nodes"))
    )


def _assign_node_ids(turns: DataFrame) -> DataFrame:
    """Return each turn with its conversation ``key``, ``depth``, node id and escaped content."""
    key = coalesce(col("conv_id").cast("bigint"), lit(_NO_ID)).alias("key")
    df = turns.select(
        key,
        isnull("turn").alias("late"),
        "turn",
        *map(whole_text, _TURN_CONTENT_COLUMNS),
    )
    hot_keys = HotKeys.of(df, ["key"])
    if hot_keys:
        # A unique tiebreaker lets even duplicates of one turn be split across slices.
        df = materialize(df.withColumn("copy", monotonically_increasing_id()), "turns")

    # A path hash uses two sums of turn hashes, which unlike a hash chain allow a prefix scan.
    turn_hashes = {
        name: xxhash64(lit(name), "depth", *_TURN_CONTENT_COLUMNS).cast("decimal(20,0)")
        for name in "ab"
    }
    a = col("a")
    b = col("b")
    is_root = col("depth") == 1
    cumulative_df = scan_groups(
        scan_groups(df, hot_keys, df.columns[1:], depth=position()).withColumns(
            turn_hashes
        ),
        hot_keys,
        ["depth"],
        sum_a=running_total(a),
        sum_b=running_total(b),
        root=previous_non_null(when(is_root, _path_hash(a, b))),
        next_depth=next_value(col("depth")),
    )
    node_id = _path_hash(col("sum_a"), col("sum_b"))
    return cumulative_df.select(
        "key",
        "depth",
        coalesce("root", node_id).alias("tree"),
        node_id.alias("node"),
        when(~is_root, _path_hash(col("sum_a") - a, col("sum_b") - b)).alias("parent"),
        isnull("next_depth").alias("is_last"),
        (col("role") == ASSISTANT).alias("learned"),
        *(escape(col(name)).alias(name) for name in _TURN_CONTENT_COLUMNS),
    )


def _path_hash(*sums: Column) -> Column:
    return unhex(md5(concat_ws(",", *sums)))


def _encode_turns(turns: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``_assign_node_ids`` output into ``token_ids`` and ``size``, including role markers.

    Most conversations pass through a single task in order, so positions are computed here to avoid
    a second shuffle. ``position`` is relative to a segment of consecutive turns within a task, and
    ``stretch`` identifies that segment by its first depth.
    """
    nodes_df = _assign_node_ids(turns)
    base_schema = nodes_df.drop(*_TURN_CONTENT_COLUMNS).schema
    output_ddl = f"{base_schema.toDDL()}, token_ids array<int>, size int, stretch bigint, position bigint"
    schema = arrow_schema(output_ddl)
    marker_ids = {
        marker: [i] for i, marker in enumerate(MARKERS, len(vocabulary.tokens))
    }

    def add_markers(
        role: str, role_ids: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        opening, *separator, closing = map(
            marker_ids.get, ROLE_MARKERS.get(role, OTHER_ROLE_MARKERS)
        )
        header = [opening, role_ids, *separator] if separator else [opening]
        return np.concatenate([*header, text_ids, closing], dtype=np.int32)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        expected_turn = None
        segment = 0
        offset = 0
        for batch in split_batches(batches, "text"):
            ids = (encoder.encode(batch[name]) for name in _TURN_CONTENT_COLUMNS)
            sequences = list(map(add_markers, *map(objects, (batch["role"], *ids))))
            metadata = []
            for key, depth, tokens in zip(
                *map(objects, batch.columns[:2]), sequences, strict=True
            ):
                if (key, depth) != expected_turn:
                    segment, offset = depth, 0
                metadata.append((len(tokens), segment, offset))
                expected_turn = (key, depth + 1)
                offset = offset + len(tokens)
            sizes, *position_columns = zip(*metadata, strict=True)
            new_columns = (
                to_list_array(np.concatenate(sequences), sizes_to_offsets(sizes)),
                sizes,
                *position_columns,
            )
            yield pa.record_batch(
                [*batch.select(base_schema.names).columns, *new_columns], schema=schema
            )

    return nodes_df.mapInArrow(encode_partition, output_ddl)


def _with_absolute_positions(steps: DataFrame) -> DataFrame:
    """Offset each position by the token count of its conversation's preceding segments."""
    is_continuation = col("stretch") > 1
    if steps.filter(is_continuation).isEmpty():
        return steps
    n_tokens = col("tokens")
    sizes_df = steps.groupBy("key", "stretch").agg(F.sum("size").alias("tokens"))
    cumulative_df = scan_groups(
        sizes_df,
        HotKeys.of(sizes_df, ["key"]),
        ["stretch"],
        end=running_total(n_tokens),
    )
    offsets_df = cumulative_df.filter(is_continuation).select(
        "key", "stretch", (col("end") - n_tokens).alias("skip")
    )
    absolute_position = col("position") + coalesce("skip", lit(0))
    return materialize_and_join_lookup(
        steps, offsets_df, ["key", "stretch"]
    ).withColumn("position", absolute_position)


def _layout(steps: DataFrame) -> DataFrame:
    """Compute ``owner``, ``weight`` and ``runs`` for turns in trees with multiple conversations.

    A node's owner is the minimum key among the conversations that contain it. A run is a part of a
    conversation whose tokens are contiguous in the tree: from the run's ``position`` on, a token's
    tree offset is its conversation position plus ``shift``.
    """
    turn_start = col("position")
    size = col("size")
    paths_df = steps.select("key", "tree", "node", "parent", turn_start, size)
    shared_trees_df = (
        paths_df.filter(turn_start == 0)
        .groupBy("tree")
        .count()
        .filter(col("count") > 1)
    )
    paths_df = materialize(
        materialize_and_join_lookup(paths_df, shared_trees_df, ["tree"]).filter(
            isnotnull("count")
        ),
        "paths",
    )
    node_aggs = F.min("key").alias("owner"), count("*").alias("weight")
    nodes_df = materialize(
        paths_df.groupBy("node", "parent", turn_start, size).agg(*node_aggs), "nodes"
    )

    # A conversation owns a possibly empty suffix of its path. A subtree consists of what its
    # conversations own from the subtree's root on, so its size needs no tree traversal.
    owners_df = nodes_df.groupBy(col("owner").alias("key")).agg(
        F.sum(size).alias("owned"), F.max(turn_start + size).alias("length")
    )
    subtrees_df = (
        materialize_and_join_lookup(paths_df.filter(turn_start > 0), owners_df, ["key"])
        .groupBy("node", "parent")
        .agg(F.sum(least("owned", col("length") - turn_start)).alias("below"))
        .withColumn("negated", -col("below"))
    )
    hot_keys = HotKeys.of(nodes_df.filter(turn_start > 0), ["parent"])
    subtree_size = col("below")
    cumulative_df = scan_groups(
        subtrees_df, hot_keys, ["negated", "node"], end=running_total(subtree_size)
    )
    offsets_df = cumulative_df.select(
        "node", (col("end") - subtree_size).alias("skipped")
    )
    metadata_df = nodes_df.select("node", "owner", "weight").join(
        offsets_df, "node", "left"
    )
    joined_df = materialize(
        materialize_and_join_lookup(
            paths_df.select("key", "node", turn_start), metadata_df, ["node"]
        ),
        "paths",
    )

    def build_run(jump: Column, index: Column) -> Column:
        gap_sizes = F.slice("jumps.skipped", 1, index + 1)
        shift = aggregate(gap_sizes, lit(0).cast("bigint"), lambda acc, x: acc + x)
        return struct(jump["position"].alias("position"), shift.alias("shift"))

    shifts_df = (
        joined_df.filter(col("skipped") > 0)
        .groupBy("key")
        .agg(sort_array(collect_list(struct(turn_start, "skipped"))).alias("jumps"))
        .select("key", transform("jumps", build_run).alias("bends"))
    )
    runs = concat(_zero_shifts(), coalesce("bends", array())).alias("runs")
    layout_df = materialize_and_join_lookup(
        joined_df, shifts_df, ["key"], entries=F.size("bends")
    )
    return layout_df.select("key", turn_start, "owner", "weight", runs)


def _zero_shifts() -> Column:
    zero = lit(0).cast("bigint")
    return array(struct(zero.alias("position"), zero.alias("shift")))


def _intervals_before(end: Column) -> Column:
    """Return the tree intervals that hold a conversation's tokens before position ``end``."""

    def to_interval(run: Column, index: Column) -> Column:
        run_start = run["position"]
        run_end = least(get("runs", index + 1)["position"], end)
        return struct(
            (run_start + run["shift"]).alias("start"),
            (run_end + run["shift"]).alias("end"),
        )

    return transform(F.filter("runs", lambda run: run["position"] < end), to_interval)
