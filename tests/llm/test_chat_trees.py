"""Test prefix trees against a reference trie and by round trip. All chat turns are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, size

from dialwright.llm import queries, queries_sql
from dialwright.llm.chat_reading import read_turns
from dialwright.llm.chat_template import MARKERS, parse_turns
from dialwright.llm.chat_trees import build_prefix_trees, pack_trees
from tests.compare import assert_matches_sql, connect_duckdb
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df_with_conflicting_columns,
    random_text,
)

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"


def generate_branching_conversations():
    rng = random.Random(1)
    roles = ["user", "assistant"] * 3
    texts = ["yes", "no", "tell me some more"]
    return {
        conv_id: [("system", rng.choice(["be brief", "be kind"]))]
        + [(role, rng.choice(texts)) for role in roles[: rng.randint(0, 5)]]
        for conv_id in range(120)
    }


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(2).shuffle(rows)
    return create_df_with_conflicting_columns(spark, TURNS_SCHEMA, rows).repartition(5)


def group_by_tree(df):
    trees = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.start):
        trees[bytes(row.tree)].append(row)
    return trees


def flatten_column(rows, name):
    return [value for row in rows for value in row[name]]


def assert_valid_trie(trees, vocabulary, conversations):
    """Assert each prefix is stored once, depth-first, and attends to exactly its tokens in order."""
    tokens = [*vocabulary.tokens.to_pylist(), *map(str.encode, MARKERS)]
    actual = []
    nodes_by_tree = group_by_tree(trees.nodes)
    for nodes in nodes_by_tree.values():
        ids, positions = flatten_column(nodes, "token_ids"), flatten_column(
            nodes, "position_ids"
        )
        node_by_offset = [node.node for node in nodes for _ in node.token_ids]
        path_offsets = [-1]
        for node in nodes:
            ancestor_offsets = [i for span in node.ancestors for i in range(*span)]
            assert (
                node.start == path_offsets[-1] + 1
                and ancestor_offsets == path_offsets[: len(ancestor_offsets)]
            )
            assert node.parent == (
                node_by_offset[ancestor_offsets[-1]] if ancestor_offsets else None
            )
            assert len(node.ancestors) <= math.log2(len(ids))
            path_offsets = [
                *ancestor_offsets,
                *range(node.start, node.start + len(node.token_ids)),
            ]
            assert [positions[i] for i in path_offsets] == list(
                range(len(path_offsets))
            )
            text = b"".join(tokens[ids[i]] for i in path_offsets).decode()
            actual.append((tuple(parse_turns(text)), node.weight))

    paths = conversations.values()
    prefixes = Counter(
        tuple(turns[: i + 1]) for turns in paths for i in range(len(turns))
    )
    assert sorted(actual) == sorted(prefixes.items())
    assert len(nodes_by_tree) == len({turns[0] for turns in paths})


def assert_round_trip(trees, vocabulary, conversations):
    actual = defaultdict(list)
    for turn in sorted(
        read_turns(trees, vocabulary).collect(), key=lambda turn: turn.position
    ):
        actual[turn.conv_id].append((turn.role, turn.text))
        assert turn.loss_text == (turn.text if turn.role == "assistant" else "")
    assert actual == conversations


def assert_valid_trees(turns_df, vocabulary, conversations):
    trees = build_prefix_trees(turns_df, vocabulary)
    assert_valid_trie(trees, vocabulary, conversations)
    assert_round_trip(trees, vocabulary, conversations)
    return trees


@pytest.mark.usefixtures("either_size")
def test_deduplicates_shared_turns_of_any_size_and_count(spark, vocabulary):
    rng = random.Random(4)
    conversations = generate_branching_conversations()
    prompt = ("system", random_text(rng, 4000))
    conversations |= dict.fromkeys([*range(200, 300), None], conversations[0])
    conversations |= {
        i: [prompt, ("user", str(i)), ("assistant", "ok")] for i in range(-20, 0)
    }
    conversations |= {
        i: [("user", f"only {i}"), ("assistant", "yes")] for i in range(400, 440)
    }
    conversations[500] = [("user", random_text(rng, i % 9)) for i in range(150)]
    conversations[501] = [*conversations[500][:99], ("assistant", "enough")]
    trees = assert_valid_trees(
        create_turns_df(spark, conversations), vocabulary, conversations
    )
    assert [
        node.weight for node in trees.nodes.filter("size(token_ids) > 9000").collect()
    ] == [20]


def test_answer_attends_to_all_tokens_of_long_question(spark, vocabulary):
    turns_df = create_turns_df(
        spark, {1: [("user", "internationalization " * 250_000), ("assistant", "no")]}
    )
    nodes_df = build_prefix_trees(turns_df, vocabulary).nodes.withColumn(
        "size", size("token_ids")
    )
    summary_df = nodes_df.select("size", col("position_ids")[0], "ancestors")
    answer, (question_size, *_) = sorted(summary_df.collect())
    assert question_size >= 250_000 and answer[1:] == (
        question_size,
        [(0, question_size)],
    )


def test_packing_preserves_tokens_and_node_metadata(spark, vocabulary):
    conversations = generate_branching_conversations()
    conversations[-1] = [
        *conversations[0],
        ("assistant", random_text(random.Random(5), 80)),
    ]
    trees = build_prefix_trees(create_turns_df(spark, conversations), vocabulary)
    packed = group_by_tree(pack_trees(trees, 60))
    for tree, nodes in group_by_tree(trees.nodes).items():
        rows = packed[tree]
        assert [row.start for row in rows] == list(
            range(0, len(flatten_column(nodes, "token_ids")), 60)
        )
        assert all(len(row.token_ids) == 60 for row in rows[:-1])
        for name in ("token_ids", "position_ids", "loss_mask"):
            assert flatten_column(rows, name) == flatten_column(nodes, name)
        node_metadata = {
            node.start: (node.ancestors, node.weight)
            for node in flatten_column(rows, "nodes")
        }
        assert node_metadata == {
            node.start: (node.ancestors, node.weight) for node in nodes
        }


def test_markers_in_texts_and_roles_round_trip(spark, vocabulary):
    rng = random.Random(3)

    def random_marker_text():
        fragments = [*MARKERS, *"\\\\[]</ \n$", "INST]", "s>"]
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", random_marker_text()]),
                random_marker_text(),
            )
            for _ in range(4)
        ]
        for conv_id in range(200)
    }
    conversations[-1] = [
        ("assistant", text or "")
        for text in [*EDGE_CASE_TEXTS, random_text(rng, 20_000)]
    ]
    assert_valid_trees(create_turns_df(spark, conversations), vocabulary, conversations)


@pytest.mark.usefixtures("either_size")
def test_orders_nulls_ties_and_duplicates_deterministically(spark, vocabulary):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        *[(1, 5, "user", "a")] * 40,
        (1, -2, None, None),
        (2, None, "", ""),
        (None, 0, "assistant", "whose?"),
    ]
    expected = {
        1: [("", ""), *[("user", "a")] * 40, ("user", "b"), ("user", "last")],
        2: [("", "")],
        None: [("assistant", "whose?")],
    }
    assert_valid_trees(
        create_df_with_conflicting_columns(spark, TURNS_SCHEMA, rows),
        vocabulary,
        expected,
    )


def test_empty_input_returns_no_trees(spark, vocabulary):
    assert_valid_trees(create_turns_df(spark, {}), vocabulary, {})


def test_sample_conversation_digests_match_sql(spark, sample_dir):
    turns_df = queries.read_corpus_table(spark, sample_dir, "conversations")
    digests_df = queries.conversation_round_trips(turns_df).drop("formatted_chars")
    assert_matches_sql(
        digests_df, queries_sql.CONVERSATION_DIGESTS, connect_duckdb(sample_dir)
    )
