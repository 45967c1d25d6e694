"""Test the Jaccard join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from dialwright.llm import (
    jaccard_join,
    packed_counts,
    queries,
    queries_sql,
    token_groups,
)
from dialwright.llm.batches import arrow_schema
from dialwright.llm.jaccard_join import drop_near_duplicates, jaccard_components
from dialwright.llm.shingle_profiles import shingle_profiles
from dialwright.llm.token_groups import (
    GROUP_SCHEMA,
    TokenGroup,
    GroupMember,
    build_groups,
    find_links_between,
)
from tests.compare import assert_matches_sql, connect_duckdb
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    random_words,
)

JACCARD_THRESHOLD = Fraction(3, 4)


def brute_force_components(rows, shingle_size, threshold):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[i : i + shingle_size]) for i in starts}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    labels, link_counts = list(range(len(rows))), Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts.update([left, right])
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]

    def get_min_doc_id(label):
        ids = (
            row[0]
            for row, row_label in zip(rows, labels, strict=True)
            if row_label == label
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return Counter(
        (doc_id, len(shingle_sets[i]), get_min_doc_id(labels[i]), link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def generate_near_duplicate_rows():
    """Generate chains, clusters, shared passages and pairs on both sides of the threshold."""
    rng = random.Random(1)
    chain_words, base_words, passage, long_doc = (
        random_words(rng, count) for count in (200, 60, 60, 30_000)
    )
    texts = [chain_words[i : i + 60] for i in range(0, 140, 7)]
    for _ in range(60):
        edited = list(base_words)
        for position in rng.sample(range(60), rng.randint(0, 3)):
            edited[position] = rng.choice(["this", "that", *random_words(rng, 1)])
        texts.append(edited)
    texts += [
        passage + random_words(rng, n_unique)
        for n_unique in (0, 3, 3, 9, 9, 10, 10, 18, 18, 19, 40)
    ]
    for n_unique in (10, 11):
        shared_words = random_words(rng, 64)
        texts += [shared_words + random_words(rng, n_unique) for _ in range(3)]
    texts += [
        long_doc,
        long_doc[500:],
        ["Few", "WORDS"],
        ["few\twords"],
        ["few", "words", "more"],
        ["É"],
    ]
    texts = [*map(" ".join, texts), "é", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return [*rows, rows[0], (None, texts[1]), (None, "alone and without an id")]


def collect_components(df, *args):
    return Counter(map(tuple, jaccard_components(df, *args).collect()))


def test_components_and_link_counts_are_exact(spark):
    rows = generate_near_duplicate_rows()
    assert collect_components(
        create_documents_df(spark, rows)
    ) == brute_force_components(rows, 5, JACCARD_THRESHOLD)


@pytest.mark.usefixtures("everything_is_large")
def test_salted_join_splits_large_clusters_across_tasks_and_preserves_links(
    spark, monkeypatch
):
    joined_dfs = []
    original_join_salted = jaccard_join.join_salted

    def spy_join_salted(*args, **kwargs):
        joined_dfs.append(original_join_salted(*args, **kwargs))
        if kwargs:
            token_partitions_df = (
                joined_dfs[-1].select("token", spark_partition_id()).distinct()
            )
            assert (
                token_partitions_df.groupBy("token").count().filter("count > 1").count()
            )
        return joined_dfs[-1]

    monkeypatch.setattr(jaccard_join, "join_salted", spy_join_salted)
    monkeypatch.setattr(token_groups, "_MOST_MEMBERS", 4)
    monkeypatch.setattr(packed_counts, "MAX_FAN_OUT", 2)
    rows = generate_near_duplicate_rows()
    assert collect_components(
        create_documents_df(spark, rows), 3, 0.8
    ) == brute_force_components(rows, 3, Fraction(4, 5))
    assert len(joined_dfs) == 4


@pytest.fixture
def small_families_are_huge(monkeypatch):
    monkeypatch.setattr(token_groups, "_MOST_MEMBERS", 4)
    monkeypatch.setattr(jaccard_join, "_CROWD_SETS", 4)
    monkeypatch.setattr(jaccard_join, "_FAMILY_SETS", 2)


@pytest.mark.usefixtures("small_families_are_huge")
def test_linking_clusters_through_hubs_preserves_components(spark):
    rows = generate_near_duplicate_rows()
    actual = jaccard_components(
        create_documents_df(spark, rows), 3, 0.8, count_links=False
    ).collect()
    expected = brute_force_components(rows, 3, Fraction(4, 5)).elements()
    assert Counter(map(tuple, actual)) == Counter(row[:3] for row in expected)


@pytest.mark.usefixtures("small_families_are_huge")
def test_cluster_deduplication_expands_few_group_pairs(spark, monkeypatch):
    pair_counts = []
    original_open_groups = jaccard_join._open_groups

    def spy_open_groups(groups, pairs, threshold):
        pair_counts.append(pairs.count())
        return original_open_groups(groups, pairs, threshold)

    monkeypatch.setattr(jaccard_join, "_open_groups", spy_open_groups)
    template = random_text(random.Random(4), 80)
    rows = [(i, f"from{i // 20} {template} to{i % 20}") for i in range(400)]
    assert [
        row.doc_id
        for row in drop_near_duplicates(create_documents_df(spark, rows)).collect()
    ] == [0]
    n_groups = len(rows) // 4
    assert n_groups < sum(pair_counts) < 4 * n_groups


def test_sample_documents_match_sql(spark, sample_dir):
    result_df = queries.near_duplicate_components(spark, sample_dir)
    assert_matches_sql(
        result_df, queries_sql.NEAR_DUPLICATE_COMPONENTS, connect_duckdb(sample_dir)
    )


def test_documents_differing_only_by_serial_number_share_a_digest(spark):
    template = random_text(random.Random(2), 80)
    documents_df = create_documents_df(
        spark, [(number, f"{template} no{number}") for number in range(300)]
    )
    assert (
        shingle_profiles(documents_df, 5, JACCARD_THRESHOLD)
        .select("digest")
        .distinct()
        .count()
        == 1
    )


@pytest.mark.usefixtures("spark")
def test_prunes_group_when_token_union_rules_out_links():
    starts = [0, 2, 4, 60, 62]
    members = [
        GroupMember(start, 100, 1, np.arange(start, start + 100)) for start in starts
    ]
    rows = list(build_groups(members, JACCARD_THRESHOLD))
    group, dissimilar_group = map(
        TokenGroup, pa.Table.from_pylist(rows, arrow_schema(GROUP_SCHEMA))["content"]
    )
    assert group.union.tolist() == list(range(104))
    assert find_links_between(group, group, JACCARD_THRESHOLD).tolist() == [
        [0, 0, 2],
        [2, 0, 2],
        [4, 0, 2],
    ]

    dissimilar_group.qualifying = lambda *_: pytest.fail("the group was opened")
    assert not len(find_links_between(group, dissimilar_group, JACCARD_THRESHOLD))


def test_keeps_one_document_per_component_with_all_columns(spark):
    rng = random.Random(3)
    text = random_text(rng, 50)
    other_text = random_text(rng, 50)
    rows = [
        (5, text),
        (3, f"{text} on"),
        (8, other_text),
        (8, other_text),
        (None, text),
        (1, None),
        (2, ""),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [*rows[1:3], *rows[4:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_components(create_documents_df(spark, []))


@pytest.mark.parametrize("arguments", [(0, 0.75), (5, 0), (5, 1.1)])
def test_rejects_invalid_parameters(spark, arguments):
    with pytest.raises(ValueError):
        jaccard_components(create_documents_df(spark, []), *arguments)
