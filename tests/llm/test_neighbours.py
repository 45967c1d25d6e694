"""Test multi-index hashing against a linear scan, and neighbour search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from dialwright.llm import neighbours, queries
from dialwright.llm.binary_codes import CODE_BITS, MultiIndex, fit_quantizer
from dialwright.llm.neighbours import build_index, measure_recall, nearest_neighbours
from tests.llm.corpus import create_df_with_conflicting_columns
from tests.tables import create_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in sorted(query_ids):
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_indices = [
            i for i in np.lexsort([ids, -scores])[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, int(ids[i]), scores[i])
            for rank, i in enumerate(top_indices, 1)
        ]
    return rows


def test_probing_returns_exactly_the_codes_within_each_hamming_radius():
    rng = np.random.default_rng(1)
    bit_flips = rng.random((3000, CODE_BITS)) < rng.random((3000, 1))
    code = rng.integers(2**64, dtype=np.uint64)
    index = MultiIndex(np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ code)
    for radius in range(CODE_BITS + 1):
        assert np.array_equal(
            index.within(code, radius), np.flatnonzero(bit_flips.sum(1) <= radius)
        )


def test_learned_rotation_has_lower_quantization_error_than_random():
    rng = np.random.default_rng(2)
    sample = rng.normal(size=(1000, CODE_BITS)) * np.geomspace(5, 0.1, CODE_BITS)
    centre, rotation = fit_quantizer(sample, seed=0)
    random_rotation = np.linalg.qr(rng.normal(size=rotation.shape))[0]
    assert np.allclose(rotation.T @ rotation, np.eye(CODE_BITS))
    assert (
        abs((sample - centre) @ rotation).sum()
        > 1.02 * abs((sample - centre) @ random_rotation).sum()
    )


def test_recall_on_sample_embeddings(spark, data_root):
    rows = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = sorted(queries.embedding_neighbours(spark, f"{data_root}/sf0.1").collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    dot_products = [
        np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(dot_products, rel=1e-12)

    recall = len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )
    assert recall >= 0.9
    assert (
        measure_recall(
            create_df(spark, NEIGHBOURS_SCHEMA, actual),
            create_df(spark, NEIGHBOURS_SCHEMA, expected),
        )
        == recall
    )


@pytest.mark.parametrize("shard_rows", [1000, 40])
def test_recall_across_shards_with_varying_norms_and_nonzero_mean(spark, shard_rows):
    rng = np.random.default_rng(3)
    matrix = (rng.normal(size=(3000, 24)) + 0.5) * rng.lognormal(0, 0.3, size=(3000, 1))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_df_with_conflicting_columns(
        spark, VECTORS_SCHEMA, vectors.items()
    )
    index = build_index(vectors_df, sample_rows=500)
    query_df = vectors_df.filter("vec_id < 50")
    actual_df = nearest_neighbours(
        index, query_df, 10, shard_rows=shard_rows, block_rows=20
    )
    assert index.size == len(vectors)
    assert (
        measure_recall(
            actual_df,
            create_df(
                spark, NEIGHBOURS_SCHEMA, brute_force_neighbours(vectors, range(50), 10)
            ),
        )
        >= 0.9
    )


@pytest.mark.parametrize("shard_rows", [200, 8])
def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark, shard_rows):
    matrix = np.random.default_rng(4).choice([-1.0, 1.0], size=(600, 16))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_df_with_conflicting_columns(
        spark, VECTORS_SCHEMA, vectors.items()
    )
    query_df = vectors_df.filter("vec_id % 20 = 0")
    actual_df = nearest_neighbours(
        build_index(vectors_df), query_df, 5, recall=1, shard_rows=shard_rows
    )
    assert sorted(actual_df.collect()) == brute_force_neighbours(
        vectors, range(0, 600, 20), 5
    )


def test_later_rounds_prune_candidates_using_earlier_results(spark, monkeypatch):
    candidate_counts = []
    original_ranked = neighbours._ranked

    def count_and_rank(candidates_df, k):
        candidate_counts.append(candidates_df.count())
        return original_ranked(candidates_df, k)

    monkeypatch.setattr(neighbours, "_ranked", count_and_rank)
    matrix = np.random.default_rng(5).normal(size=(2560, 8))
    vectors_df = create_df(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id < 10"), 5, shard_rows=20
    )
    unpruned_count = 10 * 5 * 128
    assert len(candidate_counts) == 3
    assert sum(candidate_counts) < unpruned_count / 4


@pytest.mark.parametrize("scale", [1.0, 1e100, 1e-100])
def test_ranking_resolves_differences_below_float32_precision(spark, scale):
    offsets = np.random.default_rng(6).permutation(300) * 2.0**-40
    matrix = (
        np.c_[np.resize([1.0, -1.0], 300) + offsets, np.resize([0.5, -0.5, 0.25], 300)]
        * scale
    )
    vectors = dict(enumerate([[scale, 0.0], *matrix.tolist()]))
    vectors_df = create_df(spark, VECTORS_SCHEMA, vectors.items())
    query_df = vectors_df.filter("vec_id = 0")
    actual_df = nearest_neighbours(
        build_index(vectors_df), query_df, 5, recall=1, shard_rows=10
    )
    assert sorted(actual_df.collect()) == brute_force_neighbours(vectors, [0], 5)


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-1.0, 0.0]),
        (2, [-3.0, 0.0]),
        (3, [5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = create_df_with_conflicting_columns(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 1.0])],
    )
    expected = brute_force_neighbours({1: [1, 2], 2: [-1, 0], 3: [5, 0]}, [1, 2, 3], 20)
    assert (
        sorted(nearest_neighbours(build_index(vectors_df), vectors_df).collect())
        == expected
    )


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(create_df_with_conflicting_columns(spark, VECTORS_SCHEMA, []))
    for query_rows in ([], [(1, [1.0, 2.0])]):
        assert (
            nearest_neighbours(
                index,
                create_df_with_conflicting_columns(spark, VECTORS_SCHEMA, query_rows),
            ).collect()
            == []
        )


def test_oversized_vector_fails_indexing_with_its_id_but_works_as_query(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0])]
    oversized_row = (9, [0.0, *[1.0] * 100_000])
    with pytest.raises(ValueError, match="vector 9 has 100001 components"):
        build_index(
            create_df_with_conflicting_columns(
                spark, VECTORS_SCHEMA, [*rows, oversized_row]
            )
        )
    index = build_index(create_df_with_conflicting_columns(spark, VECTORS_SCHEMA, rows))
    actual_df = nearest_neighbours(
        index,
        create_df_with_conflicting_columns(spark, VECTORS_SCHEMA, [oversized_row]),
        1,
    )
    assert actual_df.collect() == [(9, 1, 2, 1.0)]
