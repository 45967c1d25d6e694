"""Test hard-negative mining against a brute-force comparison of all pairs."""

import math
from itertools import product
from operator import mul

import numpy as np
import pytest

from dialwright.llm import hard_negatives, leaders, queries, queries_sql
from dialwright.llm.cell_index import build_cell_index, multi_sequence
from dialwright.llm.hard_negatives import (
    MAX_WIDTH,
    MiningRule,
    SearchSizes,
    mine_hard_negatives,
)
from tests.compare import assert_matches_sql, connect_duckdb
from tests.llm.corpus import create_df_with_conflicting_columns
from tests.tables import create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
TINY_SEARCH_SIZES = SearchSizes(
    cell_rows=4, shard_rows=40, block_rows=6, first_wave_rows=8
)


def brute_force_triplets(rows, anchors, rule):
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and None not in vector:
            if all(map(math.isfinite, vector)):
                row = label, [math.floor(rule.scale * x) for x in vector]
                valid_rows[vec_id] = max(row, valid_rows.get(vec_id, row))
    triplets = []
    for anchor in valid_rows.keys() & anchors:
        anchor_label, query = valid_rows[anchor]
        scores = {
            i: sum(map(mul, query, vector)) for i, (_, vector) in valid_rows.items()
        }
        ranked_ids = sorted(valid_rows.keys() - {anchor}, key=lambda i: (-scores[i], i))
        negative_ids = [i for i in ranked_ids if valid_rows[i][0] != anchor_label]
        for positive in [i for i in ranked_ids if valid_rows[i][0] == anchor_label][
            : rule.positives
        ]:
            low, high = (
                rule.least_percent * scores[positive],
                rule.most_percent * scores[positive],
            )
            in_range_ids = [i for i in negative_ids if low <= 100 * scores[i] <= high]
            for rank, i in enumerate(in_range_ids[: rule.negatives], 1):
                triplets.append(
                    (anchor, positive, rank, i, scores[positive], scores[i])
                )
    return sorted(triplets)


def assert_matches_brute_force(
    spark, rows, anchors, rule=queries.MINING_RULE, sizes=TINY_SEARCH_SIZES
):
    anchors_df = create_df_with_conflicting_columns(
        spark, "vec_id bigint", zip(anchors)
    )
    result_df = mine_hard_negatives(
        create_df_with_conflicting_columns(spark, EMBEDDINGS_SCHEMA, rows),
        anchors_df,
        rule,
        sizes,
    )
    expected = brute_force_triplets(rows, anchors, rule)
    assert sorted(map(tuple, result_df.collect())) == expected
    return expected


def generate_clustered_embeddings(count, spread, width=8):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, width))
    points = centroids[rng.integers(12, size=count)] + spread * rng.normal(
        size=(count, width)
    )
    return list(
        zip(range(count), points.tolist(), rng.integers(4, size=count).tolist())
    )


def test_sample_embeddings_match_sql(spark, sample_dir):
    result_df = queries.training_triples(
        queries.read_corpus_table(spark, sample_dir, "embeddings")
    )
    assert_matches_sql(
        result_df, queries_sql.TRAINING_TRIPLES, connect_duckdb(sample_dir)
    )


@pytest.mark.parametrize("spread", [0.05, 3])
def test_results_are_exact_across_cells_shards_and_waves(spark, spread):
    assert assert_matches_brute_force(
        spark, generate_clustered_embeddings(400, spread), range(0, 400, 10)
    )


@pytest.mark.usefixtures("everything_is_large")
def test_duplicate_vectors_break_ties_by_id_across_shards(spark, monkeypatch):
    monkeypatch.setattr(leaders, "FAN_IN", 3)
    grid = list(product([0.25, 0.5, 0.75], repeat=3))
    rows = [(i, grid[i % 27 if i % 3 else 13], i % 2) for i in range(240)]
    assert assert_matches_brute_force(
        spark, rows, range(0, 240, 7), MiningRule(2, 4, 0, 100)
    )


@pytest.fixture
def rows_met(monkeypatch):
    """Count the indexed rows probed by all anchors, for positives (True) and negatives (False)."""
    probed_counts = {True: 0, False: 0}
    original_scan = hard_negatives._scan_shards

    def spy_scan_shards(index, routed_df, k, block_rows, same_label):
        for (probes,) in routed_df.select("probes").collect():
            cells = {cell for probe in probes for cell in probe.cells}
            probed_counts[same_label] += index.cells.sizes[list(cells)].sum()
        return original_scan(index, routed_df, k, block_rows, same_label)

    monkeypatch.setattr(hard_negatives, "_scan_shards", spy_scan_shards)
    return probed_counts


def test_anchors_probe_few_rows_of_large_duplicate_group(spark, rows_met):
    vectors = [1.0, 1.0], [1.0, 0.5], [0.5, 0.75]
    rows = [(i, vectors[i % 3], i % 2) for i in range(3000)]
    anchors = range(0, 3000, 50)
    assert assert_matches_brute_force(spark, rows, anchors, sizes=SearchSizes())
    assert max(rows_met.values()) <= 36 * len(anchors)


def test_search_stops_once_all_rows_of_rare_label_are_found(spark, rows_met):
    unit_vectors = [
        (np.array(v) / np.linalg.norm(v)).tolist()
        for _, v, _ in generate_clustered_embeddings(500, 0.05)
    ]
    rows = [(i, unit_vectors[i // 2], i // 2) for i in range(1, 1000)]
    anchors = range(0, 1000, 50)
    assert assert_matches_brute_force(
        spark, rows, anchors, sizes=SearchSizes(cell_rows=2, first_wave_rows=300)
    )
    assert rows_met[True] < len(rows) * len(anchors) / 2


def test_prunes_cells_without_target_label(spark, rows_met):
    jitter = np.random.default_rng(1).normal(size=(1000, 4))
    # The majority label (90% of rows) fills its own anchors' score ranges and outscores the
    # minority label's positives.
    rows = [(i, (1 + 0.05 * jitter[i]).tolist(), -1) for i in range(900)]
    rows += [(i, (0.7 + 0.01 * jitter[i]).tolist(), 63) for i in range(900, 1000)]
    sizes = SearchSizes(cell_rows=4)
    assert assert_matches_brute_force(spark, rows, range(0, 900, 90), sizes=sizes)
    assert rows_met[False] <= 10 * 100
    rows_met[True] = 0
    assert_matches_brute_force(spark, rows, range(900, 1000, 10), sizes=sizes)
    assert 0 < rows_met[True] <= 10 * 100


def test_outlier_prevents_pruning_of_only_its_own_cell(spark):
    points = np.random.default_rng(1).integers(-100, 100, size=(2000, 4)).tolist()
    rows = [(i, vector, 0) for i, vector in enumerate([*points, [10**6] * 4])]
    vectors_df = create_df(
        spark, "vec_id bigint, vector array<bigint>, label bigint", rows
    )
    index = build_cell_index(
        vectors_df, len(rows), 4, cell_rows=20, shard_rows=99, sample_rows=50
    )
    outlier_cell = index.rows.where("vec_id = 2000").first().cell
    assert index.cells.radii.max(axis=1).min() > 10**6
    assert index.cells.visit(np.ones(4), 1000, 10**7, 0, len(rows)) == (
        [outlier_cell],
        None,
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *generate_clustered_embeddings(30, 1, width=3),
        (None, [1.0, 1.0, 1.0], 0),
        (31, None, 0),
        (32, [1.0, 1.0, 1.0], None),
        (33, [1.0, None, 1.0], 0),
        (34, [1.0, math.nan, 1.0], 1),
        (35, [-math.inf, 1.0, 1.0], 2),
        (36, [], 1),
        (37, [0.0, 0.0, 0.0], 2),
        (38, [0.7], 3),
        *[(39, [0.5, 0.5, 0.5], 1)] * 2,
        (39, [0.1, 0.2, 0.3], 2),
        (40, [0.1, -0.2, 0.3] * MAX_WIDTH, 2),
        (41, [1.0, 0.0, 0.0], 99),
    ]
    triplets = assert_matches_brute_force(
        spark, rows, [*range(45), 1, None], sizes=SearchSizes()
    )
    assert {anchor for anchor, *_ in triplets} >= {36, 37, 39, 40}


def test_scores_are_exact_beyond_double_precision(spark):
    triplets = assert_matches_brute_force(
        spark,
        generate_clustered_embeddings(60, 1),
        range(9),
        MiningRule(scale=2**27 + 1),
        SearchSizes(),
    )
    assert max(score for *_, score in triplets) > 2**53


@pytest.mark.parametrize(
    "vector", [[1e30], [0.0] * (MAX_WIDTH + 1)], ids=["large", "long"]
)
def test_rejects_vectors_exceeding_magnitude_or_dimension_limits(spark, vector):
    with pytest.raises(ValueError, match="64 bits|components"):
        assert_matches_brute_force(spark, [(1, vector, 0), (2, vector, 0)], [1])


@pytest.mark.parametrize(("count", "anchors"), [(0, [0]), (1, [0]), (20, [])])
def test_too_few_rows_or_no_anchors_returns_no_rows(spark, count, anchors):
    assert not assert_matches_brute_force(
        spark, generate_clustered_embeddings(count, 1), anchors
    )


def test_multi_sequence_yields_all_sums_in_descending_order():
    first, second = np.random.default_rng(2).integers(-5, 5, size=(2, 9)).astype(float)
    actual = list(multi_sequence(first, second))
    expected = [(first[i] + second[j], i, j) for i, j in product(range(9), repeat=2)]
    assert sorted(actual) == sorted(expected)
    assert [total for total, *_ in actual] == sorted(
        (total for total, *_ in actual), reverse=True
    )


def test_range_search_covers_all_matches_with_few_cells(spark):
    vectors = np.floor(
        256
        * np.array(
            [vector for _, vector, _ in generate_clustered_embeddings(3000, 0.05)]
        )
    )
    vectors_df = create_df(
        spark, "vec_id bigint, vector array<bigint>", enumerate(vectors.astype(int))
    )
    vectors_df = vectors_df.selectExpr("*", "0L AS label")
    index = build_cell_index(
        vectors_df, 3000, 8, cell_rows=2, shard_rows=100, sample_rows=1000
    )
    assignments = index.rows.orderBy("vec_id").toPandas()
    assert assignments.shard.value_counts().max() < 150

    probed_fractions = []
    for query in vectors[:30]:
        scores = vectors @ query
        low, high = np.sort(scores)[[-200, -100]]
        probed_cells, cursor = index.cells.visit(query, low, high, 0, 10**6)
        in_range_rows, shards = assignments[
            (low <= scores) & (scores <= high)
        ], index.cells.shards_of(probed_cells)
        assert cursor is None and all(
            row.cell in shards[row.shard] for row in in_range_rows.itertuples()
        )
        probed_fractions.append(assignments.cell.isin(probed_cells).mean())
    assert np.mean(probed_fractions) < 0.25
