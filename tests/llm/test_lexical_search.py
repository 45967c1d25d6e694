"""Test ranked search against brute-force BM25 scoring. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dialwright.llm import leaders, lexical_search, queries, queries_sql
from dialwright.llm.lexical_search import Bm25, search_documents
from tests.compare import assert_matches_sql, connect_duckdb
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df_with_conflicting_columns,
    create_documents_df,
    random_text,
    random_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(texts, items, k, bm25):
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in texts if terms(text)
    ]
    n_documents = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)

    def score(query_terms, counts):
        b = bm25.b_percent
        length_norm = bm25.k1_tenths * (
            100 - b + b * counts.total() * n_documents // n_terms
        )
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + length_norm))
            for term in query_terms & counts.keys()
        )

    ranked = Counter()
    for item_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in terms(text)
        }
        scores = sorted(
            (-score(query_terms, counts), doc_id)
            for doc_id, counts in doc_term_counts
            if doc_id is not None
        )
        top_hits = [
            (doc_id, -negated_score)
            for negated_score, doc_id in scores[:k]
            if negated_score
        ]
        ranked.update((item_id, rank, *hit) for rank, hit in enumerate(top_hits, 1))
    return ranked


def assert_matches_brute_force(
    spark, texts, items, k=5, bm25=queries.SEARCH_SCORING, tasks=3, **kwargs
):
    documents_df = create_documents_df(spark, texts).repartition(tasks)
    result_df = search_documents(
        documents_df,
        create_df_with_conflicting_columns(spark, ITEMS_SCHEMA, items),
        k,
        bm25,
        **kwargs,
    )
    assert result_df.columns == ["item_id", "rank", "doc_id", "score"]
    expected = brute_force_search(texts, items, k, bm25)
    assert Counter(map(tuple, result_df.collect())) == expected
    return expected


def generate_small_vocabulary_corpus(n_documents, n_items):
    """Generate texts from a small vocabulary so that shared terms and tied scores are common."""
    rng = random.Random(1)
    vocabulary = random_words(rng, 60)

    def generate_text():
        return " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))

    ids = rng.sample(range(-500, 5000), n_documents)
    return [(doc_id, generate_text()) for doc_id in ids], [
        (item_id, generate_text()) for item_id in range(n_items)
    ]


def test_sample_corpus_matches_sql(spark, sample_dir):
    result_df = queries.benchmark_matches(spark, sample_dir)
    assert_matches_sql(
        result_df, queries_sql.BENCHMARK_MATCHES, connect_duckdb(sample_dir)
    )


@pytest.mark.parametrize("bm25", [Bm25(), Bm25(0, 0), Bm25(20, 100)])
def test_scores_are_exact_across_tiles(spark, bm25):
    assert assert_matches_brute_force(
        spark, *generate_small_vocabulary_corpus(900, 150), bm25=bm25
    )


@pytest.mark.usefixtures("everything_is_large")
def test_results_are_independent_of_block_size_tile_size_and_merge_depth(
    spark, monkeypatch
):
    for name, size in {
        "_TILE_ITEMS": 3,
        "_TILE_TERMS": 4,
        "_TILE_DOCUMENTS": 7,
    }.items():
        monkeypatch.setattr(lexical_search, name, size)
    monkeypatch.setattr(leaders, "FAN_IN", 2)
    assert assert_matches_brute_force(
        spark, *generate_small_vocabulary_corpus(200, 20), tasks=7, block_bytes=1500
    )


def test_duplicate_documents_break_ties_by_smallest_id(spark):
    ids = random.Random(2).sample(range(10_000), 3000)
    texts = [(doc_id, "same old text") for doc_id in ids] + [(-1, "other")] * 3000
    hits = assert_matches_brute_force(spark, texts, [(1, "old")], k=50)
    assert [doc_id for _, _, doc_id, _ in sorted(hits)] == sorted(ids)[:50]


@pytest.fixture
def reported(monkeypatch):
    """Reduce the wave size and record the number of rows emitted by each wave's tasks."""
    monkeypatch.setattr(lexical_search, "_FIRST_WAVE_FILES_PER_CORE", 1)
    monkeypatch.setattr(lexical_search, "_WAVE_GROWTH", 2)
    row_counts = []
    original_task_leaders = lexical_search._task_leaders

    def spy_task_leaders(*args):
        row_counts.append(original_task_leaders(*args).count())
        return original_task_leaders(*args)

    monkeypatch.setattr(lexical_search, "_task_leaders", spy_task_leaders)
    return row_counts


def test_preserves_ties_and_duplicate_rows_across_waves(spark, reported):
    texts, items = generate_small_vocabulary_corpus(300, 12)
    assert assert_matches_brute_force(
        spark, texts + texts[:100], [*items, (None, items[0][1])], tasks=12
    )
    assert len(reported) == 3


def test_later_waves_emit_only_rows_that_enter_top_k(spark, reported, monkeypatch):
    wave_filters = "doc_id BETWEEN 2 AND 99", "doc_id >= 100", "doc_id < 2"
    monkeypatch.setattr(
        lexical_search, "_waves", lambda counts_df: map(counts_df.where, wave_filters)
    )
    texts = [(doc_id, "same old text") for doc_id in range(600)] + [(-1, "other")] * 600
    assert assert_matches_brute_force(spark, texts, [(1, "old")], tasks=1)
    assert reported == [5, 0, 2]


@pytest.mark.usefixtures("reported")
def test_each_wave_scans_only_its_own_files(spark, tmp_path):
    spark.range(16, numPartitions=16).write.mode("append").parquet(str(tmp_path))
    waves = list(lexical_search._waves(spark.read.parquet(str(tmp_path))))
    ids_by_wave = [[row.id for row in wave.collect()] for wave in waves]
    assert sorted(sum(ids_by_wave, [])) == list(range(16))
    for wave, ids in zip(waves, ids_by_wave, strict=True):
        scan = wave._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numFiles").value() == len(ids)


def test_term_in_every_document_has_zero_idf(spark):
    assert not assert_matches_brute_force(
        spark, [(doc_id, "everywhere") for doc_id in range(600)], [(1, "everywhere")]
    )


def test_sums_are_exact_beyond_double_precision():
    weight, counts = 1_000_000_001, range(1, 4001)
    all_terms = pa.array([range(4000)], pa.list_(pa.int32()))
    (tile,) = lexical_search._build_item_tiles(all_terms, np.full(4000, weight))
    document = {
        "doc_id": [1],
        "damping": [3],
        "terms": all_terms,
        "counts": [list(counts)],
    }
    score = lexical_search._ImpactTile(pa.record_batch(document)).scores(tile).item()
    assert (
        score == sum(weight * (10**9 * tf // (1000 * tf + 3)) for tf in counts) > 2**53
    )


def test_handles_edge_case_documents_and_queries(spark):
    long_text = random_text(random.Random(3), 60_000)
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text + " Needle"),
        (None, "one needle"),
        (3, "one"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "NEEDLE"),
        (30, "don_t"),
        (30, "東京 one"),
        (31, long_text),
    ]
    hits = assert_matches_brute_force(spark, texts, items)
    assert [doc_id for item_id, _, doc_id, _ in hits if item_id is None] == [20]
    assert [doc_id for item_id, _, doc_id, _ in hits if item_id == 3] == [3, 3]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([], [])]
)
def test_empty_input_returns_no_rows(spark, texts, items):
    assert not assert_matches_brute_force(spark, texts, items)


def test_does_not_shuffle_text_or_postings(spark, sample_dir, plans_run):
    queries.benchmark_matches(spark, sample_dir)
    shuffled_columns = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "\n".join(plans_run())
    )
    assert shuffled_columns and not any(
        re.search(r"\b(text|counts)#", columns) for columns in shuffled_columns
    )
