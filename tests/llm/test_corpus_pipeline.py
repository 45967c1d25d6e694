"""Test the pipeline stages end to end on sample documents with injected edge cases."""

import random
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dialwright.sources.workspace import materialize
from tests.compare import connect_duckdb
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df_with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
COPY, NEAR_COPY, JUNK, FIRST_ODD = range(10**9, 10**9 + 4)


@pytest.fixture(scope="module")
def clean_rows(sample_dir):
    """Return high-quality documents that each have a unique prefix and a unique suffix."""
    sql = """
    SELECT doc_id, text, lang, source, n_chars FROM documents JOIN labels USING (doc_id)
    WHERE quality = 1 AND n_chars > 1000
    QUALIFY count(*) OVER (PARTITION BY left(text, 20)) = 1
        AND count(*) OVER (PARTITION BY right(text, 20)) = 1
    ORDER BY doc_id
    """
    return connect_duckdb(sample_dir).sql(sql).fetchall()


@pytest.fixture(scope="module")
def tables(spark, sample_dir, clean_rows):
    """Return the pipeline input and each stage's output as Arrow tables."""
    text = clean_rows[0][1]
    # Synthetic low-quality text.
    junk = "".join(random.Random(1).choices("#$%&*{}|0123456789 ", k=2000))
    injected_rows = enumerate(
        [text, f"{text} and so on", junk, *EDGE_CASE_TEXTS, text * 200], COPY
    )
    rows = [
        *clean_rows,
        clean_rows[1],
        *((*row, None, None, None) for row in injected_rows),
        [None] * 5,
    ]
    stage_dfs = [create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir), name))
    return [df.toArrow() for df in stage_dfs]


def ids(table):
    return Counter(table["doc_id"].to_pylist())


def test_all_stages_except_last_preserve_columns(tables):
    assert all(table.column_names == tables[0].column_names for table in tables[:-1])


def test_quality_filter_drops_junk_and_keeps_clean_documents(tables, clean_rows):
    retained_ids = ids(tables[1])
    assert JUNK not in retained_ids
    assert sum(row[0] in retained_ids for row in clean_rows) >= 0.98 * len(clean_rows)


def test_deduplication_removes_only_duplicates(tables, clean_rows):
    removed_ids = ids(tables[1]) - ids(tables[2])
    repeated_text_id = FIRST_ODD + len(EDGE_CASE_TEXTS)
    assert removed_ids == Counter([COPY, NEAR_COPY, repeated_text_id, clean_rows[1][0]])


def test_mixing_resamples_documents_and_preserves_corpus_size(tables):
    def count_words(table):
        return sum(len((text or "").split()) for text in table["text"].to_pylist())

    assert ids(tables[3]).keys() < ids(tables[2]).keys()
    assert 2 <= max(ids(tables[3]).values()) <= 3
    assert count_words(tables[3]) == pytest.approx(count_words(tables[2]), rel=0.15)


def test_encodes_every_mixed_row_losslessly(tables, vocabulary):
    mixed, encoded = (table.sort_by("doc_id") for table in tables[3:])
    decoded = vocabulary.decode(encoded["ids"].combine_chunks()).to_pylist()
    assert decoded == [(text or "").encode() for text in mixed["text"].to_pylist()]


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    shutil.copy(f"{sample_dir}/labels.parquet", tmp_path)
    empty_table = pq.read_schema(f"{sample_dir}/documents.parquet").empty_table()
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (["doc_id", "n_tokens", "ids"], 0)
