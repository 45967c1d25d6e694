"""Test pairing each document with its successor against an in-memory sort."""

from collections import Counter

import pytest

from dialwright.llm import queries, queries_sql
from dialwright.llm.batches import select_id_and_text
from dialwright.llm.successors import with_next_row
from tests.compare import assert_matches_sql, connect_duckdb
from tests.llm.corpus import create_documents_df


def test_sample_documents_match_sql(spark, sample_dir):
    documents_df = select_id_and_text(
        queries.read_corpus_table(spark, sample_dir, "documents")
    )
    assert_matches_sql(
        with_next_row(documents_df, ["text"]),
        queries_sql.NEXT_TEXTS,
        connect_duckdb(sample_dir),
    )


@pytest.mark.parametrize("count", [0, 1, 300])
def test_null_and_duplicate_ids_each_get_one_successor(spark, count):
    rows = [(i // 3 if i % 50 else None, str(i // 2)) for i in range(count)]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    expected = Counter(
        (*row, sorted_rows[(i + 1) % count][1]) for i, row in enumerate(sorted_rows)
    )
    assert (
        Counter(
            map(
                tuple,
                with_next_row(create_documents_df(spark, rows), ["text"]).collect(),
            )
        )
        == expected
    )
