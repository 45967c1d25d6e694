"""Test rerun diffs against row counts computed in plain Python."""

import random
from collections import Counter

import pytest

from dialwright.cli import main
from dialwright.jobs.reruns import write_rerun_changes
from dialwright.operators.changes import diff_by_key
from dialwright.queries import reruns, reruns_sql
from dialwright.sources.sinks import write_table
from tests.compare import assert_matches_sql, connect_duckdb
from tests.tables import create_df


def test_diff_handles_random_rows_with_null_and_duplicate_keys(spark):
    rng, keys = random.Random(1), [None, *range(60)]
    old_rows, new_rows = (
        [(rng.choice(keys), *rng.choices("xy", k=2)) for _ in range(90)] for _ in "ab"
    )
    expected = []
    for key in keys:
        removed, added = (
            sorted(
                row[1:]
                for row in (Counter(left) - Counter(right)).elements()
                if row[0] == key
            )
            for left, right in ((old_rows, new_rows), (new_rows, old_rows))
        )
        counts = len(removed), len(added)
        if removed and added:
            cells = zip(("a", "b.c"), removed[0], added[0], strict=True)
            expected += [
                (key, "changed", *cell, *counts) for cell in cells if cell[1] != cell[2]
            ]
        elif removed or added:
            expected.append(
                (key, "added" if added else "removed", None, None, None, *counts)
            )
    version_dfs = (
        create_df(spark, "id int, a string, b string", rows)
        for rows in (old_rows, new_rows)
    )
    diff_df = diff_by_key(*(df.toDF("id", "a", "b.c") for df in version_dfs), ["id"])
    assert Counter(map(tuple, diff_df.collect())) == Counter(expected)


def test_diff_handles_column_and_key_type_changes(spark):
    old_df = create_df(
        spark, "id bigint, size double, note string", [(1, 2.5, None), (2, None, None)]
    )
    new_df = create_df(
        spark, "id string, note string", [("1", ""), ("2", None), ("A3", None)]
    )
    assert {row[:5] for row in diff_by_key(old_df, new_df, ["id"]).collect()} == {
        ("1", "changed", "size", "2.5", None),
        ("1", "changed", "note", None, ""),
        ("A3", "added", None, None, None),
    }


def test_diffs_output_against_previous_version(spark, tmp_path):
    table_path = f"{tmp_path}/out"
    changes_path = f"{tmp_path}/changes"
    write_table(spark.range(9), table_path)
    with pytest.raises(FileNotFoundError, match="no earlier output"):
        write_rerun_changes(spark, table_path, ["id"], changes_path)
    for start_id in (0, 1):
        write_table(spark.range(start_id, start_id + 2), table_path)
    main(["changes", "--of", table_path, "--key", "id", "--output", changes_path])
    assert sorted(row[:2] for row in spark.read.parquet(changes_path).collect()) == [
        (0, "removed"),
        (2, "added"),
    ]


def test_master_rerun_changes_match_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    changes_df = reruns.master_rerun_changes(spark, data_dir)
    assert not changes_df.isEmpty()
    assert_matches_sql(
        changes_df, reruns_sql.MASTER_RERUN_CHANGES, connect_duckdb(data_dir)
    )
