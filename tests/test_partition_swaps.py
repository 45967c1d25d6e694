"""Test that partition overwrites are atomic and retain every previous version."""

from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql.functions import expr, lit

from dialwright.cli import main
from dialwright.jobs.compensation import generate_commission_statements
from dialwright.jobs.reruns import write_rerun_changes
from dialwright.queries import reruns, reruns_sql
from dialwright.sources import files
from dialwright.sources.schemas import SALES_LOG
from dialwright.sources.sinks import read_stored_table, replace_partitions
from dialwright.sources.staging import restore_previous_version
from tests.compare import assert_matches_sql, connect_duckdb
from tests.tables import create_df, write_export

SCHEMA = "day string, value int"


def store(spark, table_path, **values_by_day):
    replace_partitions(
        create_df(spark, SCHEMA, values_by_day.items()).coalesce(1),
        str(table_path),
        "day",
    )


def read_stored_rows(spark, table_path):
    return sorted(
        map(tuple, read_stored_table(spark, str(table_path), SCHEMA).collect())
    )


def test_overwritten_partition_can_be_diffed_and_restored(spark, tmp_path):
    table_path = tmp_path / "table"
    store(spark, table_path, a=1, b=1)
    store(spark, table_path, b=2, c=2)
    assert read_stored_rows(spark, table_path) == [("a", 1), ("b", 2), ("c", 2)]
    changes_df = write_rerun_changes(
        spark, f"{table_path}/day=b", ["value"], f"{tmp_path}/changes"
    )
    assert sorted(row[:2] for row in changes_df.collect()) == [
        (1, "removed"),
        (2, "added"),
    ]
    restore_previous_version(spark, f"{table_path}/day=b")
    assert read_stored_rows(spark, table_path) == [("a", 1), ("b", 1), ("c", 2)]


def test_failed_overwrite_preserves_partitions_and_cleans_up_staging(spark, tmp_path):
    store(spark, tmp_path, a=1, b=1)
    failing_df = spark.range(1).select(
        lit("a").alias("day"), expr("1 div id").alias("value")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace_partitions(failing_df, str(tmp_path), "day")
    assert read_stored_rows(spark, tmp_path) == [("a", 1), ("b", 1)]

    (tmp_path / "day=b" / "notes.txt").write_text("kept by hand")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError, match="notes.txt"):
        store(spark, tmp_path, a=2, b=2)
    assert set(tmp_path.rglob("*")) == paths_before and not list(
        tmp_path.glob("._incoming/*")
    )


@pytest.mark.parametrize("renames", range(5))
def test_overwrite_is_fully_applied_after_crash_at_any_rename(
    spark, tmp_path, monkeypatch, renames
):
    store(spark, tmp_path, a=1, b=1)
    original_rename = files.rename
    call_counter = count()

    def rename_or_crash(*args):
        if next(call_counter) >= renames:
            raise SystemExit
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(files, "rename", rename_or_crash)
        store(spark, tmp_path, a=2, b=2, c=2)
    assert read_stored_rows(spark, tmp_path) == [("a", 2), ("b", 2), ("c", 2)]

    store(spark, tmp_path, b=3)
    parquet_df = spark.read.parquet(str(tmp_path)).select("day", "value")
    assert sorted(map(tuple, parquet_df.collect())) == [("a", 2), ("b", 3), ("c", 2)]


def test_adjustments_track_added_removed_and_restored_reps(spark, tmp_path):
    (plan_path := tmp_path / "plan.json").write_text("{}")
    base_sale = {
        "call_date": "2026-02-03",
        "territory": "North",
        "revenue_type": "Retention",
    }
    for revenues in (
        {"Ann": 1000, "Bo": 500},
        {"Ann": 1000, "Cy": 250},
        {"Ann": 750, "Bo": 500},
    ):
        sales = [
            base_sale | {"rep_name": rep, "revenue": Decimal(amount)}
            for rep, amount in revenues.items()
        ]
        log_path = write_export(tmp_path, SALES_LOG, sales)
        generate_commission_statements(
            spark, log_path, str(plan_path), "2026-02", f"{tmp_path}/pay"
        )
    path_args = ["--statements", f"{tmp_path}/pay", "--output", f"{tmp_path}/booked"]
    main(["adjustments", *path_args, "--period", "2026-02"])
    adjustments_df = spark.read.parquet(f"{tmp_path}/booked").select(
        "rep_name", "version", "adjustment"
    )
    assert sorted(map(tuple, adjustments_df.collect())) == [
        ("Ann", 1, 48),
        ("Ann", 3, -12),
        ("Bo", 1, 24),
        ("Bo", 2, -24),
        ("Bo", 3, 24),
        ("Cy", 2, 12),
        ("Cy", 3, -12),
    ]


@pytest.mark.parametrize("has_sales", [True, False])
def test_adjustments_match_reference_sql(spark, data_root, empty_dir, has_sales):
    data_dir = f"{data_root}/sf0.001" if has_sales else empty_dir
    adjustments_df = reruns.commission_adjustments(spark, data_dir)
    assert adjustments_df.isEmpty() != has_sales
    assert_matches_sql(
        adjustments_df, reruns_sql.COMMISSION_ADJUSTMENTS, connect_duckdb(data_dir)
    )
