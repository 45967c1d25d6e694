"""Tests for how often CSV exports are parsed and shuffled. All test data is synthetic."""

import csv
from datetime import date

import pytest

from dialwright.jobs.daily_run import DailyOptions, run_daily_operations
from dialwright.operators.skew import BROADCAST_SETTING
from dialwright.sources.csv_files import MalformedExportError
from dialwright.sources.exports import read_export
from dialwright.sources.schemas import ACCOUNTS
from tests.tables import values


@pytest.fixture
def small_broadcasts(spark):
    spark.conf.set(BROADCAST_SETTING, "100")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset(BROADCAST_SETTING)


@pytest.mark.usefixtures("small_broadcasts")
def test_many_multiline_records_avoid_sort_merge_join_of_all_lines(
    spark, tmp_path, split_bytes, plans_run
):
    split_bytes(50_000)
    notes = ["two\nlines" if i % 7 == 0 else "one line" for i in range(9000)]
    notes[3000] = "a long note\n" * 9000
    records = [(i, "Acme", "East", note) for i, note in enumerate(notes, 1)]
    with (tmp_path / "accounts.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [("Account_ID", "Account_Name", "Territory", "Notes"), *records]
        )
    df = read_export(spark, str(tmp_path), ACCOUNTS)
    assert values(df, *df.columns) == [(record[0], *record) for record in records]
    assert not any("SortMergeJoin LeftOuter" in plan for plan in plans_run())


def test_rejects_unquoted_lf_in_file_with_cr_line_endings(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(
        b"Account_ID,Account_Name,Territory\r1,Ac\nme,East\r"
    )
    with pytest.raises(MalformedExportError, match="old.csv: a record"):
        read_export(spark, str(tmp_path), ACCOUNTS)


def test_daily_run_parses_sales_log_once(spark, tmp_path, plans_run):
    day, period = date(2026, 3, 4), "2026-03"
    header = "Date,Rep_Name,Territory,Outcome,Revenue_Type,Revenue\n"
    (tmp_path / "sales_log.csv").write_text(
        header + f"{day},Ana,East,Converted,Retention,1000\n"
    )
    (tmp_path / "plan.json").write_text("{}")
    for completed_step in (
        "account_master",
        "quality_report",
        "ranked_accounts",
        "call_sheet",
    ):
        receipt_dir = tmp_path / f"out/receipts/{day}_{period}/{completed_step}"
        receipt_dir.mkdir(parents=True)
        (receipt_dir / "_FINISHED").touch()
    options = DailyOptions(plan_path=f"{tmp_path}/plan.json")
    receipts_df = run_daily_operations(
        spark, str(tmp_path), f"{tmp_path}/out", day, period, options
    )
    assert values(receipts_df, *receipts_df.columns) == [
        ("compensation_statement", 1, 48),
        ("daily_report", 1, 1000),
    ]
    assert (
        sum("sales_log.csv" in plan and "split(" in plan for plan in plans_run()) == 1
    )
