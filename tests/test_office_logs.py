"""Tests for importing office exports. All records, valid or malformed, are synthetic."""

import shutil
from datetime import date, datetime

import pytest

from dialwright.cli import main
from dialwright.jobs.accounts import AccountExports, build_master
from dialwright.jobs.compensation import generate_commission_statements
from dialwright.jobs.office_logs import OFFICE_FORMATS, ImportedLogs, import_office_logs
from dialwright.jobs.reports import build_daily_report
from dialwright.sources.csv_files import MalformedExportError
from dialwright.sources.schemas import ACCOUNTS
from tests.tables import values, write_export

ISO, MONTH_FIRST, DAY_FIRST, DOTTED = OFFICE_FORMATS
CALLS_HEADER = "Date,Rep_Name,Territory,Outcome,Revenue_Type,Revenue,Account_ID"
ACTIVITIES_HEADER = "Activity_ID,Account_ID,Activity_Type,Activity_Date,Subject"
SALE_FIELDS = "East,Converted,Retention,1000"
EXPORTS = {
    "boston/sales_log.csv": [
        CALLS_HEADER,
        f"03/04/2026 14:30,Ana,{SALE_FIELDS},1",
        f"TBD,Ana,{SALE_FIELDS},1",
    ],
    "boston/activities.csv": [ACTIVITIES_HEADER],
    "leeds/sales_log.csv": [
        f"{CALLS_HEADER},Office",
        *[f"03/04/2026 09:00,Ben,{SALE_FIELDS},A2,Annex"] * 2,
        f"31/03/2026 09:00,Ben,{SALE_FIELDS},A2,Annex",
        f"2026-03-04 09:00:00,Ben,{SALE_FIELDS},A2,Annex",
    ],
    "leeds/activities.csv": [
        ACTIVITIES_HEADER,
        '1,1,Call,04.03.2026 10:11:12,5" pipe',
        '2,1,Email,NA,"two\nlines"',
    ],
}


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    """Return a directory with the exports under ``in`` and the imported logs under ``out``."""
    base_dir = tmp_path_factory.mktemp("offices")
    for name, lines in EXPORTS.items():
        (base_dir / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / "in" / name).write_text("\n".join([*lines, ""]))
    import_office_logs(spark, f"{base_dir}/in", f"{base_dir}/out")
    return base_dir


def test_detects_date_format_per_export(spark, imported):
    logs = ImportedLogs.stored_in(spark, f"{imported}/out")
    assert values(logs.report, *logs.report.columns) == [
        ("activities", "boston", ISO, True, 0, 0),
        ("activities", "leeds", DOTTED, False, 2, 0),
        ("sales_log", "boston", MONTH_FIRST, True, 2, 1),
        ("sales_log", "leeds", DAY_FIRST, False, 4, 1),
    ]
    assert values(
        logs.sales_log, "office", "src_order", "call_date", "export_office"
    ) == [
        ("boston", 1, datetime(2026, 3, 4, 14, 30), None),
        ("boston", 2, None, None),
        ("leeds", 1, datetime(2026, 4, 3, 9), "Annex"),
        ("leeds", 2, datetime(2026, 4, 3, 9), "Annex"),
        ("leeds", 3, datetime(2026, 3, 31, 9), "Annex"),
        ("leeds", 4, None, "Annex"),
    ]
    activities_df = logs.events().filter("dataset = 'activities'")
    assert values(
        activities_df, "record_id", "account_id", "event_time", "subject"
    ) == [
        (1, "1", datetime(2026, 3, 4, 10, 11, 12), '5" pipe'),
        (2, "1", None, "two\nlines"),
    ]


def test_downstream_jobs_read_imported_logs(spark, imported, tmp_path):
    log_path, activities_path = (
        f"{imported}/out/{name}.parquet" for name in ("sales_log", "activities")
    )
    assert (
        build_daily_report(spark, log_path, date(2026, 4, 3)).first().total_calls == 2
    )
    (tmp_path / "plan.json").write_text("{}")
    run = generate_commission_statements(
        spark, log_path, f"{tmp_path}/plan.json", "2026-03", f"{tmp_path}/pay"
    )
    assert run.total_commission == 2 * 48
    accounts_path = write_export(tmp_path, ACCOUNTS, [{"account_id": 1}])
    exports = AccountExports(accounts_path, activities=activities_path)
    account = build_master(spark, exports, f"{tmp_path}/master").master.first()
    assert (account.emails, account.last_contact) == (
        1,
        datetime(2026, 3, 4, 10, 11, 12),
    )


@pytest.mark.parametrize("damage", [b'3,1,Call,,"cut\noff', b"3,1,Call,,Caf\xe9"])
def test_malformed_export_leaves_output_unchanged(spark, imported, tmp_path, damage):
    base_dir = shutil.copytree(imported, tmp_path / "copy")
    (base_dir / "in/boston/sales_log.csv").write_text(CALLS_HEADER)
    with (base_dir / "in/leeds/activities.csv").open("ab") as export_file:
        export_file.write(damage)
    sizes_before = {
        path: path.stat().st_size for path in base_dir.rglob("*") if path.is_file()
    }
    with pytest.raises(MalformedExportError, match="leeds/activities.csv"):
        import_office_logs(spark, f"{base_dir}/in", f"{base_dir}/out")
    assert sizes_before == {
        path: path.stat().st_size for path in base_dir.rglob("*") if path.is_file()
    }


def test_import_requires_both_exports_and_overwrites_logs_even_if_empty(
    spark, imported, tmp_path
):
    output_dir = shutil.copytree(imported / "out", tmp_path / "out")
    (tmp_path / "in/york").mkdir(parents=True)
    (tmp_path / "in/york/sales_log.csv").write_text(CALLS_HEADER)
    with pytest.raises(FileNotFoundError, match="activities export is missing"):
        import_office_logs(spark, f"{tmp_path}/in", str(output_dir))
    (tmp_path / "in/york/activities.csv").write_text(ACTIVITIES_HEADER)
    main(["import-offices", "--exports", f"{tmp_path}/in", "--output", str(output_dir)])
    assert ImportedLogs.stored_in(spark, str(output_dir)).events().count() == 0


def test_splits_log_once_and_parses_dates_without_regexp_replace(
    spark, imported, tmp_path, plans_run
):
    shutil.copytree(imported / "in/boston", tmp_path / "in/boston")
    logs = import_office_logs(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert values(logs.sales_log, "call_date") == [None, datetime(2026, 3, 4, 14, 30)]
    plans = plans_run()
    assert sum("split(" in plan and "sales_log.csv" in plan for plan in plans) == 1
    assert not any("regexp_replace" in plan for plan in plans)
