"""Test batch job outputs, reporting, input validation, reruns and failure recovery."""

import json
import shutil
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from dialwright.cli import main
from dialwright.jobs import accounts, reports
from dialwright.jobs.account_merge import REFERRING_EXPORTS, merge_duplicate_accounts
from dialwright.jobs.accounts import AccountExports
from dialwright.jobs.call_sheets import archive_call_sheets, make_call_sheet
from dialwright.jobs.compensation import (
    ReconciliationError,
    reconcile_payroll,
    generate_commission_statements,
)
from dialwright.jobs.daily_run import run_daily_operations
from dialwright.jobs.leads import rank_accounts, rank_leads
from dialwright.queries import (
    accounts_sql,
    compensation_sql,
    operations_sql,
    quality_sql,
)
from dialwright.queries.parameters import AS_OF, PAY_PERIOD, TODAY
from dialwright.sources import sinks
from dialwright.sources.commission_plans import PlanError
from dialwright.sources.exports import CsvOptions
from dialwright.sources.incremental import KeyedTable
from dialwright.sources.schemas import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    ACTIVITIES,
    PROSPECTS,
    SALES_LOG,
)
from dialwright.sources.settings import SheetSettings
from tests.compare import assert_matches_sql, connect_duckdb
from tests.tables import read_csv_records, count_scans, values, write_export

EAST_COMP_RULE = {
    "retention_weight": 0.6,
    "acquisition_weight": 0.4,
    "retention_goal": 50000,
    "acquisition_goal": 0,
    "base_rate": 0.1,
}
SALES_CSV = """\
Date,Rep_Name,Territory,Revenue_Type,Revenue
2026-02-03,Ana,East,Retention,48000
2026-02-28 23:59:59,Ana,East,Acquisition,25000
2026-02-10,Ana,South,Retention,0.10
2026-02-10,Ana,South,Acquisition,0.10
2026-02-11,Ben,South,Retention,100000
2026-03-01,Ben,East,Retention,1000
"""


def write_text_file(path, text):
    path.write_text(text)
    return str(path)


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_builds_master_from_csv_and_ranks_leads(spark, tmp_path):
    exports = AccountExports(
        write_text_file(
            tmp_path / "accounts.csv",
            "Account_ID,Account_Name,Territory,Revenue_Potential,Created_Date,Own.Field\n"
            'A1,First,East,5000.9,someday," kept, as is "\n'
            "A1,Second,East,1,,\n"
            "A2,Other,West,6000,,\n",
        ),
        write_text_file(
            tmp_path / "c.csv",
            "Contact_ID,Account_ID,Full_Name\n9,A1,Nine\n10,A1,Ten\n",
        ),
        csv=CsvOptions(text_ids=True),
    )
    result = accounts.build_master(spark, exports, f"{tmp_path}/master")
    assert "total_interactions" not in result.master.columns
    assert values(
        result.master, "account_name", "`Own.Field`", "full_name", "phone"
    ) == [
        ("First", " kept, as is ", "Ten", None),
        ("Other", None, None, None),
    ]
    assert {
        (row.issue, row.column_name, row.affected_rows) for row in result.findings
    } == {
        ("duplicate", "account_id", 1),
        ("invalid_date", "created_date", 1),
    }

    ranking = rank_leads(spark, f"{tmp_path}/master", f"{tmp_path}/ranked", AS_OF)
    assert values(ranking.ranked, "account_name", "fit_score") == [
        ("First", 5.0),
        ("Other", 6.0),
    ]
    assert [lead.lead_name for lead in ranking.top_ten] == ["Other", "First"]


def test_master_prefixes_account_column_that_collides_with_contact_column(
    spark, tmp_path
):
    exports = AccountExports(
        write_text_file(
            tmp_path / "a.csv",
            "Account_ID,Account_Name,Territory,Phone\n1,A,,desk\nB2,B,,",
        ),
        write_text_file(
            tmp_path / "c.csv",
            "Contact_ID,Account_ID,Full_Name,Phone\n5,1,Ana,mobile\n",
        ),
    )
    master_df = accounts.build_master(spark, exports, f"{tmp_path}/master").master
    phones = values(master_df, "account_id", "account_phone", "phone")
    assert phones == [("1", "desk", "mobile"), ("B2", None, None)]


def test_master_and_findings_scan_activities_once(
    spark, tmp_path, awkward_dir, plans_run
):
    result = accounts.build_master(
        spark, AccountExports.in_folder(awkward_dir), str(tmp_path)
    )
    assert count_scans(plans_run(), "activity_date") == 1
    expected = connect_duckdb(awkward_dir).sql(quality_sql.QUALITY_FINDINGS).fetchall()
    assert sorted(result.findings) == sorted(expected)


@pytest.mark.parametrize(("fill_counts", "engagement"), [(False, 8.0), (True, 5.0)])
def test_staged_and_direct_ranking_both_use_account_scoring_columns(
    spark, tmp_path, fill_counts, engagement
):
    header = "Account_ID,Account_Name,Territory,Last_Contact,Total_Interactions"
    path = write_text_file(tmp_path / "a.csv", f"{header}\n1,Acme,East,{TODAY},\n")
    exports = AccountExports(path, fill_counts=fill_counts)
    accounts.build_master(spark, exports, f"{tmp_path}/master")
    staged_df = rank_leads(
        spark, f"{tmp_path}/master", f"{tmp_path}/steps", AS_OF
    ).ranked
    direct_df = rank_accounts(spark, exports, f"{tmp_path}/once", AS_OF)
    assert staged_df.collect() == direct_df.collect()
    assert values(direct_df, "engagement_score") == [engagement]


def test_account_merge_remaps_ids_and_preserves_other_columns(
    spark, tmp_path, awkward_dir
):
    merge_duplicate_accounts(spark, awkward_dir, str(tmp_path))
    conn = connect_duckdb(awkward_dir)
    clusters_sql = accounts_sql.DUPLICATE_CLUSTERS
    survivors_df = spark.read.parquet(f"{tmp_path}/survivors.parquet")
    assert survivors_df.filter("account_id != survivor_id").count()
    sql = f"SELECT account_id, cluster_id AS survivor_id FROM ({clusters_sql})"
    assert_matches_sql(survivors_df, sql, conn)
    for export in REFERRING_EXPORTS:
        sql = f"""
        SELECT t.* REPLACE (coalesce(cluster_id, t.account_id) AS account_id)
        FROM {export.name} t LEFT JOIN ({clusters_sql}) USING (account_id)
        """
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{export.name}.parquet"), sql, conn
        )


def test_ranked_leads_are_written_in_rank_order_with_input_columns(
    spark, tmp_path, data_root
):
    result = rank_leads(
        spark, f"{data_root}/sf0.001/prospects.parquet", str(tmp_path), AS_OF
    )
    records = read_csv_records(tmp_path)
    order = [(int(row["priority_rank"]), int(row["src_order"])) for row in records]
    assert order == sorted(order) and len(order) == result.leads
    assert list(records[0])[: len(PROSPECTS.columns)] == list(PROSPECTS.columns)
    assert [(lead.priority_rank, lead.src_order) for lead in result.top_ten] == order[
        :10
    ]


@pytest.mark.usefixtures("everything_is_large")
def test_call_sheet_is_sorted_and_rerun_overwrites_date_partition(
    spark, tmp_path, data_root
):
    def write_sheet(day, capacity):
        path = f"{data_root}/sf0.001/prospects.parquet"
        settings = SheetSettings(default_capacity=capacity)
        return make_call_sheet(
            spark, path, str(tmp_path), date(2026, 3, day), AS_OF, settings
        )

    first_run = write_sheet(17, 25)
    _ = write_sheet(18, 25)
    rerun = write_sheet(18, 1)
    records = read_csv_records(tmp_path / "sheets/run_date=2026-03-17")
    order = [
        (row["tier"], -float(row["combined_score"]), int(row["src_order"]))
        for row in records
    ]
    assert order == sorted(order)
    assert len(order) == first_run.total == sum(values(first_run.per_rep, "calls"))
    assert (
        len(read_csv_records(tmp_path / "sheets/run_date=2026-03-18"))
        == rerun.per_rep.count()
    )


def test_empty_rerun_clears_only_its_archive_partition(spark, tmp_path):
    archive = f"{tmp_path}/archive"
    days = [date(2026, 3, 16), date(2026, 3, 17)]
    prospects_path = write_export(tmp_path, PROSPECTS, [{"rep_name": "Ana"}])
    archive_call_sheets(spark, prospects_path, archive, days)
    sheets_df = archive_call_sheets(
        spark, write_export(tmp_path, PROSPECTS, []), archive, days[:1]
    )
    assert values(sheets_df, "run_date") == days[1:]


def test_commission_statements_are_calculated_and_partitioned_by_period(
    spark, tmp_path, caplog
):
    log_path = write_text_file(tmp_path / "log.csv", SALES_CSV)
    plan_path = write_text_file(
        tmp_path / "plan.json",
        json.dumps({"territories": {"East": EAST_COMP_RULE}}, indent=1),
    )
    output = tmp_path / "statements"

    assert (
        generate_commission_statements(
            spark, log_path, plan_path, "2025-01", str(output)
        ).statements.count()
        == 0
    )
    assert not output.exists() and "2025-01: no sales to pay" in caplog.text

    result = generate_commission_statements(
        spark, log_path, plan_path, "2026-02", str(output)
    )
    assert result.total_commission == Decimal("8680.01")
    assert values(result.fallback_territories, "territory") == ["South"]
    assert "South" in caplog.text
    table = pq.read_table(output / "period=2026-02").drop_columns(
        ["acquisition_revenue"]
    )
    assert [tuple(row.values()) for row in table.to_pylist()] == [
        ("Ben", "South", 100000, 4800.0, 0.0, 4800.0, 200.0, 0.0),
        ("Ana", "East", 48000, 2880.0, 1000.0, 3880.0, 96.0, 0.0),
        ("Ana", "South", Decimal("0.10"), 0.0, 0.0, 0.01, 0.0, 0.0),
    ]

    february_mtimes = get_part_file_mtimes(output)
    statements_df = generate_commission_statements(
        spark, log_path, plan_path, "2026-03", str(output)
    ).statements
    assert values(statements_df, "period") == ["2026-02"] * 3 + ["2026-03"]
    assert february_mtimes.items() <= get_part_file_mtimes(output).items()


@pytest.mark.parametrize(
    ("plan", "complaint"),
    [
        (None, "missing"),
        ("{oops", "not readable"),
        (
            json.dumps(
                {"territories": {"East": {**EAST_COMP_RULE, "base_rate": None}}}
            ),
            "weight for: East",
        ),
    ],
)
def test_invalid_commission_plan_raises_and_writes_no_output(
    spark, tmp_path, plan, complaint
):
    log_path = write_text_file(tmp_path / "log.csv", SALES_CSV)
    plan_path = tmp_path / "plan.json"
    if plan:
        plan_path.write_text(plan)
    with pytest.raises(PlanError, match=complaint):
        generate_commission_statements(
            spark, log_path, str(plan_path), "2026-02", f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_reports_all_fallback_territories(spark, tmp_path, caplog):
    territories = sorted(f"T{number}" for number in range(150))
    calls = [
        dict(call_date="2026-02-03", rep_name="Ana", territory=name)
        for name in territories
    ]
    log_path = write_export(tmp_path, SALES_LOG, calls * 2)
    plan_path = write_text_file(tmp_path / "p.json", "{}")
    result = generate_commission_statements(
        spark, log_path, plan_path, "2026-02", f"{tmp_path}/out"
    )
    assert values(result.fallback_territories, "territory") == territories
    assert "150 territories" in caplog.text


@pytest.mark.usefixtures("everything_is_large")
def test_reconciliation_writes_sales_not_paid_exactly_once(
    spark, tmp_path, awkward_dir
):
    inputs = (f"{awkward_dir}/{name}.parquet" for name in ("sales_log", "comp_plans"))
    reconcile_payroll(spark, *inputs, str(tmp_path))
    actual_df = spark.read.parquet(f"{tmp_path}/exceptions")
    assert_matches_sql(
        actual_df, compensation_sql.PAYROLL_EXCEPTIONS, connect_duckdb(awkward_dir)
    )


def test_reconciliation_fails_when_period_has_no_statements(spark, tmp_path):
    inputs = write_text_file(tmp_path / "log.csv", SALES_CSV), write_text_file(
        tmp_path / "plan.json", "{}"
    )
    generate_commission_statements(spark, *inputs, "2026-02", f"{tmp_path}/paid")
    with pytest.raises(ReconciliationError, match="2026-03, East: .* 1000.00"):
        reconcile_payroll(
            spark, *inputs, f"{tmp_path}/out", statements_path=f"{tmp_path}/paid"
        )


def test_daily_report_handles_minimal_schema_and_day_without_calls(spark, tmp_path):
    calls = "2026-03-04,Ana,Connected\n2026-03-04,Ana,Converted\n2026-03-04,Ana,\n"
    log_path = write_text_file(tmp_path / "log.csv", f"Date,Rep_Name,Outcome\n{calls}")
    report, empty_report = (
        reports.build_daily_report(spark, log_path, date(2026, 3, day)).first()
        for day in (4, 5)
    )
    assert report[1:] == (3, 1, 0, 1, 0, 33.3, 33.3, [("Ana", 2, 1, 0)], [])
    assert empty_report[1:] == (0, 0, 0, 0, 0, 0.0, 0.0, [], [])


def test_text_report_rerun_overwrites_only_its_date_partitions(spark, tmp_path):
    def make_call(day, **fields):
        return dict(
            call_date=f"2026-03-0{day}", rep_name="Zoë", campaign_type="Fair", **fields
        )

    def read_report(day):
        (part_file,) = (tmp_path / f"texts/report_date=2026-03-0{day}").glob("part-*")
        return part_file.read_text(encoding="utf-8")

    for calls in [make_call(4), make_call(5)], [
        make_call(5, outcome="Converted", revenue=Decimal("-1234.5"))
    ]:
        log_path = write_export(tmp_path, SALES_LOG, calls)
        reports.write_text_reports(spark, log_path, f"{tmp_path}/texts")
    assert "    Fair                      0 calls, 0 conv (0%)\n" in read_report(4)
    assert "  Converted        : 1  (100.0%)\n" in read_report(5)
    assert "  Zoë                     1      1 $-1,234.50\n" in read_report(5)


def test_backfill_resumes_after_failure_and_new_run_loads_late_rows(
    spark, tmp_path, monkeypatch
):
    output = tmp_path / "days"
    original_replace = sinks.replace_partitions

    def backfill(*days):
        calls = [{"call_date": f"2026-03-0{day}", "rep_name": "Ana"} for day in days]
        paths = write_export(tmp_path, SALES_LOG, calls), str(output)
        start, end = date(2026, 3, 1), date(2026, 3, 4)
        totals_df = reports.backfill_daily_reports(
            spark, *paths, start, end, days_per_commit=2
        )
        return [count for _, count in values(totals_df, "report_date", "total_calls")]

    def fail_after_first_commit(*args):
        if output.exists():
            raise InterruptedError
        original_replace(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks, "replace_partitions", fail_after_first_commit)
        backfill(1, 3, 3)
    committed_mtimes = get_part_file_mtimes(output)
    assert backfill(1, 3, 3) == [1, 0, 2, 0]
    assert (
        committed_mtimes
        and committed_mtimes.items() <= get_part_file_mtimes(output).items()
    )
    assert values(spark.read.parquet(f"{output}/report_date=2026-03-03"), "level") == [
        "day",
        "rep",
    ]
    assert backfill(1, 3, 3, 1, 2) == [2, 1, 2, 0]


def test_account_feed_merge_handles_duplicate_and_out_of_order_updates(spark, tmp_path):
    accounts_path = write_export(
        tmp_path, ACCOUNTS, [dict(account_id=n, rep_name="old") for n in (1, 2)]
    )

    def merge_updates(*updates):
        columns = "account_id", "update_id", "is_deleted", "rep_name"
        rows = [
            {**dict(zip(columns, row, strict=True)), "changed_at": AS_OF}
            for row in updates
        ]
        feed_path = write_export(tmp_path, ACCOUNT_UPDATES, rows)
        merged_df = accounts.merge_account_feed(
            spark, accounts_path, feed_path, f"{tmp_path}/table"
        )
        return values(merged_df, "account_id", "rep_name", "merge_action")

    first_batch = (1, 5, True, None), (3, 6, False, "new")
    expected = [(2, "old", "kept"), (3, "new", "inserted")]
    assert merge_updates(*first_batch) == expected
    assert merge_updates(first_batch[1], (1, 4, False, "stale")) == expected
    assert merge_updates((1, 7, False, "back")) == [(1, "back", "updated"), *expected]


def test_activity_loads_are_merged_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    loads = [
        {
            "account_id": 1,
            "activity_id": 1,
            "activity_date": day,
            "loaded_at": datetime(2026, n, 1),
        }
        for n, day in enumerate(["2026-01-01", "2026-02-01", "2025-12-01"], 1)
    ]
    paths = write_export(tmp_path, ACTIVITIES, loads), f"{tmp_path}/summary"
    original_upsert = KeyedTable.upsert

    def fail_on_march_load(table, label, rows):
        if label.startswith("202603"):
            raise InterruptedError
        original_upsert(table, label, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_march_load)
        accounts.merge_activity_loads(spark, *paths)
    for _ in range(2):
        summary = accounts.merge_activity_loads(spark, *paths).first()
        assert summary[:4] == (1, 3, datetime(2026, 2, 1), datetime(2025, 12, 1))


def test_partially_merged_month_is_completed_on_next_run(spark, tmp_path):
    loads = [(1, 3, 1), (2, 3, 1), (1, 3, 20), (1, 4, 2), (1, 2, 9)]
    rows = [
        dict(account_id=n, activity_id=1, loaded_at=datetime(2026, *month_day))
        for n, *month_day in loads
    ]
    for available_rows in (rows[:2], rows):
        path = write_export(tmp_path, ACTIVITIES, available_rows)
        summary_df = accounts.merge_activity_loads(spark, path, f"{tmp_path}/summary")
    assert values(summary_df, "account_id", "total_interactions") == [(1, 4), (2, 1)]
    assert values(
        spark.read.parquet(f"{tmp_path}/summary/version=3"), "account_id"
    ) == [1]


def test_daily_run_stops_on_failure_and_resumes_from_failed_job(
    spark, tmp_path, awkward_dir
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    shutil.copytree(
        awkward_dir, input_dir, ignore=shutil.ignore_patterns("prospects.*")
    )

    def run_pipeline():
        return run_daily_operations(
            spark, str(input_dir), str(output_dir), TODAY, PAY_PERIOD
        )

    with pytest.raises(FileNotFoundError, match="prospects"):
        run_pipeline()
    assert (output_dir / "ranked_accounts").exists() and not (
        output_dir / "daily_report"
    ).exists()
    committed_mtimes = get_part_file_mtimes(output_dir)
    shutil.copy(f"{awkward_dir}/prospects.parquet", input_dir)
    assert_matches_sql(
        run_pipeline(), operations_sql.DAILY_CONTROL_TOTALS, connect_duckdb(awkward_dir)
    )
    assert committed_mtimes.items() <= get_part_file_mtimes(output_dir).items()


@pytest.mark.usefixtures("spark")
def test_cli_builds_call_sheet_from_required_columns_only(tmp_path, capsys):
    path = tmp_path / "prospects.csv"
    command = [
        "call-sheet",
        f"--prospects={path}",
        f"--output={tmp_path}",
        "--as-of=2026-03-04",
    ]
    path.write_text("Prospect_Name,Rep_Name,Territory\nAcme,Ana,East\n")
    with pytest.raises(SystemExit):
        main(command)
    assert "campaign_type, last_contact" in capsys.readouterr().err

    path.write_text(
        ",".join(PROSPECTS.required).title() + "\nAcme,Ana,East,,2026-03-04\n"
    )
    main(command)
    (record,) = read_csv_records(tmp_path / "sheets/run_date=2026-03-04")
    assert (record["combined_score"], record["last_contact"]) == (
        "3.65",
        "2026-03-04 00:00:00",
    )
    assert "phone" not in record


def test_cli_daily_run_reads_csv_with_declared_date_format(spark, tmp_path, capsys):
    sales_csv_prefix = "Date,Rep_Name,Territory,Outcome,Revenue_Type,Revenue\n03/04/2026,Ana,East,,Retention,"
    exports = {
        "accounts": "Account_ID,Account_Name,Territory\nA1,Acme,East\nA1,Again,East\n",
        "contacts": "Contact_ID,Account_ID,Full_Name\n",
        "activities": "Activity_ID,Account_ID,Activity_Type,Activity_Date\n1,A1,Call,03/04/2026\n",
        "prospects": ",".join(PROSPECTS.required) + "\nAcme,Ana,East,,03/04/2026\n",
        "sales_log": f"{sales_csv_prefix}48,000\n",
    }
    for name, text in exports.items():
        write_text_file(tmp_path / f"{name}.csv", text)
    plan_path = write_text_file(
        tmp_path / "plan.json", json.dumps({"territories": {"East": EAST_COMP_RULE}})
    )
    settings_path = write_text_file(tmp_path / "settings.json", '{"weight_fit": 1}')
    command = [
        "daily-run",
        f"--exports={tmp_path}",
        f"--output={tmp_path}/out",
        f"--plan={plan_path}",
    ]
    command += [
        f"--settings={settings_path}",
        "--date=2026-03-04",
        "--date-format=MM/DD/YYYY",
    ]
    with pytest.raises(SystemExit):
        main(command)
    assert "sales_log.csv: a record has" in capsys.readouterr().err

    write_text_file(tmp_path / "sales_log.csv", f"{sales_csv_prefix}48000\n")
    main(command)
    receipts_df = spark.read.parquet(f"{tmp_path}/out/receipts/*/*")
    assert {
        row.job_name: float(row.control_total) for row in receipts_df.collect()
    } == {
        "account_master": 1,
        "quality_report": 1,
        "ranked_accounts": 3.51,
        "call_sheet": 7.4,
        "compensation_statement": 2880,
        "daily_report": 48000,
    }
