"""CLI for the daily batch jobs. This is the only module that reads the system clock."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from dialwright.functions.character_sets import CharacterSet
from dialwright.functions.date_formats import COMMON_FORMATS, DateFormat
from dialwright.jobs.account_merge import merge_duplicate_accounts
from dialwright.jobs.accounts import AccountExports, build_master
from dialwright.jobs.call_sheets import make_call_sheet
from dialwright.jobs.compensation import (
    ReconciliationError,
    reconcile_payroll,
    generate_commission_statements,
)
from dialwright.jobs.daily_run import DailyOptions, run_daily_operations
from dialwright.jobs.leads import rank_leads
from dialwright.jobs.log_layout import partition_log_by_day
from dialwright.jobs.office_logs import OFFICE_FORMATS, import_office_logs
from dialwright.jobs.reports import backfill_daily_reports, write_text_reports
from dialwright.jobs.reruns import write_commission_adjustments, write_rerun_changes
from dialwright.jobs.screening import MAX_REJECTED_RATIO, validate_export
from dialwright.periods import period_days
from dialwright.session import build_session
from dialwright.sources.commission_plans import PlanError
from dialwright.sources.csv_files import MalformedExportError
from dialwright.sources.exports import CsvOptions, MissingColumnsError
from dialwright.sources.schemas import (
    ACCOUNTS,
    ACTIVITIES,
    CONTACTS,
    PROSPECTS,
    SALES_LOG,
)
from dialwright.sources.settings import SettingsError, read_settings_file
from dialwright.sources.staging import restore_previous_version

_USER_INPUT_ERRORS = (
    MalformedExportError,
    FileExistsError,
    FileNotFoundError,
    MissingColumnsError,
    PlanError,
    ReconciliationError,
    SettingsError,
)
_EXPORTS_BY_NAME = {
    export.name: export
    for export in (ACCOUNTS, ACTIVITIES, CONTACTS, PROSPECTS, SALES_LOG)
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, exiting with an error message if its inputs are invalid."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("dialwright").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except _USER_INPUT_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_master(spark: SparkSession, options: Namespace) -> None:
    """Build the account master from raw exports."""
    paths = options.accounts, options.contacts, options.activities
    build_master(
        spark,
        AccountExports(*paths, _build_csv_options(options), options.fill_counts),
        options.output,
    )


def _run_merge_accounts(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate a directory of Parquet exports to one account per company."""
    merge_duplicate_accounts(spark, options.exports, options.output)


def _run_call_sheet(spark: SparkSession, options: Namespace) -> None:
    """Generate the daily call sheet from a prospect export."""
    settings = read_settings_file(spark, options.settings)
    run_date = options.date or options.as_of.date()
    paths = options.prospects, options.output
    make_call_sheet(
        spark, *paths, run_date, options.as_of, settings, _build_csv_options(options)
    )


def _run_rank(spark: SparkSession, options: Namespace) -> None:
    """Rank prospects or a stored account master."""
    paths = options.leads, options.output
    rank_leads(
        spark,
        *paths,
        options.as_of,
        _build_csv_options(options),
        null_as_zero=options.null_as_zero,
    )


def _run_commissions(spark: SparkSession, options: Namespace) -> None:
    """Generate commission statements for one month."""
    inputs = options.log, options.plan
    generate_commission_statements(
        spark, *inputs, options.period, options.output, csv=_build_csv_options(options)
    )


def _run_reconcile(spark: SparkSession, options: Namespace) -> None:
    """Reconcile all booked revenue against the commission statements."""
    paths = options.log, options.plan, options.output
    reconcile_payroll(
        spark,
        *paths,
        statements_path=options.statements,
        csv=_build_csv_options(options),
    )


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Write and print the report for one day."""
    reports_df = write_text_reports(
        spark, options.log, options.output, options.date, _build_csv_options(options)
    )
    print(reports_df.first().report_text)


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill daily metrics for a date range, or resume an interrupted backfill."""
    paths = options.log, options.output
    backfill_daily_reports(
        spark, *paths, options.first, options.last, csv=_build_csv_options(options)
    )


def _run_daily(spark: SparkSession, options: Namespace) -> None:
    """Run all daily jobs on a directory of CSV or Parquet exports, skipping completed jobs."""
    paths = (options.exports, options.output)
    period = options.period or f"{options.date:%Y-%m}"
    daily_options = DailyOptions(
        options.plan, options.settings, _build_csv_options(options), options.fill_counts
    )
    run_daily_operations(spark, *paths, options.date, period, daily_options).show(
        truncate=False
    )


def _run_import_offices(spark: SparkSession, options: Namespace) -> None:
    """Combine the offices' call and activity exports, inferring the date format of each."""
    candidate_formats = options.date_format or (
        COMMON_FORMATS if options.guess_dates else OFFICE_FORMATS
    )
    logs = import_office_logs(
        spark,
        options.exports,
        options.output,
        candidate_formats,
        _build_csv_options(options),
    )
    logs.report.orderBy("dataset", "office").show(logs.report.count(), truncate=False)


def _run_store_log(spark: SparkSession, options: Namespace) -> None:
    """Partition a sales log by day so downstream jobs read only the days they need."""
    partition_log_by_day(
        spark, options.log, options.output, _build_csv_options(options)
    )


def _run_screen(spark: SparkSession, options: Namespace) -> None:
    """Write a CSV export's valid records and quarantine invalid ones with their file and line."""
    export = _EXPORTS_BY_NAME[options.kind]
    max_rejected = options.max_rejected
    result = validate_export(
        spark,
        options.export,
        export,
        options.output,
        _build_csv_options(options),
        max_rejected,
    )
    result.summary().orderBy(desc("records"), "file", "reason").show(truncate=False)


def _run_changes(spark: SparkSession, options: Namespace) -> None:
    """Write the diff from an output's last rerun and count the changes by column."""
    changes_df = write_rerun_changes(
        spark, options.of, options.key, options.output, options.table
    )
    changes_df.groupBy("change", "column_name").count().orderBy(desc("count")).show(
        truncate=False
    )


def _run_adjustments(spark: SparkSession, options: Namespace) -> None:
    """Write the payroll adjustments for each version of a month's commission statements."""
    write_commission_adjustments(
        spark, options.statements, options.period, options.output
    )


def _run_restore(spark: SparkSession, options: Namespace) -> None:
    """Restore the previous version of an output."""
    restore_previous_version(spark, options.output)


def _build_csv_options(options: Namespace) -> CsvOptions:
    return CsvOptions(
        text_ids=options.text_ids,
        multi_line=not options.single_line,
        date_formats=options.date_format,
        guess_dates_from=COMMON_FORMATS if options.guess_dates else (),
        encoding=options.encoding,
        decimal_comma=options.decimal_comma,
        mixed_layouts=options.mixed_layouts,
        discover_dates=options.discover_dates,
    )


def _validated_arg_type(parse: Callable[[str], object]) -> Callable[[str], str]:
    """Build an argparse type that validates a string with ``parse`` and returns it unchanged."""

    def validate(text: str) -> str:
        try:
            parse(text)
        except ValueError as error:
            raise ArgumentTypeError(error) from error
        return text

    return validate


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="dialwright", description="Sales-operations jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    month_kwargs = {"type": _validated_arg_type(period_days), "metavar": "YYYY-MM"}
    as_of_kwargs = {
        "type": datetime.fromisoformat,
        "default": datetime.now(),
        "help": "default: now",
    }
    settings_kwargs = {
        "metavar": "PATH",
        "help": "JSON that overrides the call sheet's defaults",
    }
    fill_counts_kwargs = {
        "action": "store_true",
        "help": "blank counts in the account export become 0",
    }

    def add_command(
        name: str, handler: Callable, *inputs: str, csv: bool = True
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in (*inputs, "output"):
            command.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        if csv:
            command.add_argument(
                "--text-ids", action="store_true", help="keep numeric ids as text"
            )
            command.add_argument(
                "--single-line",
                action="store_true",
                help="no CSV field has a line break",
            )
            command.add_argument(
                "--date-format",
                action="append",
                default=[],
                type=_validated_arg_type(DateFormat.named),
                help="a further valid format, such as 'MM/DD/YYYY HH:mm'; may be repeated",
            )
            command.add_argument(
                "--guess-dates",
                action="store_true",
                help="find each date column's format",
            )
            command.add_argument(
                "--discover-dates",
                action="store_true",
                help="find all formats in each date column",
            )
            command.add_argument(
                "--encoding",
                type=_validated_arg_type(CharacterSet.named),
                help="of CSV files, such as cp1252; default: UTF-8, or UTF-16 by its mark",
            )
            command.add_argument(
                "--decimal-comma",
                action="store_true",
                help="CSV numbers look like 1.234,50",
            )
            command.add_argument(
                "--mixed-layouts",
                action="store_true",
                help="align differing CSV files by name",
            )
        return command

    master = add_command("master", _run_master, "accounts")
    master.add_argument("--contacts", metavar="PATH")
    master.add_argument("--activities", metavar="PATH")
    master.add_argument("--fill-counts", **fill_counts_kwargs)

    add_command("merge-accounts", _run_merge_accounts, "exports", csv=False)
    add_command("import-offices", _run_import_offices, "exports")
    add_command("store-log", _run_store_log, "log")
    add_command("restore", _run_restore, csv=False)

    changes = add_command("changes", _run_changes, "of", csv=False)
    changes.add_argument("--key", nargs="+", required=True, metavar="COLUMN")
    changes.add_argument(
        "--table", help="of an output with several, such as sales_log.parquet"
    )

    screen = add_command("screen", _run_screen, "export")
    screen.add_argument("--kind", choices=_EXPORTS_BY_NAME, required=True)
    screen.add_argument(
        "--max-rejected", type=float, default=MAX_REJECTED_RATIO, metavar="SHARE"
    )

    call_sheet = add_command("call-sheet", _run_call_sheet, "prospects")
    call_sheet.add_argument("--settings", **settings_kwargs)
    call_sheet.add_argument("--as-of", **as_of_kwargs)
    call_sheet.add_argument(
        "--date", **date_kwargs, help="the run date; default: that of --as-of"
    )

    rank = add_command("rank", _run_rank, "leads")
    rank.add_argument("--as-of", **as_of_kwargs)
    rank.add_argument(
        "--null-as-zero", action="store_true", help="blank numbers earn no points"
    )

    add_command("commissions", _run_commissions, "log", "plan").add_argument(
        "--period", **month_kwargs, required=True
    )

    add_command("adjustments", _run_adjustments, "statements").add_argument(
        "--period", **month_kwargs, required=True
    )

    reconcile = add_command("reconcile", _run_reconcile, "log", "plan")
    reconcile.add_argument(
        "--statements", metavar="PATH", help="default: worked out from the log"
    )

    add_command("report", _run_report, "log").add_argument(
        "--date", **date_kwargs, default=date.today()
    )

    backfill = add_command("backfill", _run_backfill, "log")
    backfill.add_argument("--first", **date_kwargs, required=True)
    backfill.add_argument("--last", **date_kwargs, required=True)

    daily_run = add_command("daily-run", _run_daily, "exports")
    daily_run.add_argument("--date", **date_kwargs, default=date.today())
    daily_run.add_argument("--period", **month_kwargs, help="default: that of --date")
    daily_run.add_argument(
        "--plan", metavar="PATH", help="default: the folder's comp_plans.parquet"
    )
    daily_run.add_argument("--settings", **settings_kwargs)
    daily_run.add_argument("--fill-counts", **fill_counts_kwargs)
    return parser
