"""Tests for date format discovery on mixed-format columns generated with ``strftime``."""

import random
from datetime import date, datetime, timedelta

import pytest

from dialwright.functions.date_formats import DateFormat
from dialwright.jobs.reports import build_daily_report
from dialwright.operators.cleaning import coerce_dates
from dialwright.operators.date_discovery import (
    UNAMBIGUOUS_DATE_FORMATS,
    TIME_FORMATS,
    AMBIGUOUS_DATE_FORMATS,
    discover_formats,
    profile_date_formats,
)
from dialwright.queries import quality, quality_sql
from dialwright.sources.exports import CsvOptions
from dialwright.sources.schemas import SALES_LOG
from tests.compare import assert_matches_sql, connect_duckdb
from tests.tables import create_df, write_export

DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y-%m-%dT%H:%M:%S.%f",
    "%Y%m%d",
    "%d/%m/%Y",
    "%d/%m/%Y, %I:%M %p",
    "%d.%m.%y %H:%M",
    "%d-%b-%y",
    "%B %d, %Y",
]


def test_all_discoverable_formats_compile():
    for date_fmt in (
        *AMBIGUOUS_DATE_FORMATS,
        *AMBIGUOUS_DATE_FORMATS.values(),
        *UNAMBIGUOUS_DATE_FORMATS,
    ):
        for time_fmt in TIME_FORMATS:
            assert (
                "".join(DateFormat.named(date_fmt + time_fmt).pieces)
                == date_fmt + time_fmt
            )


def test_parses_mixed_format_column(spark):
    rng = random.Random(1)
    rows = [(invalid, None) for invalid in (None, "", "TBD", "12", "31/02/2026")]
    for fmt in DATE_FORMATS * 40:
        text = (
            datetime(2025, 1, 1) + timedelta(seconds=rng.randrange(10**8))
        ).strftime(fmt)
        rows.append((text, datetime.strptime(text, fmt)))
    df = create_df(
        spark,
        "text string, meant string",
        [(text, str(expected)) for text, expected in rows],
    )
    parsed = coerce_dates(df, ["text"], discover=True).collect()
    assert [str(row.text) for row in parsed] == [row.meant for row in parsed]


def test_infers_day_month_order_per_column_and_separator(spark, caplog):
    rows = [
        ("3/4/2026 9:30", "3/4/2026", "13/4/2026"),
        ("13/4/2026", "3.4.2026", "4/13/2026"),
        ("4.13.2026", "2026-03-04", "4/14/2026"),
    ]
    assert discover_formats(
        create_df(spark, "a string, b string, c string", rows), "abc"
    ) == {
        "a": ["D/M/YYYY", "D/M/YYYY H:mm", "M.D.YYYY"],
        "b": ["D.M.YYYY", "M/D/YYYY"],
        "c": ["M/D/YYYY"],
    }
    assert "a is read" not in caplog.text
    assert (
        "b is read as M/D/YYYY, with 0 values that have the day first and 0"
        in caplog.text
    )
    assert (
        "c is read as M/D/YYYY, with 1 values that have the day first and 2"
        in caplog.text
    )


def test_matches_formats_after_aggregation_instead_of_per_row(spark):
    plan = (
        profile_date_formats(spark.range(9), ["id"])
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    post_aggregation, _, pre_aggregation = plan.toString().rpartition("Aggregate")
    assert "January" in post_aggregation and "January" not in pre_aggregation


def test_report_counts_discovered_dates_and_pushes_down_filters(
    spark, tmp_path, plans_run
):
    dates = [
        "Mar 4, 2026",
        "2026-03-04",
        "4/3/2026 14:30",
        "25/3/2026 9:00",
        "3/4/2026 9:00",
    ]
    calls = [
        {"call_date": text, "rep_name": "Ann", "outcome": "Connected"} for text in dates
    ]
    log_path = write_export(tmp_path, SALES_LOG, calls)
    options = CsvOptions(discover_dates=True)
    assert (
        build_daily_report(spark, log_path, date(2026, 3, 4), options)
        .first()
        .total_calls
        == 3
    )
    assert any(
        "StringStartsWith(call_date,Mar 4, 2026)" in plan for plan in plans_run()
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_date_format_profile_matches_sql(
    spark, data_root, awkward_dir, empty_dir, tables
):
    data_dir = {
        "sample": f"{data_root}/sf0.001",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[tables]
    result_df = quality.date_formats_in_use(spark, data_dir)
    assert_matches_sql(
        result_df, quality_sql.DATE_FORMAT_PROFILE, connect_duckdb(data_dir)
    )
