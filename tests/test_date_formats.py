"""Tests for parsing and predicate pushdown with explicit and inferred date formats."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from dialwright.cli import main
from dialwright.functions.date_formats import (
    COMMON_FORMATS,
    DateFormat,
    date_range_prefilter,
)
from dialwright.jobs.compensation import generate_commission_statements
from dialwright.jobs.reports import build_daily_report
from dialwright.operators.cleaning import coerce_dates, infer_date_formats
from dialwright.sources.exports import CsvOptions
from dialwright.sources.schemas import SALES_LOG
from dialwright.streaming.ingest import ingest_sales_log
from tests.tables import create_df, values, write_export

# Maps each date format to its strftime equivalent.
FORMATS = {
    "MM/DD/YYYY HH:mm": "%m/%d/%Y %H:%M",
    "DD.MM.YYYY HH:mm:ss": "%d.%m.%Y %H:%M:%S",
    "M/D/YY h:mm A": "%-m/%-d/%y %-I:%M %p",
    "hh:mm:ss A, D-MMM-YYYY": "%I:%M:%S %p, %-d-%b-%Y",
    "MMMM D, YYYY H:mm:ss.S": "%B %-d, %Y %-H:%M:%S.%f",
    "YYYYMMDDTHHmm": "%Y%m%dT%H%M",
    "YYYY年M月D日 H:mm": "%Y年%-m月%-d日 %-H:%M",
}


def generate_timestamps():
    rng = random.Random(1)
    start = datetime(2025, 12, 1)
    # Cover the midnight and noon hours, and a time in the session time zone's DST gap.
    edge_cases = [datetime(2026, 3, 8, hour, 30) for hour in (0, 12, 2)]
    return edge_cases + [
        start + timedelta(seconds=rng.randrange(15_000_000)) for _ in range(600)
    ]


@pytest.mark.parametrize(("name", "letters"), FORMATS.items())
def test_parsed_timestamps_match_strptime(spark, name, letters):
    texts = [ts.strftime(letters) for ts in generate_timestamps()]
    parsed = coerce_dates(
        create_df(spark, "at string", zip(texts)), ["at"], [name]
    ).collect()
    assert [ts for (ts,) in parsed] == [
        datetime.strptime(text, letters.replace("%-", "%")) for text in texts
    ]


@pytest.mark.parametrize(
    "zone", ["America/Chicago", "Pacific/Kiritimati", "Etc/GMT+12"]
)
def test_converts_offset_timestamps_to_target_time_zone(spark, zone):
    fmt = f"YYYY-MM-DDTHH:mm:ss.SX in {zone}"
    offsets = ["Z", "+0000", "+05:30", "-12", "+14:00"]
    texts = [
        f"{ts.isoformat()}.999{offset}"
        for ts in generate_timestamps()
        for offset in offsets
    ]
    local_times = (
        datetime.fromisoformat(text).astimezone(ZoneInfo(zone)) for text in texts
    )
    expected = [ts.replace(tzinfo=None, microsecond=0) for ts in local_times]
    invalid = [
        "2026-02-30T10:00:00.0Z",
        "2026-02-03T10:00:00.0+25:00",
        "2026-02-03T10:00:00.0",
        None,
    ]

    df = create_df(spark, "at string", zip(texts + invalid))
    start_date = date(2026, 3, 9)
    end_date = date(2026, 3, 31)
    df = df.withColumn(
        "passes", date_range_prefilter(col("at"), [fmt], start_date, end_date)
    )
    rows = coerce_dates(df, ["at"], [fmt]).collect()
    assert [row.at for row in rows] == expected + [None] * len(invalid)
    assert all(
        passes for ts, passes in rows if ts and start_date <= ts.date() <= end_date
    )
    assert sum(bool(row.passes) for row in rows) < len(rows) / 4


def test_partial_matches_and_invalid_timestamps_parse_to_null(spark):
    times = ["24:00", "14:60", "4:30", "14:30:00", "14:30 ", "14:30\n", "１４:30", ""]
    texts = [
        *(f"03/04/2026 {time}" for time in times),
        "02/29/2026 10:00",
        "03/04/2026",
        None,
    ]
    parsed_df = coerce_dates(
        create_df(spark, "at string", zip(texts)), ["at"], ["MM/DD/YYYY HH:mm"]
    )
    assert values(parsed_df, "at") == [None] * len(texts)


@pytest.mark.parametrize(
    "name",
    [
        "MM/dd/yyyy",
        "MM/DD/YYYY HH:MM",
        "MM/DD/YYYY HH",
        "MM/DD/YYYY hh:mm",
        "MM/DD/YYYY HH:mm A",
        "MM/DD/YYYY HH:mm Z",
        "MM/DD/YYYY HH:mm.S",
        "MM/DD/YYYY HH:mmX",
        "MM/DD/YYYY HH:mm in UTC",
        "MM/DD/YYYY HH:mmX in Nowhere",
        "MM/DD/YYY",
        "MM/YYYY",
    ],
)
def test_rejects_invalid_date_format(name):
    with pytest.raises(ValueError, match="date format"):
        DateFormat.named(name)


def test_infers_best_matching_format_per_column(spark):
    rows = [
        ("31/01/2026", "1/31/2026 2:05 PM"),
        ("03/04/2026", "3/4/2026 12:00 AM"),
        ("12/25/2026", "2026-03-05"),
        ("25/12/2026", None),
    ]
    parsed_df = coerce_dates(
        create_df(spark, "a string, b string", rows), "abc", (), COMMON_FORMATS
    )
    assert parsed_df.collect() == [
        (datetime(2026, 1, 31), datetime(2026, 1, 31, 14, 5)),
        (datetime(2026, 4, 3), datetime(2026, 3, 4)),
        (None, datetime(2026, 3, 5)),
        (datetime(2026, 12, 25), None),
    ]


def test_inference_tie_selects_first_candidate_and_warns(spark, caplog):
    df = create_df(spark, "a string", zip(["3/4/2026", "?", None]))
    candidates = COMMON_FORMATS
    assert infer_date_formats(df, ["a"], candidates) == [("M/D/YYYY", True, 3, 1)]
    assert "D/M/YYYY fits as well" in caplog.text
    assert infer_date_formats(df.limit(0), ["a"], candidates) == [
        (candidates[0], True, 0, 0)
    ]


@pytest.mark.parametrize(("name", "letters"), FORMATS.items())
def test_date_range_prefilter_keeps_all_rows_in_range(spark, name, letters):
    records = [
        (ts.date(), text)
        for ts in generate_timestamps()
        for text in (ts.strftime(letters), str(ts))
    ]
    start_date = date(2026, 1, 1)
    end_dates = start_date, date(2026, 1, 31), date(2027, 1, 31)
    predicates = (
        date_range_prefilter(col("text"), [name], start_date, end_date)
        for end_date in end_dates
    )
    rows = (
        create_df(spark, "day date, text string", records)
        .select("day", *predicates)
        .collect()
    )
    for day, in_day, in_month, in_year in rows:
        assert (in_day, in_month) == (
            day == start_date,
            start_date <= day <= end_dates[1],
        )
        assert in_year or day < start_date


def sale(call_date):
    details = dict(
        rep_name="Ana", territory="East", outcome="Converted", revenue_type="Retention"
    )
    return dict(call_date=call_date, revenue=Decimal(1000), **details)


def extract_scan_details(plans, metadata_key):
    return " ".join(re.findall(rf"{metadata_key}: \[(.*)\]", "\n".join(plans)))


@pytest.mark.parametrize("option", ["date_formats", "guess_dates_from"])
def test_jobs_push_down_date_filters_for_custom_format(
    spark, tmp_path, plans_run, option
):
    dates = [
        "03/04/2026 14:30",
        "2026-03-04",
        "03/31/2026 23:59",
        "04/03/2026 09:00",
        "03/04/2026",
    ]
    log_path = write_export(tmp_path, SALES_LOG, map(sale, dates))
    csv_kwargs = {option: ["MM/DD/YYYY HH:mm"]}
    assert (
        build_daily_report(spark, log_path, date(2026, 3, 4), CsvOptions(**csv_kwargs))
        .first()
        .total_calls
        == 2
    )
    pushed_filters = extract_scan_details(plans_run(), "PushedFilters")
    assert "StringStartsWith(call_date,03/04/2026 )" in pushed_filters
    assert "GreaterThanOrEqual(call_date,2026-03-04)" in pushed_filters

    (tmp_path / "plan.json").write_text("{}")
    job_args = log_path, f"{tmp_path}/plan.json", "2026-03", f"{tmp_path}/pay"
    assert (
        generate_commission_statements(
            spark, *job_args, csv=CsvOptions(**csv_kwargs)
        ).total_commission
        == 3 * 48
    )
    assert "StringStartsWith(call_date,03/31/2026 )" in extract_scan_details(
        plans_run(), "PushedFilters"
    )


def test_daily_report_uses_local_date_for_utc_log(spark, tmp_path, plans_run):
    timestamps = [
        "2026-03-04T05:59:59.9Z",
        "2026-03-04T06:00:00.0Z",
        "2026-03-05T05:59:59.9Z",
    ]
    log_path = write_export(
        tmp_path, SALES_LOG, map(sale, timestamps + timestamps[-1:])
    )
    options = CsvOptions(date_formats=["YYYY-MM-DDTHH:mm:ss.SX in America/Chicago"])
    assert (
        build_daily_report(spark, log_path, date(2026, 3, 4), options)
        .first()
        .total_calls
        == 3
    )
    assert "StringStartsWith(call_date,2026-03-05T)" in extract_scan_details(
        plans_run(), "PushedFilters"
    )


@pytest.mark.parametrize("formats", [(), ["MM/DD/YYYY"]])
def test_daily_report_prunes_date_partitions(spark, tmp_path, plans_run, formats):
    log_path = write_export(
        tmp_path, SALES_LOG, [sale(f"2026-03-0{day}") for day in (3, 4, 4, 5)]
    )
    ingest_sales_log(spark, log_path, f"{tmp_path}/stored")
    for part in tmp_path.glob("stored/calls/call_day=2026-03-05/part-*"):
        part.write_bytes(b"Made-up damage, which only a scan of this day would notice.")
    options = CsvOptions(date_formats=formats)
    assert (
        build_daily_report(
            spark, f"{tmp_path}/stored/calls", date(2026, 3, 4), options
        ).first()[1]
        == 2
    )
    assert "call_day" in extract_scan_details(plans_run(), "PartitionFilters")


def test_store_log_partitions_by_day_using_inferred_format(spark, tmp_path):
    dates = ["31.3.2026 9:05", "4.3.2026 14:30", "2026-03-04", "TBD"]
    records = "".join(f"{text},Zoë\n" for text in dates)
    (tmp_path / "log.csv").write_text(f"Date,Rep_Name\n{records}", encoding="cp1252")
    path_args = ["--log", f"{tmp_path}/log.csv", "--output", f"{tmp_path}/days"]
    main(["store-log", *path_args, "--guess-dates", "--encoding", "cp1252"])
    assert values(
        spark.read.parquet(f"{tmp_path}/days"), "call_day", "call_date", "rep_name"
    ) == [
        (None, "TBD", "Zoë"),
        (date(2026, 3, 4), "2026-03-04", "Zoë"),
        (date(2026, 3, 4), "2026-03-04 14:30:00", "Zoë"),
        (date(2026, 3, 31), "2026-03-31 09:05:00", "Zoë"),
    ]
