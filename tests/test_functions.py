"""Test parsing, rounding and date arithmetic against Python reference implementations."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dialwright.functions import date_formats, dates, numbers
from tests.tables import create_df


def evaluate(spark, data_type, inputs, column_fn, *args):
    df = create_df(spark, f"value {data_type}", zip(inputs))
    return df.select(column_fn(col("value"), *args)).toArrow().column(0).to_pylist()


def test_rounding_matches_python_and_numpy_at_and_near_ties(spark):
    midpoints = [
        random.Random(seed).randrange(-(10**6), 10**6) / 200 for seed in range(4000)
    ]
    inputs = [
        2.675,
        2.665,
        0.125,
        *midpoints,
        *(math.nextafter(value, 0) for value in midpoints),
    ]
    for places in (1, 2):
        exact = evaluate(spark, "double", inputs, numbers.round_exact, places)
        scaled = evaluate(spark, "double", inputs, numbers.round_scaled, places)
        assert exact == [round(value, places) for value in inputs]
        assert scaled == np.round(inputs, places).tolist()
        assert exact != scaled


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=40, max_size=40))
def test_round_exact_matches_python_for_arbitrary_doubles(spark, inputs):
    rounded = evaluate(spark, "double", inputs, numbers.round_exact, 2)
    assert rounded == [round(value, 2) for value in inputs]


def test_date_parsing_accepts_only_valid_calendar_dates(spark):
    def try_parse_date(text):
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None

    inputs = [f"2026-{month:02}-{day:02}" for month in range(14) for day in range(33)]
    inputs += [f"{year:04}-02-29" for year in range(2500)]
    expected = [try_parse_date(text) for text in inputs]
    assert evaluate(spark, "string", inputs, dates.parse_date_text) == expected
    assert evaluate(spark, "string", inputs, dates.is_date_text) == [
        *map(bool, expected)
    ]


def test_date_parsing_requires_exact_format(spark):
    expected = {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T23:59:59": datetime(2026, 3, 8, 23, 59, 59),
        **dict.fromkeys(
            ["2026-03-08 24:00:00", "2026-03-08 10:00:60", "2026-03-08 10:00"]
        ),
        **dict.fromkeys(
            [" 2026-03-08", "2026-03-08\n", "2026-3-8", "2026", "03/04/2026", None]
        ),
    }
    assert evaluate(spark, "string", expected, dates.parse_date_text) == [
        *expected.values()
    ]
    valid = evaluate(spark, "string", expected, dates.is_date_text)
    assert valid == [time is not None for time in expected.values()]


def test_parse_declared_format_returns_null_for_invalid_dates(spark):
    inputs = ["03/04/2026", "02/30/2026", "3/4/2026", "2026-03-04"]
    parsed = evaluate(
        spark, "string", inputs, date_formats.parse_declared_format, "MM/DD/YYYY"
    )
    assert parsed == [date(2026, 3, 4), None, None, None]


def test_days_since_floors_across_a_daylight_saving_gap(spark):
    as_of = datetime(2026, 3, 9, 2, 30)
    offsets = [timedelta(microseconds=micros) for micros in (-1, 0, 1)]
    times = [
        as_of + timedelta(hours=h) + offset
        for h in range(-60, 61, 12)
        for offset in offsets
    ]
    days = evaluate(
        spark,
        "timestamp_ntz",
        times,
        dates.days_since,
        dates.timestamp_ntz_literal(as_of),
    )
    assert days == [(as_of - time).days for time in times]


def test_parse_number_text_accepts_only_finite_decimal_numbers(spark):
    expected = {
        **{"-3": -3.0, ".5": 0.5, " 12 ": 12.0, "1.20E+04": 12000.0, "+7.": 7.0},
        **dict.fromkeys(
            ["1,200", "$4800", "45%", "NaN", "inf", "1e999", "0x1p3", "5f", "\t5", ""]
        ),
    }
    parsed = evaluate(spark, "string", expected, numbers.parse_number_text)
    assert parsed == [*expected.values()]


def test_whole_numbers_truncate_toward_zero(spark):
    truncated = evaluate(
        spark, "double", [5000.9, -2.9, None, 1e300], numbers.whole_number
    )
    assert truncated == [5000, -2, 0, 2**63 - 1]
