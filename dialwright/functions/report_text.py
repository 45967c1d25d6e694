"""Column expressions that format the daily report as plain text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_number,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    rpad,
    size,
    transform,
    when,
)

from dialwright.functions.calls import reported_rate

# Report templates and headings, in display order.
_BORDER = "=" * 55
_SUMMARY = f"""\
{_BORDER}
  DAILY SALES REPORT — %s
{_BORDER}

  Total Calls      : %d
  Connects         : %d  (%.1f%%)
  Qualified        : %d
  Converted        : %d  (%.1f%%)
  Revenue          : $%s
"""
_REP_HEADING = f"""\
  REP BREAKDOWN:
  Rep                 Calls   Conv        Rev
  {"─" * 42}"""
_CAMPAIGN_HEADING = "  CAMPAIGN BREAKDOWN:"


def _left(value: Column, width: int) -> Column:
    """Left-align to ``width`` code points without truncating.

    Neither ``%-18s`` nor ``rpad`` alone both pads by code points and preserves longer values.
    """
    return rpad(value, greatest(length(value), lit(width)), " ")


def _right_align(value: Column, width: int) -> Column:
    text = value.cast("string")
    return lpad(text, greatest(length(text), lit(width)), " ")


def _format_rep_line(rep: Column) -> Column:
    return concat_ws(
        " ",
        concat(lit("  "), _left(rep["rep_name"], 18)),
        _right_align(rep["calls"], 6),
        _right_align(rep["conversions"], 6),
        concat(lit("$"), _right_align(format_number(rep["revenue"], 2), 9)),
    )


def _format_campaign_line(campaign: Column) -> Column:
    calls = campaign["calls"]
    conversions = campaign["conversions"]
    rate = when(calls > 0, reported_rate(conversions, calls).cast("string")).otherwise(
        "0"
    )
    name = _left(campaign["campaign_type"], 25)
    return format_string(
        "    %s %d calls, %d conv (%s%%)", name, calls, conversions, rate
    )


def _format_section(
    heading: str, entries_col: str, formatter: Callable[[Column], Column]
) -> Column:
    """Format a heading, one line per entry and a blank line; return null if there are no entries."""
    text = concat_ws("\n", lit(heading), transform(entries_col, formatter), lit(""))
    return when(size(entries_col) > 0, text)


def report_text() -> Column:
    """Format a row of ``plans.daily_report.daily_reports`` as a plain-text report."""
    summary = format_string(
        _SUMMARY,
        col("report_date").cast("string"),
        "total_calls",
        "connects",
        "connect_rate",
        "qualified",
        "converted",
        "conversion_rate",
        format_number("revenue", 2),
    )
    return concat_ws(
        "\n",
        summary,
        _format_section(_REP_HEADING, "rep_breakdown", _format_rep_line),
        _format_section(_CAMPAIGN_HEADING, "campaign_breakdown", _format_campaign_line),
        lit(_BORDER),
    )
