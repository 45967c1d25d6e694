"""Calendar helpers for job parameters. A period is a month in ``YYYY-MM`` format."""

from __future__ import annotations

from datetime import date, timedelta

ONE_DAY = timedelta(days=1)


def add_months(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return add_months(day, 1) - ONE_DAY


def period_days(period: str) -> tuple[date, date]:
    """Return the first and last day of a period."""
    try:
        start_date = date.fromisoformat(f"{period}-01")
    except ValueError:
        raise ValueError(f"a period is written YYYY-MM, not {period!r}") from None
    return start_date, month_end(start_date)


def days_in_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates in an inclusive range."""
    return [
        start_date + offset * ONE_DAY
        for offset in range((end_date - start_date).days + 1)
    ]


def weekdays_in_range(start_date: date, end_date: date) -> list[date]:
    """Return all weekdays (Monday to Friday) in an inclusive range."""
    return [day for day in days_in_range(start_date, end_date) if day.isoweekday() <= 5]


def month_starts(end_month: date, count: int) -> list[date]:
    """Return the start dates of ``count`` consecutive months ending with ``end_month``."""
    return [add_months(end_month, offset) for offset in range(1 - count, 1)]
