"""Business date parameters shared by the predefined queries."""

from datetime import date, datetime

from dialwright.periods import month_starts

AS_OF = datetime(2026, 3, 18, 18)
TODAY = AS_OF.date()
FIRST_LOG_DAY = date(2025, 7, 1)

# The last complete month, used as the pay period and for evaluating forecasts.
LAST_MONTH = date(2026, 2, 1)
PAY_PERIOD = f"{LAST_MONTH:%Y-%m}"
PAYDAY = datetime(2026, 3, 1)

SCORE_DATES = month_starts(TODAY, 6)
DEAL_MONTHS = month_starts(TODAY, 8)
DEAL_CUT_OFF = date(2026, 1, 1)
