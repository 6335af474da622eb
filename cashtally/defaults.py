"""Default dates and limits for job parameters.

The dates come from an example month-end close, July 2022. Scheduled jobs pass their own dates,
and the CLI never falls back on these.
"""

from datetime import date, timedelta
from decimal import Decimal

RUN_DATE = date(2022, 8, 3)  # a daily run reports on the previous day
MID_MONTH_RUN_DATE = date(2022, 8, 10)
REPORT_DATE = date(2022, 7, 15)
MONTH_START = date(2022, 7, 1)  # first day of the month being closed
MONTH_END = date(2022, 7, 31)
NEXT_MONTH = date(2022, 8, 1)
REFRESH_FROM = date(2022, 7, 25)  # first day not covered by a preliminary close
UNREVIEWED_FROM = date(
    2022, 7, 22
)  # first day whose matches and breaks are pending review

DAILY_COUNT_LIMIT = 5  # per card
DAILY_AMOUNT_LIMIT = Decimal("200000.00")

CHARGE_RATE = Decimal("0.0015")  # fraction of the deposit amount
MINIMUM_CHARGE = Decimal("5.00")

MATCH_TOLERANCE = timedelta(
    minutes=5
)  # allowed clock skew between the bank and the operator
