"""Reporting dates for the named queries. Jobs and operators take their dates as arguments."""

from datetime import date

from tallyhouse.functions.times import Period, add_months

AS_OF = date(2025, 11, 15)
REPORT_YEAR = Period.months_before(AS_OF)
LAST_FULL_MONTH = add_months(AS_OF, -1)
LAST_TWO_CALENDAR_YEARS = Period(date(AS_OF.year - 2, 1, 1), date(AS_OF.year, 1, 1))

RANKING_PERIOD = Period(date(2024, 2, 1), date(2024, 3, 1))
ORDER_RANKING_PERIOD = Period(date(2000, 2, 1), date(2000, 3, 1))
