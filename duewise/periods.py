"""Default dates and periods for queries and jobs."""

import datetime as dt
from contextlib import suppress
from typing import NamedTuple


class Period(NamedTuple):
    """An inclusive date range."""

    first: dt.date
    last: dt.date

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a period such as 2025-01-01..2025-12-31, raising `ValueError` if it is invalid."""
        first, _, last = text.partition("..")
        period = cls(parse_date(first), parse_date(last))
        if period.last < period.first:
            raise ValueError(f"The period {period} ends before it starts")
        return period

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def whole_months(self) -> "Period":
        """Return the period expanded to calendar month boundaries."""
        months = self.months()
        return Period(months[0].first, months[-1].last)

    def months(self) -> list["Period"]:
        """Return the full calendar months that overlap the period."""
        months = []
        month_start = self.first.replace(day=1)
        while month_start <= self.last:
            next_month_start = (month_start + dt.timedelta(days=31)).replace(day=1)
            months.append(Period(month_start, next_month_start - dt.timedelta(days=1)))
            month_start = next_month_start
        return months


def parse_date(value: dt.date | str) -> dt.date:
    """Parse a date or a yyyy-MM-dd string, raising `ValueError` for anything else."""
    text = str(value).strip(" ")
    with suppress(ValueError):
        parsed = dt.date.fromisoformat(text)
        if parsed.isoformat() == text:
            return parsed
    raise ValueError(f"{value!r} is not a date of the form yyyy-MM-dd")


HORIZON_DAYS = 365

AS_OF = dt.date(2025, 6, 30)
THIS_MONTH = Period(dt.date(2025, 6, 1), AS_OF)
YEAR_TO_DATE = Period(dt.date(2025, 1, 1), AS_OF)
THIS_YEAR = Period(dt.date(2025, 1, 1), dt.date(2025, 12, 31))
NEXT_QUARTER = Period(dt.date(2025, 7, 1), dt.date(2025, 9, 30))
NEXT_HALF_YEAR = Period(dt.date(2025, 7, 1), dt.date(2025, 12, 31))
NEXT_TWELVE_MONTHS = Period(dt.date(2025, 7, 1), dt.date(2026, 6, 30))
LAST_FIVE_YEARS = Period(dt.date(2021, 1, 1), dt.date(2025, 12, 31))
CALENDAR_DECADE = Period(dt.date(2022, 1, 1), dt.date(2031, 12, 31))

# The latest date representable with a two-digit year.
LAST_WRITABLE_DATE = dt.date(2099, 12, 31)
