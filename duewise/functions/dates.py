"""Date arithmetic that does not require a business calendar.

Null or invalid input returns null instead of raising an error, regardless of ANSI mode.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_YEAR = 1970
_PADDED_ISO_DATE = r"\A *(?!0000)\d{4}-\d{2}-\d{2} *\z"


def parse_iso_date(date_str: Column) -> Column:
    """Parse a yyyy-MM-dd date, ignoring leading and trailing spaces. Return null if invalid."""
    return F.when(date_str.rlike(_PADDED_ISO_DATE), date_str.try_cast("date"))


def report_date(day: Column) -> Column:
    """Format a date for reports, e.g. 28-02-2025."""
    return F.date_format(day, "dd-MM-yyyy")


def explode_date_range(
    start_date: Column | dt.date, end_date: Column | dt.date
) -> Column:
    """Generate one row per date in an inclusive range. An empty range produces no rows."""
    start_date = F.lit(start_date)
    end_date = F.lit(end_date)
    return F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))


def is_weekday(day: Column) -> Column:
    """Return true for Monday to Friday."""
    return F.weekday(day) < 5


def count_weekdays(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) in an inclusive date range."""

    def running_count(day: Column) -> Column:
        whole_weeks = F.floor((F.unix_date(day) - F.weekday(day)) / 7)
        return whole_weeks * 5 + F.least(F.weekday(day) + 1, F.lit(5))

    return (running_count(end_date) - running_count(F.date_sub(start_date, 1))).cast(
        "int"
    )


def weekday_on_or_after(day: Column, weekday: Column) -> Column:
    """Return the first date on or after `day` that falls on `weekday` (Monday is 1)."""
    return F.date_add(day, F.pmod(weekday - 1 - F.weekday(day), 7))


def next_biweekly_aligned(day: Column, weekday: Column) -> Column:
    """Roll `day` forward to `weekday`, then add two weeks (14 to 20 days later)."""
    return F.date_add(weekday_on_or_after(day, weekday), 14)


def next_biweekly_strict(day: Column, weekday: Column) -> Column:
    """Return the first `weekday` more than two weeks after `day` (15 to 21 days later)."""
    return weekday_on_or_after(F.date_add(day, 15), weekday)


def month_no(day: Column) -> Column:
    """Return the month index (months since January 1970), for arithmetic across year boundaries."""
    return (F.year(day) - _EPOCH_YEAR) * 12 + F.month(day) - 1


def day_in_month(month_index: Column, day_of_month: Column) -> Column:
    """Build a date from a month index and day, clamped to month end. Return null if the day is below 1."""
    epoch_month_date = F.date_from_unix_date(F.least(day_of_month, F.lit(31)) - 1)
    return F.when(day_of_month >= 1, F.add_months(epoch_month_date, month_index))


def day_has_passed(day: Column, day_of_month: Column) -> Column:
    """Check whether `day_of_month` precedes `day` in the same month. Return null if it is below 1."""
    return F.when(day_of_month >= 1, day_of_month < F.dayofmonth(day))


def next_day_of_month(
    day: Column, day_of_month: Column, step_months: Column | int = 1
) -> Column:
    """Return the date of `day_of_month` in the month of `day`, or `step_months` later if it has passed."""
    month_offset = F.when(day_has_passed(day, day_of_month), step_months).otherwise(0)
    return day_in_month(month_no(day) + month_offset, day_of_month)
