"""Integer axes on which a rule's due dates are evenly spaced.

"Day 31 of every month" and "every business day" are unevenly spaced in calendar days, but evenly
spaced in months and business days respectively. Every rule has an `axis` on which its due dates
fall at positions `origin + k * step`, so counting and enumerating them reduces to integer
arithmetic. This module converts between positions and dates.
"""

import datetime as dt
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.functions.dates import day_in_month, month_no
from duewise.operators.calendars import BusinessCalendar

DAYS, MONTHS, OPEN_DAYS, MONTH_OPENINGS, MONTH_CLOSINGS = range(5)

AXIS_BY_KIND = {
    "monthly_day": MONTHS,
    "weekly": DAYS,
    "daily": DAYS,
    "one_time": DAYS,
    "business_daily": OPEN_DAYS,
    "first_business": MONTH_OPENINGS,
    "last_business": MONTH_CLOSINGS,
}


def is_business_calendar_axis() -> Column:
    """Check whether positions on the row's axis are defined by the business calendar."""
    return F.col("axis") >= OPEN_DAYS


def with_date_at(
    df: DataFrame, calendar: BusinessCalendar, position: Column, output_col: str
) -> DataFrame:
    """Add the date at `position` on each row's axis, or null if the calendar has no such date."""
    position_lookup = calendar.open_days.withColumn(
        "mark", F.explode(_position_keys())
    ).dropna(subset="mark")
    join_key = F.when(
        is_business_calendar_axis(),
        _encode_position_key(F.col("axis"), F.col("_position")),
    )
    df = df.withColumn("_position", position)
    df = calendar.lookup(df, join_key, position_lookup, "mark", _open_day="open_day")
    return df.withColumn(output_col, _date_at_position()).drop("_position", "_open_day")


def with_position_as_of(
    df: DataFrame, calendar: BusinessCalendar, day: Column | dt.date, output_col: str
) -> DataFrame:
    """Add each row's latest axis position on or before `day`, or null if there is none."""
    lookup_cols = {
        "_opens": "opens_through",
        "_opened": "opened_month",
        "_closed": "closed_month",
    }
    lookup_date = (
        day
        if isinstance(day, dt.date)
        else F.when(is_business_calendar_axis(), F.col("_day"))
    )
    df = calendar.lookup_day(
        df.withColumn("_day", F.lit(day)), lookup_date, **lookup_cols
    )
    return df.withColumn(output_col, _position_by_day()).drop("_day", *lookup_cols)


def _encode_position_key(axis: Column | int, position: Column) -> Column:
    """Encode an axis and position as a single integer for an efficient join key."""
    return position * 8 + axis


@cache
def _position_keys() -> Column:
    return F.array(
        _encode_position_key(OPEN_DAYS, F.col("open_no")),
        F.when(
            F.col("opens_month"), _encode_position_key(MONTH_OPENINGS, F.col("month"))
        ),
        F.when(
            F.col("closes_month"), _encode_position_key(MONTH_CLOSINGS, F.col("month"))
        ),
    )


@cache
def _date_at_position() -> Column:
    axis, position = F.col("axis"), F.col("_position")
    return (
        F.when(axis == DAYS, F.date_from_unix_date(position))
        .when(axis == MONTHS, day_in_month(position, F.col("day_of_month")))
        .otherwise(F.col("_open_day"))
    )


@cache
def _position_by_day() -> Column:
    axis, day = F.col("axis"), F.col("_day")
    is_before_due_day = (F.dayofmonth(day) < F.col("day_of_month")) & (
        day < F.last_day(day)
    )
    return (
        F.when(axis == DAYS, F.unix_date(day))
        .when(axis == MONTHS, month_no(day) - is_before_due_day.cast("int"))
        .when(axis == OPEN_DAYS, F.col("_opens"))
        .when(axis == MONTH_OPENINGS, F.col("_opened"))
        .otherwise(F.col("_closed"))
    )
