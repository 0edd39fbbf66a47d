"""Convert due date series to RFC 5545 (iCalendar) recurrence properties."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.functions.dates import is_weekday, month_no
from duewise.functions.rendering import icalendar_date, build_icalendar_rule
from duewise.operators import axes
from duewise.operators.calendars import BusinessCalendar
from duewise.operators.series import count_due_by, nth_due


def with_recurrence(series: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Add `dtstart`, `rrule`, `rdate` and `exdate`, which together expand to exactly the due dates.

    A business-day rule is expressed for Monday to Friday and ends on its last due date, no later than
    the end of the calendar. `rdate` lists the due dates the rule misses and `exdate` the extra dates
    it generates. Both are comma-separated, and null when empty.
    """
    end_date = F.coalesce(
        "until_date", F.when(axes.is_business_calendar_axis(), dt.date.max)
    )
    df = count_due_by(series, calendar, end_date, "_n_due")
    df = nth_due(
        df, calendar, F.when(axes.is_business_calendar_axis(), F.col("_n_due")), "_last"
    )
    df = df.join(_get_calendar_exceptions(calendar), [*calendar.keys, "axis"], "left")

    def applies_to_series(day: Column) -> Column:
        matches_interval = (month_no(day) - month_no(F.col("derived_date"))) % F.col(
            "every_n"
        ) == 0
        return day.between(F.col("derived_date"), F.col("_last")) & matches_interval

    def format_dates(dates_col: str) -> Column:
        return F.nullif(
            F.array_join(
                F.transform(F.filter(dates_col, applies_to_series), icalendar_date), ","
            ),
            F.lit(""),
        )

    count = F.when(F.isnotnull("until_date"), F.col("_n_due")).otherwise(
        F.col("max_count")
    )
    properties = {
        "dtstart": F.col("derived_date"),
        "rrule": build_icalendar_rule(count, F.col("_last")),
        "rdate": format_dates("_added"),
        "exdate": format_dates("_removed"),
    }
    return df.withColumns(properties).drop("_n_due", "_last", "_added", "_removed")


def _get_calendar_exceptions(calendar: BusinessCalendar) -> DataFrame:
    """Return the dates `_added` and `_removed` relative to a Monday-Friday week, per calendar and business axis."""
    day, weekday = F.col("day"), F.weekday("day")
    prev_weekday = F.date_sub(day, F.when(weekday == 0, 3).otherwise(1))
    next_weekday = F.date_add(day, F.when(weekday == 4, 3).otherwise(1))
    conditions_by_axis = {
        axes.OPEN_DAYS: (F.lit(True), F.lit(True)),
        axes.MONTH_OPENINGS: (
            F.col("opens_month"),
            F.month(prev_weekday) != F.month(day),
        ),
        axes.MONTH_CLOSINGS: (
            F.col("closes_month"),
            F.month(next_weekday) != F.month(day),
        ),
    }
    flags = (
        F.struct(F.lit(axis), F.col("is_open") & actual, is_weekday(day) & baseline)
        for axis, (actual, baseline) in conditions_by_axis.items()
    )
    flagged = calendar.day_index.select(
        *calendar.keys, day, F.inline(F.array(*flags)).alias("axis", "real", "plain")
    )
    exceptions = flagged.filter(F.col("real") != F.col("plain"))
    return exceptions.groupBy(*calendar.keys, "axis").agg(
        F.sort_array(F.collect_list(F.when(F.col("real"), day))).alias("_added"),
        F.sort_array(F.collect_list(F.when(F.col("plain"), day))).alias("_removed"),
    )
