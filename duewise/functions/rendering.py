"""Render valid rules as text or iCalendar. The expressions use the output columns of `resolve_schedules`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewise.functions.text import WEEKDAYS

_SHORTEST_MONTH_DAYS = 28
_WORKING_WEEK = "BYDAY=MO,TU,WE,TH,FR"


def canonical_text() -> Column:
    """Render the rule as canonical English text that parses back to the same rule."""
    kind, every_n = F.col("kind"), F.col("every_n")
    period = F.when(every_n == 1, "month").otherwise(_join(every_n, " months"))
    weekday = _weekday([name.title() for name in WEEKDAYS])
    pattern = (
        F.when(kind == "one_time", "once")
        .when(kind == "daily", "every day")
        .when(kind == "business_daily", "every business day")
        .when(kind == "weekly", _join("every ", every_n, " weeks on ", weekday))
        .when(
            kind == "monthly_day",
            _join("day ", F.col("day_of_month"), " of every ", period),
        )
        .when(
            kind == "first_business", _join("the first business day of every ", period)
        )
        .when(kind == "last_business", _join("the last business day of every ", period))
    )
    return F.concat_ws(
        " ",
        _join(
            "Occurs ",
            pattern,
            " effective ",
            F.date_format("effective_date", "dd-MMM-yyyy"),
        ),
        _join("until ", F.date_format("until_date", "dd-MMM-yyyy")),
        _join("for ", F.col("max_occurrences"), " occurrences"),
    )


def build_icalendar_rule(count: Column, last_date: Column) -> Column:
    """Build the RFC 5545 recurrence rule (RRULE) for a series that starts on its first due date.

    RFC 5545 skips months that lack the requested day, so days after the 28th use BYSETPOS=-1 to clamp
    to month end. It has no business calendars, so business days are rendered as Monday to Friday.
    UNTIL and COUNT are mutually exclusive: `last_date` takes precedence over `count`, and the rule
    is unbounded if both are null.
    """
    kind, day = F.col("kind"), F.col("day_of_month")
    candidate_days = F.array_join(
        F.sequence(F.lit(_SHORTEST_MONTH_DAYS), day).cast("array<string>"), ","
    )
    month_day = F.when(
        day > _SHORTEST_MONTH_DAYS, _join(candidate_days, ";BYSETPOS=-1")
    ).otherwise(_join(day))
    pattern = (
        F.when(kind.isin("one_time", "daily"), "DAILY")
        .when(
            kind == "weekly",
            _join("WEEKLY;BYDAY=", _weekday([name[:2].upper() for name in WEEKDAYS])),
        )
        .when(kind == "monthly_day", _join("MONTHLY;BYMONTHDAY=", month_day))
        .when(kind == "business_daily", f"DAILY;{_WORKING_WEEK}")
        .when(kind == "first_business", f"MONTHLY;{_WORKING_WEEK};BYSETPOS=1")
        .when(kind == "last_business", f"MONTHLY;{_WORKING_WEEK};BYSETPOS=-1")
    )
    end_clause = F.coalesce(
        _join(";UNTIL=", icalendar_date(last_date)), _join(";COUNT=", count), F.lit("")
    )
    return _join("FREQ=", pattern, ";INTERVAL=", F.col("every_n"), end_clause)


def icalendar_date(day: Column) -> Column:
    """Format a date as an RFC 5545 DATE value."""
    return F.date_format(day, "yyyyMMdd")


def _join(*parts: Column | str) -> Column:
    """Concatenate the parts as strings, returning null if any part is null."""
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def _weekday(names: list[str]) -> Column:
    return F.get(F.lit(names), F.col("weekday") - 1)
