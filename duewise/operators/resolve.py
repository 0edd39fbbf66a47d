"""Resolve each schedule to its first due date, or to a status explaining why it has none."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.functions.dates import day_has_passed, month_no, weekday_on_or_after
from duewise.functions.patterns import UNKNOWN, look_up
from duewise.operators import axes
from duewise.operators.calendars import BusinessCalendar
from duewise.operators.rows import (
    FOLDED_TEXT_COLUMN,
    with_computed_columns,
    with_folded_text,
)
from duewise.operators.rules import parse_rules, stated_day

STATUS_OK = "ok"

_PLACEMENT_COLUMNS = ("axis", "origin", "step", "max_count", "gaps")
SERIES_COLUMNS = (*_PLACEMENT_COLUMNS, "day_of_month", "until_date")
SERIES_SCHEMA = (
    "axis int, origin int, step int, max_count int, gaps array<struct<before: int, after: int>>,"
    " day_of_month int, until_date date"
)


def resolve_schedules(schedules: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Add the rule columns, `status` and `derived_date` to a batch or streaming DataFrame of schedules."""
    return resolve_rules(parse_rules(schedules), calendar)


def resolve_rules(rules: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Add `status` and `derived_date`, the first due date on or after the effective date.

    Statuses in order of precedence are unknown_pattern, bad_effective_date, bad_parameter,
    outside_calendar, ended and ok. Only ok rules have a date. Month-based rules consider two
    candidate months: the start month and the month one period later.
    """
    return _place(rules, calendar).drop(*_PLACEMENT_COLUMNS)


def working_series(schedules: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Return the ok rows of `resolve_schedules`, with the `SERIES_COLUMNS` needed for later due dates."""
    return _place(parse_rules(schedules), calendar).filter(F.col("status") == STATUS_OK)


def all_series(schedules: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Like `working_series`, but keep schedules with a non-ok status as series without due dates."""
    resolved = _place(parse_rules(schedules), calendar)
    return resolved.withColumn(
        "origin", F.when(F.col("status") == STATUS_OK, F.col("origin"))
    )


def list_validation_errors(
    schedules: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Return one row per schedule and failed check (`fault`); `status` reports only the first failure.

    The first due date is validated only if the rule itself is valid, but an end date before the
    start date is always reported.
    """
    df = _with_first_date(parse_rules(schedules), calendar)
    df = with_computed_columns(df, status=_status()).filter(
        F.col("status") != STATUS_OK
    )
    df = with_computed_columns(
        with_folded_text(df),
        _names_day=stated_day(F.col(FOLDED_TEXT_COLUMN)).isNotNull(),
    ).drop(FOLDED_TEXT_COLUMN)
    checks = {
        name: condition
        for group in _validation_checks().values()
        for name, condition in group.items()
    }
    for name in ("no_open_day", "ends_before_first_date"):
        checks[name] &= F.col("status").isin("outside_calendar", "ended")
    checks["ends_before_first_date"] |= F.col("until_date") < F.col("effective_date")
    checks["day_out_of_range"] |= checks["no_day_of_month"] & F.col("_names_day")
    checks["no_day_of_month"] &= ~F.col("_names_day")
    failed_check = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        df.withColumn("fault", failed_check)
        .dropna(subset="fault")
        .drop("_first", "_names_day", *_PLACEMENT_COLUMNS)
    )


def _place(rules: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    df = with_computed_columns(_with_first_date(rules, calendar), status=_status())
    return df.withColumn(
        "derived_date", F.when(F.col("status") == STATUS_OK, F.col("_first"))
    ).drop("_first")


def _with_first_date(rules: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    lookup_cols = {
        "_opens_before": "opens_before",
        "_opening_month": "opening_month",
        "_closing_month": "closing_month",
        "_gaps": "gaps",
    }
    df = calendar.lookup_day(
        rules.withColumn("axis", _axis()), F.col("effective_date"), **lookup_cols
    )
    return axes.with_date_at(
        df.withColumns(_placement_columns()), calendar, F.col("origin"), "_first"
    ).drop(*lookup_cols)


@cache
def _axis() -> Column:
    return look_up(F.col("kind"), axes.AXIS_BY_KIND)


@cache
def _placement_columns() -> dict[str, Column]:
    axis = F.col("axis")
    start_date = F.col("effective_date")
    every_n = F.col("every_n")
    is_weekly = F.col("kind") == "weekly"
    start_month = month_no(start_date)
    is_due_in_start_month = (
        F.when(axis == axes.MONTHS, ~day_has_passed(start_date, F.col("day_of_month")))
        .when(axis == axes.MONTH_OPENINGS, F.col("_opening_month") == start_month)
        .otherwise(F.col("_closing_month") == start_month)
    )
    origin = (
        F.when(
            is_weekly, F.unix_date(weekday_on_or_after(start_date, F.col("weekday")))
        )
        .when(axis == axes.DAYS, F.unix_date(start_date))
        .when(axis == axes.OPEN_DAYS, F.col("_opens_before") + 1)
        .otherwise(start_month + F.when(is_due_in_start_month, 0).otherwise(every_n))
    )
    return {
        "origin": origin,
        "step": F.when(is_weekly, every_n * 7).otherwise(every_n),
        "max_count": F.when(F.col("kind") == "one_time", 1).otherwise(
            F.col("max_occurrences")
        ),
        "gaps": F.when(axis >= axes.MONTH_OPENINGS, F.col("_gaps")),
    }


@cache
def _validation_checks() -> dict[str, dict[str, Column]]:
    """Return the failure conditions grouped by resulting status, in order of precedence."""
    kind = F.col("kind")
    first_due_date = F.col("_first")
    day_of_month = F.col("day_of_month")
    return {
        "unknown_pattern": {"no_known_phrase": kind == UNKNOWN},
        "bad_effective_date": {"no_readable_start": F.isnull("effective_date")},
        "bad_parameter": {
            "no_weekday": (kind == "weekly") & F.isnull("weekday"),
            "no_day_of_month": (kind == "monthly_day") & day_of_month.isNull(),
            "day_out_of_range": ~day_of_month.between(1, 31),
            "period_out_of_range": F.coalesce("every_n", F.lit(0)) < 1,
            "unreadable_end": F.col("end_unreadable"),
        },
        "outside_calendar": {"no_open_day": first_due_date.isNull()},
        "ended": {
            "ends_before_first_date": first_due_date > F.col("until_date"),
            "count_is_zero": F.col("max_occurrences") == 0,
        },
    }


@cache
def _status() -> Column:
    failures = (
        F.when(reduce(or_, checks.values()), status)
        for status, checks in _validation_checks().items()
    )
    return F.coalesce(*failures, F.lit(STATUS_OK))
