"""Count and list due dates for the output of `resolve.working_series`.

A series has a slot at each position `origin + k * step` on its axis. Every slot is an occurrence,
except that first- and last-business-day rules skip months with no business day. Slots are counted
by division, so the cost is independent of how long ago a schedule started. Only the requested
dates are generated, and nothing here shuffles the schedules.
"""

import datetime as dt
from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.operators.axes import with_date_at, with_position_as_of
from duewise.operators.calendars import BusinessCalendar
from duewise.operators.rows import with_computed_columns

Day = Column | dt.date

POSITION_RANGE_COLUMNS = (
    "axis",
    "step",
    "day_of_month",
    "first_position",
    "last_position",
)

_MAX_UNROLLED_GAPS = 2


def count_due_by(
    series: DataFrame, calendar: BusinessCalendar, as_of: Day, output_col: str
) -> DataFrame:
    """Add the number of occurrences on or before `as_of`; 0 if `as_of` is null."""
    df = _with_reached_position(series, calendar, as_of)
    return with_computed_columns(
        df, **{output_col: _count_occurrences_reached(calendar.most_gaps)}
    ).drop("_reached")


def nth_due(
    series: DataFrame,
    calendar: BusinessCalendar,
    occurrence_no: Column,
    output_col: str,
) -> DataFrame:
    """Add the date of occurrence `occurrence_no` (1-based); null if there is no such occurrence."""
    df = series.withColumn("_number", occurrence_no)
    df = with_date_at(
        df, calendar, _occurrence_position_or_null(calendar.most_gaps), "_date"
    )
    due_date = F.when(_until(F.col("_date")) == F.col("_date"), F.col("_date"))
    return with_computed_columns(df, **{output_col: due_date}).drop("_number", "_date")


def with_latest_due_date(
    series: DataFrame, calendar: BusinessCalendar, as_of: Day, output_col: str
) -> DataFrame:
    """Add the date of the last occurrence on or before `as_of`; null if there is none."""
    with_counts = count_due_by(series, calendar, as_of, "_n_due")
    return nth_due(with_counts, calendar, F.col("_n_due"), output_col).drop("_n_due")


def due_around(series: DataFrame, calendar: BusinessCalendar, as_of: Day) -> DataFrame:
    """Add `n_past` and `previous_date` for occurrences before `as_of`, and `next_date` on or after it."""
    df = count_due_by(series, calendar, _day_before(as_of), "n_past")
    df = nth_due(df, calendar, F.col("n_past"), "previous_date")
    return nth_due(df, calendar, F.col("n_past") + 1, "next_date")


def occurrences_between(
    series: DataFrame, calendar: BusinessCalendar, start_date: Day, end_date: Day
) -> DataFrame:
    """Return one row per `occurrence_date` from `start_date` to `end_date`, inclusive.

    The bounds may vary by row. A null `start_date` is unbounded; a null `end_date` yields no rows.
    `occurrence_no` counts from the start of the series.
    """
    occurrences = explode_position_ranges(
        get_position_ranges(series, calendar, start_date, end_date), calendar
    )
    numbered = occurrences.withColumn(
        "occurrence_no", _count_occurrences_reached(calendar.most_gaps)
    )
    return numbered.drop("_reached", "first_position", "last_position")


def get_position_ranges(
    series: DataFrame, calendar: BusinessCalendar, start_date: Day, end_date: Day
) -> DataFrame:
    """Return series with a slot in the date range, adding their `first_position` and `last_position` in it.

    Rows with equal `POSITION_RANGE_COLUMNS` have the same due dates in the date range. Its length
    bounds the number of distinct position ranges, so reports aggregate them before exploding.
    """
    df = with_position_as_of(series, calendar, _day_before(start_date), "_before")
    df = _with_reached_position(df, calendar, end_date)
    df = with_computed_columns(df, **_position_range_columns(calendar.most_gaps)).drop(
        "_before", "_reached"
    )
    return df.filter(F.col("first_position") <= F.col("last_position"))


def explode_position_ranges(ranges: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Explode each position range into one row per `occurrence_date`, with its position as `_reached`."""
    slots = ranges.withColumn(
        "_reached", F.explode(F.sequence("first_position", "last_position", "step"))
    )
    with_dates = with_date_at(slots, calendar, F.col("_reached"), "occurrence_date")
    return with_dates.filter(F.isnotnull("occurrence_date"))


def _with_reached_position(
    series: DataFrame, calendar: BusinessCalendar, as_of: Day
) -> DataFrame:
    """Add `_reached`, the axis position at the earlier of `as_of` and `until_date`.

    When calendar lookups need a shuffle, a constant `as_of` is looked up separately from `until_date`.
    """
    if isinstance(as_of, Column) or calendar.broadcasts_day_index:
        return with_position_as_of(series, calendar, _until(as_of), "_reached")
    ends_earlier = F.col("until_date") < as_of
    df = with_position_as_of(series, calendar, as_of, "_reached")
    df = with_position_as_of(
        df, calendar, F.when(ends_earlier, F.col("until_date")), "_ended"
    )
    position = F.when(ends_earlier, F.col("_ended")).otherwise(F.col("_reached"))
    return df.withColumn("_reached", position).drop("_ended")


def _day_before(day: Day) -> Day:
    return (
        day - dt.timedelta(days=1)
        if isinstance(day, dt.date) and day > dt.date.min
        else F.date_sub(F.lit(day), 1)
    )


def _until(day: Day) -> Column:
    """Cap `day` at `until_date`. Unlike `least`, this returns null when `day` is null."""
    day, until_date = F.lit(day), F.col("until_date")
    return F.when(day > until_date, until_date).otherwise(day)


@cache
def _count_occurrences_reached(most_gaps: int) -> Column:
    position = F.col("_reached")

    def subtract_gap_slots(count: Column, gap: Column) -> Column:
        n_skipped = _count_slots_through(
            F.least(position, gap["after"] - 1)
        ) - _count_slots_through(gap["before"])
        return count - F.when(position > gap["before"], n_skipped).otherwise(0)

    return F.least(
        _fold_gaps(most_gaps, _count_slots_through(position), subtract_gap_slots),
        "max_count",
    )


@cache
def _occurrence_position_or_null(most_gaps: int) -> Column:
    occurrence_no = F.col("_number")
    is_in_range = occurrence_no.between(1, F.coalesce("max_count", occurrence_no))
    return F.when(is_in_range, _occurrence_position(occurrence_no, most_gaps))


@cache
def _position_range_columns(most_gaps: int) -> dict[str, Column]:
    last_position_by_date = _slot_position(_count_slots_through(F.col("_reached")) - 1)
    return {
        "first_position": _slot_position(_count_slots_through(F.col("_before"))),
        "last_position": F.least(
            last_position_by_date, _occurrence_position(F.col("max_count"), most_gaps)
        ),
    }


def _occurrence_position(occurrence_no: Column, most_gaps: int) -> Column:
    def skip_gap(slot: Column, gap: Column) -> Column:
        first_skipped_slot = _count_slots_through(gap["before"])
        n_skipped = _count_slots_through(gap["after"] - 1) - first_skipped_slot
        return slot + F.when(slot >= first_skipped_slot, n_skipped).otherwise(0)

    return _slot_position(_fold_gaps(most_gaps, occurrence_no - 1, skip_gap))


def _slot_position(slot: Column) -> Column:
    return F.col("origin") + slot * F.col("step")


def _count_slots_through(position: Column) -> Column:
    """Count the slots at or before `position`; 0 if it is null."""
    steps = (position - F.col("origin")) / F.col("step")
    return F.greatest((steps + 1).cast("int"), F.lit(0))


def _fold_gaps(
    most_gaps: int, initial_value: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Fold `merge` over the row's gaps, starting from `initial_value`.

    Spark has no codegen for `aggregate`, so the fold is unrolled for up to `_MAX_UNROLLED_GAPS` gaps.
    """
    if most_gaps <= _MAX_UNROLLED_GAPS:
        return reduce(
            merge, (F.get("gaps", index) for index in range(most_gaps)), initial_value
        )
    return F.coalesce(F.aggregate("gaps", initial_value, merge), initial_value)
