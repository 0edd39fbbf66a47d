"""Reconcile completions with due dates."""

import datetime as dt
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewise.operators import business_days
from duewise.operators.calendars import BusinessCalendar
from duewise.operators.resolve import SERIES_COLUMNS, all_series
from duewise.operators.series import (
    count_due_by,
    with_latest_due_date,
    nth_due,
    occurrences_between,
)
from duewise.operators.skew import salted_join

_DEDUP_KEY = ("completion_id", "schedule_id", "completed_at")

# Typical number of days between due dates for each frequency label, in ascending order.
LABEL_DAYS = {
    "Daily": 1,
    "Weekly": 7,
    "Every other Week": 14,
    "Monthly": 30,
    "Quarterly": 91,
    "Every 6 Months": 182,
    "Annually": 365,
}


def get_tracked_series(
    schedules: DataFrame, completions: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Return the series of the schedules that have a timestamped completion.

    Few schedules are tracked, so they are filtered before any text is parsed.
    """
    tracked_ids = (
        completions.filter(F.isnotnull("completed_at")).select("schedule_id").distinct()
    )
    series = all_series(
        schedules.join(tracked_ids, "schedule_id", "left_semi"), calendar
    )
    return series.select(
        "schedule_id", "owner_id", *calendar.keys, "kind", *SERIES_COLUMNS
    )


def deduplicate_completions(completions: DataFrame) -> DataFrame:
    """Remove duplicate deliveries of the same completion."""
    return completions.select(*_DEDUP_KEY).distinct()


def match_to_due_dates(
    completions: DataFrame,
    tracked_series: DataFrame,
    calendar: BusinessCalendar,
    n_rows: int | None = None,
) -> DataFrame:
    """Return the `due_date`, `days_late` and `outcome` of already deduplicated completions.

    A completion matches the latest due date on or before its date. The outcome is incomplete,
    unknown_schedule, nothing_due, on_time or late. `n_rows` is passed to `salted_join`.
    """
    joined = salted_join(
        completions,
        tracked_series,
        ["schedule_id"],
        "left",
        spread_by="completion_id",
        n_rows=n_rows,
    )
    completion_date = F.to_date("completed_at")
    days_late = F.datediff(completion_date, "due_date")
    outcome = (
        F.when(F.isnull("schedule_id") | F.isnull("completed_at"), "incomplete")
        .when(F.isnull("kind"), "unknown_schedule")
        .when(F.isnull("due_date"), "nothing_due")
        .when(days_late == 0, "on_time")
        .otherwise("late")
    )
    return with_latest_due_date(joined, calendar, completion_date, "due_date").select(
        *_DEDUP_KEY, "due_date", days_late.alias("days_late"), outcome.alias("outcome")
    )


def reconcile(
    matched: DataFrame,
    tracked_series: DataFrame,
    calendar: BusinessCalendar,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Reconcile each tracked occurrence in a date range with the output of `match_to_due_dates`.

    Adds `n_completions`, `first_completed_at` and the `outcome`: on_time, late or missed.
    """
    matched_in_range = matched.filter(F.col("due_date").between(start_date, end_date))
    completion_stats = matched_in_range.groupBy(
        "schedule_id", F.col("due_date").alias("occurrence_date")
    ).agg(
        F.count("*").alias("n_completions"),
        F.min("completed_at").alias("first_completed_at"),
    )
    outcome = (
        F.when(F.isnull("first_completed_at"), "missed")
        .when(F.to_date("first_completed_at") == F.col("occurrence_date"), "on_time")
        .otherwise("late")
    )
    return (
        occurrences_between(tracked_series, calendar, start_date, end_date)
        .join(completion_stats, ["schedule_id", "occurrence_date"], "left")
        .withColumns(
            {"n_completions": F.coalesce("n_completions", F.lit(0)), "outcome": outcome}
        )
    )


def with_business_days_late(
    reconciled: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Add the number of business days from each occurrence to its first completion, or null if missed."""
    due = F.col("occurrence_date")
    completed = F.to_date("first_completed_at")
    df = business_days.count_business_days_between(
        reconciled, calendar, due, completed, "business_days_late"
    )
    return df.drop("both_covered")


def missed_streaks(reconciled: DataFrame, min_length: int = 2) -> DataFrame:
    """Find streaks of consecutive missed occurrences. A streak is `still_open` until a completion ends it."""
    desc_window = Window.partitionBy("schedule_id").orderBy(F.desc("occurrence_date"))
    is_missed = F.col("outcome") == "missed"
    with_streak_key = reconciled.withColumn(
        "n_signed_later", F.count_if(~is_missed).over(desc_window)
    )
    streaks = (
        with_streak_key.filter(is_missed)
        .groupBy("schedule_id", "n_signed_later")
        .agg(
            F.min("occurrence_date").alias("first_missed"),
            F.max("occurrence_date").alias("last_missed"),
            F.count("*").cast("int").alias("n_missed"),
            (F.col("n_signed_later") == 0).alias("still_open"),
        )
    )
    return streaks.filter(F.col("n_missed") >= min_length).drop("n_signed_later")


def get_completion_days(completions: DataFrame) -> DataFrame:
    """Return the distinct pairs of `schedule_id` and `day` that have a completion."""
    return (
        completions.select("schedule_id", F.to_date("completed_at").alias("day"))
        .dropna()
        .distinct()
    )


def get_completion_gaps(completions: DataFrame) -> DataFrame:
    """Return `get_completion_days` with the `gap` in days since the schedule's previous completion day."""
    previous_day = F.lag("day").over(Window.partitionBy("schedule_id").orderBy("day"))
    return get_completion_days(completions).withColumn(
        "gap", F.datediff("day", previous_day)
    )


def infer_frequency(completions: DataFrame, min_dates: int = 3) -> DataFrame:
    """Return each schedule's completion date count (`n_dates`), `median_gap` and `inferred_frequency`."""
    gap_stats = (
        get_completion_gaps(completions)
        .groupBy("schedule_id")
        .agg(
            F.count("*").cast("int").alias("n_dates"),
            F.median("gap").alias("median_gap"),
        )
        .filter(F.col("n_dates") >= min_dates)
    )
    return gap_stats.withColumn(
        "inferred_frequency", nearest_label(F.col("median_gap"))
    )


def nearest_label(gap_days: Column) -> Column:
    """Return the `LABEL_DAYS` label nearest to a gap, breaking ties toward the shorter interval."""
    midpoint_cases = [
        F.when(gap_days <= (LABEL_DAYS[shorter] + LABEL_DAYS[longer]) / 2, shorter)
        for shorter, longer in pairwise(LABEL_DAYS)
    ]
    return F.coalesce(
        *midpoint_cases, F.when(gap_days.isNotNull(), list(LABEL_DAYS)[-1])
    )


def find_overdue(
    progress: DataFrame, calendar: BusinessCalendar, as_of: dt.date
) -> DataFrame:
    """Find series with a due date after their `last_done` date and before `as_of`."""
    df = count_due_by(progress, calendar, F.col("last_done"), "n_done")
    df = count_due_by(df, calendar, F.date_sub(F.lit(as_of), 1), "n_due")
    df = nth_due(df, calendar, F.col("n_done") + 1, "overdue_since")
    n_overdue = (F.col("n_due") - F.col("n_done")).alias("n_overdue")
    overdue = df.filter(F.col("overdue_since") < as_of)
    return overdue.select("schedule_id", "last_done", "overdue_since", n_overdue)
