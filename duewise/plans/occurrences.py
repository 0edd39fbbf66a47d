"""Queries on each schedule's full series of occurrences."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.operators import business_days, labels, series, texts, versions, workload
from duewise.operators.resolve import working_series
from duewise.periods import (
    AS_OF,
    HORIZON_DAYS,
    LAST_WRITABLE_DATE,
    NEXT_QUARTER,
    Period,
)
from duewise.sources.calendars import load_house_calendar, market_calendars
from duewise.sources.register import load_register_series
from duewise.sources.tables import read_table


def expand_occurrences(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """List each schedule's occurrences up to its until date, count limit or `horizon_days` from its start."""
    effective_date = F.col("effective_date")
    occurrences = series.occurrences_between(
        *load_register_series(spark, data_dir),
        effective_date,
        F.date_add(effective_date, horizon_days),
    )
    return occurrences.select("schedule_id", "kind", "occurrence_no", "occurrence_date")


def market_occurrences(
    spark: SparkSession, data_dir: str, period: Period = NEXT_QUARTER
) -> DataFrame:
    """List all occurrences in a period, using each schedule's market calendar for business days."""
    calendars = market_calendars(spark, data_dir)
    valid_series = working_series(read_table(spark, data_dir, "schedules"), calendars)
    occurrences = series.occurrences_between(valid_series, calendars, *period)
    return occurrences.select(
        "schedule_id", "market", "kind", "occurrence_no", "occurrence_date"
    )


def next_due_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return each valid schedule's previous due date, past occurrence count and next due date."""
    due_dates = series.due_around(*load_register_series(spark, data_dir), as_of)
    return due_dates.select("schedule_id", "previous_date", "n_past", "next_date")


def final_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last due date and unused count of each schedule with an until date or count limit."""
    valid_series, calendar = load_register_series(spark, data_dir)
    bounded_series = valid_series.filter(
        F.isnotnull("until_date") | F.isnotnull("max_count")
    )
    with_counts = series.count_due_by(
        bounded_series, calendar, LAST_WRITABLE_DATE, "n_occurrences"
    )
    with_last_date = series.nth_due(
        with_counts, calendar, F.col("n_occurrences"), "last_date"
    )
    unused_count = F.col("max_occurrences") - F.col("n_occurrences")
    return with_last_date.select(
        "schedule_id", "n_occurrences", "last_date", unused_count.alias("unused_count")
    )


def closed_day_occurrences(
    spark: SparkSession, data_dir: str, period: Period = NEXT_QUARTER
) -> DataFrame:
    """Return occurrences on non-business days, with the business day each one rolls to."""
    rolled = workload.find_closed_day_occurrences(
        *load_register_series(spark, data_dir), *period
    )
    return rolled.select(
        "schedule_id", "occurrence_date", "moved_to", "days_moved", "collides"
    )


def occurrences_by_version(
    spark: SparkSession, data_dir: str, period: Period = NEXT_QUARTER
) -> DataFrame:
    """List point-in-time occurrences, using the schedule version active at the start of each day."""
    calendar = load_house_calendar(spark, data_dir)
    active_versions = versions.get_active_versions(
        read_table(spark, data_dir, "schedules"),
        read_table(spark, data_dir, "schedule_changes"),
        *period,
        describe=lambda df: working_series(df, calendar),
    )
    occurrences = series.occurrences_between(
        active_versions, calendar, F.col("first_day"), F.col("last_day")
    )
    return occurrences.select("schedule_id", "occurrence_date", "change_id")


def date_series(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Expand each biweekly schedule to daily rows up to `horizon_days` from its start, flagging business days."""
    biweekly = labels.compute_biweekly_dates(read_table(spark, data_dir, "schedules"))
    days = business_days.explode_date_range(biweekly, F.col("start_date"), horizon_days)
    flagged = business_days.add_is_open_flag(
        days, load_house_calendar(spark, data_dir), F.col("series_date")
    )
    weekday = F.dayofweek("series_date").alias("weekday_sunday")
    return flagged.select(
        "schedule_id", "day_offset", "series_date", weekday, "is_open"
    )


def biweekly_series(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """List each biweekly schedule's occurrences, exactly two weeks apart, up to `horizon_days` from its start."""
    biweekly = labels.compute_biweekly_dates(read_table(spark, data_dir, "schedules"))
    occurrences = texts.explode_weekly_dates(
        biweekly, 2, F.date_add("start_date", horizon_days)
    )
    return occurrences.select("schedule_id", "occurrence_no", "occurrence_date")
