"""Queries that expose each step of deriving a due date from a label or date column, for debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.functions import dates
from duewise.operators import business_days, labels, ranking, texts
from duewise.sources.calendars import load_house_calendar, read_market_days
from duewise.sources.register import load_typed_register
from duewise.sources.tables import read_table


def schedule_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule's recurrence text and parsed start date."""
    return load_typed_register(spark, data_dir).select(
        "schedule_id", "start_date", "recurrence_text"
    )


def calendar_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's distinct business days, dropping null or unparseable values."""
    return read_market_days(spark, data_dir).dropna().distinct()


def calendar_month_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first business day of each month in the house calendar."""
    first_open = F.col("first_open")
    return load_house_calendar(spark, data_dir).month_index.select(
        first_open.alias("first_business_date"),
        F.year(first_open).alias("year"),
        F.month(first_open).alias("month"),
    )


def pattern_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the parameter required by each schedule's frequency label: a position, weekday or day number."""
    classified = labels.classify_labels(read_table(spark, data_dir, "schedules"))
    return classified.select("schedule_id", "pattern_type", "pattern_value")


def weekday_on_or_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matching weekday on or after each biweekly schedule's start date."""
    biweekly = labels.compute_biweekly_dates(read_table(spark, data_dir, "schedules"))
    return biweekly.select("schedule_id", "start_date", "weekday", "first_occurrence")


def next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year and month number of the month after each effective date."""
    next_month_date = F.add_months("effective_date", 1)
    next_month_columns = {
        "next_year": F.year(next_month_date),
        "next_month": F.month(next_month_date),
    }
    return read_table(spark, data_dir, "effective_dates").withColumns(
        next_month_columns
    )


def monthly_first_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first month start on or after each effective date."""
    month_start = dates.next_day_of_month(F.col("effective_date"), F.lit(1))
    return read_table(spark, data_dir, "effective_dates").withColumn(
        "derived_date", month_start
    )


def earliest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest effective date for each agreement."""
    agreements = read_table(spark, data_dir, "effective_dates")
    return ranking.earliest_per_key(agreements, ["id"], ["effective_date"])


def first_business_if_upcoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first business day of each effective date's month, unless it has passed."""
    upcoming_date = F.col("upcoming_opening").alias("derived_date")
    return _load_month_openings(spark, data_dir).select(
        "id", "effective_date", upcoming_date
    )


def first_business_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first business day of the month after each effective date."""
    next_first_business_date = F.col("next_month_opening").alias(
        "next_first_business_date"
    )
    return _load_month_openings(spark, data_dir).select(
        "id", "effective_date", next_first_business_date
    )


def quarterly_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next due date of each quarterly schedule."""
    return _get_due_dates_for_label(spark, data_dir, "Quarterly")


def half_yearly_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next due date of each half-yearly schedule."""
    return _get_due_dates_for_label(spark, data_dir, "Every 6 Months")


def annual_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next due date of each annual schedule."""
    return _get_due_dates_for_label(spark, data_dir, "Annually")


def one_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the due date of each one-time schedule."""
    return _get_due_dates_for_label(spark, data_dir, "One-Time").drop("day_of_month")


def format_derived_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the due date of each month-based or one-time schedule for reporting."""
    due_dates = labels.compute_periodic_dates(read_table(spark, data_dir, "schedules"))
    return texts.with_report_date(due_dates.select("schedule_id", "derived_date"))


def _load_month_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_days.next_month_opening(
        read_table(spark, data_dir, "effective_dates"),
        load_house_calendar(spark, data_dir),
        F.col("effective_date"),
    )


def _get_due_dates_for_label(
    spark: SparkSession, data_dir: str, label: str
) -> DataFrame:
    schedules = read_table(spark, data_dir, "schedules").filter(
        F.col("frequency") == label
    )
    due_dates = labels.compute_periodic_dates(schedules)
    return due_dates.select("schedule_id", "start_date", "day_of_month", "derived_date")
