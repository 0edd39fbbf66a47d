"""Queries that expose each intermediate step from text to due date, to trace how a date was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.functions import dates
from duewise.operators import texts
from duewise.sources.calendars import load_house_calendar
from duewise.sources.tables import read_table


def extract_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract N from "day N of every" in each text, without a range check."""
    return _select_components(spark, data_dir, "day_num")


def extract_effective_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date after "effective" in each text."""
    return _select_components(spark, data_dir, "effective_date")


def extract_effective_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day, month name and year after "effective" in each text, along with the parsed date."""
    return _select_components(
        spark, data_dir, "eff_day", "eff_month", "eff_year", "effective_date"
    )


def month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month name after "effective" in each text, and its number if the name is valid."""
    return _select_components(spark, data_dir, "eff_month", "eff_month_num")


def extract_end_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each text's raw end condition: the "until" date, falling back to the occurrence count."""
    return _select_components(spark, data_dir, "end_condition")


def extract_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the weekday after "on" in each text."""
    return _select_components(spark, data_dir, "weekday_name")


def weekday_number_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday of each text, numbered from Monday."""
    return _select_components(spark, data_dir, "weekday_name", "weekday_iso")


def weekday_number_sunday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday of each text, numbered from Sunday."""
    return _select_components(spark, data_dir, "weekday_name", "weekday_sunday")


def month_day_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day N of each text's effective month, clamped to month end, even if it has already passed."""
    same_month_date = dates.day_in_month(
        dates.month_no(F.col("effective_date")), F.col("day_num")
    )
    components_df = _select_components(spark, data_dir, "effective_date", "day_num")
    return components_df.withColumn("same_month_date", same_month_date)


def needs_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag texts that roll over to the next month because day N has passed by the effective date."""
    has_passed = dates.day_has_passed(F.col("effective_date"), F.col("day_num"))
    components_df = _select_components(spark, data_dir, "effective_date", "day_num")
    return components_df.withColumn("needs_next_month", has_passed)


def invalid_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's monthly due date and required components; the date is null if any is missing."""
    due_dates_df = texts.compute_monthly_due_dates(_read_texts(spark, data_dir))
    return due_dates_df.select(
        "recurrence_text",
        "day_num",
        "eff_day",
        "eff_month_num",
        "eff_year",
        "derived_date",
    )


def result_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the final output columns: each text and its formatted monthly due date."""
    due_dates_df = texts.with_report_date(
        texts.compute_monthly_due_dates(_read_texts(spark, data_dir))
    )
    return due_dates_df.select("recurrence_text", "derived_date_text")


def route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the texts and keep those whose pattern supports due date calculation."""
    classified_df = texts.classify_texts(_read_texts(spark, data_dir))
    return classified_df.filter(F.col("pattern_type").isin(*texts.DATED_PATTERNS))


def daily_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first due date of each "every day" text, which is its effective date."""
    return texts.compute_pattern_due_dates(
        _read_texts(spark, data_dir), ("daily",)
    ).drop("pattern_type")


def biweekly_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matching weekday on or after the effective date of each distinct "every N weeks" text."""
    return texts.compute_distinct_due_dates(
        _read_texts(spark, data_dir), ("biweekly",)
    ).drop("pattern_type")


def business_daily_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct "every business day" text, first due on the next open day."""
    return _get_calendar_due_dates(spark, data_dir, "daily_business")


def first_business_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first business day of the effective month for each distinct "first business day" text."""
    return _get_calendar_due_dates(spark, data_dir, "first_business")


def last_business_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last business day of the effective month for each distinct "last business day" text."""
    return _get_calendar_due_dates(spark, data_dir, "last_business")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recurrence_texts")


def _select_components(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return texts.extract_components(_read_texts(spark, data_dir)).select(
        "recurrence_text", *columns
    )


def _get_calendar_due_dates(
    spark: SparkSession, data_dir: str, pattern: str
) -> DataFrame:
    calendar = load_house_calendar(spark, data_dir)
    due_dates_df = texts.compute_distinct_due_dates(
        _read_texts(spark, data_dir), (pattern,), calendar
    )
    return due_dates_df.drop("pattern_type")
