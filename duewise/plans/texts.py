"""Queries on the `recurrence_texts` table, which has no primary key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.operators import texts, wording
from duewise.periods import HORIZON_DAYS
from duewise.sources.calendars import load_house_calendar
from duewise.sources.tables import read_table


def resolve_all_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one formatted due date per text for the six patterns that can be resolved from text alone."""
    texts_df = read_table(spark, data_dir, "recurrence_texts")
    return texts.with_report_date(
        texts.resolve_text_due_dates(texts_df, load_house_calendar(spark, data_dir))
    )


def monthly_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next due date of "day N of every month" texts, allowing for short months and rollover."""
    due_dates_df = texts.compute_monthly_due_dates(
        read_table(spark, data_dir, "recurrence_texts")
    )
    return texts.with_report_date(
        due_dates_df.select("recurrence_text", "derived_date")
    )


def extract_text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day number, effective date and its parts, end condition and weekday from each text."""
    return texts.extract_components(
        read_table(spark, data_dir, "recurrence_texts")
    ).select(
        "recurrence_text",
        "day_num",
        "eff_day",
        "eff_month_num",
        "eff_year",
        "effective_date",
        "end_condition",
        "weekday_name",
        "weekday_iso",
        "weekday_sunday",
    )


def every_n_weeks_series(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Generate occurrence dates for each distinct "every N weeks" text over the horizon (a year by default)."""
    rules_df = texts.parse_weekly_rules(read_table(spark, data_dir, "recurrence_texts"))
    dates_df = texts.explode_weekly_dates(
        rules_df, F.col("every_n"), F.date_add("effective_date", horizon_days)
    )
    return dates_df.select(
        "recurrence_text", "every_n", "occurrence_no", "occurrence_date"
    )


def unknown_text_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unrecognised text templates to show which new patterns would cover the most rows."""
    return wording.find_unknown_templates(
        read_table(spark, data_dir, "recurrence_texts")
    )


def suggest_text_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest recognised template for each mistyped one."""
    return wording.suggest_template_repairs(
        read_table(spark, data_dir, "recurrence_texts")
    )


def frequent_texts(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the frequent texts that account for a large share of the rows."""
    frequent_df = wording.find_frequent_texts(
        read_table(spark, data_dir, "recurrence_texts"), min_share
    )
    return frequent_df.select(
        "recurrence_text", F.col("n_rows").alias("approx_rows"), "total_rows"
    )
