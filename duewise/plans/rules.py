"""Queries that classify the register, parse it into rules and compare the rules with each other."""

from pyspark.sql import DataFrame, SparkSession

from duewise.operators import labels, ranking, register, rules
from duewise.operators.rows import with_typed_start
from duewise.periods import LAST_FIVE_YEARS, Period
from duewise.sources.tables import read_table


def classify_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each schedule by its label and text, returning the pattern type and its parameter."""
    classified_df = labels.classify_labels(read_table(spark, data_dir, "schedules"))
    return classified_df.select(
        "schedule_id", "frequency", "recurrence_text", "pattern_type", "pattern_value"
    )


def schedule_effective_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule's effective date and the days between its start column and the date in its text."""
    comparison_df = rules.compare_start_dates(read_table(spark, data_dir, "schedules"))
    return comparison_df.select(
        "schedule_id", "column_date", "text_date", "effective_date", "days_apart"
    )


def schedule_end_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each schedule's end clauses into a typed end date and occurrence count."""
    parsed_df = rules.parse_end_conditions(read_table(spark, data_dir, "schedules"))
    return parsed_df.select("schedule_id", *rules.END_COLUMNS)


def parse_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each schedule into a typed recurrence rule."""
    return _load_rules(spark, data_dir).select("schedule_id", *rules.RULE_COLUMNS)


def schedule_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to schedules, ordered by start date (nulls first), then by ID."""
    schedules_df = with_typed_start(read_table(spark, data_dir, "schedules"))
    order_cols = ["start_date", "schedule_id"]
    numbered_df = ranking.add_global_row_number(
        schedules_df.select(*order_cols), order_cols, "row_id"
    )
    return numbered_df.select("schedule_id", "start_date", "row_id")


def duplicate_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schedules with the same owner and rule, regardless of wording, and identify the one to keep."""
    return register.find_duplicates(_load_rules(spark, data_dir))


def overlapping_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schedules with the same owner and pattern whose active periods overlap."""
    return register.find_overlaps(_load_rules(spark, data_dir))


def schedules_in_force_by_day(
    spark: SparkSession, data_dir: str, period: Period = LAST_FIVE_YEARS
) -> DataFrame:
    """Count active, starting and expiring schedules per day and kind."""
    return register.count_active_by_day(_load_rules(spark, data_dir), *period)


def _load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.parse_rules(read_table(spark, data_dir, "schedules"))
