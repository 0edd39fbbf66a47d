"""Loaders for the preprocessed forms of the schedule register that many queries and jobs share."""

from pyspark.sql import DataFrame, SparkSession

from duewise.operators import completions
from duewise.operators.calendars import BusinessCalendar
from duewise.operators.resolve import resolve_schedules, working_series
from duewise.operators.rows import with_typed_start
from duewise.sources.calendars import load_house_calendar
from duewise.sources.tables import read_table
from duewise.workspace import stage, stage_counted


def load_typed_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the register with `start_date` parsed as a date."""
    return with_typed_start(read_table(spark, data_dir, "schedules"))


def load_resolved_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the register with each schedule's rule, status and first due date on the house calendar."""
    return resolve_schedules(
        read_table(spark, data_dir, "schedules"), load_house_calendar(spark, data_dir)
    )


def load_register_series(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, BusinessCalendar]:
    """Return the recurrence series of the working schedules, and the house calendar they use."""
    calendar = load_house_calendar(spark, data_dir)
    return working_series(read_table(spark, data_dir, "schedules"), calendar), calendar


def load_tracked_completions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, BusinessCalendar]:
    """Return completions matched to due dates, the staged series of their schedules, and the house calendar."""
    calendar = load_house_calendar(spark, data_dir)
    deduped_df, n_rows = stage_counted(
        completions.deduplicate_completions(read_table(spark, data_dir, "completions"))
    )
    series_df = stage(
        completions.get_tracked_series(
            read_table(spark, data_dir, "schedules"), deduped_df, calendar
        )
    )
    return (
        completions.match_to_due_dates(deduped_df, series_df, calendar, n_rows),
        series_df,
        calendar,
    )
