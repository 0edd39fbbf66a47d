"""Queries that resolve each schedule to a single due date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.functions.rendering import canonical_text
from duewise.operators import labels, resolve
from duewise.operators.icalendar import with_recurrence
from duewise.sources.calendars import load_house_calendar, market_calendars
from duewise.sources.register import load_register_series, load_resolved_register
from duewise.sources.tables import read_table


def resolve_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule's first due date, or a status explaining why it has none."""
    resolved = load_resolved_register(spark, data_dir)
    return resolved.select(
        "schedule_id", "kind", "effective_date", "status", "derived_date"
    )


def schedule_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors that each schedule's owner must fix before it can get a due date."""
    schedules = read_table(spark, data_dir, "schedules")
    errors = resolve.list_validation_errors(
        schedules, load_house_calendar(spark, data_dir)
    )
    return errors.select(
        "owner_id", "schedule_id", "status", "fault", "recurrence_text"
    )


def market_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each schedule's first due date using its market calendar."""
    schedules = read_table(spark, data_dir, "schedules")
    resolved = resolve.resolve_schedules(schedules, market_calendars(spark, data_dir))
    return resolved.select("schedule_id", "market", "kind", "status", "derived_date")


def canonical_recurrence_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each valid schedule's full recurrence rule as canonical text."""
    valid_schedules = load_resolved_register(spark, data_dir).filter(
        F.col("status") == resolve.STATUS_OK
    )
    return valid_schedules.select(
        "schedule_id", canonical_text().alias("canonical_text")
    )


def icalendar_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid schedule to an iCalendar start date (DTSTART) and recurrence rule (RRULE).

    Business-day rules also get the RDATE and EXDATE values needed to match the house calendar.
    """
    rules = with_recurrence(*load_register_series(spark, data_dir))
    return rules.select("schedule_id", "kind", "dtstart", "rrule", "rdate", "exdate")


def biweekly_next_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next biweekly date by aligning the start date to the weekday, then adding two weeks."""
    return labels.compute_biweekly_dates(
        read_table(spark, data_dir, "schedules")
    ).select(
        "schedule_id",
        "start_date",
        "recurrence_text",
        "first_occurrence",
        F.col("next_aligned").alias("next_occurrence_date"),
    )


def biweekly_next_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next biweekly date by adding two weeks to the start date, then advancing to the weekday."""
    return labels.compute_biweekly_dates(
        read_table(spark, data_dir, "schedules")
    ).select(
        "schedule_id",
        "start_date",
        "recurrence_text",
        F.col("next_strict").alias("next_occurrence_date"),
    )


def periodic_month_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next due date of schedules labelled monthly, quarterly, half-yearly, annual or one-time."""
    return labels.compute_periodic_dates(
        read_table(spark, data_dir, "schedules")
    ).select(
        "schedule_id",
        "frequency",
        "start_date",
        "step_months",
        "day_of_month",
        "derived_date",
    )
