"""Queries for date rolling and business-day arithmetic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.operators import business_days
from duewise.operators.calendar_upkeep import build_joint_calendar
from duewise.sources.calendars import load_house_calendar, market_calendars
from duewise.sources.register import load_typed_register
from duewise.sources.tables import read_table


def next_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first business day on or after each start date, dropping schedules that have none."""
    rolled = load_house_calendar(spark, data_dir).lookup_day(
        load_typed_register(spark, data_dir),
        F.col("start_date"),
        derived_date="following",
    )
    return rolled.select("schedule_id", "start_date", "derived_date").dropna(
        subset="derived_date"
    )


def first_business_rolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first business day of each effective date's month, or of the next month if it has passed."""
    month_openings = business_days.next_month_opening(
        read_table(spark, data_dir, "effective_dates"),
        load_house_calendar(spark, data_dir),
        F.col("effective_date"),
    )
    rolled_date = F.col("rolled_opening").alias("final_derived_date")
    return month_openings.select("id", "effective_date", rolled_date)


def business_days_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the business days in each effective date's month, numbered from month start and month end."""
    return business_days.explode_month_business_days(
        read_table(spark, data_dir, "effective_dates"),
        load_house_calendar(spark, data_dir),
        F.col("effective_date"),
    )


def roll_to_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each effective date using the following, preceding and modified-following conventions."""
    return business_days.add_rolled_dates(
        read_table(spark, data_dir, "effective_dates"),
        load_house_calendar(spark, data_dir),
        F.col("effective_date"),
    )


def add_business_days(
    spark: SparkSession, data_dir: str, reminder_days: int = 5, settlement_days: int = 2
) -> DataFrame:
    """Offset each start date by market business days to get an earlier reminder and a later settlement date."""
    shifted = business_days.shift(
        load_typed_register(spark, data_dir),
        market_calendars(spark, data_dir),
        F.col("start_date"),
        reminder_date=-reminder_days,
        settlement_date=settlement_days,
    )
    return shifted.select(
        "schedule_id", "market", "start_date", "reminder_date", "settlement_date"
    )


def business_days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each schedule's lead time from saved date to start date, in calendar and market business days."""
    saved_date = F.to_date("saved_at")
    start_date = F.col("start_date")
    with_counts = business_days.count_business_days_between(
        load_typed_register(spark, data_dir),
        market_calendars(spark, data_dir),
        saved_date,
        start_date,
        "n_open",
    )
    return with_counts.select(
        "schedule_id",
        saved_date.alias("saved_date"),
        start_date,
        F.datediff(start_date, saved_date).alias("calendar_days"),
        F.when(F.col("both_covered"), F.col("n_open")).alias("business_days"),
    )


def joint_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each start date forward on its market calendar and on the joint market and house calendar."""
    calendars = market_calendars(spark, data_dir)
    start_date = F.col("start_date")
    joint_calendar = build_joint_calendar(
        calendars, read_table(spark, data_dir, "business_dates")
    )
    rolled = calendars.lookup_day(
        load_typed_register(spark, data_dir), start_date, market_date="following"
    )
    rolled = joint_calendar.lookup_day(rolled, start_date, joint_date="following")
    return rolled.select(
        "schedule_id", "market", start_date, "market_date", "joint_date"
    )
