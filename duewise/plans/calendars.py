"""Queries that build, summarise and validate business calendars."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewise.operators import calendar_upkeep
from duewise.operators.resolve import working_series
from duewise.periods import AS_OF, CALENDAR_DECADE, HORIZON_DAYS, Period
from duewise.sources.calendars import market_calendars
from duewise.sources.register import load_typed_register
from duewise.sources.tables import read_table


def calendar_weekdays(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build a Monday-to-Friday calendar extending `horizon_days` from the register's latest saved date."""
    last_saved = F.to_date(F.max("saved_at")).alias("today")
    anchor_df = read_table(spark, data_dir, "schedules").agg(last_saved)
    date_bounds = (F.col("today"), F.date_add("today", horizon_days))
    return calendar_upkeep.explode_weekdays(anchor_df, *date_bounds).select(
        "trade_date"
    )


def build_market_calendars(
    spark: SparkSession, data_dir: str, period: Period = CALENDAR_DECADE
) -> DataFrame:
    """Build a calendar of numbered business days per market from weekdays and published holidays."""
    days = calendar_upkeep.build_working_days(
        read_table(spark, data_dir, "holidays"), *period
    )
    market_window = Window.partitionBy("market").orderBy("trade_date")
    return days.withColumn("business_day_no", F.row_number().over(market_window))


def calendar_month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last business day and the business-day count per market and month."""
    return market_calendars(spark, data_dir).month_index.select(
        "market",
        F.year("first_open").alias("year"),
        F.month("first_open").alias("month"),
        F.col("first_open").alias("first_business_date"),
        F.col("last_open").alias("last_business_date"),
        F.col("n_open").alias("n_open_days"),
    )


def calendar_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive non-business days per market and count the schedules starting in each."""
    return calendar_upkeep.find_closures(
        market_calendars(spark, data_dir), load_typed_register(spark, data_dir)
    )


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where a source calendar is inconsistent with weekdays and published holidays."""
    holidays = read_table(spark, data_dir, "holidays")
    return calendar_upkeep.audit(market_calendars(spark, data_dir), holidays)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schedules per market that start outside the calendar's range or in a missing month."""
    return calendar_upkeep.compute_coverage(
        market_calendars(spark, data_dir), load_typed_register(spark, data_dir)
    )


def calendar_runway(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Report when each market calendar ends and how many schedules then silently stop producing due dates."""
    calendars = market_calendars(spark, data_dir)
    series = working_series(read_table(spark, data_dir, "schedules"), calendars)
    return calendar_upkeep.compute_remaining_coverage(calendars, series, as_of)


def calendar_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schedules whose first business day changes when the announced corrections are applied."""
    source_calendars = market_calendars(spark, data_dir)
    start_date = F.col("start_date")
    notices = read_table(spark, data_dir, "calendar_notices")
    corrected_calendars = calendar_upkeep.build_corrected_calendar(
        source_calendars, notices
    )
    rolled = source_calendars.lookup_day(
        load_typed_register(spark, data_dir), start_date, old_date="following"
    )
    rolled = corrected_calendars.lookup_day(rolled, start_date, new_date="following")
    changed = rolled.filter(~F.col("old_date").eqNullSafe(F.col("new_date")))
    shift_days = F.datediff("new_date", "old_date").alias("shift_days")
    return changed.select(
        "schedule_id", "market", start_date, "old_date", "new_date", shift_days
    )
