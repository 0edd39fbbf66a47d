"""Queries on workload per day and per owner."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from duewise.operators import workload
from duewise.periods import AS_OF, NEXT_HALF_YEAR, NEXT_TWELVE_MONTHS, THIS_YEAR, Period
from duewise.sources.register import load_register_series


def due_load_by_day(
    spark: SparkSession, data_dir: str, period: Period = THIS_YEAR
) -> DataFrame:
    """Compute the workload due each day, with the owner count and a trailing weekly average."""
    return workload.compute_daily_load(*load_register_series(spark, data_dir), *period)


def owner_peak_days(
    spark: SparkSession,
    data_dir: str,
    period: Period = NEXT_HALF_YEAR,
    n_peaks: int = 3,
) -> DataFrame:
    """Return each owner's busiest days."""
    peaks_df = workload.find_peak_days(
        *load_register_series(spark, data_dir), *period, n_peaks
    )
    return peaks_df.select("owner_id", "peak_no", "due_date", "n_due", "share")


def owner_month_plan(
    spark: SparkSession, data_dir: str, period: Period = NEXT_TWELVE_MONTHS
) -> DataFrame:
    """Compute each owner's workload per month and kind, with the month-over-month change."""
    return workload.build_monthly_plan(*load_register_series(spark, data_dir), *period)


def owner_agenda(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, n_occurrences: int = 10
) -> DataFrame:
    """Return each owner's earliest upcoming occurrences across all of their schedules."""
    agenda_df = workload.build_agenda(
        *load_register_series(spark, data_dir), as_of, n_occurrences
    )
    return agenda_df.select("owner_id", "agenda_no", "schedule_id", "occurrence_date")
