"""Prediction queries based on the schedule register and historical completions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.models import clustering, forecast, interpretation, labels, lateness
from duewise.periods import THIS_MONTH, THIS_YEAR, Period
from duewise.sources.calendars import load_house_calendar
from duewise.sources.tables import read_table


def predict_frequency_label(
    spark: SparkSession, data_dir: str, cutoff: dt.date = THIS_YEAR.first
) -> DataFrame:
    """Predict frequency labels from text for newer or unlabelled schedules, training on older ones."""
    return labels.predict_labels(read_table(spark, data_dir, "schedules"), cutoff)


def predict_late_occurrences(
    spark: SparkSession,
    data_dir: str,
    period: Period = THIS_MONTH,
    since: dt.date = THIS_YEAR.first,
) -> DataFrame:
    """Return each tracked occurrence's lateness risk, predicted before the period, and its actual outcome."""
    completions_df = read_table(spark, data_dir, "completions")
    risks_df = lateness.predict_slip_risks(
        read_table(spark, data_dir, "schedules"),
        completions_df,
        load_house_calendar(spark, data_dir),
        since,
        period,
    )
    in_period_df = completions_df.filter(F.to_date("completed_at").between(*period))
    return lateness.with_slipped(risks_df, in_period_df).select(
        "schedule_id", "occurrence_date", "slipped", "risk"
    )


def forecast_daily_completions(
    spark: SparkSession,
    data_dir: str,
    period: Period = THIS_MONTH,
    since: dt.date = THIS_YEAR.first,
) -> DataFrame:
    """Return daily completion counts forecast before the period, alongside the actual counts."""
    completions_df = read_table(spark, data_dir, "completions")
    forecast_df = forecast.forecast_completions(
        read_table(spark, data_dir, "schedules"),
        completions_df,
        load_house_calendar(spark, data_dir),
        since,
        period,
    )
    in_period_df = completions_df.filter(F.to_date("completed_at").between(*period))
    joined_df = forecast_df.join(
        forecast.count_completions_per_day(in_period_df, "n_actual"), "day", "left"
    ).fillna(0)
    return joined_df.select(
        F.col("day").alias("forecast_date"), "n_actual", "n_forecast"
    )


def cluster_unknown_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unrecognised texts by meaning, so that one new pattern can be written per cluster."""
    return clustering.cluster_unknown(read_table(spark, data_dir, "recurrence_texts"))


def interpret_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a rule and first due date for each free-form, mistyped or foreign-language schedule."""
    return interpretation.propose_rules(
        read_table(spark, data_dir, "schedules"),
        read_table(spark, data_dir, "completions"),
        load_house_calendar(spark, data_dir),
    )
