"""Data quality queries for the derived dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.operators import business_days, labels, quality
from duewise.sources.calendars import load_house_calendar
from duewise.sources.register import load_resolved_register
from duewise.sources.tables import read_table
from duewise.workspace import stage

WAIT_PERCENTILES = (50, 90, 99)


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the text-based and label-based classifications disagree."""
    return quality.compute_classifier_agreement(
        read_table(spark, data_dir, "schedules")
    )


def date_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many dates shift, and how far, under the alternative biweekly and first-business-day rules."""
    biweekly_df = labels.compute_biweekly_dates(
        read_table(spark, data_dir, "schedules")
    )
    first_business_df = business_days.next_month_opening(
        read_table(spark, data_dir, "effective_dates"),
        load_house_calendar(spark, data_dir),
        F.col("effective_date"),
    )
    comparison_df = biweekly_df.select(
        F.lit("biweekly"), "next_aligned", "next_strict"
    ).union(
        first_business_df.select(
            F.lit("first_business"), "month_opening", "rolled_opening"
        )
    )
    return quality.summarize_date_shifts(comparison_df.toDF("comparison", "old", "new"))


def status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the register's resolution results by market, kind and status, with subtotals and a grand total."""
    return quality.status_rollup(load_resolved_register(spark, data_dir))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail percentiles of the wait from effective date to first due date, per kind."""
    return quality.compute_wait_quantiles(
        load_resolved_register(spark, data_dir), WAIT_PERCENTILES
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample, stratified by kind and status, for manual review of the dates."""
    population_df = load_resolved_register(spark, data_dir).select(
        *quality.STRATUM_COLUMNS, "schedule_id", "derived_date"
    )
    sample_df = stage(quality.stratified_sample(population_df, size, seed))
    enriched_df = sample_df.join(
        read_table(spark, data_dir, "schedules"), "schedule_id"
    )
    return enriched_df.select(
        *quality.STRATUM_COLUMNS,
        "draw_no",
        "stratum_size",
        "schedule_id",
        "recurrence_text",
        "derived_date"
    )
