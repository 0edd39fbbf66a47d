"""Publish due dates as a CSV report, daily work lists and dashboard tables."""

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.operators import workload
from duewise.operators.calendars import BusinessCalendar
from duewise.operators.resolve import SERIES_COLUMNS
from duewise.operators.series import occurrences_between, get_position_ranges
from duewise.operators.texts import with_report_date
from duewise.periods import AS_OF, THIS_YEAR, Period, parse_date
from duewise.sources import csv_files
from duewise.sources.register import load_register_series, load_resolved_register
from duewise.sources.stored import PartitionedTable, StoredTable
from duewise.workspace import checkpoint, new_scratch_path, stage

WORK_LISTS_SCHEMA = "run_date date, schedule_id bigint, owner_id bigint, occurrence_date date, occurrence_no int"
OCCURRENCES_SCHEMA = (
    "schedule_id bigint, kind string, occurrence_no int, occurrence_date date"
)
DAILY_SUMMARIES_SCHEMA = "due_date date, n_due bigint, owners binary"

# Process months concurrently so that one month's straggler tasks don't leave the cluster idle.
_MAX_CONCURRENT_MONTHS = 3


def export_due_date_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each schedule's text and due date to CSV and read the report back."""
    report_path = f"{output_dir or new_scratch_path(spark, 'export')}/due_date_report"
    csv_files.write_report(
        with_report_date(load_resolved_register(spark, data_dir)), report_path
    )
    report_df = csv_files.read_report(spark, report_path)
    return report_df.select(
        "schedule_id", "recurrence_text", "status", "derived_date_text"
    )


def daily_due_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | str = AS_OF,
) -> DataFrame:
    """Write the work list of occurrences due on `run_date` or the non-business days immediately before it.

    A rerun overwrites only the partition for its run date.
    """
    run_date = parse_date(run_date)
    series_df, calendar = load_register_series(spark, data_dir)
    previous_business_day = calendar.last_open_before(run_date)
    start_date = (
        previous_business_day + dt.timedelta(days=1)
        if previous_business_day
        else run_date
    )
    due_df = occurrences_between(series_df, calendar, start_date, run_date)

    table_path = f"{output_dir or new_scratch_path(spark, 'daily')}/work_lists"
    run_partition = PartitionedTable(
        spark, table_path, WORK_LISTS_SCHEMA, "run_date"
    ).partition(run_date)
    run_partition.replace(due_df.withColumn("run_date", F.lit(run_date)))
    return run_partition.read()


def backfill_occurrences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = THIS_YEAR,
    months_per_run: int = 6,
) -> DataFrame:
    """Backfill monthly partitions of the occurrences table and summarise them by month and kind.

    The backfill runs in batches of `months_per_run` months, each skipping partitions that are
    already complete. Full months are always written so that later runs can reuse them; only the
    summary is filtered to `period`.
    """
    series_df, calendar = load_register_series(spark, data_dir)
    active_df = get_position_ranges(series_df, calendar, *period.whole_months())
    active_df = stage(active_df.select("schedule_id", "kind", *SERIES_COLUMNS))
    table_path = f"{output_dir or new_scratch_path(spark, 'backfill')}/occurrences"
    table = PartitionedTable(spark, table_path, OCCURRENCES_SCHEMA, "month_start")
    is_finished = False
    while not is_finished:
        is_finished = backfill(table, active_df, calendar, period, months_per_run)
    return _summarise_months(table, period)


def backfill(
    table: PartitionedTable,
    series_df: DataFrame,
    calendar: BusinessCalendar,
    period: Period,
    max_months: int,
) -> bool:
    """Write up to `max_months` missing or incomplete partitions in `period`. Return True if none remain."""
    if max_months < 1:
        raise ValueError("A backfill run must write at least one month")

    def write_partition(month: Period) -> None:
        table.partition(month.first).replace(
            occurrences_between(series_df, calendar, *month)
        )

    missing_months = [
        month for month in period.months() if not table.partition(month.first).exists()
    ]
    _map_months_concurrently(
        series_df.sparkSession, write_partition, missing_months[:max_months]
    )
    return len(missing_months) <= max_months


def approx_owners_due(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Write daily owner sketches and merge them to estimate distinct owners per day, month and year."""
    table_path = f"{output_dir or new_scratch_path(spark, 'owners')}/daily_summaries"
    summaries_table = StoredTable(spark, table_path, DAILY_SUMMARIES_SCHEMA)
    summaries_table.replace(
        workload.build_daily_owner_sketches(
            *load_register_series(spark, data_dir), *period
        )
    )
    return workload.combine_owner_sketches(summaries_table.read())


def _summarise_months(table: PartitionedTable, period: Period) -> DataFrame:
    """Count the stored occurrences and distinct schedules in `period` by month and kind.

    An exact distinct count makes each task hold every ID it reads, and occurrences compress so well
    that even a small input split contains millions. Each month therefore runs as a separate job spread
    across all cores, and only its small aggregated result is checkpointed.
    """
    occurrence_date = F.col("occurrence_date")

    def summarise_month(month: Period) -> DataFrame:
        occurrences_df = (
            table.partition(month.first).read().filter(occurrence_date.between(*period))
        )
        summary_df = occurrences_df.groupBy("kind").agg(
            F.count("*").alias("n_occurrences"),
            F.count_distinct("schedule_id").alias("n_schedules"),
            F.min(occurrence_date).alias("first_date"),
            F.max(occurrence_date).alias("last_date"),
        )
        return checkpoint(
            summary_df.select(F.trunc("first_date", "month").alias("month_start"), "*")
        )

    return reduce(
        DataFrame.unionByName,
        _map_months_concurrently(table.spark, summarise_month, period.months()),
    )


def _map_months_concurrently(
    spark: SparkSession, month_fn: Callable[[Period], object], months: list[Period]
) -> list:
    with ThreadPoolExecutor(_MAX_CONCURRENT_MONTHS) as pool:
        return list(pool.map(inheritable_thread_target(spark)(month_fn), months))
