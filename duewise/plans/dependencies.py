"""Queries on the schedule dependency graph."""

from pyspark.sql import DataFrame, SparkSession

from duewise.operators import dependencies
from duewise.sources.calendars import load_house_calendar
from duewise.sources.tables import read_table


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign linked schedules to topological levels and identify those blocked by a cycle."""
    return dependencies.compute_stages(*_read_links_and_schedules(spark, data_dir))


def chained_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate first due dates downstream, adding each link's lag in business days."""
    calendar = load_house_calendar(spark, data_dir)
    return dependencies.compute_ready_dates(
        *_read_links_and_schedules(spark, data_dir), calendar
    )


def linked_schedule_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components: groups of linked schedules that must be rescheduled together."""
    return dependencies.find_connected_groups(
        *_read_links_and_schedules(spark, data_dir)
    )


def _read_links_and_schedules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "schedule_links"), read_table(
        spark, data_dir, "schedules"
    )
