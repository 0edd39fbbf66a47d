"""Test that query results match their SQL specs."""

import pytest

from duewise.catalog import all_queries
from duewise.operators.skew import SHARD_ROWS_SETTING
from duewise.sql_specs import spec_files, load_sql_spec
from tests.support import assert_matches_sql, settings

QUERIES = all_queries()
QUERIES_WITH_SQL_SPEC = sorted(QUERIES.keys() & spec_files().keys())

# Simulate large tables on small inputs: shard hot keys and disable partition coalescing and automatic broadcasts.
LARGE_DATA_CONF = {
    SHARD_ROWS_SETTING: 40,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def check(spark, name, data_dir):
    assert_matches_sql(QUERIES[name](spark, data_dir), load_sql_spec(name), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "calendar_weekdays",
        "classify_text",
        "daily_due_run",
        "dependency_levels",
        "due_load_by_day",
        "export_due_date_report",
        "linked_schedule_groups",
        "schedule_version_history",
        "stream_resolve_changes",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "chained_due_dates",
        "duplicate_schedules",
        "linked_schedule_groups",
        "overlapping_schedules",
        "schedule_row_id",
        "schedule_version_history",
        "stream_completion_lateness",
        "unknown_text_templates",
    ],
)
def test_matches_sql_with_sharded_hot_keys(spark, awkward_dir, name):
    with settings(spark, LARGE_DATA_CONF):
        check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["expand_occurrences", "resolve_all_patterns", "stream_pattern_counts"]
)
def test_matches_sql_regardless_of_ansi_mode_and_time_zone(spark, awkward_dir, name):
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": False,
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    ):
        check(spark, name, awkward_dir)
