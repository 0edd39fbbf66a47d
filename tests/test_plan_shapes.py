"""Test the physical plan properties that the library relies on at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest import mock

import pytest
from pyspark.sql import functions as F

from duewise import occurrences_between, resolve_schedules, working_series
from duewise.catalog import all_queries
from duewise.periods import THIS_YEAR
from duewise.sources.calendars import load_house_calendar
from duewise.sources.stored import StoredTable
from duewise.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_rows
from tests.support import settings, write_tables

QUERIES = all_queries()

MAX_COMPILED_METHOD_BYTES = 8000

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_explain_output(df, mode="simple"):
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_operators_between_scan_and_join(plan, scan_marker):
    """Return the operator names between the single scan containing `scan_marker` and the join above it."""
    (plan_prefix,) = plan.split(scan_marker)[:-1]
    return set(re.findall(r"[+:]- (\w+)", plan_prefix.rpartition("Join ")[2]))


def assert_compiled_with_equi_joins(spark, name, data_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        plan = get_explain_output(QUERIES[name](spark, data_dir), "codegen")
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", plan)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) < MAX_COMPILED_METHOD_BYTES


def test_occurrence_expansion_scans_schedules_once_without_shuffle(spark, sample_dir):
    calendar = load_house_calendar(spark, sample_dir)
    series_df = working_series(read_table(spark, sample_dir, "schedules"), calendar)
    plan = get_explain_output(
        occurrences_between(series_df, calendar, *THIS_YEAR).select(
            "schedule_id", "occurrence_date"
        )
    )
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        re.sub(r"#\d+L?", "", scanned_columns)
        == "schedule_id,frequency,recurrence_text,start_date"
    )
    assert not re.search(r"\bExchange\b", plan)


def test_filters_on_parsed_columns_do_not_duplicate_parsing(spark, sample_dir):
    resolved_df = resolve_schedules(
        read_table(spark, sample_dir, "schedules"),
        load_house_calendar(spark, sample_dir),
    )
    filtered_df = resolved_df.filter(
        "status = 'ok' AND kind <> 'daily' AND until_date > effective_date"
    )
    assert get_explain_output(filtered_df).count(
        "regexp_extract"
    ) == get_explain_output(resolved_df).count("regexp_extract")
    assert "EqualTo(owner_id,7)" in get_explain_output(
        filtered_df.filter(F.col("owner_id") == 7), "formatted"
    )


@pytest.mark.parametrize(
    "name",
    [
        "expand_occurrences",
        "market_occurrences",
        "next_due_as_of",
        "parse_rules",
        "resolve_schedules",
    ],
)
def test_per_schedule_queries_do_not_shuffle(spark, sample_dir, name):
    assert not re.search(
        r"\bExchange\b", get_explain_output(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize("name", ["merge_schedule_changes", "refresh_due_dates"])
def test_merge_does_not_shuffle_or_sort_bucketed_table(spark, sample_dir, name):
    plans, original_upsert = [], StoredTable.upsert

    def explain_and_upsert(table, df):
        plans.append(get_explain_output(df))
        original_upsert(table, df)

    with settings(spark, NO_BROADCAST_CONF), mock.patch.object(
        StoredTable, "upsert", explain_and_upsert
    ):
        plans.append(get_explain_output(QUERIES[name](spark, sample_dir)))
    assert [
        get_operators_between_scan_and_join(plan, "Bucketed: true")
        & {"Exchange", "Sort"}
        for plan in plans
    ] == [set(), set()]


def test_version_expansion_does_not_shuffle_recurrence_text(spark, sample_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_explain_output(
            QUERIES["occurrences_by_version"](spark, sample_dir), "formatted"
        )
    shuffle_inputs = re.findall(r"\) Exchange\n(Input .*)", plan)
    assert shuffle_inputs and "recurrence_text" not in str(shuffle_inputs)


def test_frequency_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_explain_output(
        QUERIES["biweekly_series"](spark, sample_dir), "formatted"
    )
    assert "EqualTo(frequency,Every other Week)" in plan


def test_owner_agenda_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_explain_output(QUERIES["owner_agenda"](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "closed_day_occurrences",
        "due_load_by_day",
        "expand_occurrences",
        "extract_text_components",
        "market_due_dates",
        "missed_streaks",
        "next_due_as_of",
        "occurrences_by_version",
        "owner_agenda",
        "owner_month_plan",
        "resolve_all_patterns",
        "status_rollup",
    ],
)
def test_expensive_queries_use_codegen_and_equi_joins(spark, sample_dir, name):
    assert_compiled_with_equi_joins(spark, name, sample_dir)


def test_codegen_stays_within_method_size_limit_with_two_calendar_gaps(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **generate_edge_case_rows(missing_months={(2025, 2), (2025, 8)})
    )
    assert_compiled_with_equi_joins(spark, "next_due_as_of", data_dir)
