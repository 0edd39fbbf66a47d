"""Test the reports on a small synthetic set of schedules with hand-computed expected values."""

import pandas as pd
import pytest

from duewise.catalog import all_queries
from duewise.periods import Period
from tests.support import day, parse_timestamp, make_schedule, write_tables

# 2025-06-30 is a Monday. The house calendar contains every weekday from June to August except Friday, 4 July.
SCHEDULES = [
    make_schedule(1, "Occurs every day until 03-Jul-25", "2025-06-30"),
    make_schedule(2, "OCCURS DAILY effective 30 June 2025 until 3 Jul 2025"),
    make_schedule(3, "Occurs every day until 05-Jul-25", "2025-07-03"),
    make_schedule(
        4, "Occurs every business day for 3 occurrences", "2025-07-02", owner_id=2
    ),
    make_schedule(
        5, "Occurs the last business day of every month", "2025-07-01", owner_id=2
    ),
    make_schedule(
        6, "Occurs every 1 weeks on Monday until 14-Jul-25", "2025-05-26", owner_id=None
    ),
    make_schedule(7, "Occurs day 10000 of every month", "2025-01-01", owner_id=3),
    make_schedule(8, "Occurs every 2 weeks until 01-Jan-20", "2025-01-01", owner_id=3),
    make_schedule(9, "Now and then", "soon", "Monthly", owner_id=3),
]


def change(change_id, schedule_id, text, changed_at):
    payload = (
        (1, "A", None, text, "2025-06-30") if text else (1, None, None, None, None)
    )
    return (
        change_id,
        schedule_id,
        text is None,
        *payload,
        parse_timestamp(changed_at),
        parse_timestamp("2025-08-01"),
    )


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a named query and formats its rows as a sorted list of strings."""
    business_days = [
        ts.date()
        for ts in pd.bdate_range("2025-06-01", "2025-08-31").drop("2025-07-04")
    ]
    extended_rule = "Occurs every day until 31-Jul-25"
    data_dir = write_tables(
        tmp_path_factory.mktemp("reports"),
        schedules=SCHEDULES,
        business_dates=[(date,) for date in business_days],
        trade_dates=[("A", str(date)) for date in business_days if date.month < 8],
        schedule_changes=[
            *[change(10, 1, extended_rule, "2025-07-02T00:00")] * 2,
            change(11, 1, extended_rule, "2025-07-04T09:00"),
            change(12, 1, None, "2025-07-05T23:00"),
        ],
        completions=[
            (
                1,
                6,
                parse_timestamp("2025-06-10T08:00"),
                parse_timestamp("2025-06-10T08:00"),
            )
        ],
    )

    def run_query(name, where="true", columns=("*",), **query_kwargs):
        rows = (
            all_queries()[name](spark, data_dir, **query_kwargs)
            .where(where)
            .select(*columns)
            .collect()
        )
        return sorted(
            " ".join(
                f"{value:.2f}" if isinstance(value, float) else str(value)
                for value in row
            )
            for row in rows
        )

    return run_query


def test_equivalent_rules_with_different_text_are_duplicates(report):
    assert report("duplicate_schedules") == ["1 1 1 2", "2 1 1 2"]


def test_single_shared_day_counts_as_overlap(report):
    assert report("overlapping_schedules") == [
        "1 1 2 2025-06-30",
        "2 1 2 2025-06-30",
        "3 1 2 2025-07-03",
    ]


def test_version_history_skips_noop_updates_and_closes_on_delete(report):
    assert report(
        "schedule_version_history",
        "schedule_id = 1",
        ["version_no", "valid_from", "valid_to"],
    ) == [
        "1 2024-01-01 00:00:00 2025-07-02 00:00:00",
        "2 2025-07-02 00:00:00 2025-07-05 23:00:00",
    ]


def test_schedule_change_takes_effect_next_day(report):
    assert report("occurrences_by_version", "schedule_id = 1") == [
        "1 2025-07-01 None",
        "1 2025-07-02 None",
        "1 2025-07-03 10",
        "1 2025-07-04 10",
        "1 2025-07-05 11",
    ]


def test_daily_load_includes_null_owners_in_occurrence_count_but_not_owner_count(
    report,
):
    assert report(
        "due_load_by_day", period=Period(day("2025-07-03"), day("2025-07-07"))
    ) == [
        "2025-07-03 True 4 2 4.00",
        "2025-07-04 False 1 1 2.50",
        "2025-07-05 False 1 1 2.00",
        "2025-07-06 False 0 0 1.50",
        "2025-07-07 True 2 1 1.60",
    ]


def test_peak_days_break_ties_by_earliest_date(report):
    assert report("owner_peak_days", n_peaks=2) == [
        "1 1 2025-07-03 3 0.33",
        "1 2 2025-07-01 2 0.22",
        "2 1 2025-07-02 1 0.20",
        "2 2 2025-07-03 1 0.20",
    ]


def test_month_plan_fills_empty_months_with_zeros(report):
    assert report(
        "owner_month_plan", "owner_id = 2 AND month_start < '2025-10-01'"
    ) == [
        "2 2025-07-01 3 0 1 0 4 None",
        "2 2025-08-01 0 0 1 0 1 -3",
        "2 2025-09-01 0 0 0 0 0 -1",
    ]


def test_agenda_merges_schedules_per_owner(report):
    assert report("owner_agenda", "agenda_no > 2", n_places=4) == [
        "1 3 1 2025-07-01",
        "1 4 2 2025-07-01",
        "2 3 4 2025-07-07",
        "2 4 5 2025-07-31",
    ]


def test_late_completion_splits_missed_streak(report):
    assert report("missed_streaks") == [
        "6 2025-05-26 2025-06-02 2 False",
        "6 2025-06-16 2025-06-30 3 True",
    ]


def test_calendar_runway_counts_only_unfinished_business_day_schedules(report):
    assert report("calendar_runway") == ["A 2025-07-31 23 1"]


def test_reports_all_validation_errors_per_schedule(report):
    assert report("schedule_faults", columns=["schedule_id", "fault"]) == [
        "7 day_out_of_range",
        "8 ends_before_first_date",
        "8 no_weekday",
        "9 no_day_of_month",
        "9 no_readable_start",
    ]


def test_icalendar_rules_list_holidays_as_excluded_dates(report):
    assert report("icalendar_rules", "schedule_id = 4") == [
        "4 business_daily 2025-07-02 FREQ=DAILY;BYDAY=MO,TU,WE,TH,FR;INTERVAL=1;UNTIL=20250707 None 20250704"
    ]
