"""Test batch job output, idempotency and recovery after interruption."""

import csv
import random
import re
from collections import Counter
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duewise import cli
from duewise.jobs import loading, merging, publishing, reconciling
from duewise.periods import Period
from duewise.sources import files
from duewise.sources.stored import list_current_versions
from duewise.sources.tables import SchemaMismatch, table_path
from duewise.sql_specs import load_sql_spec
from tests.support import (
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
    day,
    read_rows,
    make_schedule,
    write_tables,
)


def read_current_versions(spark, table_dir, subdir=""):
    return spark.read.parquet(
        *(f"{path}/{subdir}" for path in list_current_versions(spark, str(table_dir)))
    )


def fail_before_commit(path_substring):
    """Return a patch that fails the job after a matching version is written but before its commit marker is."""
    original_touch = files.touch

    def touch_or_fail(spark, location):
        if path_substring in location:
            raise InterruptedError
        original_touch(spark, location)

    return mock.patch.object(files, "touch", touch_or_fail)


def test_load_schedules_is_idempotent(spark, tmp_path):
    schedules = [
        make_schedule(1, "every day", " "),
        make_schedule(2, "  ", "TBD"),
        make_schedule(3, "every day", "2025-02-30"),
    ]
    data_dir = write_tables(tmp_path / "in", schedules=schedules)
    for _ in range(2):
        loading.load_schedules(spark, data_dir, str(tmp_path))
        assert to_multiset(
            read_current_versions(
                spark, tmp_path / "schedules", "part=accepted"
            ).select("schedule_id")
        ) == {(1,): 1}
        rejected_df = read_current_versions(
            spark, tmp_path / "schedules", "part=quarantine"
        ).select("raw_start_date", "outcome")
        assert to_multiset(rejected_df) == {
            ("TBD", "missing_text"): 1,
            ("2025-02-30", "bad_start_date"): 1,
        }


def test_schema_mismatch_reports_missing_columns_and_wrong_types(spark, tmp_path):
    pq.write_table(
        pa.table({"schedule_id": ["1"]}), table_path(str(tmp_path), "schedules")
    )
    with pytest.raises(
        SchemaMismatch,
        match="schedule_id is string, expected bigint; owner_id is missing",
    ):
        loading.load_schedules(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_every_calendar_entry_is_counted_or_quarantined(spark, awkward_dir, tmp_path):
    calendar_df = loading.load_trade_calendar(spark, awkward_dir, str(tmp_path))
    rejected_rows = to_multiset(
        read_current_versions(spark, tmp_path / "trade_calendar_quarantine")
    )
    source_rows = Counter(read_rows(awkward_dir, "trade_dates"))
    assert rejected_rows < source_rows
    assert (
        sum(row.n_listed for row in calendar_df.collect()) + rejected_rows.total()
        == source_rows.total()
    )


def test_malformed_export_lines_are_quarantined_unchanged(spark, tmp_path):
    lines = [
        ("f", 1, "header"),
        ("f", 2, 'T-1,Daily,"open quote,'),
        ("f", 3, 'T-2,,"a, ""b""",'),
    ]
    loading.ingest_schedule_exports(
        spark, write_tables(tmp_path / "in", export_lines=lines), str(tmp_path)
    )
    accepted_df = read_current_versions(
        spark, tmp_path / "exported_tasks", "part=accepted"
    )
    rejected_df = read_current_versions(
        spark, tmp_path / "exported_tasks", "part=quarantine"
    )
    assert to_multiset(accepted_df) == {
        ("f", 3, "T-2", None, 'a, "b"', None, "accepted", None): 1
    }
    assert to_multiset(
        rejected_df.select("file_name", "line_no", "raw_line", "outcome")
    ) == {(*lines[1], "malformed"): 1}


def test_classified_texts_are_partitioned_by_pattern_type(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", recurrence_texts=[("every day",), (None,)])
    loading.classify_text(spark, data_dir, str(tmp_path))
    partitions = {
        file.parent.name for file in tmp_path.glob("texts_by_pattern/*/*/*.parquet")
    }
    assert partitions == {"pattern_type=daily", "pattern_type=unknown"}


def test_csv_report_round_trips_special_characters_and_overwrites_previous_output(
    spark, sample_dir, tmp_path
):
    # Generate random strings from characters that commonly break CSV parsing.
    rng = random.Random(5)
    characters = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        "\t",
        " ",
        "#",
        "x",
        "é",
        "﻿",
        " ",
        "\0",
        "\U0001f4c5",
    ]
    texts = ["".join(rng.choices(characters, k=rng.randrange(7))) for _ in range(3000)]
    data_dir = write_tables(
        tmp_path / "in",
        schedules=[make_schedule(*id_and_text) for id_and_text in enumerate(texts)],
    )

    publishing.export_due_date_report(spark, sample_dir, str(tmp_path))
    report_df = publishing.export_due_date_report(spark, data_dir, str(tmp_path))
    assert [
        row.recurrence_text or "" for row in report_df.orderBy("schedule_id").collect()
    ] == texts

    csv_rows = []
    for file in (tmp_path / "due_date_report").rglob("*.csv"):
        assert file.parent.name == "status=unknown_pattern"
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ["Schedule Id", "Recurrence Text", "Derived Date"]
        csv_rows.extend((int(record[0]), record[1]) for record in records)
    assert sorted(csv_rows) == list(enumerate(texts))


def test_daily_runs_cover_each_date_once(spark, tmp_path):
    business_days = ["2025-06-26", "2025-06-27", "2025-06-30"]
    data_dir = write_tables(
        tmp_path / "in",
        schedules=[make_schedule(1, "every day", "2025-06-01")],
        business_dates=[(day(date_str),) for date_str in business_days],
    )
    for run_date in [*business_days, "2025-06-27"]:
        cli.main(
            [
                "daily_due_run",
                "--input",
                data_dir,
                "--output",
                str(tmp_path),
                "--run-date",
                run_date,
            ]
        )
    work_lists = [
        read_current_versions(
            spark, tmp_path / f"work_lists/run_date={date_str}"
        ).collect()
        for date_str in business_days
    ]
    assert [sorted(row.occurrence_no for row in rows) for rows in work_lists] == [
        [26],
        [27],
        [28, 29, 30],
    ]


@pytest.mark.parametrize(
    "run_date", ["2025-02-30", "20250630", "2025-6-30", "today", ""]
)
def test_invalid_run_date_fails_without_writing_output(
    spark, sample_dir, tmp_path, run_date
):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        publishing.daily_due_run(spark, sample_dir, str(tmp_path), run_date)
    with pytest.raises(SystemExit):
        cli.main(
            [
                "daily_due_run",
                "--input",
                sample_dir,
                "--output",
                str(tmp_path),
                "--run-date",
                run_date,
            ]
        )
    assert not list(tmp_path.iterdir())


def test_cli_writes_query_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", holidays=[("A", day("2025-01-01"), None)])
    path_args = ["--input", data_dir, "--output", str(tmp_path)]
    cli.main(
        ["build_market_calendars", *path_args, "--period", "2025-01-01..2025-01-05"]
    )
    expected = {("A", day("2025-01-02"), 1): 1, ("A", day("2025-01-03"), 2): 1}
    assert (
        to_multiset(read_current_versions(spark, tmp_path / "build_market_calendars"))
        == expected
    )


def test_resumed_backfill_processes_only_uncommitted_months(
    spark, awkward_dir, tmp_path
):
    period = Period(day("2025-01-01"), day("2025-04-30"))
    with fail_before_commit("2025-02-01"), pytest.raises(InterruptedError):
        publishing.backfill_occurrences(
            spark, awkward_dir, str(tmp_path), period, months_per_run=2
        )

    def count_versions_by_month():
        return Counter(
            path.parent.name[-5:-3] for path in tmp_path.glob("occurrences/*/v*")
        )

    assert count_versions_by_month() == {"01": 1, "02": 1}
    summary_df = publishing.backfill_occurrences(
        spark, awkward_dir, str(tmp_path), period
    )
    assert count_versions_by_month() == {"01": 1, "02": 2, "03": 1, "04": 1}
    expected_sql = f"SELECT * FROM ({load_sql_spec('backfill_occurrences')}) WHERE month(month_start) <= 4"
    assert_matches_sql(summary_df, expected_sql, awkward_dir)


def test_partial_month_backfill_keeps_month_partition_complete(spark, tmp_path):
    schedules = [
        make_schedule(1, "every day until 05-Jan-25", "2025-01-01"),
        make_schedule(2, "every day", "2025-01-18"),
    ]
    data_dir = write_tables(tmp_path / "in", schedules=schedules)
    for start_date, n_occurrences, n_schedules in (
        ("2025-01-20", 12, 1),
        ("2025-01-01", 19, 2),
    ):
        period = Period(day(start_date), day("2025-01-31"))
        summary_df = publishing.backfill_occurrences(
            spark, data_dir, str(tmp_path), period
        )
        assert to_multiset(summary_df) == {
            (day("2025-01-01"), "daily", n_occurrences, n_schedules, *period): 1
        }


def test_backfill_counts_distinct_schedules_one_month_at_a_time(spark, tmp_path):
    schedules = [
        make_schedule(schedule_id, "every day until 10-Feb-25", "2025-01-01")
        for schedule_id in (1, 1, 2, None)
    ]
    schedules.append(
        make_schedule(1, "every 2 weeks on Monday until 10-Feb-25", "2025-01-01")
    )
    data_dir = write_tables(tmp_path / "in", schedules=schedules)
    period = Period(day("2025-01-20"), day("2025-03-31"))
    dataframe_cls = type(spark.range(0))
    with mock.patch.object(
        dataframe_cls, "groupBy", autospec=True, side_effect=dataframe_cls.groupBy
    ) as group_by_spy:
        summary_df = publishing.backfill_occurrences(
            spark, data_dir, str(tmp_path), period
        )
    assert to_multiset(summary_df) == {
        (day("2025-01-01"), "daily", 48, 2, day("2025-01-20"), day("2025-01-31")): 1,
        (day("2025-01-01"), "weekly", 1, 1, day("2025-01-20"), day("2025-01-20")): 1,
        (day("2025-02-01"), "daily", 40, 2, day("2025-02-01"), day("2025-02-10")): 1,
        (day("2025-02-01"), "weekly", 1, 1, day("2025-02-03"), day("2025-02-03")): 1,
    }
    paths_per_call = (
        " ".join(call.args[0].inputFiles()) for call in group_by_spy.call_args_list
    )
    months_per_call = (
        sorted(set(re.findall(r"month_start=2025-(\d\d)", paths)))
        for paths in paths_per_call
    )
    assert sorted(filter(None, months_per_call)) == [["01"], ["02"], ["03"]]


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (merging.merge_schedule_changes, "schedule_changes"),
        (merging.refresh_due_dates, "schedule_changes"),
        (merging.apply_calendar_notices, "calendar_notices"),
    ],
)
def test_change_feed_upserts_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, job, feed
):
    sources = {
        name: read_rows(awkward_dir, name)
        for name in ("schedules", "business_dates", "trade_dates")
    }
    feed_rows = read_rows(awkward_dir, feed)
    first_batch_dir, second_batch_dir = (
        write_tables(
            tmp_path / f"in{batch_index}",
            **sources,
            **{feed: feed_rows[batch_index::2]},
        )
        for batch_index in (0, 1)
    )
    first_batch_result = to_multiset(job(spark, first_batch_dir, str(tmp_path)))
    with fail_before_commit("upsert"), pytest.raises(InterruptedError):
        job(spark, second_batch_dir, str(tmp_path))
    assert to_multiset(job(spark, first_batch_dir, str(tmp_path))) == first_batch_result
    assert_matches_sql(
        job(spark, second_batch_dir, str(tmp_path)),
        load_sql_spec(job.__name__),
        awkward_dir,
    )


def test_unmatched_completions_are_written_to_exceptions_table(
    spark, awkward_dir, tmp_path
):
    reconciling.reconcile_completions(spark, awkward_dir, str(tmp_path))
    with connect_duckdb(awkward_dir) as connection:
        completion_lateness = connection.sql(
            load_sql_spec("stream_completion_lateness")
        )
        expected = Counter(
            completion_lateness.filter("due_date IS NULL")
            .select("completion_id, outcome")
            .fetchall()
        )
    assert {outcome for _, outcome in expected} == {
        "incomplete",
        "unknown_schedule",
        "nothing_due",
    }
    assert (
        to_multiset(
            read_current_versions(spark, tmp_path / "completion_exceptions").select(
                "completion_id", "outcome"
            )
        )
        == expected
    )
