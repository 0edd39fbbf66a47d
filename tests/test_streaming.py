"""Test that streaming jobs produce the same result regardless of where they are stopped and restarted."""

from pathlib import Path
from unittest import mock

import pytest

from duewise import occurrences_between, working_series
from duewise.catalog import all_queries
from duewise.periods import NEXT_QUARTER
from duewise.sources.calendars import load_house_calendar
from duewise.sources.tables import read_table
from duewise.sql_specs import load_sql_spec
from duewise.streaming import changes, completions
from duewise.streaming.feeds import run_available_now, read_feed
from tests.support import (
    assert_matches_sql,
    to_multiset,
    day,
    parse_timestamp,
    read_rows,
    make_schedule,
    write_table,
    write_tables,
)

FEEDS = {
    "stream_resolve_changes": "schedule_changes",
    "stream_current_due_dates": "schedule_changes",
    "stream_pattern_counts": "schedule_changes",
    "stream_edit_bursts": "schedule_changes",
    "stream_completion_lateness": "completions",
    "stream_overdue_schedules": "completions",
}


def make_job(name, spark, data_dir, output_dir):
    schedules_df = read_table(spark, data_dir, "schedules")
    calendar = load_house_calendar(spark, data_dir)
    return {
        "stream_resolve_changes": changes.ResolvedChanges(spark, output_dir, calendar),
        "stream_current_due_dates": changes.CurrentDueDates(
            spark, output_dir, calendar
        ),
        "stream_pattern_counts": changes.PatternCounts(spark, output_dir),
        "stream_edit_bursts": changes.EditBursts(spark, output_dir),
        "stream_completion_lateness": completions.CompletionLateness(
            spark, output_dir, schedules_df, calendar
        ),
        "stream_overdue_schedules": completions.OverdueSchedules(
            spark, output_dir, schedules_df, calendar
        ),
    }[name]


def process_batch(spark, job, feed, rows):
    """Write the rows to a new file in the landing directory and run the job on all available input."""
    landing_dir = Path(job.folder) / "landing"
    landing_dir.mkdir(parents=True, exist_ok=True)
    write_table(landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet", feed, rows)
    run_available_now(job, read_feed(spark, str(landing_dir), feed))


@pytest.mark.parametrize(("name", "feed"), FEEDS.items())
def test_replaying_uncommitted_batch_is_idempotent(
    spark, awkward_dir, tmp_path, name, feed
):
    rows = read_rows(awkward_dir, feed)
    job = make_job(name, spark, awkward_dir, str(tmp_path))
    process_batch(spark, job, feed, rows[:600])

    # Delete the commit log entry so that Spark replays the first batch.
    commit_files = list(Path(job.folder).glob("checkpoint/commits/*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()

    restarted_job = make_job(name, spark, awkward_dir, str(tmp_path))
    process_batch(spark, restarted_job, feed, rows[400:])
    assert_matches_sql(restarted_job.read(), load_sql_spec(name), awkward_dir)


def test_late_change_merges_two_bursts(spark, tmp_path):
    def make_change(change_id, time):
        return (
            change_id,
            1,
            change_id == 2,
            *[None] * 5,
            parse_timestamp(f"2025-07-01T{time}"),
            parse_timestamp("2025-09-01"),
        )

    job = changes.EditBursts(spark, str(tmp_path))
    process_batch(
        spark,
        job,
        "schedule_changes",
        [make_change(1, "09:00"), make_change(2, "10:00")],
    )
    assert job.read().count() == 2
    process_batch(spark, job, "schedule_changes", [make_change(3, "09:30")])
    assert to_multiset(job.read()) == {
        (
            1,
            parse_timestamp("2025-07-01T09:00"),
            parse_timestamp("2025-07-01T10:00"),
            3,
            2,
            True,
        ): 1
    }


def test_idle_schedule_is_overdue_until_late_completion_arrives(spark, tmp_path):
    def make_completion(completion_id, schedule_id, date):
        return (
            completion_id,
            schedule_id,
            parse_timestamp(date),
            parse_timestamp("2025-07-01"),
        )

    data_dir = write_tables(
        tmp_path / "in",
        schedules=[make_schedule(1, "every 1 weeks on Monday", "2025-06-02")],
    )
    job = make_job("stream_overdue_schedules", spark, data_dir, str(tmp_path))
    process_batch(spark, job, "completions", [make_completion(1, 1, "2025-06-02")])
    assert job.read().isEmpty()
    process_batch(spark, job, "completions", [make_completion(2, 99, "2025-06-23")])
    assert to_multiset(job.read()) == {(1, day("2025-06-02"), day("2025-06-09"), 2): 1}
    process_batch(spark, job, "completions", [make_completion(3, 1, "2025-06-17")])
    assert job.read().isEmpty()


@pytest.mark.parametrize(("name", "feed"), FEEDS.items())
def test_new_feed_files_are_processed_incrementally_from_checkpoint(
    spark, awkward_dir, tmp_path, name, feed
):
    for table in ("schedules", "business_dates"):
        write_table(tmp_path / f"{table}.parquet", table, read_rows(awkward_dir, table))
    rows = read_rows(awkward_dir, feed)
    feed_dir = tmp_path / f"{feed}.parquet"
    feed_dir.mkdir()
    for new_file_ids in ([0], [1, 2, 3], []):
        for file_id in new_file_ids:
            write_table(feed_dir / f"{file_id}.parquet", feed, rows[file_id::4])
        result_df = all_queries()[name](spark, str(tmp_path), str(tmp_path / "out"))
        assert len(list(tmp_path.glob("out/*/checkpoint/commits/[0-9]"))) == (
            3 if new_file_ids == [0] else 6
        )
    assert_matches_sql(result_df, load_sql_spec(name), awkward_dir)
    assert spark.read.parquet(f"{tmp_path}/out/*/deliveries/*").count() == len(rows)


@pytest.mark.parametrize(
    "name", ["stream_completion_lateness", "stream_overdue_schedules"]
)
def test_register_is_parsed_once_across_batches(spark, awkward_dir, name):
    with mock.patch.object(
        completions, "all_series", wraps=completions.all_series
    ) as all_series_spy:
        all_queries()[name](spark, awkward_dir)
    assert all_series_spy.call_count == 1


def test_streaming_schedule_expansion_matches_batch(spark, awkward_dir, tmp_path):
    write_table(
        tmp_path / "0.parquet", "schedules", read_rows(awkward_dir, "schedules")[:200]
    )
    calendar = load_house_calendar(spark, awkward_dir)

    def expand_schedules(schedules_df):
        occurrences_df = occurrences_between(
            working_series(schedules_df, calendar), calendar, *NEXT_QUARTER
        )
        return occurrences_df.select("schedule_id", "occurrence_no", "occurrence_date")

    writer = expand_schedules(
        read_feed(spark, str(tmp_path), "schedules")
    ).writeStream.format("memory")
    writer.queryName("expanded").trigger(availableNow=True).start().awaitTermination()
    assert to_multiset(spark.table("expanded")) == to_multiset(
        expand_schedules(spark.read.parquet(str(tmp_path)))
    )
