"""Streaming jobs that consume the completions feed. Schedule texts are parsed once at startup, not per batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duewise.operators import completions
from duewise.operators.calendars import BusinessCalendar
from duewise.operators.resolve import SERIES_SCHEMA, all_series
from duewise.sources.calendars import load_house_calendar
from duewise.sources.stored import PartitionedTable, StoredTable
from duewise.sources.tables import read_table
from duewise.streaming.feeds import (
    create_checkpointed_writer,
    deduplicate_stream,
    replay,
)
from duewise.workspace import new_scratch_path, stage, stage_counted


class _ParsedRegister:
    """A narrow lookup table of each schedule's parsed series, bucketed by schedule ID."""

    def __init__(self, schedules: DataFrame, calendar: BusinessCalendar):
        self.schema = f"{schedules.select('schedule_id', *calendar.keys).schema.toDDL()}, {SERIES_SCHEMA}"
        self._schedules = schedules
        self._calendar = calendar
        spark = schedules.sparkSession
        self._table = StoredTable(
            spark,
            new_scratch_path(spark, "series"),
            f"{self.schema}, kind string",
            ["schedule_id"],
        )

    def refresh(self) -> None:
        """Parse all schedules and overwrite the lookup table."""
        self._table.replace(all_series(self._schedules, self._calendar))

    def series_of(self, batch_df: DataFrame) -> DataFrame:
        """Look up the series for the schedule IDs in a batch."""
        return self._table.read_keys(batch_df)


class CompletionLateness:
    """Appends each completion exactly once, with its matching due date and days late."""

    SCHEMA = "completion_id bigint, schedule_id bigint, due_date date, days_late int, outcome string"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        schedules: DataFrame,
        calendar: BusinessCalendar,
    ):
        self.folder = f"{output_dir}/completion_lateness"
        self._table = PartitionedTable(
            spark, f"{self.folder}/table", self.SCHEMA, "batch"
        )
        self._register = _ParsedRegister(schedules, calendar)
        self._calendar = calendar

    def writer(self, completion_events: DataFrame) -> DataStreamWriter:
        """Build a writer that writes one partition per batch. A replayed batch overwrites its partition."""
        self._register.refresh()
        deduplicated = deduplicate_stream(
            completion_events.drop("received_at"), "completion_id"
        )
        return create_checkpointed_writer(
            deduplicated, self.folder, "append"
        ).foreachBatch(self._append)

    def read(self) -> DataFrame:
        """Return one row per completion."""
        return self._table.read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        staged, n_rows = stage_counted(batch_df)
        matched = completions.match_to_due_dates(
            staged, self._register.series_of(staged), self._calendar, n_rows
        )
        self._table.partition(batch_id).replace(matched)


class OverdueSchedules:
    """Maintains a table of tracked schedules that have come due since their last completion.

    The current date is taken from the latest completion across all schedules. An inactive schedule
    therefore becomes overdue as event time advances, and a late-arriving completion can clear it.
    """

    SCHEMA = "schedule_id bigint, last_done date, overdue_since date, n_overdue int"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        schedules: DataFrame,
        calendar: BusinessCalendar,
    ):
        self.folder = f"{output_dir}/overdue_schedules"
        self._register = _ParsedRegister(schedules, calendar)
        progress_schema = f"{self._register.schema}, completed_at timestamp_ntz"
        self._progress = StoredTable(
            spark, f"{self.folder}/progress", progress_schema, ["schedule_id"]
        )
        self._overdue = StoredTable(spark, f"{self.folder}/table", self.SCHEMA)
        self._calendar = calendar

    def writer(self, completion_events: DataFrame) -> DataStreamWriter:
        """Build a writer whose only state is the latest completion time per schedule.

        Duplicates do not affect a maximum, so no completion IDs are stored for deduplication.
        """
        self._register.refresh()
        completion_times = completion_events.select(
            "schedule_id", "completed_at"
        ).dropna()
        latest = completion_times.groupBy("schedule_id").agg(
            F.max("completed_at").alias("completed_at")
        )
        return create_checkpointed_writer(latest, self.folder, "update").foreachBatch(
            self._update
        )

    def read(self) -> DataFrame:
        """Return one row per overdue schedule."""
        return self._overdue.read()

    def _update(self, batch_df: DataFrame, _: int) -> None:
        latest = stage(batch_df)
        self._progress.upsert(
            latest.join(self._register.series_of(latest), "schedule_id", "left")
        )

        progress = self._progress.read().withColumn(
            "last_done", F.to_date("completed_at")
        )
        as_of_date = progress.agg(F.max("last_done")).first()[0]
        if as_of_date is not None:
            self._overdue.replace(
                completions.find_overdue(progress, self._calendar, as_of_date)
            )


def stream_completion_lateness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each incoming completion with its matching due date and days late."""
    job = CompletionLateness(
        spark,
        output_dir or new_scratch_path(spark, "stream"),
        read_table(spark, data_dir, "schedules"),
        load_house_calendar(spark, data_dir),
    )
    return replay(job, spark, data_dir, "completions")


def stream_overdue_schedules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of tracked schedules whose next due date has passed without a completion."""
    job = OverdueSchedules(
        spark,
        output_dir or new_scratch_path(spark, "stream"),
        read_table(spark, data_dir, "schedules"),
        load_house_calendar(spark, data_dir),
    )
    return replay(job, spark, data_dir, "completions")
