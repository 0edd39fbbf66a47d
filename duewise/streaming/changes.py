"""Streaming jobs that consume the schedule change feed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duewise.operators.calendars import BusinessCalendar
from duewise.operators.resolve import resolve_schedules
from duewise.operators.texts import classify_texts
from duewise.sources.calendars import load_house_calendar
from duewise.sources.stored import StoredTable
from duewise.streaming.feeds import (
    create_checkpointed_writer,
    deduplicate_stream,
    replay,
)
from duewise.workspace import new_scratch_path, stage

LATE_AFTER = dt.timedelta(hours=24)
BURST_GAP = dt.timedelta(minutes=30)


class ResolvedChanges:
    """Appends the kind, status and first due date of each new or edited schedule exactly once."""

    SCHEMA = (
        "change_id bigint, schedule_id bigint, changed_at timestamp_ntz,"
        " kind string, status string, derived_date date"
    )

    def __init__(
        self, spark: SparkSession, output_dir: str, calendar: BusinessCalendar
    ):
        self.folder = f"{output_dir}/resolved_changes"
        self._spark = spark
        self._calendar = calendar

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Build the stream writer, deduplicating after resolution to avoid shuffling the text column."""
        resolved = resolve_schedules(
            changes.filter(~F.col("is_delete")), self._calendar
        ).select(
            "change_id", "schedule_id", "changed_at", "kind", "status", "derived_date"
        )
        writer = create_checkpointed_writer(
            deduplicate_stream(resolved, "change_id"), self.folder, "append"
        )
        return writer.format("parquet").option("path", f"{self.folder}/table")

    def read(self) -> DataFrame:
        """Return one row per change, excluding deletes."""
        return self._spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/table")


class CurrentDueDates:
    """Maintains each schedule's latest state. Late changes are counted but never overwrite newer ones."""

    SCHEMA = (
        "schedule_id bigint, change_id bigint, changed_at timestamp_ntz, n_changes bigint,"
        " status string, derived_date date"
    )

    def __init__(
        self, spark: SparkSession, output_dir: str, calendar: BusinessCalendar
    ):
        self.folder = f"{output_dir}/current_due_dates"
        self._table = StoredTable(
            spark, f"{self.folder}/table", self.SCHEMA, key=["schedule_id"]
        )
        self._calendar = calendar

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Build a writer that upserts running totals rather than increments, so batch replays are idempotent."""
        is_delete = F.col("is_delete")
        state = F.struct(
            "changed_at",
            "change_id",
            F.when(is_delete, "deleted").otherwise(F.col("status")).alias("status"),
            F.when(~is_delete, F.col("derived_date")).alias("derived_date"),
        )
        resolved = resolve_schedules(changes, self._calendar)
        current = (
            deduplicate_stream(
                resolved.select("schedule_id", "change_id", state.alias("state")),
                "change_id",
            )
            .groupBy("schedule_id")
            .agg(F.max("state").alias("latest"), F.count("*").alias("n_changes"))
            .select("schedule_id", "n_changes", "latest.*")
        )
        writer = create_checkpointed_writer(current, self.folder, "update")
        return writer.foreachBatch(lambda batch_df, _: self._table.upsert(batch_df))

    def read(self) -> DataFrame:
        """Return one row per schedule seen in the stream."""
        return self._table.read()


class PatternCounts:
    """Counts changes and late arrivals by text pattern and event-time hour."""

    SCHEMA = (
        "hour_start timestamp_ntz, pattern_type string, n_changes bigint, n_late bigint"
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        self.folder = f"{output_dir}/pattern_counts"
        key_columns = ["hour_start", "pattern_type"]
        self._table = StoredTable(
            spark, f"{self.folder}/table", self.SCHEMA, key_columns
        )

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Build a writer that upserts running totals for the hourly windows updated by each batch."""
        is_late = F.col("received_at") > F.col("changed_at") + F.lit(LATE_AFTER)
        classified = classify_texts(changes.filter(~F.col("is_delete"))).select(
            "change_id", "changed_at", "pattern_type", is_late.alias("is_late")
        )
        counts = (
            deduplicate_stream(classified, "change_id")
            .groupBy(F.window("changed_at", "1 hour"), "pattern_type")
            .agg(F.count("*").alias("n_changes"), F.count_if("is_late").alias("n_late"))
            .withColumn("hour_start", F.col("window.start"))
        )
        writer = create_checkpointed_writer(counts, self.folder, "update")
        return writer.foreachBatch(lambda batch_df, _: self._table.upsert(batch_df))

    def read(self) -> DataFrame:
        """Return one row per hour and pattern with at least one change."""
        return self._table.read()


class EditBursts:
    """Sessionizes each schedule's edits into bursts in which consecutive edits are at most `BURST_GAP` apart.

    Spark's session windows need a watermark to emit sessions, which drops late rows. Here stored
    bursts remain updatable, so a late change can extend a burst or merge two bursts into one.
    """

    SCHEMA = (
        "schedule_id bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, n_changes bigint,"
        " last_change_id bigint, ends_deleted boolean, batch_id bigint"
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        self.folder = f"{output_dir}/edit_bursts"
        self._table = StoredTable(
            spark, f"{self.folder}/table", self.SCHEMA, key=["schedule_id"]
        )

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Build a writer that converts each change to a single-edit burst and merges it into the table."""
        edits = changes.select("change_id", "schedule_id", "changed_at", "is_delete")
        single_edit_bursts = deduplicate_stream(edits, "change_id").select(
            "schedule_id",
            F.col("changed_at").alias("burst_start"),
            F.col("changed_at").alias("burst_end"),
            F.lit(1).alias("n_changes"),
            F.col("change_id").alias("last_change_id"),
            F.col("is_delete").alias("ends_deleted"),
        )
        return create_checkpointed_writer(
            single_edit_bursts, self.folder, "append"
        ).foreachBatch(self._absorb)

    def read(self) -> DataFrame:
        """Return one row per burst, including bursts that may still be in progress."""
        return self._table.read().drop("batch_id")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the stored bursts of the affected schedules.

        Changes in the same tumbling window of length `BURST_GAP` always belong to the same burst.
        Pre-aggregating them reduces even a hot schedule to a few rows per hour. If a schedule's
        stored bursts already have this batch ID, the batch is a replay and is not counted again.
        """
        tumbling_window = F.window(
            "burst_start", f"{BURST_GAP.total_seconds():.0f} seconds"
        )
        incoming = stage(_merge_bursts(batch_df.withColumn("group", tumbling_window)))
        stored = self._table.read_keys(incoming)

        schedule_window = Window.partitionBy("schedule_id")
        is_replay = F.max("batch_id").over(schedule_window).eqNullSafe(batch_id)
        partial_bursts = stored.unionByName(
            incoming, allowMissingColumns=True
        ).withColumn("replay", is_replay)
        partial_bursts = partial_bursts.filter(
            F.isnotnull("batch_id") | ~F.col("replay")
        )

        ordered_window = schedule_window.orderBy("burst_start")
        max_previous_end = F.max("burst_end").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_new_burst = F.col("burst_start") > max_previous_end + F.lit(BURST_GAP)
        flagged = partial_bursts.withColumn("after_pause", starts_new_burst)
        bursts = _merge_bursts(
            flagged.withColumn("group", F.count_if("after_pause").over(ordered_window))
        )
        self._table.upsert(bursts.withColumn("batch_id", F.lit(batch_id)))


def stream_resolve_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each new or edited schedule as it arrives, and append its due date exactly once."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    job = ResolvedChanges(spark, output_dir, load_house_calendar(spark, data_dir))
    return replay(job, spark, data_dir, "schedule_changes")


def stream_current_due_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each schedule's latest state and due date from the out-of-order feed."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    job = CurrentDueDates(spark, output_dir, load_house_calendar(spark, data_dir))
    return replay(job, spark, data_dir, "schedule_changes")


def stream_pattern_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming changes and late arrivals per hour and text pattern."""
    job = PatternCounts(spark, output_dir or new_scratch_path(spark, "stream"))
    return replay(job, spark, data_dir, "schedule_changes")


def stream_edit_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collapse each burst of edits to a schedule into one event that references its last change."""
    job = EditBursts(spark, output_dir or new_scratch_path(spark, "stream"))
    return replay(job, spark, data_dir, "schedule_changes")


def _merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge bursts into one row per schedule and `group`."""
    merged = bursts.groupBy("schedule_id", "group").agg(
        F.min("burst_start").alias("burst_start"),
        F.sum("n_changes").alias("n_changes"),
        F.max(F.struct("burst_end", "last_change_id", "ends_deleted")).alias("last"),
    )
    return merged.select("schedule_id", "burst_start", "n_changes", "last.*")
