"""Schedule versioning over the register and the change feed.

Versions are ordered by `version_at`, then by `change_id`. Register rows have a null `change_id`,
so they sort first on ties. Results are unaffected by late or duplicate delivery of changes.
"""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewise.operators.ranking import (
    SLICE_ID_COLUMN,
    latest_per_key,
    assign_range_slices,
)
from duewise.workspace import stage

CONTENT_COLUMNS = ("owner_id", "market", "frequency", "recurrence_text", "start_date")
VERSION_ORDER = ("version_at", "change_id")


def register_to_versions(schedules: DataFrame) -> DataFrame:
    """Convert register rows to the version schema."""
    return schedules.select(
        "schedule_id",
        *CONTENT_COLUMNS,
        F.col("saved_at").alias("version_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("is_delete"),
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert change feed rows to the version schema."""
    version_at = F.col("changed_at").alias("version_at")
    return changes.select(
        "schedule_id", *CONTENT_COLUMNS, version_at, "change_id", "is_delete"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest version of each schedule in the change feed."""
    return latest_per_key(changes_to_versions(changes), ["schedule_id"], VERSION_ORDER)


def filter_newer_than_stored(
    incoming: DataFrame,
    stored: DataFrame,
    key_columns: Sequence[str],
    order_columns: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Keep incoming rows that have a new key or are newer than the stored row by `order_columns`.

    Both inputs must have one row per key. The `carry` columns are copied from the stored row.
    """
    sort_key = F.struct(*order_columns)
    joined = incoming.join(
        stored.select(*key_columns, *carry, sort_key.alias("_stored")),
        list(key_columns),
        "left",
    )
    return joined.filter(F.isnull("_stored") | (sort_key > F.col("_stored"))).drop(
        "_stored"
    )


def get_active_versions(
    schedules: DataFrame,
    changes: DataFrame,
    period_start: dt.date,
    period_end: dt.date,
    describe: Callable[[DataFrame], DataFrame] = lambda versions: versions,
) -> DataFrame:
    """Return the versions active during a period, each valid from `first_day` to `last_day`.

    A version takes effect the day after it was created. Only the IDs and timestamps of changed
    schedules are sorted, after deduplicating changes to one per day, so the period length bounds the
    rows per schedule. `describe` may add columns or filter rows before the join to that timeline.
    Callers that need only derived columns can use it to keep the raw text out of every shuffle.
    """
    first_day = F.greatest(F.date_add(F.to_date("version_at"), 1), F.lit(period_start))
    register, feed = (
        df.withColumn("first_day", first_day).filter(F.col("first_day") <= period_end)
        for df in (register_to_versions(schedules), changes_to_versions(changes))
    )
    timeline_columns = ["schedule_id", "first_day", *VERSION_ORDER]
    daily_changes = latest_per_key(
        feed.select(timeline_columns), ["schedule_id", "first_day"], VERSION_ORDER
    )
    base_versions = register.select(timeline_columns).join(
        feed.select("schedule_id").distinct(), "schedule_id", "left_semi"
    )
    next_first_day = F.lead("first_day").over(
        Window.partitionBy("schedule_id").orderBy(*VERSION_ORDER)
    )
    timeline = stage(
        daily_changes.union(base_versions).select(
            "schedule_id", "change_id", next_first_day.alias("_replaced_on")
        )
    )

    register_versions = describe(register).join(
        timeline.filter(F.isnull("change_id")).drop("change_id"), "schedule_id", "left"
    )
    upserts = describe(feed.filter(~F.col("is_delete")))
    feed_versions = latest_per_key(upserts, ["change_id"], ["version_at"]).join(
        timeline.drop("schedule_id"), "change_id"
    )
    all_versions = register_versions.unionByName(feed_versions).withColumn(
        "last_day", F.coalesce(F.date_sub("_replaced_on", 1), F.lit(period_end))
    )
    return all_versions.filter(F.col("first_day") <= F.col("last_day")).drop(
        "_replaced_on"
    )


def build_version_history(schedules: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 schedule history with `version_no`, `valid_from` and exclusive `valid_to`.

    Versions with the same timestamp are deduplicated to the last one, no-op updates are ignored, and
    a delete only closes the previous version. Schedules absent from the change feed skip the sort.
    The rest are range-partitioned into even slices by schedule and time, which spreads skewed keys
    over many tasks. State crosses slice boundaries through small per-slice lookup tables.
    """
    version_key = ["schedule_id", "version_at"]
    register = register_to_versions(schedules)
    changed_ids = changes.select("schedule_id").distinct()
    deduplicated_changes = latest_per_key(
        changes_to_versions(changes), version_key, ["change_id"]
    )
    changed = register.join(changed_ids, "schedule_id", "left_semi").unionByName(
        deduplicated_changes
    )
    content = F.when(~F.col("is_delete"), F.struct(*CONTENT_COLUMNS)).alias("content")
    versions = stage(changed.select(*version_key, "change_id", content))
    history = _with_validity(
        _drop_unchanged_versions(assign_range_slices(versions, version_key))
    )

    unchanged = register.join(changed_ids, "schedule_id", "left_anti")
    valid_from = F.col("version_at").alias("valid_from")
    return history.select(
        "schedule_id",
        F.col("version_no").cast("int"),
        "content.*",
        valid_from,
        "valid_to",
    ).union(
        unchanged.select(
            "schedule_id", F.lit(1), *CONTENT_COLUMNS, valid_from, F.lit(None)
        )
    )


def _drop_unchanged_versions(sliced: DataFrame) -> DataFrame:
    """Keep versions whose `content` (null for a delete) differs from the previous version's."""
    state = F.struct("schedule_id", "content")
    last_per_slice = latest_per_key(
        sliced, [SLICE_ID_COLUMN], ["schedule_id", *VERSION_ORDER]
    )
    previous_slice_states = last_per_slice.select(
        SLICE_ID_COLUMN,
        F.lag(state).over(Window.orderBy(SLICE_ID_COLUMN)).alias("handed"),
    )

    version_window = Window.partitionBy(SLICE_ID_COLUMN, "schedule_id").orderBy(
        *VERSION_ORDER
    )
    is_superseded = (
        F.lead("version_at").over(version_window).eqNullSafe(F.col("version_at"))
    )
    deduplicated = sliced.withColumn("overruled", is_superseded).filter(
        ~F.col("overruled")
    )
    previous_state = F.coalesce(F.lag(state).over(version_window), "handed")
    with_previous = deduplicated.join(
        previous_slice_states, SLICE_ID_COLUMN
    ).withColumn("previous", previous_state)
    changed = with_previous.filter(~state.eqNullSafe(F.col("previous")))
    return changed.select(
        SLICE_ID_COLUMN,
        "schedule_id",
        "version_at",
        "content",
        F.count("content").over(version_window).alias("version_no"),
        F.lead("version_at").over(version_window).alias("valid_to"),
    )


def _with_validity(versions: DataFrame) -> DataFrame:
    """Propagate `version_no` and `valid_to` across slices. Only a slice's first and last schedules can span slices."""
    versions = stage(versions)
    boundary_ids = F.array_distinct(F.array(F.min("schedule_id"), F.max("schedule_id")))
    boundary_schedules = versions.groupBy(SLICE_ID_COLUMN).agg(
        F.explode(boundary_ids).alias("schedule_id")
    )
    join_keys = [SLICE_ID_COLUMN, "schedule_id"]
    boundary_stats = (
        versions.join(F.broadcast(boundary_schedules), join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.count("content").alias("n"), F.min("version_at").alias("starts_at"))
    )
    cross_slice_window = Window.partitionBy("schedule_id").orderBy(SLICE_ID_COLUMN)
    adjustments = boundary_stats.select(
        *join_keys,
        (F.sum("n").over(cross_slice_window) - F.col("n")).alias("n_earlier"),
        F.lead("starts_at").over(cross_slice_window).alias("continues_at"),
    )
    adjusted_columns = {
        "version_no": F.col("version_no") + F.coalesce("n_earlier", F.lit(0)),
        "valid_to": F.coalesce("valid_to", "continues_at"),
    }
    upserts = versions.filter(F.isnotnull("content"))
    return upserts.join(F.broadcast(adjustments), join_keys, "left").withColumns(
        adjusted_columns
    )
