"""Merge change feeds into stored tables, handling late, out-of-order and duplicate records.

Each stored row records the change or notice that produced it, and deleted rows remain as tombstones.
An incoming row is upserted only if it is newer, so merges are idempotent and order-independent.
A table is seeded from its source on the first run; later runs only apply the feed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.operators import versions
from duewise.operators.calendar_upkeep import DAY_KEY, NOTICE_ORDER, get_latest_notices
from duewise.operators.calendars import BusinessCalendar
from duewise.operators.resolve import resolve_schedules
from duewise.sources.calendars import load_house_calendar, read_market_days
from duewise.sources.stored import StoredTable
from duewise.sources.tables import read_table
from duewise.workspace import new_scratch_path

_CONTENT_FIELDS = "owner_id bigint, market string, frequency string, recurrence_text string, start_date string"
_VERSION_FIELDS = "version_at timestamp_ntz, change_id bigint, is_delete boolean"

REGISTER_SCHEMA = f"schedule_id bigint, {_CONTENT_FIELDS}, {_VERSION_FIELDS}"
HISTORY_SCHEMA = (
    f"schedule_id bigint, version_no int, {_CONTENT_FIELDS},"
    " valid_from timestamp_ntz, valid_to timestamp_ntz"
)
DUE_DATES_SCHEMA = (
    "schedule_id bigint, status string, derived_date date,"
    f" previous_status string, previous_date date, {_VERSION_FIELDS}"
)
MARKET_CALENDARS_SCHEMA = (
    "market string, trade_date date, is_open boolean, was_listed boolean,"
    " notice_id bigint, announced_at timestamp_ntz"
)


def merge_schedule_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed of inserts, updates and deletes into the register table."""
    table_path = f"{output_dir or new_scratch_path(spark, 'merge')}/register"
    register_table = StoredTable(
        spark, table_path, REGISTER_SCHEMA, key=["schedule_id"]
    )
    if not register_table.exists():
        register_table.replace(
            versions.register_to_versions(read_table(spark, data_dir, "schedules"))
        )
    merge_changes(register_table, read_table(spark, data_dir, "schedule_changes"))
    return register_table.read().filter(~F.col("is_delete")).drop("is_delete")


def merge_changes(register_table: StoredTable, changes_df: DataFrame) -> None:
    """Upsert a batch of changes into a table with `REGISTER_SCHEMA`."""
    register_table.upsert(_get_changes_to_apply(register_table, changes_df))


def refresh_due_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored due dates and compare each with its value at the initial load."""
    calendar = load_house_calendar(spark, data_dir)
    table_path = f"{output_dir or new_scratch_path(spark, 'refresh')}/due_dates"
    due_dates_table = StoredTable(
        spark, table_path, DUE_DATES_SCHEMA, key=["schedule_id"]
    )
    if not due_dates_table.exists():
        register_df = versions.register_to_versions(
            read_table(spark, data_dir, "schedules")
        )
        baseline_cols = {
            "previous_status": F.col("status"),
            "previous_date": F.col("derived_date"),
        }
        due_dates_table.replace(
            resolve_schedules(register_df, calendar).withColumns(baseline_cols)
        )
    refresh(due_dates_table, read_table(spark, data_dir, "schedule_changes"), calendar)

    is_same_date = F.col("derived_date").eqNullSafe(F.col("previous_date"))
    outcome = (
        F.when(F.isnull("previous_status"), "inserted")
        .when(is_same_date & (F.col("status") == F.col("previous_status")), "unchanged")
        .otherwise("updated")
    )
    active_df = due_dates_table.read().filter(~F.col("is_delete"))
    return active_df.select(
        "schedule_id",
        "status",
        "derived_date",
        "previous_date",
        outcome.alias("outcome"),
    )


def refresh(
    due_dates_table: StoredTable, changes_df: DataFrame, calendar: BusinessCalendar
) -> None:
    """Upsert a batch of changes into a table with `DUE_DATES_SCHEMA`, resolving only the upserted rows."""
    updates_df = _get_changes_to_apply(
        due_dates_table, changes_df, "previous_status", "previous_date"
    )
    due_dates_table.upsert(resolve_schedules(updates_df, calendar))


def schedule_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit history (SCD Type 2): every version of each schedule with its validity period."""
    schedules_df = read_table(spark, data_dir, "schedules")
    changes_df = read_table(spark, data_dir, "schedule_changes")
    history_table = StoredTable(
        spark,
        f"{output_dir or new_scratch_path(spark, 'audit')}/history",
        HISTORY_SCHEMA,
    )
    history_table.replace(versions.build_version_history(schedules_df, changes_df))
    return history_table.read()


def apply_calendar_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge announced closures and extra trading days into the stored market calendars."""
    table_path = f"{output_dir or new_scratch_path(spark, 'notices')}/market_calendars"
    calendars_table = StoredTable(
        spark, table_path, MARKET_CALENDARS_SCHEMA, key=DAY_KEY
    )
    if not calendars_table.exists():
        seed_cols = {
            "is_open": F.lit(True),
            "was_listed": F.lit(True),
            "notice_id": F.lit(None),
            "announced_at": F.lit(None),
        }
        market_days_df = read_market_days(spark, data_dir).dropna().distinct()
        calendars_table.replace(market_days_df.withColumns(seed_cols))
    merge_notices(calendars_table, read_table(spark, data_dir, "calendar_notices"))
    return (
        calendars_table.read()
        .filter("is_open")
        .select(*DAY_KEY, "notice_id", "was_listed")
    )


def merge_notices(calendars_table: StoredTable, notices_df: DataFrame) -> None:
    """Upsert a batch of notices into a table with `MARKET_CALENDARS_SCHEMA`."""
    updates_df = versions.filter_newer_than_stored(
        get_latest_notices(notices_df),
        calendars_table.read(),
        DAY_KEY,
        NOTICE_ORDER,
        carry=["was_listed"],
    )
    calendars_table.upsert(updates_df.fillna({"was_listed": False}))


def _get_changes_to_apply(
    table: StoredTable, changes_df: DataFrame, *preserved_cols: str
) -> DataFrame:
    return versions.filter_newer_than_stored(
        versions.get_latest_changes(changes_df),
        table.read_keys(changes_df),
        table.key,
        versions.VERSION_ORDER,
        preserved_cols,
    )
