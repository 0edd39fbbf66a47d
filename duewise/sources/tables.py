"""Input table schemas and readers. Each table is a Parquet file or folder at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "schedules": (
        "schedule_id bigint, owner_id bigint, market string, frequency string,"
        " recurrence_text string, start_date string, saved_at timestamp_ntz"
    ),
    "recurrence_texts": "recurrence_text string",
    "effective_dates": "id bigint, effective_date date",
    "business_dates": "business_date date",
    "trade_dates": "market string, trade_date string",
    "holidays": "market string, holiday_date date, holiday_name string",
    "calendar_notices": (
        "notice_id bigint, market string, affected_date date, is_open boolean,"
        " announced_at timestamp_ntz"
    ),
    "schedule_changes": (
        "change_id bigint, schedule_id bigint, is_delete boolean, owner_id bigint, market string,"
        " frequency string, recurrence_text string, start_date string,"
        " changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "completions": (
        "completion_id bigint, schedule_id bigint, completed_at timestamp_ntz,"
        " received_at timestamp_ntz"
    ),
    "schedule_links": "schedule_id bigint, waits_for_id bigint, lag_days int",
    "export_lines": "file_name string, line_no int, raw_line string",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read newly delivered data like `read_table`, but raise `SchemaMismatch` instead of filling in nulls."""
    df = read_table(spark, data_dir, name)
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in df.dtypes
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"Table {name}: {'; '.join(mismatches)}")
    return df
