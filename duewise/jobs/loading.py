"""Load raw source data into typed tables and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.functions.dates import parse_iso_date
from duewise.functions.text import is_blank
from duewise.operators.rows import with_computed_columns, with_typed_start
from duewise.operators.texts import classify_texts
from duewise.sources.csv_files import EXPORT_FIELDS, parse_export_lines
from duewise.sources.stored import StoredTable
from duewise.sources.tables import read_validated_table
from duewise.workspace import new_scratch_path

ACCEPTED = "accepted"

TYPED_SCHEDULES_SCHEMA = (
    "schedule_id bigint, owner_id bigint, market string, frequency string, recurrence_text string,"
    " raw_start_date string, start_date date, saved_at timestamp_ntz"
)
TYPED_TASKS_SCHEMA = (
    "file_name string, line_no int, task_ref string, frequency string, recurrence_text string,"
    " start_date date"
)


def load_schedules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw schedules and load them into a typed table, quarantining rejected rows with a reason.

    A blank start date is accepted, since the recurrence text may contain the date.
    """
    raw_df = read_validated_table(spark, data_dir, "schedules")
    typed_df = with_typed_start(
        raw_df.withColumn("raw_start_date", F.col("start_date"))
    )
    outcome = (
        F.when(is_blank(F.col("recurrence_text")), "missing_text")
        .when(
            ~is_blank(F.col("raw_start_date")) & F.isnull("start_date"),
            "bad_start_date",
        )
        .otherwise(ACCEPTED)
    )
    table_path = f"{output_dir or new_scratch_path(spark, 'load')}/schedules"
    stored_df = _write_with_quarantine(
        typed_df.withColumn("outcome", outcome), table_path, TYPED_SCHEDULES_SCHEMA
    )
    return stored_df.select(
        "schedule_id",
        "frequency",
        "recurrence_text",
        "raw_start_date",
        "start_date",
        "outcome",
    )


def ingest_schedule_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse CSV export lines into typed rows, quarantining malformed lines verbatim."""
    parsed_df = parse_export_lines(
        read_validated_table(spark, data_dir, "export_lines")
    )
    table_path = f"{output_dir or new_scratch_path(spark, 'ingest')}/exported_tasks"
    stored_df = _write_with_quarantine(
        parsed_df, table_path, TYPED_TASKS_SCHEMA, "raw_line"
    )
    return stored_df.select("file_name", "line_no", *EXPORT_FIELDS, "outcome")


def load_trade_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load trade dates into a deduplicated calendar table, quarantining unparseable dates."""
    raw_df = read_validated_table(spark, data_dir, "trade_dates")
    table_path = f"{output_dir or new_scratch_path(spark, 'load')}/trade_calendar"
    calendar_table = StoredTable(
        spark, table_path, "market string, trade_date date, n_listed bigint"
    )
    quarantine_table = StoredTable(
        spark, f"{table_path}_quarantine", "market string, trade_date string"
    )

    typed_df = with_computed_columns(raw_df, day=parse_iso_date(F.col("trade_date")))
    grouped_dates = typed_df.filter(F.isnotnull("day")).groupBy(
        "market", F.col("day").alias("trade_date")
    )
    quarantine_table.replace(typed_df.filter(F.isnull("day")))
    calendar_table.replace(grouped_dates.agg(F.count("*").alias("n_listed")))
    return calendar_table.read()


def classify_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify recurrence texts and write them partitioned by pattern, including unrecognised texts."""
    classified_df = classify_texts(
        read_validated_table(spark, data_dir, "recurrence_texts")
    )
    table = StoredTable(
        spark,
        f"{output_dir or new_scratch_path(spark, 'classify')}/texts_by_pattern",
        "recurrence_text string, pattern_type string",
        partition_by=["pattern_type"],
    )
    table.replace(classified_df)
    return table.read()


def _write_with_quarantine(
    df: DataFrame, table_path: str, schema: str, *quarantine_cols: str
) -> DataFrame:
    """Store the rows under `part=accepted` and `part=quarantine` in one write, and read both back.

    The string columns `evidence` are kept only in the quarantine.
    """
    is_accepted = F.col("outcome") == ACCEPTED
    columns = {name: F.when(~is_accepted, F.col(name)) for name in quarantine_cols}
    columns["part"] = F.when(is_accepted, ACCEPTED).otherwise("quarantine")
    schema = ", ".join([schema, *(f"{name} string" for name in ("outcome", *columns))])
    table = StoredTable(df.sparkSession, table_path, schema, partition_by=["part"])
    table.replace(df.withColumns(columns))
    return table.read()
