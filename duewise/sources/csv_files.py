"""Parse CSV exports from an external tracker, and write and read CSV reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.functions.dates import parse_iso_date
from duewise.operators.rows import with_computed_columns
from duewise.sources import files
from duewise.sources.stored import new_version

EXPORT_FIELDS = ("task_ref", "frequency", "recurrence_text", "start_date")

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas. The
# quantifiers are possessive to avoid a stack overflow on long lines.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(EXPORT_FIELDS))}\z"

REPORT_HEADERS = {
    "schedule_id": "Schedule Id",
    "recurrence_text": "Recurrence Text",
    "derived_date_text": "Derived Date",
}
_REPORT_SCHEMA = "`Schedule Id` bigint, `Recurrence Text` string, `Derived Date` string, status string"
_REPORT_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fits in a spreadsheet and caps the input per read task, as quoted line breaks make files unsplittable.
_REPORT_ROWS_PER_FILE = 1_000_000


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `raw_line` into the `EXPORT_FIELDS` and an `outcome`, skipping headers and empty lines.

    The outcome is malformed, missing_ref, bad_start_date or accepted. Spark's CSV reader is lenient
    about stray quotes, so each line is validated against a strict regex instead.
    """
    line = F.col("raw_line")
    records_df = lines_df.filter((F.col("line_no") != 1) & (line != ""))
    raw_fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN),
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"{_FIELD_PATTERN},"), 1
        ),
    )
    is_well_formed = F.array_size("_written").eqNullSafe(len(EXPORT_FIELDS))
    fields_df = with_computed_columns(
        records_df.withColumn("_written", raw_fields),
        **{
            name: F.when(is_well_formed, _unquote(F.col("_written")[i]))
            for i, name in enumerate(EXPORT_FIELDS)
        },
    )
    outcome = (
        F.when(~is_well_formed, "malformed")
        .when(F.isnull("task_ref"), "missing_ref")
        .when(F.isnotnull("start_date") & F.isnull("_start"), "bad_start_date")
        .otherwise("accepted")
    )
    typed_df = with_computed_columns(
        fields_df.withColumn("_start", parse_iso_date(F.col("start_date"))),
        outcome=outcome,
    )
    return typed_df.withColumn("start_date", F.col("_start")).drop("_written", "_start")


def write_report(df: DataFrame, folder: str) -> None:
    """Publish the due-date report, partitioned by `status`, replacing the contents of `folder`.

    The report is staged in `<folder>_history` and moved into place once it is complete. The previous
    report is archived there.
    """
    spark = df.sparkSession
    report_df = df.select(*REPORT_HEADERS, "status").withColumnsRenamed(REPORT_HEADERS)
    writer = report_df.write.options(
        **_REPORT_CSV_OPTIONS, maxRecordsPerFile=_REPORT_ROWS_PER_FILE
    )
    with new_version(spark, f"{folder}_history") as version_path:
        writer.partitionBy("status").csv(f"{version_path}/new")
        if files.exists(spark, folder):
            files.move(spark, folder, f"{version_path}/replaced")
        files.move(spark, f"{version_path}/new", folder)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current report. Reading fails if a file's header doesn't match the schema."""
    reader = spark.read.options(
        **_REPORT_CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    report_df = reader.csv(folder, _REPORT_SCHEMA, mode="FAILFAST")
    return report_df.toDF(*REPORT_HEADERS, "status")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
