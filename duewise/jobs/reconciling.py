"""Reconcile completions against due dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.operators import completions
from duewise.periods import YEAR_TO_DATE, Period
from duewise.sources.register import load_tracked_completions
from duewise.sources.stored import StoredTable
from duewise.workspace import new_scratch_path, stage

EXCEPTIONS_SCHEMA = "completion_id bigint, schedule_id bigint, completed_at timestamp_ntz, outcome string"
RECONCILED_SCHEMA = (
    "schedule_id bigint, occurrence_date date, n_completions bigint, first_completed_at timestamp_ntz,"
    " outcome string, business_days_late int"
)


def reconcile_completions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = YEAR_TO_DATE,
) -> DataFrame:
    """Classify each tracked occurrence as on time, late or missed, and write the results.

    Completions that match no occurrence are written to an exceptions table with the reason.
    """
    output_dir = output_dir or new_scratch_path(spark, "reconcile")
    exceptions_table = StoredTable(
        spark, f"{output_dir}/completion_exceptions", EXCEPTIONS_SCHEMA
    )
    reconciled_table = StoredTable(
        spark, f"{output_dir}/reconciled_occurrences", RECONCILED_SCHEMA
    )

    completions_df, tracked_series_df, calendar = load_tracked_completions(
        spark, data_dir
    )
    completions_df = stage(completions_df)
    exceptions_table.replace(completions_df.filter(F.isnull("due_date")))
    reconciled_df = completions.reconcile(
        completions_df, tracked_series_df, calendar, *period
    )
    reconciled_table.replace(
        completions.with_business_days_late(reconciled_df, calendar)
    )
    return reconciled_table.read()
