"""Queries on the completion history of tracked schedules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.operators import completions
from duewise.periods import YEAR_TO_DATE, Period
from duewise.sources.register import load_tracked_completions
from duewise.sources.tables import read_table


def missed_streaks(
    spark: SparkSession, data_dir: str, period: Period = YEAR_TO_DATE
) -> DataFrame:
    """Find streaks of two or more consecutive due dates with no completion for a tracked schedule."""
    reconciled = completions.reconcile(
        *load_tracked_completions(spark, data_dir), *period
    )
    return completions.missed_streaks(reconciled)


def infer_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each schedule's frequency from its completions; `agrees` is true if it matches the label."""
    inferred = completions.infer_frequency(read_table(spark, data_dir, "completions"))
    declared = read_table(spark, data_dir, "schedules").select(
        "schedule_id", "frequency"
    )
    matches_label = F.col("inferred_frequency").eqNullSafe(F.col("frequency"))
    return inferred.join(declared, "schedule_id").withColumn("agrees", matches_label)
