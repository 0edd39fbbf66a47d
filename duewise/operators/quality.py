"""Data quality summaries for schedule classification and resolution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewise.functions.patterns import label_pattern, text_pattern
from duewise.operators.ranking import top_n_per_key
from duewise.operators.rows import FOLDED_TEXT_COLUMN, with_folded_text
from duewise.workspace import stage

STRATUM_COLUMNS = ["kind", "status"]


def compute_classifier_agreement(schedules: DataFrame) -> DataFrame:
    """Count schedules by `text_pattern` and `label_pattern`, with an example id for each pair."""
    folded_text = F.col(FOLDED_TEXT_COLUMN)
    label_class = F.coalesce(
        label_pattern(F.col("frequency"), folded_text), F.lit("none")
    )
    pair_counts = (
        with_folded_text(schedules)
        .groupBy(
            text_pattern(folded_text).alias("text_pattern"),
            label_class.alias("label_pattern"),
        )
        .agg(
            F.count("*").alias("n_schedules"), F.min("schedule_id").alias("example_id")
        )
    )
    share = F.col("n_schedules") / F.sum("n_schedules").over(
        Window.partitionBy("text_pattern")
    )
    return pair_counts.select(
        "text_pattern",
        "label_pattern",
        "n_schedules",
        share.alias("share_of_text_pattern"),
        "example_id",
    )


def summarize_date_shifts(df: DataFrame) -> DataFrame:
    """Count matching, shifted and missing `old` and `new` dates per `comparison`, with shift statistics."""
    shift_days = F.datediff("new", "old")
    outcome = (
        F.when(shift_days == 0, "same")
        .when(shift_days != 0, "moved")
        .when(F.isnotnull("old"), "only_old")
        .when(F.isnotnull("new"), "only_new")
        .otherwise("neither")
    )
    return df.groupBy("comparison", outcome.alias("outcome")).agg(
        F.count("*").alias("n_rows"),
        F.min(shift_days).alias("min_shift"),
        F.max(shift_days).alias("max_shift"),
        F.avg(shift_days).alias("mean_shift"),
    )


def status_rollup(resolved: DataFrame) -> DataFrame:
    """Roll up counts and mean wait days by market, kind and status; `depth` is the number of grouping columns.

    Subtotals are computed from the pre-aggregated groups rather than from individual schedules.
    """
    group_cols = ["market", *STRATUM_COLUMNS]
    pre_aggregated = resolved.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.count(_wait_days()).alias("n_waits"),
        F.sum(_wait_days()).alias("waited"),
    )
    totals = pre_aggregated.rollup(*group_cols).agg(
        (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("n").alias("n_schedules"),
        F.sum("n_waits").alias("n_ok"),
        F.try_divide(F.sum("waited"), F.sum("n_waits")).alias("mean_wait_days"),
    )
    return totals.select("depth", *group_cols, "n_schedules", "n_ok", "mean_wait_days")


def compute_wait_quantiles(
    resolved: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute quantiles of days to the first due date, per kind and for "all", within 0.1% rank error."""
    wait_times = resolved.select("kind", _wait_days().alias("wait")).dropna()
    quantiles = F.percentile_approx(
        "wait", [percentile / 100 for percentile in percentiles], 1000
    )
    summary = wait_times.rollup("kind").agg(
        F.count("*").alias("n_schedules"),
        F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
    )
    return summary.select(
        F.coalesce("kind", F.lit("all")).alias("kind"),
        "n_schedules",
        F.explode("quantiles").alias("pct", "wait_days"),
    ).select("kind", "pct", "n_schedules", "wait_days")


def stratified_sample(resolved: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to `sample_size` schedules per kind and status, adding `draw_no` and `stratum_size`.

    Rows are ranked by a seeded hash of the id, so the sample is independent of input order and partitioning.
    """
    population = stage(resolved)
    stratum_sizes = population.groupBy(*STRATUM_COLUMNS).agg(
        F.count("*").alias("stratum_size")
    )
    hash_order = [F.xxhash64(F.lit(seed), "schedule_id"), "schedule_id"]
    sample = top_n_per_key(
        population, STRATUM_COLUMNS, hash_order, sample_size, "draw_no"
    )
    return sample.join(F.broadcast(stratum_sizes), STRATUM_COLUMNS)


def _wait_days() -> Column:
    return F.datediff("derived_date", "effective_date")
