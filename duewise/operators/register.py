"""Duplicate, overlap and activity analysis for a schedule register. Inputs come from `parse_rules`."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewise.functions.dates import explode_date_range
from duewise.functions.patterns import UNKNOWN
from duewise.operators.rules import PATTERN_COLUMNS, RULE_COLUMNS
from duewise.operators.skew import salted_join
from duewise.workspace import checkpoint, stage, stage_counted


def find_duplicates(rules: DataFrame) -> DataFrame:
    """Return schedules with a duplicate owner, market and rule, with `keep_id` and `group_size`."""
    comparable = rules.filter(
        F.isnotnull("owner_id")
        & F.isnotnull("effective_date")
        & (F.col("kind") != UNKNOWN)
    )
    rule_key = _owner_rule_key(RULE_COLUMNS).alias("rule")
    keyed, n_rows = stage_counted(
        comparable.select("schedule_id", "owner_id", rule_key)
    )
    groups = keyed.groupBy("rule").agg(
        F.min("schedule_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = groups.filter(F.col("group_size") > 1)
    duplicates = salted_join(
        keyed, duplicate_groups, ["rule"], spread_by="schedule_id", n_rows=n_rows
    )
    return duplicates.drop("rule")


def find_overlaps(rules: DataFrame) -> DataFrame:
    """Return schedules whose active period overlaps another with the same owner, market and pattern.

    A period's overlap count is the number of other periods that start by its end, minus those that
    end before its start. Both come from running counts per pattern and date, avoiding a self-join.
    """
    periods, n_rows = stage_counted(
        _filter_recurring(rules)
        .filter(F.isnotnull("owner_id"))
        .select(
            "schedule_id",
            "owner_id",
            _owner_rule_key(PATTERN_COLUMNS).alias("pattern"),
            F.col("effective_date").alias("start"),
            F.col("until_date").alias("end"),
        )
    )
    timeline = stage(_build_timeline(periods))
    join_options = {"spread_by": "schedule_id", "n_rows": n_rows}
    start_counts = (
        timeline.dropna(subset="first_shared_date")
        .withColumnRenamed("day", "start")
        .drop("started")
    )
    end_counts = timeline.select("pattern", F.col("day").alias("end"), "started")
    bounded_periods = salted_join(
        periods.dropna(subset="end"), end_counts, ["pattern", "end"], **join_options
    )
    all_periods = stage(
        bounded_periods.unionByName(
            periods.filter(F.isnull("end")), allowMissingColumns=True
        )
    )

    n_overlaps = F.coalesce("started", "ever_started") - F.col("ended_before") - 1
    overlapping = salted_join(
        all_periods, start_counts, ["pattern", "start"], **join_options
    ).filter(n_overlaps > 0)
    return overlapping.select(
        "schedule_id", "owner_id", n_overlaps.alias("n_overlaps"), "first_shared_date"
    )


def count_active_by_day(
    rules: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Return `n_in_force`, `n_starting` and `n_expiring` per `report_date` and recurring `kind`.

    Counts are derived from start and expiry events, so schedules are never exploded by day.
    """
    event_counts = checkpoint(
        _count_starts_and_ends(
            _filter_recurring(rules),
            "kind",
            F.col("effective_date"),
            F.col("until_date"),
        )
    )
    date_spine = (
        event_counts.select("kind")
        .distinct()
        .withColumn("day", explode_date_range(start_date, end_date))
    )
    timeline = event_counts.join(date_spine, ["kind", "day"], "full").fillna(0)
    running_window = Window.partitionBy("kind").orderBy("day")
    n_remaining = F.sum(F.col("n_starting") - F.col("n_expiring")).over(running_window)
    return timeline.select(
        F.col("day").alias("report_date"),
        "kind",
        (n_remaining + F.col("n_expiring")).alias("n_in_force"),
        "n_starting",
        "n_expiring",
    ).filter(F.col("report_date").between(start_date, end_date))


def _owner_rule_key(columns: tuple[str, ...]) -> Column:
    """Concatenate owner, rule columns and market into a null-safe key that is cheap to sort.

    The market is the only free-text field. It goes last so that delimiters in it can't cause collisions.
    """
    parts = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("owner_id", *columns)
    )
    return F.concat_ws("|", *parts, "market")


def _build_timeline(periods: DataFrame) -> DataFrame:
    """Compute running counts per pattern and `day`, and the first overlap date of periods starting that day."""
    running_window = Window.partitionBy("pattern").orderBy("day")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_counts = _count_starts_and_ends(
        periods, "pattern", F.col("start"), F.col("end")
    ).withColumns(
        {
            "started": F.sum("n_starting").over(running_window),
            "ever_started": F.sum("n_starting").over(unbounded_window),
            "ended_before": F.sum("n_expiring").over(running_window)
            - F.col("n_expiring"),
            "next_start": F.expr(
                "lead(if(n_starting > 0, day, NULL)) IGNORE NULLS"
            ).over(running_window),
        }
    )
    has_overlap = F.col("started") - F.col("ended_before") > 1
    first_overlap_date = F.when(has_overlap, F.col("day")).otherwise(
        F.col("next_start")
    )
    timeline = running_counts.withColumn(
        "first_shared_date", F.when(F.col("n_starting") > 0, first_overlap_date)
    )
    return timeline.drop("n_starting", "n_expiring", "next_start")


def _filter_recurring(rules: DataFrame) -> DataFrame:
    """Return the recurring rules that are active on at least one day."""
    has_valid_period = F.col("effective_date") <= F.coalesce(
        "until_date", "effective_date"
    )
    return rules.filter(has_valid_period & ~F.col("kind").isin(UNKNOWN, "one_time"))


def _count_starts_and_ends(
    periods: DataFrame, group_col: str, start_date: Column, end_date: Column
) -> DataFrame:
    """Count starting and expiring periods per group and `day`."""
    events = periods.select(
        group_col, F.posexplode(F.array(start_date, end_date)).alias("is_end", "day")
    )
    return (
        events.filter(F.isnotnull("day"))
        .groupBy(group_col, "day")
        .agg(
            F.sum(1 - F.col("is_end")).alias("n_starting"),
            F.sum("is_end").alias("n_expiring"),
        )
    )
