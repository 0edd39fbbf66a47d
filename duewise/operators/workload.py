"""Workload reports by owner and date. Inputs are `working_series` rows with an `owner_id`.

Only distinct position ranges, whose count is bounded by the period, are expanded into monthly
bitmaps of due dates. Owners are joined to those bitmaps and pre-aggregated before any shuffle by
owner, so owners with many schedules do not cause skew.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewise.functions.dates import explode_date_range
from duewise.functions.patterns import look_up
from duewise.operators import axes, business_days
from duewise.operators.calendars import BusinessCalendar
from duewise.operators.ranking import top_n_per_key
from duewise.operators.rules import MONTH_KINDS
from duewise.operators.series import (
    POSITION_RANGE_COLUMNS,
    count_due_by,
    explode_position_ranges,
    with_latest_due_date,
    nth_due,
    occurrences_between,
    get_position_ranges,
)
from duewise.operators.skew import salted_join
from duewise.workspace import stage_counted

# Maps each monthly plan column to the rule kinds it counts.
PLAN_COLUMNS = {
    "n_daily": ("daily", "business_daily"),
    "n_weekly": ("weekly",),
    "n_monthly": MONTH_KINDS,
    "n_one_time": ("one_time",),
}

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_PRECISION = 14


def compute_daily_load(
    series: DataFrame,
    calendar: BusinessCalendar,
    period_start: dt.date,
    period_end: dt.date,
) -> DataFrame:
    """Compute `is_open`, `n_due`, exact `n_owners` and `mean_7_days` for each `due_date` in the period."""
    owner_ranges, n_owner_ranges = _count_by_owner_and_range(
        series, calendar, period_start, period_end
    )
    bitmaps = _build_month_bitmaps(owner_ranges, calendar)
    owner_bitmaps = _join_bitmaps(owner_ranges, bitmaps, n_owner_ranges).filter(
        F.isnotnull("owner_id")
    )
    owner_months = owner_bitmaps.groupBy("owner_id", "month").agg(
        F.bit_or("days").alias("days")
    )
    due_counts = _explode_daily_totals(
        bitmaps.groupBy("month").agg(_sum_per_day("n_holding")), "n_due"
    )
    daily_counts = due_counts.join(
        _explode_daily_totals(
            owner_months.groupBy("month").agg(_sum_per_day("1")), "n_owners"
        ),
        "due_date",
        "left",
    )
    date_spine = series.sparkSession.range(1).select(
        explode_date_range(period_start, period_end).alias("due_date")
    )
    date_spine = business_days.add_is_open_flag(date_spine, calendar, F.col("due_date"))
    rolling_window = Window.orderBy("due_date").rowsBetween(-6, 0)
    filled = date_spine.join(daily_counts, "due_date", "left").fillna(0)
    return filled.withColumn("mean_7_days", F.avg("n_due").over(rolling_window))


def find_peak_days(
    series: DataFrame,
    calendar: BusinessCalendar,
    period_start: dt.date,
    period_end: dt.date,
    n_peaks: int,
) -> DataFrame:
    """Return each owner's busiest days, ranked by `peak_no`, with their `share` of the owner's period total."""
    owner_ranges, n_owner_ranges = _count_by_owner_and_range(
        _drop_null_owners(series), calendar, period_start, period_end
    )
    owner_months = _join_bitmaps(
        owner_ranges, _build_month_bitmaps(owner_ranges, calendar), n_owner_ranges
    ).groupBy("owner_id", "month")
    owner_months = owner_months.agg(
        _sum_per_day("n_schedules"), F.sum(_monthly_occurrence_count()).alias("n_total")
    )
    owner_months = owner_months.withColumn(
        "n_total", F.sum("n_total").over(Window.partitionBy("owner_id"))
    )
    peaks = top_n_per_key(
        _explode_daily_totals(owner_months, "n_due"),
        ["owner_id"],
        [F.desc("n_due"), "due_date"],
        n_peaks,
        "peak_no",
    )
    return peaks.withColumn("share", F.col("n_due") / F.col("n_total")).drop("n_total")


def build_monthly_plan(
    series: DataFrame,
    calendar: BusinessCalendar,
    period_start: dt.date,
    period_end: dt.date,
) -> DataFrame:
    """Compute `PLAN_COLUMNS`, `n_total` and `month_change` per `month_start` for each owner with occurrences."""
    kind_to_column_no = {
        kind: n for n, kinds in enumerate(PLAN_COLUMNS.values()) for kind in kinds
    }
    categorised = _drop_null_owners(series).withColumn(
        "column_no", look_up(F.col("kind"), kind_to_column_no)
    )
    owner_ranges, n_owner_ranges = _count_by_owner_and_range(
        categorised, calendar, period_start, period_end, "column_no"
    )
    count_columns = [
        F.sum(
            F.when(F.col("column_no") == n, _monthly_occurrence_count()).otherwise(0)
        ).alias(name)
        for n, name in enumerate(PLAN_COLUMNS)
    ]
    owner_bitmaps = _join_bitmaps(
        owner_ranges, _build_month_bitmaps(owner_ranges, calendar), n_owner_ranges
    )
    owner_months = owner_bitmaps.groupBy("owner_id", "month").agg(
        F.struct(*count_columns).alias("cells")
    )
    plans = owner_months.groupBy("owner_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "cells"))).alias("plan")
    )

    months = F.sequence(
        F.lit(period_start.replace(day=1)),
        F.lit(period_end),
        F.expr("INTERVAL 1 MONTH"),
    )
    month_counts = F.try_element_at("plan", F.col("month_start"))
    filled = plans.withColumn("month_start", F.explode(months)).select(
        "owner_id",
        "month_start",
        *(
            F.coalesce(month_counts[name], F.lit(0)).alias(name)
            for name in PLAN_COLUMNS
        ),
    )
    previous_total = F.lag("n_total").over(
        Window.partitionBy("owner_id").orderBy("month_start")
    )
    with_total = filled.withColumn("n_total", sum(F.col(name) for name in PLAN_COLUMNS))
    return with_total.withColumn("month_change", F.col("n_total") - previous_total)


def build_agenda(
    series: DataFrame, calendar: BusinessCalendar, as_of: dt.date, max_items: int
) -> DataFrame:
    """Return each owner's earliest occurrences on or after `as_of`, ranked by `agenda_no`.

    Only an owner's `max_items` earliest-due schedules can appear, so only those are expanded.
    Each produces at most `max_items` occurrences, minus one for every schedule ranked ahead of it.
    """
    with_past_count = count_due_by(
        _drop_null_owners(series), calendar, as_of - dt.timedelta(days=1), "n_past"
    )
    upcoming = nth_due(
        with_past_count, calendar, F.col("n_past") + 1, "next_date"
    ).dropna(subset="next_date")
    top_schedules = top_n_per_key(
        upcoming, ["owner_id"], ["next_date", "schedule_id"], max_items, "place"
    )

    n_remaining = max_items + 1 - F.col("place")
    exploded = top_schedules.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), n_remaining))
    )
    occurrences = nth_due(
        exploded, calendar, F.col("n_past") + F.col("ahead"), "occurrence_date"
    )
    candidates = occurrences.select(
        "owner_id", "schedule_id", "occurrence_date"
    ).dropna()
    return top_n_per_key(
        candidates,
        ["owner_id"],
        ["occurrence_date", "schedule_id"],
        max_items,
        "agenda_no",
    )


def find_closed_day_occurrences(
    series: DataFrame,
    calendar: BusinessCalendar,
    period_start: dt.date,
    period_end: dt.date,
) -> DataFrame:
    """Return occurrences on non-business days, with the next business day (`moved_to`) and `days_moved`.

    `collides` is true if the schedule already has an occurrence on `moved_to`.
    """
    occurrence_date = F.col("occurrence_date")
    moved_to = F.col("moved_to")
    occurrences = occurrences_between(
        series.filter(~axes.is_business_calendar_axis()),
        calendar,
        period_start,
        period_end,
    )
    rolled = calendar.lookup_day(
        occurrences, occurrence_date, moved_to="following"
    ).filter(~occurrence_date.eqNullSafe(moved_to))
    impact_columns = {
        "days_moved": F.datediff(moved_to, occurrence_date),
        "collides": F.coalesce(F.col("_latest") == moved_to, F.lit(False)),
    }
    return (
        with_latest_due_date(rolled, calendar, moved_to, "_latest")
        .withColumns(impact_columns)
        .drop("_latest")
    )


def build_daily_owner_sketches(
    series: DataFrame,
    calendar: BusinessCalendar,
    period_start: dt.date,
    period_end: dt.date,
) -> DataFrame:
    """Compute `n_due` and a HyperLogLog sketch of `owners` for each `due_date` with occurrences."""
    position_ranges = get_position_ranges(
        _drop_null_owners(series), calendar, period_start, period_end
    )
    range_sketches = position_ranges.groupBy(
        *calendar.keys, *POSITION_RANGE_COLUMNS
    ).agg(
        F.count("*").alias("n_due"),
        F.hll_sketch_agg("owner_id", _SKETCH_PRECISION).alias("owners"),
    )
    per_day = explode_position_ranges(range_sketches, calendar).groupBy(
        F.col("occurrence_date").alias("due_date")
    )
    return per_day.agg(
        F.sum("n_due").alias("n_due"), F.hll_union_agg("owners").alias("owners")
    )


def combine_owner_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up `build_daily_owner_sketches` output to `n_due` and `approx_owners` per day, month and year."""
    period_starts = {
        "day": F.col("due_date"),
        "month": F.trunc("due_date", "month"),
        "year": F.trunc("due_date", "year"),
    }
    periods = daily_sketches.withColumns(period_starts).unpivot(
        ["n_due", "owners"], list(period_starts), "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("n_due").alias("n_due"),
        F.hll_sketch_estimate(F.hll_union_agg("owners")).alias("approx_owners"),
    )


def _drop_null_owners(series: DataFrame) -> DataFrame:
    return series.filter(F.isnotnull("owner_id"))


def _count_by_owner_and_range(
    series: DataFrame,
    calendar: BusinessCalendar,
    period_start: dt.date,
    period_end: dt.date,
    *extra_keys: str,
) -> tuple[DataFrame, int]:
    """Stage `n_schedules` per owner and position range (`stretch`); return the result and its row count."""
    position_range = F.struct(*calendar.keys, *POSITION_RANGE_COLUMNS).alias("stretch")
    grouped = get_position_ranges(series, calendar, period_start, period_end).groupBy(
        "owner_id", *extra_keys, position_range
    )
    return stage_counted(grouped.agg(F.count("*").alias("n_schedules")))


def _build_month_bitmaps(
    owner_ranges: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Build a `days` bitmap (bit 0 is day 1) per `stretch` and `month`, with the schedule count `n_holding`."""
    distinct_ranges = owner_ranges.groupBy("stretch").agg(
        F.sum("n_schedules").alias("n_holding")
    )
    occurrences = explode_position_ranges(
        distinct_ranges.select("*", "stretch.*"), calendar
    )
    per_month = occurrences.groupBy(
        "stretch", "n_holding", F.trunc("occurrence_date", "month").alias("month")
    )
    return per_month.agg(
        F.bit_or(F.expr("shiftleft(1, day(occurrence_date) - 1)")).alias("days")
    )


def _join_bitmaps(
    owner_ranges: DataFrame, bitmaps: DataFrame, n_owner_ranges: int
) -> DataFrame:
    return salted_join(
        owner_ranges, bitmaps, ["stretch"], spread_by="owner_id", n_rows=n_owner_ranges
    )


def _monthly_occurrence_count() -> Column:
    return F.col("n_schedules") * F.bit_count("days")


def _sum_per_day(weight: str) -> Column:
    """Build the `per_day` aggregate: for each day of the month, the sum of `weight` where its bit is set."""
    sums = (f"sum({weight} * (shiftright(days, {bit}) & 1))" for bit in range(31))
    return F.expr(f"array({', '.join(sums)})").alias("per_day")


def _explode_daily_totals(months: DataFrame, output_column: str) -> DataFrame:
    """Explode `per_day` into one row per `due_date` with a positive total, stored in `output_column`."""
    days = months.select(
        "*", F.posexplode("per_day").alias("bit", output_column)
    ).filter(F.col(output_column) > 0)
    return days.withColumn("due_date", F.date_add("month", "bit")).drop(
        "month", "per_day", "bit"
    )
