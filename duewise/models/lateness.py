"""Predict slip risk: the probability that an occurrence is not completed on its due date."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duewise.functions.dates import month_no
from duewise.models.learning import fit_logistic_regression
from duewise.operators.business_days import add_is_open_flag
from duewise.operators.calendars import BusinessCalendar
from duewise.operators.completions import get_completion_days, get_tracked_series
from duewise.operators.series import occurrences_between
from duewise.operators.skew import salted_join
from duewise.periods import Period
from duewise.workspace import stage_counted

# Rates with little history are shrunk towards a prior. Smoothing strengths are pseudo-counts of occurrences.
_PRIOR_SLIP_RATE = 0.25
_OWNER_SMOOTHING = 10
_SCHEDULE_SMOOTHING = 12


def predict_slip_risks(
    schedules: DataFrame,
    completions: DataFrame,
    calendar: BusinessCalendar,
    train_start: dt.date,
    period: Period,
) -> DataFrame:
    """Return the `risk` for each `occurrence_date` in `period`, training on earlier completions.

    Each schedule-month from `train_start` onwards is a training example, with features based on
    the schedule's and owner's history as of the start of that month. Features for `period` are
    computed the same way.
    """
    past_completions = completions.filter(F.to_date("completed_at") < period.first)
    occurrences = occurrences_between(
        get_tracked_series(schedules, past_completions, calendar),
        calendar,
        train_start,
        period.last,
    )
    occurrences = with_slipped(
        add_is_open_flag(occurrences, calendar, F.col("occurrence_date")),
        past_completions,
    )
    monthly_stats = _with_history_counts(
        _aggregate_schedule_months(occurrences, period.first)
    )

    features = _build_features()
    outcomes = F.array(
        *(
            F.struct(
                F.lit(is_open).alias("is_open"),
                F.lit(label).alias("label"),
                weight.alias("weight"),
            )
            for is_open, day_type in ((True, "open"), (False, "closed"))
            for label, weight in enumerate(
                [
                    F.col(day_type) - F.col(f"{day_type}_slips"),
                    F.col(f"{day_type}_slips"),
                ]
            )
        )
    )
    train_df = (
        monthly_stats.select("*", F.inline(outcomes))
        .filter(F.col("weight") > 0)
        .groupBy(
            *(F.round(value, 1).alias(name) for name, value in features.items()),
            "label",
        )
        .agg(F.sum("weight").alias("weight"))
    )
    risk = F.round(fit_logistic_regression(train_df, list(features)), 6)
    upcoming = monthly_stats.select("*", F.inline("upcoming")).withColumns(features)
    return upcoming.select("schedule_id", "occurrence_date", risk.alias("risk"))


def with_slipped(occurrences: DataFrame, completions: DataFrame) -> DataFrame:
    """Add `slipped`, which is true for occurrences that were late or missed."""
    join_keys = ["schedule_id", "occurrence_date"]
    completion_days = (
        get_completion_days(completions)
        .toDF(*join_keys)
        .withColumn("slipped", F.lit(False))
    )
    return occurrences.join(completion_days, join_keys, "left").fillna(
        {"slipped": True}
    )


def _aggregate_schedule_months(occurrences: DataFrame, cutoff: dt.date) -> DataFrame:
    """Aggregate occurrences by schedule and month.

    Past occurrences and slips are counted separately for business and non-business days.
    Occurrences on or after `cutoff` are collected in `upcoming`.
    """
    day = F.col("occurrence_date")
    is_open = F.col("is_open")
    slipped = F.col("slipped")
    is_past = day < cutoff
    return occurrences.groupBy(
        "schedule_id", "owner_id", month_no(day).alias("month")
    ).agg(
        F.count_if(is_past & is_open).alias("open"),
        F.count_if(is_past & is_open & slipped).alias("open_slips"),
        F.count_if(is_past & ~is_open).alias("closed"),
        F.count_if(is_past & ~is_open & slipped).alias("closed_slips"),
        F.collect_list(F.when(~is_past, F.struct(day, is_open))).alias("upcoming"),
    )


def _with_history_counts(monthly_stats: DataFrame) -> DataFrame:
    """Add occurrence and slip counts from prior months, per schedule and per owner."""
    schedule_window = Window.partitionBy("schedule_id").orderBy("month")
    all_slipped = F.col("open") + F.col("closed") == F.col("open_slips") + F.col(
        "closed_slips"
    )
    schedule_history_cols = {
        "own_days": _sum_preceding("open", schedule_window),
        "own_slips": _sum_preceding("open_slips", schedule_window),
        "silent_days": F.lag(
            F.when(all_slipped, F.col("open")).otherwise(0), 1, 0
        ).over(schedule_window),
    }
    monthly_stats, n_rows = stage_counted(
        monthly_stats.withColumns(schedule_history_cols)
    )

    owner_window = Window.partitionBy("owner_id").orderBy("month")
    owner_history = (
        monthly_stats.groupBy("owner_id", "month")
        .agg(F.sum("open").alias("days"), F.sum("open_slips").alias("slips"))
        .select(
            "owner_id",
            "month",
            _sum_preceding("days", owner_window).alias("owner_days"),
            _sum_preceding("slips", owner_window).alias("owner_slips"),
        )
    )
    joined = salted_join(
        monthly_stats,
        owner_history,
        ["owner_id", "month"],
        "left",
        spread_by="schedule_id",
        n_rows=n_rows,
    )
    return joined.fillna(0, ["owner_days", "owner_slips"])


def _sum_preceding(count_col: str, window: WindowSpec) -> Column:
    return F.sum(count_col).over(window) - F.col(count_col)


def _build_features() -> dict[str, Column]:
    """Build features from the log-odds of historical slip rates and recent inactivity.

    `silence` is the log-scaled number of business-day occurrences in the schedule's previous
    month if every occurrence that month slipped, and zero otherwise.
    """
    closed_flag = (~F.col("is_open")).cast("double")
    owner_rate = _smoothed_rate("owner", F.lit(_PRIOR_SLIP_RATE), _OWNER_SMOOTHING)
    schedule_log_odds = _log_odds(
        _smoothed_rate("own", owner_rate, _SCHEDULE_SMOOTHING)
    )
    return {
        "on_closed_day": closed_flag,
        "owner_odds": _log_odds(owner_rate),
        "own_odds": schedule_log_odds,
        "own_odds_if_closed": schedule_log_odds * closed_flag,
        "silence": F.log1p("silent_days"),
    }


def _smoothed_rate(prefix: str, prior_rate: Column, pseudo_count: int) -> Column:
    return (F.col(f"{prefix}_slips") + prior_rate * pseudo_count) / (
        F.col(f"{prefix}_days") + pseudo_count
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
