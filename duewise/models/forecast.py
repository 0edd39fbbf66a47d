"""Forecast daily completion counts from scheduled due dates."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewise.functions.dates import explode_date_range
from duewise.models.learning import fit_ridge_regression
from duewise.operators.business_days import add_is_open_flag
from duewise.operators.calendars import BusinessCalendar
from duewise.operators.completions import deduplicate_completions, get_tracked_series
from duewise.operators.series import (
    POSITION_RANGE_COLUMNS,
    explode_position_ranges,
    get_position_ranges,
)
from duewise.periods import Period
from duewise.workspace import checkpoint

_MAX_DELAY_OPEN_DAYS = 6


def forecast_completions(
    schedules: DataFrame,
    completions: DataFrame,
    calendar: BusinessCalendar,
    train_start: dt.date,
    period: Period,
) -> DataFrame:
    """Return `n_forecast` for each `day` in `period`, training on earlier days from `train_start`.

    Due dates of tracked schedules are known in advance. The model estimates the share of
    occurrences completed on the due date and on each subsequent business day. The windows are
    unpartitioned, but only process one row per day.
    """
    past_completions = completions.filter(F.to_date("completed_at") < period.first)
    span = Period(train_start, period.last)
    date_spine = schedules.sparkSession.range(1).select(
        explode_date_range(*span).alias("day")
    )
    daily_counts = (
        add_is_open_flag(date_spine, calendar, F.col("day"))
        .join(
            _count_due_per_day(
                get_tracked_series(schedules, past_completions, calendar),
                calendar,
                span,
            ),
            "day",
            "left",
        )
        .join(count_completions_per_day(past_completions, "label"), "day", "left")
        .fillna(0)
    )
    cumulative_window = Window.orderBy("day")
    features = _build_features()
    features_df = checkpoint(
        daily_counts.withColumn(
            "open_no", F.count_if("is_open").over(cumulative_window)
        )
        .withColumn(
            "weight", (F.sum("label").over(cumulative_window) > 0).cast("double")
        )
        .withColumns(features)
    )
    prediction = fit_ridge_regression(
        features_df.filter(F.col("day") < period.first), list(features)
    )
    n_forecast = F.round(F.greatest(prediction, F.lit(0.0)), 3).alias("n_forecast")
    return features_df.filter(F.col("day") >= period.first).select("day", n_forecast)


def count_completions_per_day(completions: DataFrame, output_col: str) -> DataFrame:
    """Count distinct completions per `day` as `output_col`, omitting days with no completions."""
    per_day = deduplicate_completions(completions).groupBy(
        F.to_date("completed_at").alias("day")
    )
    return per_day.agg(F.count("*").alias(output_col))


def _count_due_per_day(
    tracked_series: DataFrame, calendar: BusinessCalendar, span: Period
) -> DataFrame:
    """Count the occurrences due on each day.

    Daily tasks are counted separately because a missed occurrence is superseded by the next one
    rather than completed late.
    """
    is_daily = F.col("kind").isin("daily", "business_daily").alias("is_daily")
    range_counts = (
        get_position_ranges(tracked_series, calendar, *span)
        .groupBy(is_daily, *POSITION_RANGE_COLUMNS)
        .count()
    )
    per_day = explode_position_ranges(range_counts, calendar).groupBy(
        F.col("occurrence_date").alias("day")
    )
    return per_day.agg(
        F.sum(F.when(F.col("is_daily"), F.col("count"))).alias("n_daily"),
        F.sum(F.when(~F.col("is_daily"), F.col("count"))).alias("n_other"),
    )


def _build_features() -> dict[str, Column]:
    open_flag = F.col("is_open").cast("int")
    closed_flag = 1 - open_flag

    def lag_business_days(n_days: int, value: Column) -> Column:
        lag_window = Window.orderBy("open_no").rangeBetween(-n_days, -n_days)
        return open_flag * F.coalesce(F.sum(value).over(lag_window), F.lit(0))

    n_daily = F.col("n_daily")
    n_other = F.col("n_other")
    return {
        "daily_if_open": n_daily * open_flag,
        "daily_if_closed": n_daily * closed_flag,
        "other_if_open": n_other * open_flag,
        "other_if_closed": n_other * closed_flag,
        "held_over_closure": lag_business_days(1, n_other * closed_flag),
        **{
            f"delayed_{n}": lag_business_days(n, n_other)
            for n in range(1, _MAX_DELAY_OPEN_DAYS + 1)
        },
    }
