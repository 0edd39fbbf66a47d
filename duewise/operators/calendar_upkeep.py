"""Build, correct and validate market calendars, stored as tables of `market, trade_date`."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.functions.dates import (
    count_weekdays,
    explode_date_range,
    is_weekday,
    month_no,
)
from duewise.operators.axes import is_business_calendar_axis
from duewise.operators.calendars import BusinessCalendar
from duewise.operators.ranking import latest_per_key
from duewise.operators.series import count_due_by

DAY_KEY = ["market", "trade_date"]
NOTICE_ORDER = ["announced_at", "notice_id"]


def explode_weekdays(
    df: DataFrame, start_date: Column | dt.date, end_date: Column | dt.date
) -> DataFrame:
    """Explode each row into one row per weekday (Monday to Friday) in the date range, as `trade_date`."""
    days = df.withColumn("trade_date", explode_date_range(start_date, end_date))
    return days.filter(is_weekday(F.col("trade_date")))


def build_working_days(
    holidays: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Build a calendar of non-holiday weekdays for each market that publishes holidays."""
    weekdays = explode_weekdays(
        holidays.select("market").distinct(), start_date, end_date
    )
    holiday_dates = holidays.select("market", F.col("holiday_date").alias("trade_date"))
    holidays_in_range = holiday_dates.filter(
        F.col("trade_date").between(start_date, end_date)
    ).distinct()
    return weekdays.join(holidays_in_range, DAY_KEY, "left_anti")


def build_joint_calendar(
    calendar: BusinessCalendar, house_days: DataFrame
) -> BusinessCalendar:
    """Intersect each market's open days with the `business_date` values in `house_days`."""
    house_open_days = house_days.select(
        F.col("business_date").alias("open_day")
    ).distinct()
    common_open_days = calendar.open_days.join(house_open_days, "open_day", "left_semi")
    return BusinessCalendar(common_open_days, "open_day", by="market")


def get_latest_notices(notices: DataFrame) -> DataFrame:
    """Return the latest notice per market and date, with `affected_date` renamed to `trade_date`."""
    dated_notices = notices.withColumnRenamed("affected_date", "trade_date").dropna(
        subset="trade_date"
    )
    return latest_per_key(dated_notices, DAY_KEY, NOTICE_ORDER)


def build_corrected_calendar(
    calendar: BusinessCalendar, notices: DataFrame
) -> BusinessCalendar:
    """Apply the latest opening and closure notices to the market calendars."""
    base_days = calendar.open_days.select(
        "market", F.col("open_day").alias("trade_date")
    )
    days_with_notices = base_days.join(get_latest_notices(notices), DAY_KEY, "full")
    open_days = days_with_notices.filter(F.coalesce("is_open", F.lit(True)))
    return BusinessCalendar(open_days, "trade_date", by="market")


def find_closures(calendar: BusinessCalendar, schedules: DataFrame) -> DataFrame:
    """Find each range of closed days between two open days and count the schedules that start in it."""
    starts = calendar.lookup_day(
        _count_starts_per_day(schedules),
        F.col("start_date"),
        open_day="preceding",
        is_open="is_open",
    )
    closed_starts = (
        starts.filter(~F.col("is_open"))
        .groupBy("market", "open_day")
        .agg(F.sum("n").alias("n"))
    )
    closed_from = F.date_add("open_day", 1)
    closed_to = F.date_sub("next_open", 1)
    closures = calendar.open_days.filter(closed_from <= closed_to)
    return closures.join(closed_starts, ["market", "open_day"], "left").select(
        "market",
        closed_from.alias("closed_from"),
        closed_to.alias("closed_to"),
        (F.datediff(closed_to, closed_from) + 1).alias("n_days"),
        count_weekdays(closed_from, closed_to).alias("n_weekdays"),
        F.coalesce("n", F.lit(0)).alias("n_starts"),
    )


def audit(calendar: BusinessCalendar, holidays: DataFrame) -> DataFrame:
    """Find days in each calendar's range that conflict with the working week or the published holidays."""
    holiday_dates = holidays.select(
        "market", F.col("holiday_date").alias("day")
    ).distinct()
    days = calendar.day_index.filter("is_covered").join(
        holiday_dates.withColumn("holiday", F.lit(True)), ["market", "day"], "left"
    )
    is_open = F.col("is_open")
    is_holiday = F.isnotnull("holiday")
    on_weekday = is_weekday(F.col("day"))
    finding = (
        F.when(is_open & is_holiday, "open_on_holiday")
        .when(is_open & ~on_weekday, "open_on_weekend")
        .when(~is_open & ~is_holiday & on_weekday, "unexplained_closure")
    )
    checked_days = days.select(
        "market", F.col("day").alias("checked_date"), finding.alias("finding")
    )
    return checked_days.filter(F.isnotnull("finding"))


def compute_coverage(calendar: BusinessCalendar, schedules: DataFrame) -> DataFrame:
    """Return each market's calendar range and its schedule counts by start date coverage category."""
    start_date = F.col("start_date")
    starts = calendar.lookup_day(
        _count_starts_per_day(schedules),
        start_date,
        preceding="preceding",
        following="following",
    )
    starts = calendar.lookup_month(starts, month_no(start_date), n_open="n_open")
    categories = {
        "n_undated": start_date.isNull(),
        "n_no_calendar": F.isnull("preceding") & F.isnull("following"),
        "n_before": F.isnull("preceding"),
        "n_after": F.isnull("following"),
        "n_empty_month": F.isnull("n_open"),
        "n_covered": F.lit(True),
    }
    first_match = F.coalesce(
        *(F.when(condition, name) for name, condition in categories.items())
    )
    category_counts = (
        F.sum(F.when(F.col("place") == name, F.col("n")).otherwise(0)).alias(name)
        for name in categories
    )
    counts = (
        starts.withColumn("place", first_match)
        .groupBy("market")
        .agg(F.sum("n").alias("n_schedules"), *category_counts)
    )
    date_ranges = calendar.open_days.groupBy("market").agg(
        F.min("open_day").alias("first_open"), F.max("open_day").alias("last_open")
    )
    return counts.join(date_ranges, "market", "left").select(
        "market", "first_open", "last_open", "n_schedules", *categories
    )


def compute_remaining_coverage(
    calendar: BusinessCalendar, series: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return each market's `last_open` day, `open_days_left` from `as_of` on, and truncated series count.

    `n_cut_short` counts the business-day series that have not ended by the last open day.
    """
    coverage = calendar.open_days.groupBy("market").agg(
        F.max("open_day").alias("last_open"),
        F.count_if(F.col("open_day") >= as_of).alias("open_days_left"),
    )
    due_counts = count_due_by(
        series.filter(is_business_calendar_axis()), calendar, dt.date.max, "n_due"
    )
    unfinished_series = due_counts.filter(
        ~F.col("n_due").eqNullSafe(F.col("max_count"))
    )
    by_until_date = unfinished_series.groupBy("market", "until_date").agg(
        F.count("*").alias("n")
    )
    ends_after_calendar = F.coalesce(
        F.col("until_date") > F.col("last_open"), F.lit(True)
    )
    n_truncated = F.coalesce(F.sum(F.when(ends_after_calendar, F.col("n"))), F.lit(0))
    joined = coverage.join(by_until_date, "market", "left")
    return joined.groupBy(*coverage.columns).agg(n_truncated.alias("n_cut_short"))


def _count_starts_per_day(schedules: DataFrame) -> DataFrame:
    return schedules.groupBy("market", "start_date").agg(F.count("*").alias("n"))
