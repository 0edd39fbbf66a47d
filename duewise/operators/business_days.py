"""Business-day arithmetic. Unless stated otherwise, every input row yields one output row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewise.functions.dates import month_no
from duewise.operators.calendars import BusinessCalendar


def add_rolled_dates(
    df: DataFrame, calendar: BusinessCalendar, day: Column
) -> DataFrame:
    """Add `following_date`, `preceding_date` and `modified_following_date`.

    The modified following convention rolls forward, or backward if that would cross month end.
    """
    rolled = calendar.lookup_day(
        df, day, following_date="following", preceding_date="preceding"
    )
    following = F.col("following_date")
    preceding = F.col("preceding_date")
    modified_following = F.when(following <= F.last_day(day), following).otherwise(
        preceding
    )
    return rolled.withColumn("modified_following_date", modified_following)


def shift(
    df: DataFrame, calendar: BusinessCalendar, day: Column, /, **offsets: Column | int
) -> DataFrame:
    """For each `name=offset`, add a column with `day` shifted by `offset` business days.

    Negative offsets shift backward and an offset of 0 rolls forward. `day` itself is never
    counted. The result is null outside the calendar's range.
    """
    df = calendar.lookup_day(df, day, _before="opens_before", _through="opens_through")
    for output_col, value in offsets.items():
        offset = F.lit(value)
        base_position = F.when(offset > 0, F.col("_through")).otherwise(
            F.col("_before") + 1
        )
        df = calendar.lookup_open_day(df, F.try_add(base_position, offset), output_col)
    return df.drop("_before", "_through")


def count_business_days_between(
    df: DataFrame,
    calendar: BusinessCalendar,
    start: Column,
    end: Column,
    output_col: str,
) -> DataFrame:
    """Add the number of business days in (`start`, `end`], negative if `end` precedes `start`.

    The count is only reliable within the calendar's range, so `both_covered` flags whether the
    calendar covers both dates.
    """
    df = calendar.lookup_day(df, start, _from="opens_through", _has_start="is_covered")
    df = calendar.lookup_day(df, end, _to="opens_through", _has_end="is_covered")
    count = F.coalesce(F.col("_to") - F.col("_from"), F.lit(0))
    return df.withColumns(
        {
            output_col: F.when(start.isNotNull() & end.isNotNull(), count),
            "both_covered": F.coalesce(
                F.col("_has_start") & F.col("_has_end"), F.lit(False)
            ),
        }
    ).drop("_from", "_to", "_has_start", "_has_end")


def add_is_open_flag(
    df: DataFrame, calendar: BusinessCalendar, day: Column
) -> DataFrame:
    """Add `is_open`, defaulting to false for dates missing from the calendar."""
    return calendar.lookup_day(df, day, is_open="is_open").fillna({"is_open": False})


def next_month_opening(
    df: DataFrame, calendar: BusinessCalendar, day: Column
) -> DataFrame:
    """Add the next first business day of a month, looking at most one month ahead.

    `month_opening` and `next_month_opening` are the first business days of `day`'s month and the
    following month. `upcoming_opening` is `month_opening`, or null if that precedes `day`.
    `rolled_opening` is `upcoming_opening`, falling back to `next_month_opening`.
    """
    df = calendar.lookup_month(df, month_no(day), month_opening="first_open")
    df = calendar.lookup_month(df, month_no(day) + 1, next_month_opening="first_open")
    upcoming = F.when(F.col("month_opening") >= day, F.col("month_opening"))
    return df.withColumns(
        {
            "upcoming_opening": upcoming,
            "rolled_opening": F.coalesce(upcoming, "next_month_opening"),
        }
    )


def explode_month_business_days(
    df: DataFrame, calendar: BusinessCalendar, day: Column
) -> DataFrame:
    """Explode each row into one row per `business_date` in its month, with `day_no` and `day_no_from_end`."""
    month_window = Window.partitionBy(*calendar.keys, "month")
    open_no = F.col("open_no")
    day_number_cols = {
        "day_no": open_no - F.min(open_no).over(month_window) + 1,
        "day_no_from_end": F.max(open_no).over(month_window) - open_no + 1,
    }
    numbered_days = calendar.open_days.withColumns(day_number_cols)
    lookup_cols = {
        "business_date": "open_day",
        **{name: name for name in day_number_cols},
    }
    joined = calendar.lookup(df, month_no(day), numbered_days, "month", **lookup_cols)
    return joined.filter(F.isnotnull("business_date"))


def explode_date_range(df: DataFrame, start: Column, horizon_days: int) -> DataFrame:
    """Explode each row into one row per `day_offset` from 0 to `horizon_days`, with its `series_date`.

    Rows with a null `start` are dropped.
    """
    offsets = F.explode(F.sequence(F.lit(0), F.lit(horizon_days), F.lit(1)))
    exploded = df.filter(start.isNotNull()).withColumn("day_offset", offsets)
    return exploded.withColumn("series_date", F.date_add(start, F.col("day_offset")))
