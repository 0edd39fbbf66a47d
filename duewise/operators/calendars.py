"""Business calendars as lookup tables.

A lookup such as "the first open day on or after this date" needs a range join against a list of
open days. `BusinessCalendar` precomputes the result for every date in the calendar's range, so
large tables need only an equi-join, which neither duplicates nor drops their rows.
"""

import datetime as dt
from functools import cache, cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewise.functions.dates import month_no
from duewise.operators.rows import with_computed_columns
from duewise.workspace import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 64 << 20
_INDEX_ROW_BYTES = 64
_GAP_BYTES = 32

# The longest ranges of years with no open day collapse to one index row each instead of one per day.
_MAX_COLLAPSED_RANGES = 4

# Number of salt buckets per join key in a shuffled lookup.
_LANES = 16


class BusinessCalendar:
    """A single calendar, or one per value of the `by` column. Only dates in the input are open.

    Duplicate and null dates are ignored. With `by`, DataFrames passed to the lookups need a
    column of that name; rows with an unknown calendar get nulls.

    The lookups take keyword arguments of the form `new_column="index column"`. The indexes are
    broadcast if their measured size is within `max_broadcast_bytes`, and salted and shuffled
    otherwise. An outlier date far from the others doesn't increase their size.
    Each window partition holds one row per distinct date of one calendar, regardless of input size.
    """

    def __init__(
        self,
        df: DataFrame,
        day: str,
        by: str | None = None,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.keys = (by,) if by else ()
        distinct_days = (
            df.select(*self.keys, F.col(day).alias("open_day")).dropna().distinct()
        )
        self.open_days, metrics = checkpoint_with_metrics(
            distinct_days.withColumns(_open_day_columns(self.keys)),
            **_calendar_metrics(self.keys),
        )
        self._day_before = (metrics["first"] or 0) - 1
        self._day_after = (metrics["last"] or 0) + 1
        self.most_gaps = metrics["most_gaps"] or 0
        self._folded = _find_closed_year_ranges(metrics["years"])
        n_days = (
            self._day_after
            - self._day_before
            + 1
            - sum(end - start for start, end in self._folded)
        )
        self._broadcasts_one_day = (
            metrics["bytes_per_day"] or 0
        ) <= max_broadcast_bytes
        self.broadcasts_day_index = (
            metrics["bytes_per_day"] or 0
        ) * n_days <= max_broadcast_bytes
        self.broadcasts_open_days = (
            metrics["open_day_bytes"] or 0
        ) <= max_broadcast_bytes

    @cached_property
    def day_index(self) -> DataFrame:
        """Index with one row per calendar and `day` in the range, plus a sentinel row at each end.

        `preceding` and `following` are the nearest open days, including the day itself, and
        `is_covered` is true if both exist. `opens_before` and `opens_through` count the open days
        before, and up to, the day. A month "opens" on its first open day and "closes" on its
        last. `opened_month` and `closed_month` are the latest months to have done so; `closing_month`
        is the month of `following`, as is `opening_month` if `following` opens it. `gaps` lists
        the ranges of months with no open day, identified by the open months `before` and `after`.
        """
        return self._index(F.sequence(*self._served()))

    @cached_property
    def month_index(self) -> DataFrame:
        """Index of `first_open`, `last_open` and `n_open` for each `month` number with an open day."""
        return self.open_days.groupBy(*self.keys, "month").agg(
            F.min("open_day").alias("first_open"),
            F.max("open_day").alias("last_open"),
            F.count("*").cast("int").alias("n_open"),
        )

    def lookup_day(
        self, df: DataFrame, day: Column | dt.date, /, **columns: str
    ) -> DataFrame:
        """Add columns from `day_index` for a date, which may be outside the calendar's range.

        A constant date is evaluated only once per calendar.
        """
        if isinstance(day, dt.date):
            day_no = F.lit(
                min(max(_to_epoch_day(day), self._day_before), self._day_after)
            )
            index = self._index(
                F.when(day_no.between(*self._served()), F.array(day_no))
            )
            keyed_df = with_computed_columns(df, _asked=day_no)
            entries = self._entries(index, "day_no", columns)
            return self._join(
                keyed_df, F.col("_asked"), entries, self._broadcasts_one_day
            ).drop("_asked")
        clamped_day = F.least(
            F.greatest(F.unix_date(day), F.lit(self._day_before)),
            F.lit(self._day_after),
        )
        collapsed_days = (
            F.when(clamped_day.between(start, end), start)
            for start, end in self._folded
        )
        day_no = F.when(day.isNotNull(), F.coalesce(*collapsed_days, clamped_day))
        return self._join(
            df,
            day_no,
            self._entries(self._folded_index, "day_no", columns),
            self.broadcasts_day_index,
        )

    def lookup_month(
        self, df: DataFrame, month: Column, /, **columns: str
    ) -> DataFrame:
        """Add columns from `month_index` for a month numbered by `month_no`."""
        return self.lookup(df, month, self.month_index, "month", **columns)

    def lookup_open_day(
        self, df: DataFrame, open_no: Column, output_col: str
    ) -> DataFrame:
        """Add the calendar's `open_no`-th open day (1-based) as `output_col`."""
        return self.lookup(
            df, open_no, self.open_days, "open_no", **{output_col: "open_day"}
        )

    def lookup(
        self,
        df: DataFrame,
        key: Column,
        index: DataFrame,
        index_key: str,
        /,
        **columns: str,
    ) -> DataFrame:
        """Left-join `index` on an int key. It must have at most one small row per row of `open_days`."""
        return self._join(
            df, key, self._entries(index, index_key, columns), self.broadcasts_open_days
        )

    def last_open_before(self, day: dt.date) -> dt.date | None:
        """Return the latest date before `day` on which any of the calendars is open."""
        earlier_days = self.open_days.filter(F.col("open_day") < day)
        return earlier_days.agg(F.max("open_day")).first()[0]

    @cached_property
    def _folded_index(self) -> DataFrame:
        """`day_index` with only the first day of each collapsed range; its other days give the same results."""
        starts = [self._day_before, *(end + 1 for _, end in self._folded)]
        ends = [*(start for start, _ in self._folded), self._day_after]
        first, last = self._served()
        ranges = (
            (F.greatest(first, F.lit(start)), F.least(last, F.lit(end)))
            for start, end in zip(starts, ends)
        )
        return self._index(
            F.concat(
                *(
                    F.when(a <= b, F.sequence(a, b)).otherwise(F.array())
                    for a, b in ranges
                )
            )
        )

    def _served(self) -> tuple[Column, Column]:
        """Return the first and last epoch day covered by a row of `open_days`."""
        return (
            F.when(F.col("open_no") == 1, self._day_before).otherwise(
                F.unix_date("open_day")
            ),
            F.coalesce(F.unix_date("next_open") - 1, F.lit(self._day_after)),
        )

    def _index(self, epoch_days: Column) -> DataFrame:
        return self.open_days.withColumn("day_no", F.explode(epoch_days)).withColumns(
            _day_columns()
        )

    def _entries(
        self, index: DataFrame, index_key: str, columns: dict[str, str]
    ) -> DataFrame:
        return index.select(
            F.col(index_key).alias("_entry"),
            *(F.col(name).alias("_calendar") for name in self.keys),
            *(F.col(source).alias(name) for name, source in columns.items()),
        )

    def _join(
        self, df: DataFrame, key: Column, entries: DataFrame, broadcast: bool
    ) -> DataFrame:
        """Join on hashed calendar names, then compare the names: Spark probes all-int keys much faster."""
        conditions = [key == F.col("_entry")]
        right_name = F.col("_calendar")
        for name in map(F.col, self.keys):
            conditions += [
                F.hash(name.cast("string")) == F.hash(right_name.cast("string")),
                name.between(right_name, right_name),
            ]
        if not broadcast:
            entries = entries.withColumn(
                "_lane", F.explode(F.sequence(F.lit(0), F.lit(_LANES - 1)))
            )
            conditions.append(_lane(df, key) == F.col("_lane"))
        joined = df.join(
            entries.hint("broadcast" if broadcast else "merge"), conditions, "left"
        )
        return joined.drop("_entry", "_calendar", "_lane")


def _lane(df: DataFrame, key: Column) -> Column:
    """Compute a salt from the first column and all bigint ids. Null keys never match, so they can take any salt."""
    row_hash = F.hash(
        *(
            df[i]
            for i, (_, dtype) in enumerate(df.dtypes)
            if i == 0 or dtype == "bigint"
        )
    )
    return F.when(key.isNull(), row_hash).otherwise(F.pmod(row_hash, F.lit(_LANES)))


def _find_closed_year_ranges(open_years: list[int]) -> list[tuple[int, int]]:
    """Return the first and last epoch days of the longest year ranges in which no calendar is open."""
    ranges = [
        (
            _to_epoch_day(dt.date(prev_year + 1, 1, 1)),
            _to_epoch_day(dt.date(next_year - 1, 12, 31)),
        )
        for prev_year, next_year in pairwise(
            sorted({min(max(year, 0), dt.MAXYEAR + 1) for year in open_years})
        )
        if next_year > prev_year + 1
    ]
    return sorted(
        sorted(ranges, key=lambda bounds: bounds[0] - bounds[1])[:_MAX_COLLAPSED_RANGES]
    )


def _to_epoch_day(day: dt.date) -> int:
    return day.toordinal() - dt.date(1970, 1, 1).toordinal()


@cache
def _open_day_columns(keys: tuple[str, ...]) -> dict[str, Column]:
    date_window = Window.partitionBy(*keys).orderBy("open_day")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    month = month_no(F.col("open_day"))
    next_month = F.lead(month).over(date_window)
    gap = F.when(
        next_month > month + 1,
        F.struct(month.alias("before"), next_month.alias("after")),
    )
    return {
        "open_no": F.row_number().over(date_window),
        "next_open": F.lead("open_day").over(date_window),
        "month": month,
        "next_month": next_month,
        "opens_month": ~month.eqNullSafe(F.lag(month).over(date_window)),
        "closes_month": ~month.eqNullSafe(next_month),
        "gaps": F.collect_list(gap).over(full_window),
    }


@cache
def _calendar_metrics(keys: tuple[str, ...]) -> dict[str, Column]:
    key_bytes = F.octet_length(F.concat_ws("", *keys))
    row_bytes = _INDEX_ROW_BYTES + key_bytes + F.size("gaps") * _GAP_BYTES
    return {
        "first": F.min(F.unix_date("open_day")),
        "last": F.max(F.unix_date("open_day")),
        "years": F.collect_set(F.year("open_day")),
        "most_gaps": F.max(F.size("gaps")),
        "open_day_bytes": F.sum(row_bytes),
        "bytes_per_day": F.sum(F.when(F.col("open_no") == 1, row_bytes)),
    }


@cache
def _day_columns() -> dict[str, Column]:
    """Derive each day's index columns from the latest open day on or before it, or else the first open day."""
    day = F.date_from_unix_date("day_no")
    open_day = F.col("open_day")
    month = F.col("month")
    is_on_or_after = day >= open_day
    is_after = day > open_day
    later_month = F.when(F.col("closes_month"), F.col("next_month"))
    return {
        "day": day,
        "is_open": day == open_day,
        "is_covered": is_on_or_after & (~is_after | F.isnotnull("next_open")),
        "preceding": F.when(is_on_or_after, open_day),
        "following": F.when(is_after, F.col("next_open")).otherwise(open_day),
        "opens_before": F.col("open_no") - (~is_after).cast("int"),
        "opens_through": F.col("open_no") - (~is_on_or_after).cast("int"),
        "opened_month": F.when(is_on_or_after, month),
        "closed_month": F.when(
            is_on_or_after, month - (~F.col("closes_month")).cast("int")
        ),
        "opening_month": F.when(is_after, later_month).when(
            F.col("opens_month"), month
        ),
        "closing_month": F.when(is_after, F.col("next_month")).otherwise(month),
    }
