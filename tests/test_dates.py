"""Tests for date expressions against a brute-force day-by-day search."""

import datetime as dt
from itertools import count

from pyspark.sql import functions as F

from duewise.functions import dates
from tests.support import day


def generate_dates(start):
    return (start + dt.timedelta(days=offset) for offset in count())


def build_date_number_grid(spark, start, end, numbers):
    dates_df = spark.range(1).select(
        dates.explode_date_range(day(start), day(end)).alias("d")
    )
    return dates_df.withColumn("n", F.explode(F.lit(list(numbers))))


def test_weekday_expressions_match_brute_force(spark):
    d, n = F.col("d"), F.col("n")
    result_df = build_date_number_grid(
        spark, "2023-12-01", "2025-01-31", range(1, 8)
    ).select(
        d,
        n,
        dates.weekday_on_or_after(d, n),
        dates.next_biweekly_aligned(d, n),
        dates.next_biweekly_strict(d, n),
    )
    for start, weekday, first, aligned, strict in result_df.collect():
        matches = (
            date for date in generate_dates(start) if date.isoweekday() == weekday
        )
        assert first == next(matches)
        assert aligned == first + dt.timedelta(days=14)
        assert strict == next(date for date in matches if (date - start).days > 14)


def test_next_day_of_month_for_every_step(spark):
    steps = (1, 3, 6, 12)
    result_df = build_date_number_grid(
        spark, "2023-01-01", "2024-03-31", [1, 2, 15, 28, 29, 30, 31, 32]
    ).select(
        "d",
        "n",
        *(dates.next_day_of_month(F.col("d"), F.col("n"), step) for step in steps)
    )

    def is_due(date, start, day_of_month, step):
        months_elapsed = (date.year - start.year) * 12 + date.month - start.month
        is_month_end = (date + dt.timedelta(days=1)).day == 1
        return months_elapsed % step == 0 and (
            date.day == day_of_month or (is_month_end and date.day < day_of_month)
        )

    for start, day_of_month, *actual in result_df.collect():
        expected = [
            next(
                d for d in generate_dates(start) if is_due(d, start, day_of_month, step)
            )
            for step in steps
        ]
        assert actual == expected


def test_null_or_non_positive_day_is_not_clamped_to_month_end(spark):
    days_df = spark.createDataFrame([(None,), (0,), (-3,), (2**31 - 1,)], "n int")
    result_df = days_df.select(
        dates.next_day_of_month(F.lit(day("2025-03-15")), F.col("n"))
    )
    assert [row[0] for row in result_df.collect()] == [
        None,
        None,
        None,
        day("2025-03-31"),
    ]


def test_count_weekdays_across_unix_epoch(spark):
    d, n = F.col("d"), F.col("n")
    grid_df = build_date_number_grid(spark, "1969-12-15", "1970-01-15", range(16))
    for start, length, actual in grid_df.select(
        d, n, dates.count_weekdays(d, F.date_add(d, n))
    ).collect():
        assert actual == sum(
            (start.weekday() + offset) % 7 < 5 for offset in range(length + 1)
        )


def test_parses_only_valid_iso_dates(spark):
    valid = {"2024-02-29": day("2024-02-29"), "  2025-01-05 ": day("2025-01-05")}
    invalid = [
        "2023-02-29",
        "2025-1-5",
        "2025",
        "2025-01-05T10",
        "\t2025-01-05",
        "2025-01-05\n",
        "",
        None,
    ]
    raw_df = spark.createDataFrame([(raw,) for raw in [*valid, *invalid]], "raw string")
    parsed = dict(raw_df.select("raw", dates.parse_iso_date(F.col("raw"))).collect())
    assert parsed == {**valid, **dict.fromkeys(invalid)}


def test_date_range_is_empty_when_start_is_after_end(spark):
    assert (
        spark.range(1)
        .select(dates.explode_date_range(day("2025-01-02"), day("2025-01-01")))
        .isEmpty()
    )
