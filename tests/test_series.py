"""Test arithmetic due date counting and expansion against a day-by-day reference implementation."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from dateutil.rrule import rrulestr
from pyspark.sql import functions as F

from duewise import BusinessCalendar, due_around, occurrences_between, working_series
from duewise.operators import business_days
from duewise.plans.due_dates import icalendar_rules
from duewise.sources.register import load_register_series
from tests.support import day

DAYS = [day("2023-01-01") + dt.timedelta(days=offset) for offset in range(1700)]
FIRST, LAST = day("2024-05-10"), day("2025-11-20")

RULES = [
    "every day",
    "every business day",
    *(f"every {n} weeks on Saturday" for n in (1, 3)),
    *(
        f"{day_spec} of every {n} months"
        for day_spec in ("day 30", "the first business day", "the last business day")
        for n in (1, 2, 5)
    ),
]


def month_index(date):
    return date.year * 12 + date.month


def reference_due_dates(rule, open_days):
    by_month = defaultdict(list)
    for date in sorted(open_days):
        by_month[month_index(date)].append(date)

    def is_due(date):
        is_due_month = (
            month_index(date) - month_index(rule.effective_date)
        ) % rule.every_n == 0
        is_month_end = (date + dt.timedelta(days=1)).day == 1
        match rule.kind:
            case "daily":
                return True
            case "business_daily":
                return date in open_days
            case "weekly":
                weeks_elapsed = (date - rule.effective_date).days // 7
                return (
                    date.isoweekday() == rule.weekday
                    and weeks_elapsed % rule.every_n == 0
                )
            case "monthly_day":
                return is_due_month and (
                    date.day == 30 or (is_month_end and date.day < 30)
                )
            case _:
                index = 0 if rule.kind == "first_business" else -1
                return (
                    is_due_month
                    and date in open_days
                    and date == by_month[month_index(date)][index]
                )

    start = rule.effective_date
    until = rule.until_date or dt.date.max
    return [date for date in DAYS if start <= date <= until and is_due(date)][
        : rule.max_occurrences
    ]


@pytest.mark.parametrize(
    ("missing_months", "max_broadcast_bytes"),
    [
        ([], 1 << 20),
        ([17], 1 << 20),
        ([14, 20, 21, 22], 0),
        ([13, 15, 16, 19, 24, 25, 26, 29], 1 << 20),
    ],
    ids=["no gap", "one gap", "two gaps and no broadcast", "five gaps"],
)
def test_series_match_reference_on_market_calendars(
    spark, missing_months, max_broadcast_bytes
):
    rng = random.Random(len(missing_months))
    open_days = {
        market: {
            date
            for date in DAYS[shift * 9 + 200 : 1150]
            if rng.random() < 0.6
            and month_index(date) - month_index(DAYS[0]) - shift not in missing_months
        }
        for shift, market in enumerate("AB")
    }
    calendar_rows = [
        (market, date) for market, days in open_days.items() for date in days
    ]
    calendar = BusinessCalendar(
        spark.createDataFrame(calendar_rows, ["market", "open"]),
        "open",
        "market",
        max_broadcast_bytes,
    )
    assert (
        calendar.broadcasts_day_index
        == calendar.broadcasts_open_days
        == (max_broadcast_bytes > 0)
    )

    def random_end_clause():
        return rng.choice(
            [
                "",
                f" until {rng.choice(DAYS):%d-%b-%y}",
                f" for {rng.randint(1, 14)} occurrences",
            ]
        )

    rows = [
        (
            n,
            rng.choice("AB"),
            rng.choice(RULES) + random_end_clause(),
            rng.choice(DAYS[:900]),
        )
        for n in range(400)
    ]
    series = working_series(
        spark.createDataFrame(rows, ["id", "market", "recurrence_text", "start_date"]),
        calendar,
    )
    occurrences_by_id = defaultdict(list)
    for row in occurrences_between(series, calendar, FIRST, LAST).collect():
        occurrences_by_id[row.id].append((row.occurrence_no, row.occurrence_date))

    rules = due_around(series, calendar, LAST).collect()
    assert len(rules) > 250
    for rule in rules:
        expected_dates = reference_due_dates(rule, open_days[rule.market])
        in_period = [
            (number, date)
            for number, date in enumerate(expected_dates, start=1)
            if FIRST <= date <= LAST
        ]
        assert sorted(occurrences_by_id[rule.id]) == in_period
        past_dates = [date for date in expected_dates if date < LAST]
        assert (rule.n_past, rule.previous_date) == (
            len(past_dates),
            max(past_dates, default=None),
        )
        assert rule.next_date == min(expected_dates[len(past_dates) :], default=None)


def test_business_day_shift_with_offset_column(spark):
    open_days = [DAYS[offset] for offset in (3, 4, 8, 9, 15)]
    calendar = BusinessCalendar(
        spark.createDataFrame([(date,) for date in open_days * 2], ["open"]), "open"
    )
    cases = [
        (start, offset)
        for start in DAYS[:20]
        for offset in (-6, -2, -1, 0, 1, 3, 2**31 - 1)
    ]
    cases_df = spark.createDataFrame(cases, "start date, offset int")
    shifted_df = business_days.shift(
        cases_df, calendar, F.col("start"), result=F.col("offset")
    )
    for start, offset, result in shifted_df.collect():
        if offset < 0:
            candidates = [date for date in reversed(open_days) if date < start]
        else:
            candidates = [
                date
                for date in open_days
                if date > start or (date == start and offset == 0)
            ]
        assert result == next(iter(candidates[max(abs(offset) - 1, 0) :]), None)


def test_icalendar_rules_expand_to_same_dates_in_dateutil(spark, awkward_dir):
    dates_by_id = defaultdict(list)
    series, calendar = load_register_series(spark, awkward_dir)
    for row in (
        occurrences_between(series, calendar, FIRST, LAST)
        .select("schedule_id", "occurrence_date")
        .collect()
    ):
        dates_by_id[row.schedule_id].append(row.occurrence_date)

    period = [dt.datetime.combine(date, dt.time()) for date in (FIRST, LAST)]
    for row in icalendar_rules(spark, awkward_dir).collect():
        lines = [
            f"{name.upper()}:{row[name]}"
            for name in ("rrule", "rdate", "exdate")
            if name == "rrule" or row[name]
        ]
        rrule_timestamps = rrulestr("\n".join(lines), dtstart=row.dtstart).between(
            *period, inc=True
        )
        assert [timestamp.date() for timestamp in rrule_timestamps] == sorted(
            dates_by_id.pop(row.schedule_id, [])
        )
    assert not dates_by_id


def test_lookup_distinguishes_calendar_names_with_colliding_hashes(spark):
    names_df = spark.range(400_000).select(
        F.md5(F.col("id").cast("string")).alias("name")
    )
    pairs_df = (
        names_df.groupBy(F.hash("name"))
        .agg(F.min("name").alias("a"), F.max("name").alias("b"))
        .filter("a <> b")
    )
    _, known_market, colliding_market = pairs_df.first()
    calendar = BusinessCalendar(
        spark.createDataFrame([(known_market, LAST)], ["market", "open"]),
        "open",
        "market",
    )
    input_df = spark.createDataFrame(
        [(known_market, FIRST), (colliding_market, FIRST)], ["market", "start"]
    )
    result_df = calendar.lookup_day(input_df, F.col("start"), due="following").drop(
        "start"
    )
    assert dict(result_df.collect()) == {known_market: LAST, colliding_market: None}


def test_lookup_handles_outlier_dates_without_indexing_gap_years(spark):
    open_days = [day("1900-01-01"), FIRST, LAST, dt.date.max]
    calendar = BusinessCalendar(
        spark.createDataFrame([(date,) for date in open_days], ["open"]), "open"
    )
    assert calendar.broadcasts_day_index
    years = (1899, 1900, 1901, 1970, 2023, 2024, 2025, 2026, 5000, 9998, 9999)
    df = spark.createDataFrame(
        [(dt.date(year, *bound),) for year in years for bound in ((1, 1), (12, 31))],
        ["asked"],
    )
    result_df = calendar.lookup_day(
        df, F.col("asked"), before="preceding", after="following"
    )
    for row in calendar.lookup_day(
        result_df, day("3000-01-01"), fixed="preceding"
    ).collect():
        assert row.before == max(
            (date for date in open_days if date <= row.asked), default=None
        )
        assert row.after == min(date for date in open_days if date >= row.asked)
        assert row.fixed == LAST
