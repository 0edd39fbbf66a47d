"""Example-based tests with hand-computed expected values. All recurrence texts are synthetic."""

from pyspark.sql import functions as F

from duewise import (
    BusinessCalendar,
    occurrences_between,
    parse_rules,
    resolve_schedules,
    working_series,
)
from duewise.functions.rendering import canonical_text
from duewise.operators import business_days, labels, texts
from duewise.operators.calendar_upkeep import build_working_days
from duewise.operators.rules import RULE_COLUMNS
from duewise.sources.register import load_resolved_register
from tests.support import to_multiset, day


def collect_as_strings(df, *columns):
    return [
        tuple(row)
        for row in df.select(
            *(F.col(name).cast("string") for name in columns)
        ).collect()
    ]


def weekday_calendar(spark):
    holidays_df = spark.createDataFrame(
        [("X", day("2025-01-01"))], "market string, holiday_date date"
    )
    return BusinessCalendar(
        build_working_days(holidays_df, day("2024-01-01"), day("2025-12-31")),
        "trade_date",
    )


def test_computes_first_aligned_and_strict_biweekly_dates(spark):
    cases = {
        ("2022-11-29", "Thursday"): ("2022-12-01", "2022-12-15", "2022-12-15"),
        ("2022-12-01", "Monday"): ("2022-12-05", "2022-12-19", "2022-12-19"),
        ("2025-06-05", "Monday"): ("2025-06-09", "2025-06-23", "2025-06-23"),
        ("2025-06-10", "Friday"): ("2025-06-13", "2025-06-27", "2025-06-27"),
        ("2025-06-09", "Monday"): ("2025-06-09", "2025-06-23", "2025-06-30"),
        ("2024-12-30", "SUNDAY"): ("2025-01-05", "2025-01-19", "2025-01-19"),
        ("2025-06-09", "demand"): (None, None, None),
    }
    rows = [
        ("Every other Week", start, f"Valuation occurs every two weeks on {weekday}")
        for start, weekday in cases
    ]
    result_df = labels.compute_biweekly_dates(
        spark.createDataFrame(rows, ["frequency", "start_date", "recurrence_text"])
    )
    assert collect_as_strings(
        result_df, "first_occurrence", "next_aligned", "next_strict"
    ) == list(cases.values())


def test_computes_monthly_due_dates_from_text(spark):
    cases = {
        (15, "15-Mar-25"): "15-03-2025",
        (5, "20-Dec-25"): "05-01-2026",
        (31, "10-Feb-24"): "29-02-2024",
        (30, "31-Jan-25"): "28-02-2025",
        (30, "31-JAN-2024"): "29-02-2024",
        (1, "05-Mar-95"): "01-04-2095",
        (0, "15-Mar-25"): None,
        (9, "31-Feb-24"): None,
        (9, "07-Xyz-25"): None,
    }
    rows = [
        (f"Occurs day {day_of_month} of every month effective {start}",)
        for day_of_month, start in cases
    ]
    result_df = texts.with_report_date(
        texts.compute_monthly_due_dates(
            spark.createDataFrame(rows, ["recurrence_text"])
        )
    )
    assert [row.derived_date_text for row in result_df.collect()] == list(
        cases.values()
    )


def test_text_label_and_rule_classifiers_on_same_inputs(spark):
    cases = {
        ("Daily", "EVERY BUSINESS DAY"): (
            "daily_business",
            "business_day",
            "every",
            "business_daily",
        ),
        ("Daily", "Occurs daily"): ("unknown", None, None, "daily"),
        ("Every other Week", "every two weeks on Monday"): (
            "unknown",
            "bi_weekly",
            "monday",
            "weekly",
        ),
        ("Weekly", "every 3 weeks on Friday"): ("biweekly", None, None, "weekly"),
        ("Monthly", "the first of every month"): (
            "monthly_first",
            "monthly",
            "1",
            "monthly_day",
        ),
        ("Annually", "the first of every year"): (
            "monthly_first",
            "annual",
            None,
            "monthly_day",
        ),
        ("Monthly", "Payday 2 run, day 07"): (
            "unknown",
            "monthly",
            "07",
            "monthly_day",
        ),
        ("Quarterly", "the last business day"): (
            "last_business",
            "quarterly",
            None,
            "last_business",
        ),
        ("One-Time", "every day"): ("daily", "one_time", None, "one_time"),
        (None, None): ("unknown", None, None, "unknown"),
    }
    df = texts.classify_texts(
        spark.createDataFrame(list(cases), ["frequency", "recurrence_text"])
    )
    df = parse_rules(
        labels.classify_labels(df.withColumnRenamed("pattern_type", "by_text"))
    )
    assert collect_as_strings(
        df, "by_text", "pattern_type", "pattern_value", "kind"
    ) == list(cases.values())


def test_lookup_day_rolls_forward_to_listed_business_days(spark):
    calendar_df = spark.createDataFrame(
        [(day(f"2024-06-{day_of_month}"),) for day_of_month in (19, 20, 24)], ["open"]
    )
    cases = {
        day("2024-06-01"): day("2024-06-19"),
        day("2024-06-19"): day("2024-06-19"),
        day("2024-06-21"): day("2024-06-24"),
        day("2024-06-22"): day("2024-06-24"),
        day("2024-06-25"): None,
        None: None,
    }
    input_df = spark.createDataFrame([(start,) for start in cases], "start date")
    rolled_df = BusinessCalendar(calendar_df, "open").lookup_day(
        input_df, F.col("start"), due="following"
    )
    assert dict(rolled_df.collect()) == cases


def test_finds_next_first_business_day_of_month(spark):
    cases = {
        "2023-12-15": (None, "2024-01-01"),
        "2024-06-01": ("2024-06-03", "2024-06-03"),
        "2024-06-03": ("2024-06-03", "2024-06-03"),
        "2024-06-04": ("2024-06-03", "2024-07-01"),
        "2024-12-15": ("2024-12-02", "2025-01-02"),
        "2025-12-15": ("2025-12-01", None),
    }
    input_df = spark.createDataFrame([(day(start),) for start in cases], ["start"])
    rolled_df = business_days.next_month_opening(
        input_df, weekday_calendar(spark), F.col("start")
    )
    assert collect_as_strings(
        rolled_df.orderBy("start"), "month_opening", "rolled_opening"
    ) == list(cases.values())


def test_resolves_each_status_from_text_only(spark):
    cases = {
        "now and then effective 01-Jun-24": ("unknown_pattern", None),
        "every day effective 31-Jun-24": ("bad_effective_date", None),
        "day 32 of every month effective 01-Jun-24": ("bad_parameter", None),
        "every day effective 01-Jun-24 until 1/7/24": ("bad_parameter", None),
        "every business day effective 1 January 2026": ("outside_calendar", None),
        "every business day effective 1 Jun 2024 until 2-Jun-24": ("ended", None),
        "the last business day of every 3 months effective 29-Jun-24": (
            "ok",
            "2024-09-30",
        ),
    }
    input_df = spark.createDataFrame(
        list(enumerate(cases)), ["line", "recurrence_text"]
    )
    resolved_df = resolve_schedules(input_df, weekday_calendar(spark))
    assert set(resolved_df.columns) == {
        *input_df.columns,
        *RULE_COLUMNS,
        "status",
        "derived_date",
    }
    assert collect_as_strings(
        resolved_df.orderBy("line"), "status", "derived_date"
    ) == list(cases.values())


def test_month_end_clamping_does_not_carry_into_later_months(spark):
    text = "day 31 of every month effective 15-Dec-23 for 5 occurrences"
    calendar = weekday_calendar(spark)
    series_df = working_series(
        spark.createDataFrame([(text,)], ["recurrence_text"]), calendar
    )
    occurrences_df = occurrences_between(
        series_df, calendar, day("2024-02-01"), day("2024-12-31")
    )
    expected = [("3", "2024-02-29"), ("4", "2024-03-31"), ("5", "2024-04-30")]
    assert (
        collect_as_strings(occurrences_df, "occurrence_no", "occurrence_date")
        == expected
    )


def test_canonical_text_round_trips_to_same_rule(spark, awkward_dir):
    valid_df = load_resolved_register(spark, awkward_dir).filter("status = 'ok'")
    canonical_df = valid_df.select(
        "schedule_id",
        canonical_text().alias("recurrence_text"),
        F.when(F.col("kind") == "one_time", "One-Time").alias("frequency"),
    )
    columns = ["schedule_id", *RULE_COLUMNS]
    assert to_multiset(parse_rules(canonical_df).select(columns)) == to_multiset(
        valid_df.select(columns)
    )
