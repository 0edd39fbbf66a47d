"""Operators for text-only inputs, where `recurrence_text` holds the whole schedule, including its start date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.functions import dates, text
from duewise.functions.patterns import text_pattern
from duewise.operators.calendars import BusinessCalendar
from duewise.operators.rows import (
    FOLDED_TEXT_COLUMN,
    with_computed_columns,
    with_folded_text,
)
from duewise.operators.rules import parse_bounded_int

# Patterns reported for every input row, and those reported once per distinct text that has a due date.
PER_ROW_PATTERNS = ("daily", "monthly_fixed")
PER_TEXT_PATTERNS = ("daily_business", "biweekly", "first_business", "last_business")
DATED_PATTERNS = (*PER_ROW_PATTERNS, *PER_TEXT_PATTERNS)


def classify_texts(texts: DataFrame) -> DataFrame:
    """Add the `pattern_type` of each text, or "unknown" if no phrase is recognised."""
    return _with_pattern_type(texts).drop(FOLDED_TEXT_COLUMN)


def extract_components(texts: DataFrame) -> DataFrame:
    """Add the day number, the effective date and its parts, the end condition and the weekday.

    The date parts are populated even when they don't form a valid date, to help diagnose the error.
    """
    folded_text = F.col(FOLDED_TEXT_COLUMN)
    date_token = F.col("_stamp")
    weekday_name = F.col("weekday_name")
    extracted_cols = {
        "_stamp": text.extract_date_token_strict(folded_text, "effective"),
        "day_num": text.extract_clause_int(folded_text, text.DAY_N_OF_EVERY),
        "end_condition": text.end_condition(folded_text),
        "weekday_name": text.extract_clause_value(folded_text, text.ON_WEEKDAY),
    }
    parsed_cols = {
        "eff_day": text.date_token_day(date_token),
        "eff_month": text.date_token_month_name(date_token),
        "eff_month_num": text.month_number(text.date_token_month_name(date_token)),
        "eff_year": text.date_token_year(date_token),
        "effective_date": text.parse_date_token(date_token),
        "weekday_iso": text.weekday_iso(weekday_name),
        "weekday_sunday": text.weekday_sunday(weekday_name),
    }
    return (
        with_folded_text(texts)
        .withColumns(extracted_cols)
        .withColumns(parsed_cols)
        .drop(FOLDED_TEXT_COLUMN, "_stamp")
    )


def compute_monthly_due_dates(texts: DataFrame) -> DataFrame:
    """Add the extracted components and `derived_date`, the first "day N" on or after the effective date."""
    due_date = dates.next_day_of_month(F.col("effective_date"), F.col("day_num"))
    return extract_components(texts).withColumn("derived_date", due_date)


def compute_pattern_due_dates(
    texts: DataFrame,
    patterns: tuple[str, ...],
    calendar: BusinessCalendar | None = None,
) -> DataFrame:
    """Return rows matching `patterns`, adding `pattern_type`, `effective_date` and `derived_date`.

    Only business-day patterns require `calendar`. The first or last business day is taken from
    the effective month, even if it falls before the effective date.
    """
    pattern = F.col("pattern_type")
    folded_text = F.col(FOLDED_TEXT_COLUMN)
    start_date = F.col("effective_date")
    df = _with_pattern_type(texts).filter(pattern.isin(*patterns))
    df = with_computed_columns(
        df.withColumn(
            "_stamp", text.extract_date_token_strict(folded_text, "effective")
        ),
        effective_date=text.parse_date_token(F.col("_stamp")),
        _day=F.when(
            pattern == "monthly_fixed",
            text.extract_clause_int(folded_text, text.DAY_N_OF_EVERY),
        ),
        _weekday=F.when(
            pattern == "biweekly",
            text.extract_clause_value(folded_text, text.ON_WEEKDAY),
        ),
    )
    if "daily_business" in patterns:
        df = calendar.lookup_day(df, start_date, _following="following")
    if "first_business" in patterns or "last_business" in patterns:
        start_month = dates.month_no(start_date)
        df = calendar.lookup_month(
            df, start_month, _first_open="first_open", _last_open="last_open"
        )

    due_date_by_pattern = {
        "daily": start_date,
        "monthly_fixed": dates.next_day_of_month(start_date, F.col("_day")),
        "daily_business": F.col("_following"),
        "biweekly": dates.weekday_on_or_after(
            start_date, text.weekday_iso(F.col("_weekday"))
        ),
        "first_business": F.col("_first_open"),
        "last_business": F.col("_last_open"),
    }
    due_date = F.coalesce(
        *(F.when(pattern == name, due_date_by_pattern[name]) for name in patterns)
    )
    return df.select(
        *texts.columns, pattern, start_date, due_date.alias("derived_date")
    )


def compute_distinct_due_dates(
    texts: DataFrame,
    patterns: tuple[str, ...],
    calendar: BusinessCalendar | None = None,
) -> DataFrame:
    """Run `compute_pattern_due_dates`, drop rows without a due date and deduplicate by text."""
    due_dates = compute_pattern_due_dates(
        texts.select("recurrence_text"), patterns, calendar
    )
    return due_dates.filter(F.isnotnull("derived_date")).distinct()


def resolve_text_due_dates(texts: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Return the due dates for all `DATED_PATTERNS`. Only rows matching `PER_TEXT_PATTERNS` are shuffled."""
    per_row_dates = compute_pattern_due_dates(
        texts.select("recurrence_text"), PER_ROW_PATTERNS
    )
    return per_row_dates.unionByName(
        compute_distinct_due_dates(texts, PER_TEXT_PATTERNS, calendar)
    )


def with_report_date(df: DataFrame) -> DataFrame:
    """Add `derived_date_text`, the `derived_date` formatted for reports."""
    return df.withColumn("derived_date_text", dates.report_date(F.col("derived_date")))


def parse_weekly_rules(texts: DataFrame) -> DataFrame:
    """Return distinct texts with "every N weeks", a weekday and a start date, adding `first_occurrence`."""
    folded_text = F.col(FOLDED_TEXT_COLUMN)
    df = with_folded_text(texts).withColumn(
        "_weeks", text.extract_clause_value(folded_text, text.EVERY_N_WEEKS)
    )
    df = with_computed_columns(df, every_n=parse_bounded_int(F.col("_weeks"))).filter(
        F.col("every_n") > 0
    )
    df = with_computed_columns(
        df.withColumn(
            "_stamp", text.extract_date_token_strict(folded_text, "effective")
        ),
        effective_date=text.parse_date_token(F.col("_stamp")),
        weekday=text.extract_weekday(folded_text),
    )
    valid_rules = df.select(
        "recurrence_text", "every_n", "effective_date", "weekday"
    ).dropna()
    first_occurrence = dates.weekday_on_or_after(
        F.col("effective_date"), F.col("weekday")
    )
    return valid_rules.distinct().withColumn("first_occurrence", first_occurrence)


def explode_weekly_dates(
    df: DataFrame, every_n: Column | int, end_date: Column
) -> DataFrame:
    """Explode each row into numbered occurrences, `every_n` weeks apart, from `first_occurrence` to `end_date`."""
    first_day = F.unix_date("first_occurrence")
    last_day = F.unix_date(end_date)
    epoch_days = F.when(
        first_day <= last_day, F.sequence(first_day, last_day, F.lit(every_n) * 7)
    )
    occurrence_cols = {
        "occurrence_no": F.col("_index") + 1,
        "occurrence_date": F.date_from_unix_date("_day"),
    }
    exploded = df.select("*", F.posexplode(epoch_days).alias("_index", "_day"))
    return exploded.withColumns(occurrence_cols).drop("_index", "_day")


def _with_pattern_type(texts: DataFrame) -> DataFrame:
    return with_computed_columns(
        with_folded_text(texts), pattern_type=text_pattern(F.col(FOLDED_TEXT_COLUMN))
    )
