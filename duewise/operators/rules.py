"""Parse a schedule's frequency label, recurrence text and start date into a typed rule."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.functions import text
from duewise.functions.patterns import (
    BIWEEKLY_LABEL,
    LABEL_MONTHS,
    ONE_TIME_LABEL,
    UNKNOWN,
    look_up,
    matches_text_pattern,
)
from duewise.operators.rows import (
    FOLDED_TEXT_COLUMN,
    parse_start_date,
    with_computed_columns,
    with_folded_text,
)

PATTERN_COLUMNS = ("kind", "every_n", "weekday", "day_of_month")
END_COLUMNS = ("until_date", "max_occurrences", "end_unreadable")
RULE_COLUMNS = (*PATTERN_COLUMNS, "effective_date", *END_COLUMNS)

MONTH_KINDS = ("monthly_day", "first_business", "last_business")

MAX_PARSED_NUMBER = 9999


def parse_rules(schedules: DataFrame) -> DataFrame:
    """Add `RULE_COLUMNS` to rows with `recurrence_text` and, optionally, `frequency` and `start_date`.

    `kind` is one_time, daily, business_daily, weekly, monthly_day, first_business, last_business
    or unknown. `every_n` is in weeks for weekly rules and months for `MONTH_KINDS`. `weekday` uses
    ISO numbering (Monday = 1). Required values that are missing or unparseable are null.
    """
    missing_cols = [
        name for name in ("frequency", "start_date") if name not in schedules.columns
    ]
    df = (
        schedules.withColumns(dict.fromkeys(missing_cols, F.lit(None).cast("string")))
        if missing_cols
        else schedules
    )
    df = with_folded_text(df).withColumn("_entered", parse_start_date())
    df = with_computed_columns(df, **_extract_clauses()).withColumns(
        _extract_parameters()
    )
    df = with_computed_columns(df, **_parse_values()).withColumn(
        "end_unreadable", _is_end_unparseable()
    )
    return df.drop(
        FOLDED_TEXT_COLUMN,
        "_entered",
        "_start",
        *_extract_end_clauses(),
        *_extract_parameters(),
        *missing_cols
    )


def parse_end_conditions(schedules: DataFrame) -> DataFrame:
    """Add only `END_COLUMNS`. `end_unreadable` flags an end clause whose value can't be parsed."""
    df = (
        with_folded_text(schedules)
        .withColumns(_extract_end_clauses())
        .withColumns(_parse_end_values())
    )
    return df.withColumn("end_unreadable", _is_end_unparseable()).drop(
        FOLDED_TEXT_COLUMN, *_extract_end_clauses()
    )


def compare_start_dates(schedules: DataFrame) -> DataFrame:
    """Add `column_date`, `text_date`, `effective_date` (the first non-null of the two) and `days_apart`."""
    with_date_token = with_folded_text(schedules).withColumn(
        "_stamp",
        text.extract_date_token_lenient(F.col(FOLDED_TEXT_COLUMN), "effective"),
    )
    with_dates = with_date_token.withColumns(
        {
            "column_date": parse_start_date(),
            "text_date": text.parse_date_token(F.col("_stamp")),
        }
    )
    return with_dates.withColumns(
        {
            "effective_date": F.coalesce("column_date", "text_date"),
            "days_apart": F.datediff("text_date", "column_date"),
        }
    ).drop(FOLDED_TEXT_COLUMN, "_stamp")


def parse_kind_from_text(folded_text: Column) -> Column:
    """Infer the rule kind from the text alone, ignoring the label; null if no pattern matches."""
    return (
        F.when(matches_text_pattern(folded_text, "daily_business"), "business_daily")
        .when(
            matches_text_pattern(folded_text, "daily")
            | folded_text.contains("occurs daily"),
            "daily",
        )
        .when(
            matches_text_pattern(folded_text, "biweekly")
            | folded_text.contains("every two weeks"),
            "weekly",
        )
        .when(matches_text_pattern(folded_text, "first_business"), "first_business")
        .when(matches_text_pattern(folded_text, "last_business"), "last_business")
        .when(
            matches_text_pattern(folded_text, "monthly_fixed")
            | matches_text_pattern(folded_text, "monthly_first"),
            "monthly_day",
        )
    )


def stated_day(folded_text: Column) -> Column:
    """Extract the day of the month from the text as a digit string of any length."""
    return F.coalesce(
        text.extract_clause_value(folded_text, text.DAY_N_OF_EVERY),
        F.when(matches_text_pattern(folded_text, "monthly_first"), "1"),
        text.extract_day_of_month(folded_text),
    )


def parse_bounded_int(digits: Column) -> Column:
    """Cast digits to an int; null above `MAX_PARSED_NUMBER` to prevent overflow in date arithmetic."""
    number = digits.try_cast("int")
    return F.when(number <= MAX_PARSED_NUMBER, number)


@cache
def _extract_clauses() -> dict[str, Column]:
    """Extract the kind and the raw start and end clauses. A valid `start_date` overrides the start clause."""
    folded_text = F.col(FOLDED_TEXT_COLUMN)
    label = F.col("frequency")
    kind = F.coalesce(
        F.when(label == ONE_TIME_LABEL, "one_time"),
        parse_kind_from_text(folded_text),
        F.when(label == BIWEEKLY_LABEL, "weekly").when(
            label.isin(*LABEL_MONTHS), "monthly_day"
        ),
        F.lit(UNKNOWN),
    )
    return {
        "kind": kind,
        "_start": F.when(
            F.isnull("_entered"),
            text.extract_date_token_lenient(folded_text, "effective"),
        ),
        **_extract_end_clauses(),
    }


@cache
def _extract_end_clauses() -> dict[str, Column]:
    return {
        "_until": text.extract_date_token_lenient(F.col(FOLDED_TEXT_COLUMN), "until"),
        "_count": text.extract_clause_value(
            F.col(FOLDED_TEXT_COLUMN), text.FOR_N_OCCURRENCES
        ),
    }


@cache
def _extract_parameters() -> dict[str, Column]:
    """Extract the raw parameters, searching each text only for those its kind requires."""
    folded_text = F.col(FOLDED_TEXT_COLUMN)
    kind = F.col("kind")
    weeks, months = (
        text.extract_clause_value(folded_text, unit)
        for unit in (text.EVERY_N_WEEKS, text.EVERY_N_MONTHS)
    )
    return {
        "_period": F.when(kind == "weekly", weeks).when(
            kind.isin(*MONTH_KINDS), months
        ),
        "_weekday": F.when(
            kind == "weekly", text.extract_clause_value(folded_text, text.ON_WEEKDAY)
        ),
        "_day": F.when(kind == "monthly_day", stated_day(folded_text)),
    }


@cache
def _parse_values() -> dict[str, Column]:
    kind, period = F.col("kind"), F.col("_period")
    label_months = F.coalesce(look_up(F.col("frequency"), LABEL_MONTHS), F.lit(1))
    every_n = (
        F.when(period.isNotNull(), parse_bounded_int(period))
        .when(kind == "weekly", 2)
        .when(kind.isin(*MONTH_KINDS), label_months)
        .otherwise(1)
    )
    return {
        "every_n": every_n,
        "weekday": text.weekday_iso(F.col("_weekday")),
        "day_of_month": parse_bounded_int(F.col("_day")),
        "effective_date": F.coalesce(
            "_entered", text.parse_date_token(F.col("_start"))
        ),
        **_parse_end_values(),
    }


@cache
def _parse_end_values() -> dict[str, Column]:
    return {
        "until_date": text.parse_date_token(F.col("_until")),
        "max_occurrences": parse_bounded_int(F.col("_count")),
    }


@cache
def _is_end_unparseable() -> Column:
    is_date_unparseable = F.isnotnull("_until") & F.isnull("until_date")
    is_count_unparseable = F.isnotnull("_count") & F.isnull("max_occurrences")
    return is_date_unparseable | is_count_unparseable
