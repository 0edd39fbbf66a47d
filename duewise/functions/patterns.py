"""Classify schedules by text alone, or by frequency label combined with text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewise.functions import text

UNKNOWN = "unknown"

# Literal phrase or regex that identifies each text pattern, in order of precedence.
TEXT_PATTERNS = {
    "daily_business": "every business day",
    "daily": "every day",
    "biweekly": text.EVERY_N_WEEKS,
    "first_business": "first business day",
    "last_business": "last business day",
    "monthly_fixed": text.DAY_N_OF_EVERY,
    "monthly_first": "first of every",
}

BIWEEKLY_LABEL = "Every other Week"
ONE_TIME_LABEL = "One-Time"

# Allowed frequency labels for a schedule.
VALID_LABELS = (
    "Daily",
    "Weekly",
    BIWEEKLY_LABEL,
    "Monthly",
    "Quarterly",
    "Every 6 Months",
    "Annually",
    ONE_TIME_LABEL,
    "Irregular",
)

# Recurrence interval in months for each month-based frequency label.
LABEL_MONTHS = {"Monthly": 1, "Quarterly": 3, "Every 6 Months": 6, "Annually": 12}

# Default pattern for each frequency label; the text may override it.
LABEL_PATTERNS = {
    BIWEEKLY_LABEL: "bi_weekly",
    "Monthly": "monthly",
    "Quarterly": "quarterly",
    "Every 6 Months": "half_yearly",
    "Annually": "annual",
    ONE_TIME_LABEL: "one_time",
}


def look_up(key: Column, mapping: dict) -> Column:
    """Look up `key` in a small constant dictionary, returning null if it is missing."""
    map_col = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.try_element_at(map_col, key)


def matches_text_pattern(lower_text: Column, pattern: str) -> Column:
    """Check whether the text contains a match for the named entry of `TEXT_PATTERNS`."""
    phrase = TEXT_PATTERNS[pattern]
    is_regex = r"\d" in phrase
    return lower_text.rlike(phrase) if is_regex else lower_text.contains(phrase)


def text_pattern(lower_text: Column) -> Column:
    """Return the name of the first matching entry of `TEXT_PATTERNS`, or "unknown"."""
    matches = (
        F.when(matches_text_pattern(lower_text, pattern), pattern)
        for pattern in TEXT_PATTERNS
    )
    return F.coalesce(*matches, F.lit(UNKNOWN))


def label_pattern(label: Column, lower_text: Column) -> Column:
    """Classify a schedule by its label and text, returning null if no pattern matches."""
    is_daily = label == "Daily"
    is_month_boundary = matches_text_pattern(
        lower_text, "first_business"
    ) | matches_text_pattern(lower_text, "last_business")
    needs_calendar = (label.isin("Daily", "Monthly") & is_month_boundary) | (
        is_daily & matches_text_pattern(lower_text, "daily_business")
    )
    return (
        F.when(needs_calendar, "business_day")
        .when(is_daily & matches_text_pattern(lower_text, "daily"), "daily")
        .otherwise(look_up(label, LABEL_PATTERNS))
    )


def extract_label_parameter(pattern: Column, lower_text: Column) -> Column:
    """Extract the parameter for a `label_pattern` result: a position, weekday or day number."""
    positions = (
        F.when(lower_text.contains(f"{word} business day"), word)
        for word in ("every", "first", "last")
    )
    return (
        F.when(pattern == "monthly", text.extract_day_of_month(lower_text))
        .when(
            pattern.isin("quarterly", "half_yearly", "annual"),
            text.extract_clause_value(lower_text, text.DAY_N),
        )
        .when(
            pattern == "bi_weekly",
            text.extract_clause_value(lower_text, text.ON_WEEKDAY),
        )
        .when(pattern == "business_day", F.coalesce(*positions))
        .when(pattern == "daily", "every")
    )
