"""Extract numbers, dates and weekdays from schedule text.

Parameters named `lower_text` expect the output of `fold_case`. Compute it once as a separate
column and reuse that column across these functions. Extractors return null when nothing matches.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday and month names used in schedule text.
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
SHORT_MONTHS = tuple(name[:3] for name in MONTHS)

# Schedule clause regexes, each with one capture group. Java regexes match several times faster
# with a literal prefix, so the word boundary is checked by a lookbehind after the prefix.
EVERY_N_WEEKS = r"every (\d+) weeks"
EVERY_N_MONTHS = r"every (\d+) months"
DAY_N_OF_EVERY = r"day (\d+) of every"
DAY_N = r"day (?<!\wday )(\d+)"
FOR_N_OCCURRENCES = r"for (\d+) occurrences"
ON_WEEKDAY = rf"on (?<!\won )({'|'.join(WEEKDAYS)})(?!\w)"

# A date token is a hyphenated date string, e.g. 09-feb-24 or 09-feb-2024.
_DATE_TOKEN = r"\d{2}-[a-z]{3}-(?:\d{4}|\d{2})"
_HYPHENATED_DATE = r"\d{1,2}-[a-z]{3}-(?:\d{4}|\d{2})(?!\d)"
_SPACED_DATE = rf"\d{{1,2}} (?:{'|'.join(MONTHS)}|[a-z]{{3}}) \d{{4}}(?!\d)"


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only, so that non-ASCII characters never map to ASCII ones."""
    is_ascii = F.octet_length(text) == F.length(text)
    ascii_lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(ascii_lowered)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def extract_clause_value(lower_text: Column, clause_regex: str) -> Column:
    """Extract the raw value of the first clause match. Unlike `nullif`, this evaluates the regex only once."""
    return F.get(
        F.array_remove(F.array(F.regexp_extract(lower_text, clause_regex, 1)), ""), 0
    )


def extract_clause_int(lower_text: Column, clause_regex: str) -> Column:
    """Extract the value of the first clause match as an int, returning null on overflow."""
    return extract_clause_value(lower_text, clause_regex).try_cast("int")


def extract_day_of_month(lower_text: Column) -> Column:
    """Extract N from the first "day N" at a word boundary, falling back to "1" for "first of"."""
    return F.coalesce(
        extract_clause_value(lower_text, DAY_N),
        F.when(lower_text.contains("first of"), "1"),
    )


def extract_date_token_strict(lower_text: Column, keyword: str) -> Column:
    """Extract the first date token with a two-digit day after `keyword`, without validating the date."""
    return extract_clause_value(lower_text, f"{keyword} ({_DATE_TOKEN})")


def extract_date_token_lenient(lower_text: Column, keyword: str) -> Column:
    """Extract the date at the first `keyword` followed by a digit, normalized to a date token.

    Also accepts 9-feb-24, 9 feb 2024 and 9 february 2024. Other formats return their first digit,
    which is not a valid date but distinguishes a malformed clause from a missing one.
    """
    raw_date = extract_clause_value(
        lower_text, rf"{keyword} ({_HYPHENATED_DATE}|{_SPACED_DATE}|\d)"
    )
    return F.replace(raw_date, F.lit(" "), F.lit("-"))


def date_token_day(date_token: Column) -> Column:
    """Extract the day of the month from a date token."""
    return F.substring_index(date_token, "-", 1).try_cast("int")


def date_token_month_name(date_token: Column) -> Column:
    """Extract the three-letter month abbreviation from a date token."""
    return F.substring(F.substring_index(date_token, "-", -2), 1, 3)


def date_token_year(date_token: Column) -> Column:
    """Extract the year from a date token. Two-digit years map to 2000 through 2099."""
    return _extract_year_digits(date_token).try_cast("int")


def parse_date_token(date_token: Column) -> Column:
    """Parse a date token, returning null if the date is invalid."""
    month = month_number(date_token_month_name(date_token)).cast("string")
    hyphen = F.lit("-")
    iso_date = F.concat(
        _extract_year_digits(date_token),
        hyphen,
        month,
        hyphen,
        F.substring_index(date_token, "-", 1),
    )
    return F.when(~date_token.endswith("-0000"), iso_date.try_cast("date"))


def end_condition(lower_text: Column) -> Column:
    """Extract the date token after "until", falling back to N in "for N occurrences". Neither is validated."""
    return F.coalesce(
        extract_date_token_strict(lower_text, "until"),
        extract_clause_value(lower_text, FOR_N_OCCURRENCES),
    )


def month_number(short_name: Column) -> Column:
    """Return the month number, from 1 for "jan" to 12 for "dec"."""
    return _index_of(SHORT_MONTHS, short_name)


def weekday_iso(name: Column) -> Column:
    """Return the ISO weekday number, from 1 for "monday" to 7 for "sunday"."""
    return _index_of(WEEKDAYS, name)


def weekday_sunday(name: Column) -> Column:
    """Return the weekday number used by Spark's `dayofweek`, from 1 for "sunday" to 7 for "saturday"."""
    return weekday_iso(name) % 7 + 1


def extract_weekday(lower_text: Column) -> Column:
    """Extract the ISO weekday (Monday is 1) from the first "on <weekday>" clause."""
    return weekday_iso(extract_clause_value(lower_text, ON_WEEKDAY))


def template(lower_text: Column) -> Column:
    """Return the text before the "effective" clause, with each number replaced by "#"."""
    return F.trim(
        F.regexp_replace(F.substring_index(lower_text, " effective ", 1), r"\d+", "#")
    )


def _extract_year_digits(date_token: Column) -> Column:
    return F.lpad(F.substring_index(date_token, "-", -1), 4, "20")


def _index_of(names: tuple[str, ...], name: Column) -> Column:
    return F.nullif(F.find_in_set(name, F.lit(",".join(names))), F.lit(0))
