"""Operators based on a schedule's `frequency` label and `start_date` column.

The schedule text supplies only the one parameter that the label does not specify.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewise.functions import dates, patterns, text
from duewise.operators.rows import (
    FOLDED_TEXT_COLUMN,
    with_folded_text,
    with_typed_start,
)


def classify_labels(schedules: DataFrame) -> DataFrame:
    """Add each schedule's classification as `pattern_type` and its parameter as `pattern_value`."""
    folded_text = F.col(FOLDED_TEXT_COLUMN)
    return (
        with_folded_text(schedules)
        .withColumn(
            "pattern_type", patterns.label_pattern(F.col("frequency"), folded_text)
        )
        .withColumn(
            "pattern_value",
            patterns.extract_label_parameter(F.col("pattern_type"), folded_text),
        )
        .drop(FOLDED_TEXT_COLUMN)
    )


def compute_biweekly_dates(schedules: DataFrame) -> DataFrame:
    """The schedules labelled "Every other Week", with the three ways to date them.

    `first_occurrence` is the named weekday on or after the start, and `next_aligned` two weeks
    after that. `next_strict` is the first such weekday more than two weeks after the start, which
    is a week later exactly when the schedule starts on its weekday.
    """
    biweekly = with_typed_start(
        schedules.filter(F.col("frequency") == patterns.BIWEEKLY_LABEL)
    )
    df = with_folded_text(biweekly).withColumn(
        "weekday", text.extract_weekday(F.col(FOLDED_TEXT_COLUMN))
    )
    start_date = F.col("start_date")
    weekday = F.col("weekday")
    return df.drop(FOLDED_TEXT_COLUMN).withColumns(
        {
            "first_occurrence": dates.weekday_on_or_after(start_date, weekday),
            "next_aligned": dates.next_biweekly_aligned(start_date, weekday),
            "next_strict": dates.next_biweekly_strict(start_date, weekday),
        }
    )


def compute_periodic_dates(schedules: DataFrame) -> DataFrame:
    """Return the schedules that have a month-based or one-time label, with their next due date.

    Adds `step_months` from the label, `day_of_month` from the text and `derived_date`.
    """
    label = F.col("frequency")
    start_date = F.col("start_date")
    day = F.col("day_of_month")
    is_recurring = label != patterns.ONE_TIME_LABEL
    labelled = schedules.filter(
        label.isin(*patterns.LABEL_MONTHS, patterns.ONE_TIME_LABEL)
    )
    due_date = F.when(
        is_recurring, dates.next_day_of_month(start_date, day, F.col("step_months"))
    ).otherwise(start_date)
    return (
        with_folded_text(with_typed_start(labelled))
        .withColumn("step_months", patterns.look_up(label, patterns.LABEL_MONTHS))
        .withColumn(
            "day_of_month",
            text.extract_day_of_month(F.col(FOLDED_TEXT_COLUMN)).try_cast("int"),
        )
        .withColumn("day_of_month", F.when(is_recurring & (day > 0), day))
        .withColumn("derived_date", due_date)
        .drop(FOLDED_TEXT_COLUMN)
    )
