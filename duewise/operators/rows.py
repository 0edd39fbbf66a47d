"""Row-level transformations shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.functions.dates import parse_iso_date
from duewise.functions.text import fold_case

FOLDED_TEXT_COLUMN = "_folded"


def with_folded_text(df: DataFrame) -> DataFrame:
    """Add the case-folded `recurrence_text` as the helper column `FOLDED_TEXT_COLUMN`."""
    return df.withColumn(FOLDED_TEXT_COLUMN, fold_case(F.col("recurrence_text")))


def parse_start_date() -> Column:
    """Parse `start_date` as a date, or null if it is unparseable. Date values are unchanged."""
    return parse_iso_date(F.col("start_date").cast("string"))


def with_typed_start(df: DataFrame) -> DataFrame:
    """Replace `start_date` with the result of `parse_start_date`."""
    parsed = with_computed_columns(df, _typed=parse_start_date())
    return parsed.withColumn("start_date", F.col("_typed")).drop("_typed")


def with_computed_columns(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, for expensive expressions such as text parsing.

    The values are emitted by a single-row generator for two reasons. First, predicate pushdown
    inlines a projection's expressions into filters, re-evaluating them for every reference, whereas
    filters on generated columns are not pushed down. Second, codegen starts a new Java method at a
    generator, which keeps long transformation chains under the JVM's 8,000-byte JIT limit.
    Expressions can't reference a column that is being replaced.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    replaced_cols = columns.keys() & df.columns
    return (df.drop(*replaced_cols) if replaced_cols else df).select(
        "*", F.inline(F.array(values))
    )
