"""Corpus table readers and helpers for joining narrow result tables back to wide document rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.operators.skew import salted_join
from duewise.sources.tables import table_path

# Lookup tables here hold a few keys and numbers per row, so this limit keeps broadcasts under about 100 MB.
BROADCAST_ROWS_SETTING = "spark.duewise.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, which has `quality` and `toxic` labels (0 or 1) for a subset of `doc_id`s."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column_name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Build a composite key from `doc_id` and the text hash to identify documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform pseudorandom value in the open interval (0, 1) that depends only on `seed` and `key_cols`."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 12) + 0.5) / float(
        1 << 52
    )


def wrap_in_struct(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest the existing columns in a `row` struct and add `columns` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    n_lookup_rows: int,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None = None,
) -> DataFrame:
    """Join a narrow lookup table, using a broadcast join if `n_lookup_rows` is small and a shuffle join otherwise.

    In a shuffle join, hot keys are salted by `spread_by`. If it is None, they are left to Spark's skew join handling.
    """
    if n_lookup_rows <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    ):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    if spread_by is None:
        return df.join(lookup_df, list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how, spread_by=spread_by)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each step completes.

    Staged results are never recomputed, so their shuffle files would only waste executor disk space.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
