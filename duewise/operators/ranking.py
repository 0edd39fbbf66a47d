"""Ranking and running totals that avoid shuffling a whole table or hot key into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewise.workspace import stage

Columns = Sequence[Column | str]

SLICE_ID_COLUMN = "_slice"


def top_n_per_key(
    df: DataFrame, key: Columns, order_by: Columns, limit: int, output_col: str
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `output_col`.

    For limits up to 1,000, Spark applies the per-key limit before the shuffle, so each task
    shuffles at most that many rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def earliest_per_key(df: DataFrame, key: Columns, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the smallest `order_by` values for each key, sorting nulls last."""
    ascending = [F.asc_nulls_last(name) for name in order_by]
    return top_n_per_key(df, key, ascending, 1, "_place").drop("_place")


def latest_per_key(df: DataFrame, key: Columns, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the largest `order_by` values for each key, sorting nulls last."""
    descending = [F.desc_nulls_last(name) for name in order_by]
    return top_n_per_key(df, key, descending, 1, "_place").drop("_place")


def assign_range_slices(df: DataFrame, order_by: Columns) -> DataFrame:
    """Range-partition rows into slices of similar size and add the partition ID as `SLICE_ID_COLUMN`.

    Spark samples the data to choose range boundaries, so the result is staged to give all readers
    the same slices. There is at most one slice per shuffle partition, which bounds the size of
    per-slice aggregates. Rows that tie on `order_by` share a slice.
    """
    return stage(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_ID_COLUMN, F.spark_partition_id()
        )
    )


def add_global_row_number(
    df: DataFrame, order_by: Columns, output_col: str
) -> DataFrame:
    """Add a 1-based row number across the whole DataFrame. `order_by` must not have ties."""
    id_columns = {
        SLICE_ID_COLUMN: F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sliced = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_columns)
    )
    slice_stats = sliced.groupBy(SLICE_ID_COLUMN).agg(
        F.count("*").alias("n"), F.max("_serial").alias("last")
    )
    offset = F.sum("n").over(Window.orderBy(SLICE_ID_COLUMN)) - F.col("last")
    offsets = slice_stats.select(SLICE_ID_COLUMN, offset.alias("_offset"))
    with_offsets = sliced.join(F.broadcast(offsets), SLICE_ID_COLUMN)
    return with_offsets.withColumn(
        output_col, F.col("_serial") + F.col("_offset")
    ).drop(*id_columns, "_offset")


def add_running_totals(
    df: DataFrame, order_by: Columns, /, **amounts: Column
) -> DataFrame:
    """For each `name=amount`, add the running total as `name` and the grand total as `<name>_total`."""
    sliced = assign_range_slices(df, order_by)
    slice_sums = sliced.groupBy(SLICE_ID_COLUMN).agg(
        *(F.sum(value).alias(name) for name, value in amounts.items())
    )
    slice_window = Window.orderBy(SLICE_ID_COLUMN)
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = slice_sums.select(
        SLICE_ID_COLUMN,
        *(
            (F.sum(name).over(slice_window) - F.col(name)).alias(name)
            for name in amounts
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"{name}_total")
            for name in amounts
        ),
    )
    running_window = (
        Window.partitionBy(SLICE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(name) + F.sum(value).over(running_window)
        for name, value in amounts.items()
    }
    return (
        sliced.join(F.broadcast(offsets), SLICE_ID_COLUMN)
        .withColumns(totals)
        .drop(SLICE_ID_COLUMN)
    )
