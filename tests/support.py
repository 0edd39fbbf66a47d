"""Test helpers for writing input tables and comparing results with reference SQL."""

import datetime as dt
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from duewise.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

day = dt.date.fromisoformat
parse_timestamp = dt.datetime.fromisoformat


def make_schedule(
    schedule_id: int,
    recurrence_text: str | None,
    start_date: str | None = None,
    frequency: str | None = None,
    owner_id: int | None = 1,
    market: str | None = "A",
) -> tuple:
    """Build a row for the schedules table."""
    return (
        schedule_id,
        owner_id,
        market,
        frequency,
        recurrence_text,
        start_date,
        parse_timestamp("2024-01-01"),
    )


def write_table(path: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of `table_name`."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        write_table(
            table_path(str(data_dir), table_name),
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read an input table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def to_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame into a multiset of row tuples for order-independent comparison."""
    return Counter(tuple(row) for row in df.collect())


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect(config={"temp_directory": "", "memory_limit": "12GB"})
    for table_name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and multiset of rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", result_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual = connection.table("actual")
        expected = connection.table("expected")
        assert actual.columns == expected.columns, (actual.columns, expected.columns)
        assert actual.types == expected.types, (actual.types, expected.types)

        columns = ", ".join(
            f'round("{name}", 9)' if dtype == "DOUBLE" else f'"{name}"'
            for name, dtype in zip(actual.columns, actual.types, strict=True)
        )
        unexpected, missing = (
            connection.sql(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            )
            .order("ALL")
            .limit(3)
            .fetchall()
            for left, right in (("actual", "expected"), ("expected", "actual"))
        )
        assert (
            not unexpected and not missing
        ), f"unexpected: {unexpected}\nmissing: {missing}"
