"""Read and write bucketed Parquet folders, which can be joined on the bucket key without a shuffle.

Spark tracks bucketing only in its catalog. Each folder is registered as an external table just for
the write or read, so no metastore is needed and the catalog never manages the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duewise.sources import files

_BUCKET_COUNT_MARKER = "_BUCKETS-"


def write_bucketed(df: DataFrame, path: str, bucket_cols: Sequence[str]) -> None:
    """Write `df` to a new folder with one bucket per shuffle partition."""
    spark = df.sparkSession
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _temp_table_name(spark) as table_name:
        writer = df.repartition(n_buckets, *bucket_cols).write.bucketBy(
            n_buckets, *bucket_cols
        )
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, path)
        )
    files.touch(spark, f"{path}/{_BUCKET_COUNT_MARKER}{n_buckets}")


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, bucket_cols: Sequence[str]
) -> DataFrame:
    """Read a Parquet folder, preserving its bucketing if it was written by `write_bucketed`."""
    markers = files.glob_paths(spark, f"{path}/{_BUCKET_COUNT_MARKER}*")
    if not markers:
        return spark.read.schema(schema).parquet(path)
    folder, _, n_buckets = markers[0].rpartition(f"/{_BUCKET_COUNT_MARKER}")
    escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({', '.join(bucket_cols)}) INTO {int(n_buckets)} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"duewise_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
