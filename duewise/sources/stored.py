"""Versioned result tables that stay readable if a job is interrupted at any point.

Every write goes to a new numbered folder and is committed only once that is marked complete.
Nothing is overwritten or deleted: readers see the last committed state, and partial output from
failed writes is ignored. `list_superseded_versions` lists the versions that can be cleaned up.
A table supports only one writer at a time.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duewise.sources import files
from duewise.sources.bucketed import read_bucketed, write_bucketed

COMPLETE_MARKER = "_COMPLETE"

_FULL, _UPSERT = "full", "upsert"
_VERSION_NAME = re.compile(rf"v(\d{{8}})-({_FULL}|{_UPSERT})(?:-from-(v\d{{8}}))?")
_MAX_PENDING_UPSERTS = 8


@contextmanager
def new_version(spark: SparkSession, folder: str, kind: str = _FULL) -> Iterator[str]:
    """Yield the path to write the next version to, and mark it complete if no error is raised."""
    last_version = max(
        (int(match[1]) for match in _list_versions(spark, folder)), default=0
    )
    path = f"{folder}/v{last_version + 1:08d}-{kind}"
    yield path
    files.touch(spark, f"{path}/{COMPLETE_MARKER}")


def list_current_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the latest committed full version and the committed upserts after it.

    A compacted upsert, named "from" an earlier version, replaces all versions from that one onward.
    """
    paths, compacted_from = [], None
    for match in reversed(_list_versions(spark, folder)):
        is_compacted = compacted_from and match[0] >= compacted_from
        if not is_compacted and files.exists(
            spark, f"{folder}/{match[0]}/{COMPLETE_MARKER}"
        ):
            paths.insert(0, f"{folder}/{match[0]}")
            compacted_from = match[3]
            if match[2] == _FULL:
                break
    return paths


def list_superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the version paths that no new reader will need, for a retention job to remove."""
    current_paths = list_current_versions(spark, folder)
    paths = (f"{folder}/{match[0]}" for match in _list_versions(spark, folder))
    return [
        path
        for path in paths
        if current_paths and path < current_paths[-1] and path not in current_paths
    ]


class StoredTable:
    """A Parquet table with a declared schema that is fully replaced or upserted by `key`.

    Full versions are bucketed by the key, so reads and upserts shuffle only the changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(list_current_versions(self.spark, self.folder))

    def read(self) -> DataFrame:
        """Read the current snapshot, which is unaffected by later writes and empty before the first write."""
        return self._merge(
            [
                self._scan(path)
                for path in list_current_versions(self.spark, self.folder)
            ]
        )

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Like `read`, but return only rows whose key appears in `lookup_df`, such as a batch of changes."""
        keys_df = lookup_df.select(*self.key).distinct().hint("shuffle_hash")
        version_dfs = (
            self._scan(path) for path in list_current_versions(self.spark, self.folder)
        )
        return self._merge(
            [df.join(keys_df, self.key, "left_semi") for df in version_dfs]
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""
        self._write(df, _FULL)

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, replacing all stored rows that have a matching key.

        Only `df` is written. Once several upserts have accumulated, the latest versions are compacted
        into one to keep reads cheap.
        """
        if not self.key:
            raise ValueError(f"The table in {self.folder} has no key to upsert by")
        paths = list_current_versions(self.spark, self.folder)
        self._write(df, _UPSERT if paths else _FULL)
        if len(paths) > _MAX_PENDING_UPSERTS:
            self._fold(list_current_versions(self.spark, self.folder))

    def _fold(self, paths: list[str]) -> None:
        """Compact the latest two or more versions into one.

        An older version is rewritten only once the later ones together are at least as large, so
        small batches stay cheap.
        """
        sizes = [files.size_in_bytes(self.spark, path) for path in paths]
        start_idx = min(
            [
                len(paths) - 2,
                *(i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            ]
        )
        start_version = paths[start_idx].rpartition("/")[2].partition("-")[0]
        compacted_df = self._merge([self._scan(path) for path in paths[start_idx:]])
        self._write(
            compacted_df, f"{_UPSERT}-from-{start_version}" if start_idx else _FULL
        )

    def _write(self, df: DataFrame, kind: str) -> None:
        typed_df = df.select(*self.schema.names).to(self.schema)
        with new_version(self.spark, self.folder, kind) as path:
            if self.key and kind == _FULL and not self.partition_by:
                write_bucketed(typed_df, path, self.key)
            else:
                typed_df.write.parquet(path, partitionBy=self.partition_by)

    def _scan(self, path: str) -> DataFrame:
        return read_bucketed(self.spark, path, self.schema, self.key).select(
            *self.schema.names
        )

    def _merge(self, version_dfs: list[DataFrame]) -> DataFrame:
        base_df, *upsert_dfs = version_dfs or [
            self.spark.read.schema(self.schema).parquet()
        ]
        if not upsert_dfs:
            return base_df
        numbered_dfs = (
            df.withColumn("_no", F.lit(i)) for i, df in enumerate(upsert_dfs)
        )
        latest_df = reduce(DataFrame.unionByName, numbered_dfs)
        if len(upsert_dfs) > 1:
            latest_version = F.max("_no").over(Window.partitionBy(*self.key))
            latest_df = latest_df.withColumn("_last", latest_version).filter(
                F.col("_no") == F.col("_last")
            )
        upserted_keys_df = reduce(DataFrame.unionByName, upsert_dfs).select(*self.key)
        unchanged_df = base_df.join(
            upserted_keys_df.hint("shuffle_hash"), self.key, "left_anti"
        )
        return latest_df.select(*self.schema.names).unionByName(unchanged_df)


class PartitionedTable:
    """A Parquet table partitioned by `column`, where each partition is replaced independently."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, column: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.column = column

    def partition(self, value: object) -> StoredTable:
        """Return the table for one partition value, such as a date or a batch number."""
        return StoredTable(
            self.spark, f"{self.folder}/{self.column}={value}", self.schema
        )

    def read(self) -> DataFrame:
        """Read the latest committed version of every partition."""
        markers = files.glob_paths(
            self.spark, f"{self.folder}/{self.column}=*/v*/{COMPLETE_MARKER}"
        )
        version_paths = (marker.rpartition("/")[0] for marker in markers)
        latest_by_partition = {path.rpartition("/")[0]: path for path in version_paths}
        return self.spark.read.schema(self.schema).parquet(
            *latest_by_partition.values()
        )


def _list_versions(spark: SparkSession, folder: str) -> list[re.Match]:
    matches = (
        _VERSION_NAME.fullmatch(name) for name in files.list_names(spark, folder)
    )
    return [match for match in matches if match]
