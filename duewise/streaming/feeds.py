"""Helpers for reading feeds as streams and running streaming jobs over the available data."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duewise.sources.stored import new_version
from duewise.sources.tables import SCHEMAS, table_path
from duewise.workspace import is_local

REPLAY_BATCHES = 3

_MAX_FILES_PER_BATCH = 4096

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(Protocol):
    """A streaming job that writes its output and checkpoints under a single directory."""

    folder: str

    def writer(self, feed: DataFrame, /) -> DataStreamWriter:
        """Build the job's stream writer without starting it."""

    def read(self) -> DataFrame:
        """Return the output written so far."""


def read_feed(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = _MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving at `path` as a stream, using the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_feed(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job_dir: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored feed (a file or directory) as a stream that can always resume from the same checkpoint.

    Spark cannot split a file across micro-batches, so the rows are copied unchanged under `job_dir`,
    range-partitioned by arrival time into `n_batches` batches. The copy has its own checkpoint: each
    run processes only new files, and a retry after an interruption at worst delivers duplicate rows.
    """
    files_per_batch = min(spark.sparkContext.defaultParallelism, _MAX_FILES_PER_BATCH)

    def write_replay_files(batch_df: DataFrame, _: int) -> None:
        partitioned = batch_df.repartitionByRange(
            n_batches * files_per_batch, "received_at", batch_df.columns[0]
        )
        with new_version(spark, f"{job_dir}/deliveries") as path:
            partitioned.write.parquet(path)

    # Braces turn the path into a glob, which lets the streaming file source read a single file too.
    source = read_feed(spark, table_path(data_dir, f"{{{table_name}}}"), table_name)
    writer = create_checkpointed_writer(
        source, f"{job_dir}/intake", "append"
    ).foreachBatch(write_replay_files)
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_feed(spark, f"{job_dir}/deliveries/*", table_name, files_per_batch)


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Drop rows whose `id_column` value has already appeared in the stream."""
    return stream.dropDuplicates([id_column])


def create_checkpointed_writer(
    stream: DataFrame, job_dir: str, output_mode: str
) -> DataStreamWriter:
    """Create a writer that checkpoints its progress and state under `job_dir` so the query can resume."""
    writer = stream.writeStream.outputMode(output_mode)
    return writer.option("checkpointLocation", f"{job_dir}/checkpoint")


def start(job: StreamJob, feed: DataFrame, **trigger: str | bool) -> StreamingQuery:
    """Start a job with a trigger such as `processingTime="1 minute"`.

    The state store defaults to RocksDB because the state outgrows the heap. Local mode defaults to one
    partition per core because Spark never coalesces state partitions. Session settings take precedence.
    """
    spark = feed.sparkSession
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return job.writer(feed).trigger(**trigger).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(job: StreamJob, feed: DataFrame) -> None:
    """Run a job over all currently available data, then stop it."""
    start(job, feed, availableNow=True).awaitTermination()


def replay(
    job: StreamJob, spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Run a job over the stored feed `table_name` and return its output."""
    run_available_now(job, replay_feed(spark, data_dir, table_name, job.folder))
    return job.read()
