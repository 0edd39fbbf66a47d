"""Helpers for materializing intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from duewise.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame returned by `stage` in this process to its staging directory.
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, made ready for `DataFrame.checkpoint`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="duewise-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to the checkpoint directory and truncate the lineage. Best for small results."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and collect aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return checkpoint(observed), observation.get


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, which has more startup overhead than `checkpoint` but costs less per row.

    This gives Spark accurate size statistics and enables column pruning. Iterative algorithms
    rely on that: a checkpoint inherits the plan's size estimate, which multiplies with every join.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    staged = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _staged_folders[staged] = path
    return staged


def stage_counted(rows: DataFrame, column: str = "*") -> tuple[DataFrame, int]:
    """Stage `rows` and count them, or the non-null values in `column`, in the same pass."""
    observation = Observation()
    staged = stage(rows.observe(observation, F.count(column).alias("n")))
    return staged, observation.get["n"]


def release_staged(*staged_dfs: DataFrame) -> None:
    """Delete the staging directories of DataFrames that will not be read again.

    Raises `KeyError` for a DataFrame that was not returned by `stage`.
    """
    for df in staged_dfs:
        files.remove_folder(df.sparkSession, _staged_folders.pop(df))
