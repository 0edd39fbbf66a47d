"""Test stored tables and the shared checkpoint directory."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duewise import workspace
from duewise.sources.stored import (
    PartitionedTable,
    StoredTable,
    list_current_versions,
    list_superseded_versions,
)
from tests.support import to_multiset

SCHEMA = "id bigint, value int"


def rows(spark, id_range, value):
    return spark.range(*id_range, numPartitions=1).withColumn("value", F.lit(value))


def test_upserts_replace_by_key_and_are_compacted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, key=["id"])
    assert not table.exists() and table.read().isEmpty()
    expected = {}
    for batch in range(12):
        table.upsert(rows(spark, (batch, batch + 3), batch))
        expected.update(dict.fromkeys(range(batch, batch + 3), batch))
    assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert len(list_current_versions(spark, table.folder)) == 3
    assert len(list_superseded_versions(spark, table.folder)) == 10


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/owner's table", SCHEMA, key=["id"])
    table.replace(rows(spark, (0, 100_000), 0))
    for batch in range(1, 11):
        table.upsert(rows(spark, (batch, batch + 2), batch))
    version_names = [
        Path(path).name for path in list_current_versions(spark, table.folder)
    ]
    assert version_names == [
        "v00000001-full",
        "v00000011-upsert-from-v00000002",
        "v00000012-upsert",
    ]
    assert len(list_superseded_versions(spark, table.folder)) == 9
    assert table.read().count() == 100_000
    assert sorted(table.read_keys(spark.range(-1, 13)).collect()) == [
        *((n, n) for n in range(11)),
        (11, 10),
        (12, 0),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(spark, (0, 1), 1))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(rows(spark, (0, 1), F.raise_error("executor lost").cast("int")))
    assert to_multiset(table.read()) == {(0, 1): 1}

    table.replace(rows(spark, (5, 6), 2))
    assert to_multiset(table.read()) == {(5, 2): 1}
    assert to_multiset(snapshot_df) == {(0, 1): 1}


def test_replace_overwrites_only_target_partition(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "batch")
    for batch, value in ((1, 10), (2, 20), (1, 11)):
        table.partition(batch).replace(rows(spark, (batch, batch + 1), value))
    assert to_multiset(table.read()) == {(1, 11): 1, (2, 20): 1}


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_SETTING))
    staged_df, n_rows = workspace.stage_counted(spark.range(5))
    assert n_rows == 5
    assert all(
        file.startswith(checkpoint_dir.as_uri()) for file in staged_df.inputFiles()
    )
    assert str(checkpoint_dir) in spark.sparkContext.getCheckpointDir()


def test_only_staged_dataframes_can_be_released(spark):
    staged_df = workspace.stage(spark.range(5))
    staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
    with pytest.raises(KeyError):
        workspace.release_staged(spark.read.parquet(str(staging_dir)))
    assert staging_dir.exists()
    workspace.release_staged(staged_df)
    assert staging_dir.parent.exists() and not staging_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_checkpoint_dir(session)
