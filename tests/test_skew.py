"""Test that a hot key holding a third of all rows is distributed across tasks without changing results."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from duewise import BusinessCalendar, occurrences_between, working_series
from duewise.operators import workload
from duewise.operators.ranking import SLICE_ID_COLUMN, assign_range_slices
from duewise.operators.skew import SHARD_ROWS_SETTING, salted_join
from duewise.periods import NEXT_QUARTER, THIS_YEAR
from duewise.workspace import stage
from tests.support import to_multiset, settings

N_ROWS = 30_000
EXPLODE_2025_DAYS_SQL = "explode(sequence(DATE'2025-01-01', DATE'2025-12-31')) AS day"

STATIC_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 5000)
    conf_overrides = {
        SHARD_ROWS_SETTING: 200,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf_overrides):
        yield spark.range(N_ROWS).select(key.alias("key"), "id")


def max_partition_share(df, partition_col):
    return (
        df.groupBy(partition_col)
        .count()
        .agg(F.max("count") / F.sum("count"))
        .first()[0]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_preserves_results(spark, skewed, how):
    lookup_df = spark.range(3000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    unsalted_df = skewed.join(lookup_df, "key", how)
    salted_df = salted_join(skewed, lookup_df, ["key"], how, spread_by="id")
    assert to_multiset(salted_df) == to_multiset(unsalted_df)
    assert max_partition_share(unsalted_df, F.spark_partition_id()) > 0.33
    assert max_partition_share(salted_df, F.spark_partition_id()) < 0.2


def test_range_slices_split_hot_key(skewed):
    assert (
        max_partition_share(assign_range_slices(skewed, ["key", "id"]), SLICE_ID_COLUMN)
        < 0.2
    )


def skewed_schedules(spark):
    """Build schedules with varied rules and date ranges. One owner and one market each hold a third of the rows."""
    rule_sql = """elt(id % 4 + 1, 'every day', 'every business day', 'the last business day of every month',
        concat('day ', id % 31 + 1, ' of every month'))"""
    return stage(
        spark.range(6_000).selectExpr(
            "id AS schedule_id",
            "if(id % 3 = 0, 0, id % 500) AS owner_id",
            "string(if(id % 3 = 0, 0, id % 300)) AS market",
            "date_add(DATE'2025-01-01', int(id % 211)) AS start_date",
            f"concat({rule_sql}, ' for ', id % 199 + 1, ' occurrences') AS recurrence_text",
        )
    )


def test_non_broadcast_calendar_lookups_keep_partitions_balanced(spark):
    days_df = spark.range(300).selectExpr("string(id) AS market", EXPLODE_2025_DAYS_SQL)
    open_days_df = days_df.filter("hash(market, day) % 4 != 0")
    schedules_df = skewed_schedules(spark)
    max_shares = []
    original_join = BusinessCalendar._join

    def join_and_record_skew(*args):
        joined_df = stage(
            original_join(*args).withColumn("task", F.spark_partition_id())
        )
        max_shares.append(max_partition_share(joined_df, "task"))
        return joined_df.drop("task")

    def collect_occurrences(calendar):
        occurrences_df = occurrences_between(
            working_series(schedules_df, calendar), calendar, *NEXT_QUARTER
        )
        return to_multiset(
            occurrences_df.select("schedule_id", "occurrence_no", "occurrence_date")
        )

    with settings(spark, STATIC_SHUFFLE_CONF), mock.patch.object(
        BusinessCalendar, "_join", join_and_record_skew
    ):
        actual = collect_occurrences(
            BusinessCalendar(open_days_df, "day", "market", max_broadcast_bytes=1 << 20)
        )
    assert actual == collect_occurrences(
        BusinessCalendar(open_days_df, "day", "market")
    )
    assert max(max_shares) < 0.2


def test_largest_owner_is_distributed_across_partitions(spark):
    calendar = BusinessCalendar(spark.sql(f"SELECT {EXPLODE_2025_DAYS_SQL}"), "day")
    series = working_series(skewed_schedules(spark), calendar)
    with settings(spark, STATIC_SHUFFLE_CONF):
        counts_df, n_rows = workload._count_by_owner_and_range(
            series, calendar, *THIS_YEAR
        )
        expanded_df = workload._join_bitmaps(
            counts_df, workload._build_month_bitmaps(counts_df, calendar), n_rows
        )
        assert max_partition_share(expanded_df, F.spark_partition_id()) < 0.1
