"""Tests for sketches, approximate quantiles and stratified samples against exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from duewise.jobs.publishing import approx_owners_due
from duewise.operators.quality import stratified_sample
from duewise.plans.quality import approx_wait_quantiles, review_sample
from duewise.sql_specs import load_sql_spec
from tests.support import to_multiset, connect_duckdb, make_schedule, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def resolved(data_dir, columns):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_sql_spec("resolved")).select(columns).fetchall()


def test_approx_owner_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        WITH wanted AS (SELECT *, DATE '2025-12-31' AS last_wanted FROM ({load_sql_spec("resolved")}))
        SELECT grain, date_trunc(grain, occurrence_date)::DATE, count(*), count(DISTINCT owner_id)
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM ({load_sql_spec("occurrences")}))
        WHERE year(occurrence_date) = 2025 AND owner_id IS NOT NULL
        GROUP BY ALL
    """
    with connect_duckdb(data_dir) as connection:
        exact_counts = sorted(connection.sql(exact_sql).fetchall())
    for estimate, expected in zip(
        sorted(approx_owners_due(spark, data_dir).collect()), exact_counts, strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate.approx_owners == pytest.approx(expected[3], rel=0.05, abs=2)


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark, tmp_path):
    schedules = [
        make_schedule(n, f"day {n % 2 + 1} of every month", "2025-12-01", owner_id=n)
        for n in range(100_000)
    ]
    estimates_df = approx_owners_due(
        spark, write_tables(tmp_path / "in", schedules=schedules), str(tmp_path)
    )
    assert estimates_df.filter("grain = 'year'").first().approx_owners == pytest.approx(
        100_000, rel=0.05
    )
    summaries_df = spark.read.parquet(f"{tmp_path}/daily_summaries/*")
    assert summaries_df.agg(F.max(F.length("owners"))).first()[0] < 17_000


def test_wait_quantiles_are_within_rank_error(spark, data_dir):
    waits = defaultdict(list)
    for kind, wait in resolved(data_dir, "kind, derived_date - effective_date"):
        if wait is not None:
            waits[kind].append(wait)
            waits["all"].append(wait)
    quantiles = approx_wait_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == [
        (kind, pct) for kind in sorted(waits) for pct in (50, 90, 99)
    ]
    for kind, pct, n_schedules, estimate in quantiles:
        assert n_schedules == len(waits[kind]) and estimate in waits[kind]
        assert (
            sum(wait <= estimate for wait in waits[kind]) * 100
            >= (pct - 1) * n_schedules
        )
        assert (
            sum(wait < estimate for wait in waits[kind]) * 100
            <= (pct + 1) * n_schedules
        )


def test_sample_covers_every_stratum(spark, data_dir):
    population = set(
        resolved(data_dir, "kind, status, schedule_id, recurrence_text, derived_date")
    )
    stratum_sizes = Counter(row[:2] for row in population)
    sample = review_sample(spark, data_dir).collect()
    expected_ranks = [
        (*stratum, n + 1, size)
        for stratum, size in stratum_sizes.items()
        for n in range(min(size, 25))
    ]
    assert sorted(row[:4] for row in sample) == sorted(expected_ranks)
    sampled_records = {(*row[:2], *row[4:]) for row in sample}
    assert len(sampled_records) == len(sample) and sampled_records <= population


def test_sample_depends_on_seed_but_not_partitioning(spark):
    population_df = (
        spark.range(10_000)
        .toDF("schedule_id")
        .withColumns({"kind": F.lit("k"), "status": F.lit("s")})
    )
    sample_df = stratified_sample(population_df, 400, seed=1)
    assert to_multiset(
        stratified_sample(population_df.repartition(3), 400, seed=1)
    ) == to_multiset(sample_df)
    assert to_multiset(stratified_sample(population_df, 400, seed=2)) != to_multiset(
        sample_df
    )
    quartile_counts = Counter(row.schedule_id // 2500 for row in sample_df.collect())
    assert all(65 < quartile_counts[quartile] < 135 for quartile in range(4))
