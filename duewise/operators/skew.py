"""A salted many-to-one join that keeps partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewise.workspace import checkpoint_with_metrics

SHARD_ROWS_SETTING = "spark.duewise.skew.shardRows"
DEFAULT_SHARD_ROWS = 200_000

# Limits the broadcast size. Any key beyond this limit holds under 0.01% of the rows and is not salted.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_SHARD = 200


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Run `df.join(lookup, key, how)` as an inner or left join, salting the hot keys of `df`.

    Keys that exceed one shard are detected by sampling. Their rows are salted with a hash of
    `spread_by`, which should vary within a key, and their lookup rows are replicated to every
    shard. Sampling affects only partition balance, never the result. `df` is read twice, so
    stage it if it is expensive. Pass `n_rows`, if known, to skip sampling for small tables.
    """
    rows_per_shard = int(
        df.sparkSession.conf.get(SHARD_ROWS_SETTING, str(DEFAULT_SHARD_ROWS))
    )
    key = list(key)
    if n_rows is not None and n_rows <= rows_per_shard:
        return df.join(lookup, key, how)
    hot_keys, metrics = checkpoint_with_metrics(
        _find_hot_keys(df, key, rows_per_shard), n_hot=F.count("*")
    )
    if not metrics["n_hot"]:
        return df.join(lookup, key, how)

    def with_shard_count(join_side: DataFrame) -> DataFrame:
        joined = join_side.join(
            F.broadcast(hot_keys), F.xxhash64(*key) == F.col("_hot_key"), "left"
        )
        return joined.withColumn("_shards", F.coalesce("_shards", F.lit(1))).drop(
            "_hot_key"
        )

    salt = F.pmod(F.hash(spread_by), F.col("_shards"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    salted = with_shard_count(df).withColumn("_shard", salt).drop("_shards")
    replicated_lookup = (
        with_shard_count(lookup).withColumn("_shard", all_salts).drop("_shards")
    )
    return salted.join(replicated_lookup, [*key, "_shard"], how).drop("_shard")


def _find_hot_keys(df: DataFrame, key: list[str], rows_per_shard: int) -> DataFrame:
    fraction = min(1.0, _SAMPLED_ROWS_PER_SHARD / rows_per_shard)
    n_shards = F.ceil(F.count("*") / (fraction * rows_per_shard)).cast("int")
    sample = df.sample(fraction=fraction, seed=0)
    shard_counts = sample.groupBy(F.xxhash64(*key).alias("_hot_key")).agg(
        n_shards.alias("_shards")
    )
    return (
        shard_counts.filter(F.col("_shards") > 1)
        .orderBy(F.desc("_shards"))
        .limit(_MAX_HOT_KEYS)
    )
