"""Mix sources to target weights by upsampling and downsampling documents. Runs entirely in the JVM.

A source's sampling rate is its target size divided by its actual size. Each document is emitted
floor(rate) times, plus once more if a hash of its id is below the fractional part of the rate. This is
deterministic and never shuffles the text. A few long documents can push a small source far off target,
so several hash seeds are evaluated per source on document sizes alone, and the closest is used.

Documents with a null `source` are treated as a separate source. A source with no words has rate 0.
Duplicate rows each count and get the same number of copies. Documents with a null id are hashed by size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.llm.corpus import (
    look_up,
    deterministic_uniform,
    text_or_empty,
    wrap_in_struct,
)
from duewise.operators.ranking import add_global_row_number
from duewise.workspace import stage, stage_counted

# Adds a `weight` column to a DataFrame with one row per `source`.
Weigher = Callable[[DataFrame], DataFrame]

_N_CANDIDATE_SEEDS = 16


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def named_weights(weights: dict[str, float], default: float = 0.0) -> Weigher:
    """Assign weights by source name. Unlisted sources, including the null source, get `default`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = [
            F.when(F.col("source") == name, float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(float(default)))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weigher:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_global_row_number(sources, [F.asc_nulls_last("source")], "place")
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), index)
        ).drop("place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weigh: Weigher,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return the per-document plan for `mix_sources`: `doc_id, size, source_size, target, taken, source, copies`."""
    sizes = _compute_document_sizes(docs)
    plan = _with_copy_counts(
        sizes,
        F.col("size"),
        sizes,
        compute_source_rates(sizes, weigh, budget, max_rate),
        seed,
    )
    sampled_size = (F.col("row.size") * F.col("copies")).alias("taken")
    return plan.select(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        sampled_size,
        "row.source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weigh: Weigher,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match the source weights, leaving their columns unchanged.

    The output targets `budget` times the word count of `docs`. No document appears more than ceil(`max_rate`) times.
    """
    sizes = _compute_document_sizes(docs)
    plan = _with_copy_counts(
        docs,
        word_count(),
        sizes,
        compute_source_rates(sizes, weigh, budget, max_rate),
        seed,
    )
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    ).select("row.*")


def compute_source_rates(
    sizes: DataFrame, weigh: Weigher, budget: float, max_rate: float
) -> DataFrame:
    """Aggregate `source, size` rows into one row per source: `source, source_size, weight, target, rate`.

    `budget` times the total size is allocated to sources by weight. Each target is capped at `max_rate`
    times the source size, and the excess is redistributed to the remaining sources.
    """
    sources = weigh(
        stage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    cap = F.col("source_size") * float(max_rate)
    target = F.least(
        cap, F.col("weight") * _solve_target_per_weight(sources, cap, budget)
    )
    rate = F.least(
        F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0)),
        F.lit(float(max_rate)),
    )
    return sources.withColumns({"target": target, "rate": rate})


def _solve_target_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for the target size per unit weight by water-filling. Each iteration collects three sums."""
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    return stage(docs.select("doc_id", "source", word_count().alias("size")))


def _with_copy_counts(
    df: DataFrame, size: Column, sizes: DataFrame, rates: DataFrame, seed: int
) -> DataFrame:
    """Wrap each record in a `row` struct and add its source statistics and number of `copies`."""
    source_key = F.array(F.col("source").cast("string"))
    fractional_rate = F.col("rate") - F.floor("rate")

    def hash_document(doc_size: Column) -> Column:
        return F.xxhash64(
            F.col("doc_id").cast("long"), F.when(F.isnull("doc_id"), doc_size)
        )

    def sample_extra_copy(seed_index: Column) -> Column:
        return (
            deterministic_uniform(seed, seed_index, "identity") < fractional_rate
        ).cast("int")

    def size_error(seed_index: int) -> Column:
        return F.abs(
            F.sum(F.col("size") * sample_extra_copy(F.lit(seed_index)))
            - F.col("source_size") * fractional_rate
        )

    rates, n_sources = stage_counted(
        rates.select(source_key.alias("origin"), "source_size", "target", "rate")
    )
    sizes = sizes.select(
        source_key.alias("origin"),
        hash_document(F.col("size")).alias("identity"),
        "size",
    )
    best_seed = F.least(
        *(
            F.struct(size_error(i).alias("miss"), F.lit(i).alias("draw"))
            for i in range(_N_CANDIDATE_SEEDS)
        )
    )
    sizes_with_rates = look_up(
        sizes, rates, n_sources, ["origin"], spread_by="identity"
    )
    source_seeds = stage(
        sizes_with_rates.groupBy(*rates.columns).agg(best_seed["draw"].alias("draw"))
    )

    df = wrap_in_struct(df, origin=source_key, identity=hash_document(size))
    with_seeds = look_up(df, source_seeds, n_sources, ["origin"], spread_by="identity")
    return with_seeds.withColumn(
        "copies", F.floor("rate").cast("int") + sample_extra_copy(F.col("draw"))
    )
