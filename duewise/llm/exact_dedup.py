"""Skew-aware exact deduplication that avoids shuffling the largest duplicate groups.

Misra-Gries sketches find candidate heavy-hitter digests, and an exact aggregation verifies them and
selects the id to keep. The result is bounded in size, so it is broadcast to resolve those rows
map-side. All other digests are rare enough to shuffle normally. Everything runs in the JVM.

Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. The row
with the largest `doc_id` is kept, with null ids ranked last.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewise.llm.corpus import lower_ascii, text_or_empty, wrap_in_struct
from duewise.workspace import stage, stage_counted

DEFAULT_COUNTERS = 16_384

# Merge the per-task sketches in this many groups so that no single task receives them all.
_MERGE_GROUPS = 16


def text_digest() -> Column:
    """Return the hex SHA-256 digest of `text` after lowercasing A-Z."""
    return F.sha2(lower_ascii(text_or_empty()), 256)


def find_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Flag exact duplicates, returning `doc_id, keep_id, group_size, kept, text_sha256` for each document.

    `kept` is true when `doc_id` matches `keep_id`, so it is also true for every copy of the retained row.
    """
    digests, n_docs = stage_counted(
        docs.select("doc_id", text_digest().alias("text_sha256"))
    )
    heavy_hitters = find_frequent_digests(digests, n_docs, counters)
    digest_window = Window.partitionBy("text_sha256")
    frequent_df = digests.join(F.broadcast(heavy_hitters), "text_sha256")
    infrequent_df = digests.join(
        F.broadcast(heavy_hitters), "text_sha256", "left_anti"
    ).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return frequent_df.unionByName(infrequent_df).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Deduplicate by text, keeping exactly one full row per group even if the retained row has identical copies."""
    digests, n_docs = stage_counted(
        docs.select("doc_id", text_digest().alias("text_sha256"))
    )
    heavy_hitters = find_frequent_digests(digests, n_docs, counters)
    keyed_df = wrap_in_struct(
        docs,
        doc_id=F.col("doc_id"),
        text_sha256=text_digest(),
        spelling=F.xxhash64("text"),
    )
    candidates = keyed_df.join(
        F.broadcast(heavy_hitters), "text_sha256", "left"
    ).filter(F.isnull("group_size") | F.col("doc_id").eqNullSafe(F.col("keep_id")))
    dedup_window = Window.partitionBy("text_sha256").orderBy(
        F.desc_nulls_last("doc_id"), "spelling"
    )
    return (
        candidates.withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )


def find_frequent_digests(
    digests: DataFrame, n_docs: int, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return `text_sha256, keep_id, group_size` for the heavy hitters (fewer than `counters`) in `n_docs` digests.

    Spark's `approx_top_k` is a mergeable Misra-Gries sketch. Its output includes every digest that
    accounts for more than about 7 / `counters` of its input rows, and any digest above that threshold
    globally is also above it in at least one merge group. The sketches only generate candidates; the
    returned `group_size` and `keep_id` are exact.
    """
    top_k = F.call_function(
        "approx_top_k", F.col("text_sha256"), F.lit(counters), F.lit(counters)
    )
    sketches = digests.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        top_k.alias("counted")
    )
    candidates = (
        sketches.select(F.inline("counted"))
        .filter("count > 1")
        .select(F.col("item").alias("text_sha256"))
    )
    exact_counts = (
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return stage(exact_counts.filter(F.col("group_size") > n_docs / counters))
