"""Near-duplicate detection using banded min-max hashing (LSH) with exact Jaccard verification.

Two documents are linked if the Jaccard similarity of their word shingle sets meets a threshold,
and each connected component is a duplicate group. Documents with identical sets are first collapsed
into one node. Nodes with a matching band share a bucket, and buckets with the same minimum node
form one candidate group for `near_links`. Bucket sizes are not capped.

Null, empty and blank texts have no shingles and never match anything, including each other.
A group is identified by its smallest `doc_id`, with nulls ordered last.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewise.llm.batches import counts_to_offsets, make_list_array, map_texts
from duewise.llm.corpus import look_up, releasing_shuffles, row_key, wrap_in_struct
from duewise.llm.minmax_hash import MinMaxHasher, compute_shingle_sets
from duewise.llm.near_links import DEFAULT_BLOCK_SHINGLES, find_verified_components
from duewise.workspace import stage, stage_counted


def find_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8, **options
) -> DataFrame:
    """Return one row per document: `doc_id, n_shingles, component_id`, and `kept` if its id is the group id.

    Duplicate input rows are preserved. `options` accepts `miss_rate` and `block_shingles`; see `group_documents`.
    """
    grouped = group_documents(docs, n_words, threshold, **options)
    doc_id = F.col("key.doc_id")
    component_id = F.coalesce("winner", "key")["doc_id"]
    is_canonical = doc_id.eqNullSafe(component_id)
    return grouped.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8, **options
) -> DataFrame:
    """Keep exactly one row per group, with all its columns, even if the canonical row is itself duplicated."""
    grouped = group_documents(docs, n_words, threshold, **options).filter(
        F.isnotnull("winner")
    )
    key_counts = grouped.groupBy(
        "key", (F.col("key") == F.col("winner")).alias("wins")
    ).count()
    duplicate_keys, n_duplicate_keys = stage_counted(
        key_counts.filter("NOT wins OR count > 1").drop("count")
    )
    flagged = look_up(
        wrap_in_struct(docs, key=row_key()),
        duplicate_keys,
        n_duplicate_keys,
        ["key"],
        "left",
    )
    deduplicated = flagged.filter(F.isnull("wins"))
    if not duplicate_keys.filter("wins").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("wins").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def group_documents(
    docs: DataFrame,
    n_words: int,
    threshold: float,
    miss_rate: float = 1e-6,
    block_shingles: int = DEFAULT_BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's row `key`, `n_shingles` and `winner` (its group's canonical key, null for singletons).

    `miss_rate` is the LSH false negative rate for a pair exactly at the threshold; it drops steeply at
    higher similarity. `block_shingles` sets the size of the comparison blocks and does not affect results.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    canonical_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
    with releasing_shuffles(docs.sparkSession):
        signatures = stage(
            _compute_signatures(docs, n_words, MinMaxHasher(threshold, miss_rate))
        )
        signature_aggs = [F.first(name).alias(name) for name in ("n_shingles", "bands")]
        by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
        by_digest = by_digest.agg(
            canonical_key.alias("key"), F.count("*").alias("n_rows"), *signature_aggs
        )
        nodes = stage(by_digest.withColumn("node", F.monotonically_increasing_id()))

        members = stage(
            _find_candidate_groups(nodes).join(
                nodes.select("node", "key", "n_shingles"), "node"
            )
        )
        components = find_verified_components(
            members,
            _compute_candidate_shingles(docs, members, n_words),
            threshold,
            block_shingles,
        )

        grouped = nodes.join(components, "node", "left").filter(
            "component IS NOT NULL OR n_rows > 1"
        )
        grouped = grouped.select(
            "digest", "key", F.coalesce("component", "node").alias("component")
        )
        grouped, n_grouped = stage_counted(grouped)
        canonical = grouped.groupBy("component").agg(canonical_key.alias("winner"))
        canonical_by_digest = stage(
            look_up(
                grouped, canonical, n_grouped, ["component"], spread_by="digest"
            ).select("digest", "winner")
        )
    return look_up(
        signatures, canonical_by_digest, n_grouped, ["digest"], "left", spread_by="key"
    ).select("key", "n_shingles", "winner")


def _compute_signatures(
    docs: DataFrame, n_words: int, hasher: MinMaxHasher
) -> DataFrame:
    def hash_batch(texts: pa.Array) -> list[pa.Array]:
        sets = compute_shingle_sets(texts, n_words)
        bands = make_list_array(
            hasher.band_keys(sets).ravel(), hasher.n_bands * np.arange(len(sets) + 1)
        )
        return [
            pa.array(map(len, sets)),
            pa.array(map(xxhash.xxh3_128_digest, sets)),
            bands,
        ]

    return map_texts(
        docs,
        [row_key().alias("key")],
        hash_batch,
        "n_shingles long, digest binary, bands array<long>",
    )


def _find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return distinct `leader, node` rows for buckets with several nodes. `leader` is the bucket's minimum node."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n_nodes")
    )
    shared_buckets, n_shared = stage_counted(
        buckets.filter("n_nodes > 1").drop("n_nodes")
    )
    return (
        look_up(node_buckets, shared_buckets, n_shared, ["bucket"], spread_by="node")
        .select("leader", "node")
        .distinct()
    )


def _compute_candidate_shingles(
    docs: DataFrame, members: DataFrame, n_words: int
) -> DataFrame:
    """Recompute the `shingles` of each candidate `node` in a second pass over the text."""
    candidates = members.select("key", "node").distinct()
    texts = look_up(
        docs.select(row_key().alias("key"), "text"),
        candidates,
        members.count(),
        ["key"],
    )

    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        sets = compute_shingle_sets(batch, n_words)
        return [
            make_list_array(
                np.concatenate(sets).view(np.int64),
                counts_to_offsets([len(s) for s in sets]),
            )
        ]

    return stage(
        map_texts(
            texts, ["node"], shingle_batch, "shingles array<long>"
        ).dropDuplicates(["node"])
    )
