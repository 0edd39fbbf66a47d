"""Verify near-duplicate candidates on their full shingle sets without materializing all pairs.

Candidate `node`s are grouped by `leader` and compared in blocks of bounded size. A block emits only
links that merge two of its components, so n duplicates produce fewer than n links. A group that
spans several blocks is first randomly partitioned twice, which connects a large cluster of mutual
duplicates in linear work. Only the outliers, the nodes left outside the group's largest component,
are then compared with all other members, block by block, so no link is missed. When there are many
outliers, an exact prefix filter first prunes the nodes that cannot have a match.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewise.llm.batches import (
    Batches,
    counts_to_offsets,
    map_batches,
    make_record_batch,
    expand_ranges,
)
from duewise.llm.corpus import look_up
from duewise.operators.graph import connected_components
from duewise.workspace import release_staged, stage, stage_counted

DEFAULT_BLOCK_SHINGLES = 500_000

# Each member counts as at least this fraction of a block, which limits a block to about 200 members.
_MIN_BLOCK_FRACTION = 1 / 200

# Up to this many outlier blocks, exhaustive comparison is cheaper than prefix filtering.
_OUTLIER_BLOCK_THRESHOLD = 4
_LINKS_PER_BATCH = 10_000


def find_verified_components(
    members: DataFrame, sets: DataFrame, threshold: float, block_shingles: int
) -> DataFrame:
    """Return the connected `component` of each `node` that has a verified link.

    `members` has columns `leader, node, n_shingles` and `sets` has the `shingles` of each node. Both must be staged.
    """
    members = members.withColumn(
        "share",
        F.least(
            F.col("n_shingles") / block_shingles + _MIN_BLOCK_FRACTION, F.lit(0.25)
        ),
    )
    group_sizes = members.groupBy("leader").agg(
        F.ceil(F.sum("share")).cast("int").alias("n_blocks")
    )
    large_groups, n_large_groups = stage_counted(group_sizes.filter("n_blocks > 1"))
    members = look_up(
        members, large_groups, n_large_groups, ["leader"], "left", spread_by="node"
    )

    random_blocks = [
        F.array(F.lit(seed), _assign_block(seed, "n_blocks")) for seed in range(2)
    ]
    block_key = F.explode(
        F.when(F.isnull("n_blocks"), F.array(F.lit([0, 0]))).otherwise(
            F.array(*random_blocks)
        )
    )
    initial_blocks = members.select(
        "leader", "node", F.col("node").alias("component"), block_key.alias("meeting")
    )
    components = stage(connected_components(_links(initial_blocks, sets, threshold)))
    if not n_large_groups:
        return components

    large_group_members = members.filter(F.isnotnull("n_blocks")).join(
        components, "node", "left"
    )
    large_group_members = stage(
        large_group_members.withColumn("component", F.coalesce("component", "node"))
    )
    block_plan = _plan_blocks(large_group_members, n_large_groups)
    has_many_outliers = F.col("n_stray") > _OUTLIER_BLOCK_THRESHOLD
    if not block_plan.filter(has_many_outliers).isEmpty():
        candidates = _prefix_filter(
            block_plan.filter(has_many_outliers).select(large_group_members.columns),
            sets,
            threshold,
        )
        block_plan = block_plan.filter(~has_many_outliers).unionByName(
            _plan_blocks(candidates, n_large_groups)
        )
    outlier_links, n_outlier_links = stage_counted(
        _links(_build_outlier_block_pairs(block_plan), sets, threshold)
    )
    if not n_outlier_links:
        return components
    merged_components = connected_components(outlier_links)
    component_mapping = merged_components.toDF("component", "merged")
    relabelled = look_up(
        components,
        component_mapping,
        2 * n_outlier_links,
        ["component"],
        "left",
        spread_by="node",
    )
    newly_linked = merged_components.join(components, "node", "left_anti")
    return newly_linked.union(
        relabelled.select("node", F.coalesce("merged", "component"))
    )


def _plan_blocks(members: DataFrame, n_groups: int) -> DataFrame:
    """Return members of groups with outliers, adding the `main` component and the main and outlier block counts."""
    component_sizes = members.groupBy("leader", "component").agg(
        F.sum("share").alias("share")
    )
    groups = component_sizes.groupBy("leader").agg(
        F.max_by("component", F.struct("share", "component")).alias("main"),
        F.ceil(F.max("share")).cast("int").alias("n_main"),
        F.ceil(F.sum("share") - F.max("share")).cast("int").alias("n_stray"),
    )
    return look_up(
        members,
        stage(groups.filter("n_stray > 0")),
        n_groups,
        ["leader"],
        spread_by="node",
    )


def _prefix_filter(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Keep the members that could match a node in another component, without generating pairs.

    With shingles sorted by ascending frequency, two similar sets must share a shingle between the long
    prefix of the larger set and the short prefix of the smaller (Xiao, Wang, Lin and Yu, 2008).
    """
    nodes = (
        members.select("node", "component", "n_shingles").distinct().join(sets, "node")
    )
    postings, n_postings = stage_counted(
        nodes.withColumn("shingle", F.explode("shingles")).drop("shingles")
    )
    with_counts = look_up(
        postings,
        postings.groupBy("shingle").count(),
        n_postings,
        ["shingle"],
        spread_by="node",
    )
    frequency_rank = (
        F.row_number().over(Window.partitionBy("node").orderBy("count", "shingle")) - 1
    )

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        return F.col("n_rarer") <= F.ceil(F.col("n_shingles") * (1 - min_overlap_ratio))

    prefixes = with_counts.withColumn("n_rarer", frequency_rank).filter(
        is_in_prefix(threshold) & (F.col("count") > 1)
    )
    in_short_prefix = is_in_prefix(2 * threshold / (1 + threshold)).alias("is_short")
    prefixes, n_prefixes = stage_counted(
        prefixes.select("shingle", "node", "component", in_short_prefix)
    )
    release_staged(postings)

    component = F.col("component")
    short_component = F.when(F.col("is_short"), F.col("component"))
    component_ranges = prefixes.groupBy("shingle").agg(
        F.array(F.min(component), F.max(component)).alias("all"),
        F.array(F.min(short_component), F.max(short_component)).alias("short"),
    )
    candidate_components = F.when(F.col("is_short"), F.col("all")).otherwise(
        F.col("short")
    )
    with_ranges = look_up(
        prefixes, component_ranges, n_prefixes, ["shingle"], spread_by="node"
    )
    candidates = (
        with_ranges.filter(
            F.exists(candidate_components, lambda other: other != component)
        )
        .select("node")
        .distinct()
    )
    return stage(members.join(candidates, "node", "left_semi"))


def _build_outlier_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each outlier block with itself, every other outlier block and every block of the main component."""
    is_outlier = F.col("component") != F.col("main")
    block_id = F.when(is_outlier, _assign_block(2, "n_stray")).otherwise(
        F.col("n_stray") + _assign_block(2, "n_main")
    )
    n_partners = F.col("n_stray") + F.when(is_outlier, F.col("n_main")).otherwise(0)
    paired = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    return paired.select(
        "leader",
        "node",
        "component",
        F.sort_array(F.array(block_id, "partner")).alias("meeting"),
    )


def _assign_block(seed: int, n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.col(n_blocks_col)).cast("int")


def _links(meetings: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return links `a, b` connecting components with similar members in each `leader, meeting` comparison group."""
    min_similarity = Fraction(str(threshold))

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        shingles = (
            shingle_list.values.to_numpy() for shingle_list in batch["shingles"]
        )
        return zip(
            *(column.to_pylist() for column in batch.columns[:-1]),
            shingles,
            strict=True,
        )

    def find_partition_links(batches: Batches) -> Batches:
        rows = chain.from_iterable(map(iter_rows, batches))
        groups = (
            list(zip(*group_rows, strict=True))[2:]
            for _, group_rows in groupby(rows, lambda row: row[:2])
        )
        links = (
            link
            for components, shingles in groups
            for link in _find_spanning_links(components, shingles, min_similarity)
        )
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            yield make_record_batch(*np.array(link_batch, np.int64).T)

    with_shingles = meetings.join(sets, "node").select(
        "leader", "meeting", "component", "shingles"
    )
    partitioned = with_shingles.repartition("leader", "meeting").sortWithinPartitions(
        "leader", "meeting"
    )
    return map_batches(partitioned, find_partition_links, "a long, b long")


def _find_spanning_links(
    components: Sequence[int], sets: Sequence[np.ndarray], min_similarity: Fraction
) -> Iterator[tuple]:
    """Yield spanning forest links by comparing each set with the earlier sets it is not yet connected to.

    Shingles unique to one set cannot be in any intersection. Excluding them prunes most pairs by
    size alone, such as pages that share a template but differ in content.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    shared_positions = np.flatnonzero(np.bincount(codes)[codes] > 1)
    shared_codes = codes[shared_positions]
    offsets = np.searchsorted(shared_positions, counts_to_offsets(sizes))
    n_shared = np.diff(offsets)
    labels = np.array(components)
    in_current_set = np.zeros(len(codes), bool)

    def is_similar(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * min_similarity.denominator
            >= (size_sum - overlap) * min_similarity.numerator
        )

    for i in range(1, len(sets)):
        is_candidate = is_similar(
            np.minimum(n_shared[:i], n_shared[i]), sizes[:i] + sizes[i]
        )
        pending = np.flatnonzero(is_candidate & (labels[:i] != labels[i]))
        batch_size = 4
        current_codes = shared_codes[offsets[i] : offsets[i + 1]]
        in_current_set[current_codes] = True
        while len(pending):
            candidates = pending[:batch_size]
            pending = pending[batch_size:]
            in_both = in_current_set[
                shared_codes[expand_ranges(offsets[candidates], n_shared[candidates])]
            ]
            overlap = np.add.reduceat(
                in_both, counts_to_offsets(n_shared[candidates])[:-1], dtype=np.int64
            )
            for j in candidates[is_similar(overlap, sizes[candidates] + sizes[i])]:
                if labels[j] != labels[i]:
                    labels[labels == labels[i]] = labels[j]
                    yield components[j], components[i]
            pending = pending[labels[pending] != labels[i]]
            batch_size = 4 * batch_size
        in_current_set[current_codes] = False
