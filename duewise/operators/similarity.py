"""An exact similarity join for texts within a Levenshtein distance of two.

When a text is split into five segments, two edits leave at least three unchanged. For each pair of
segments, the text outside that pair is used as a blocking key, at a cost linear in the text
length. Oversized blocks are not joined directly. Their texts already match outside the two
segments, so those segments are recursively split and blocked in the same way.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.operators.ranking import top_n_per_key
from duewise.operators.rows import with_computed_columns
from duewise.operators.skew import salted_join
from duewise.workspace import stage, stage_counted

MAX_EDITS = 2

_N_PIECES = 5


def find_similar_pairs(
    left: DataFrame, right: DataFrame, max_block_pairs: int = 4096
) -> DataFrame:
    """Return every `left, right` pair within `MAX_EDITS`, with its edit `distance` in code points.

    Each input is a single column of distinct texts. Inputs are read several times, so stage them
    if they are expensive. `max_block_pairs` controls blocking granularity and doesn't affect the result.
    """
    length_diffs = F.explode(F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS)))
    probes = _init_blocks(left).withColumn("surplus", length_diffs)
    targets = _init_blocks(right).withColumn("surplus", F.lit(0))
    match_dfs = []
    while True:
        probes = _refine_blocks(probes, shifts=(-1, 0, 1))
        targets = _refine_blocks(targets, shifts=(0,))
        oversized_blocks, n_oversized = stage_counted(
            _find_oversized_blocks(probes, targets, max_block_pairs)
        )
        if not n_oversized:
            match_dfs.append(_verify_candidate_pairs(probes, targets))
            return reduce(DataFrame.unionByName, match_dfs).distinct()
        joinable_probes, probes = _split_by_block_size(probes, oversized_blocks)
        joinable_targets, targets = _split_by_block_size(targets, oversized_blocks)
        match_dfs.append(_verify_candidate_pairs(joinable_probes, joinable_targets))


def find_nearest_matches(
    texts: DataFrame, candidates: DataFrame, eligible: Column | bool = True
) -> DataFrame:
    """Return the nearest eligible candidate as `match`, with its `distance`, for each text that has one.

    Both inputs have `text` and `weight` columns and otherwise follow `find_similar_pairs`. Ties are
    broken by descending `match_weight`, then ascending `match`.
    """
    similar_pairs = find_similar_pairs(texts.select("text"), candidates.select("text"))
    pairs, n_rows = stage_counted(similar_pairs.toDF("text", "match", "distance"))
    weights = candidates.select("text", "weight").toDF("match", "match_weight")
    weighted_pairs = salted_join(
        pairs, weights, ["match"], spread_by="text", n_rows=n_rows
    )
    eligible_pairs = weighted_pairs.join(texts, "text").filter(F.lit(eligible))
    order_by = ["distance", F.desc("match_weight"), "match"]
    return top_n_per_key(eligible_pairs, ["text"], order_by, 1, "_place").drop("_place")


def _init_blocks(texts: DataFrame) -> DataFrame:
    return texts.toDF("text").withColumns(
        {"block": F.lit(0).cast("bigint"), "rest": F.col("text")}
    )


def _edit_patterns(shifts: tuple[int, ...]) -> Column:
    """Enumerate placements of two edits: anywhere in two adjacent segments, or one each in non-adjacent ones.

    The segment ranges `[a, b)` and `[c, d)` are edited. The first grows by `shift` characters,
    and the second grows or shrinks by at most `slack`.
    """
    patterns = []
    for first, second in combinations(range(_N_PIECES), 2):
        if second == first + 1:
            patterns.append((first, first, first, second + 1, 0, MAX_EDITS))
        else:
            patterns.extend(
                (first, first + 1, second, second + 1, shift, 1) for shift in shifts
            )
    pattern_array = F.expr(f"array({', '.join(map(str, patterns))})")
    return F.inline(pattern_array).alias("a", "b", "c", "d", "shift", "slack")


def _refine_blocks(df: DataFrame, shifts: tuple[int, ...]) -> DataFrame:
    """Subdivide blocks by the unedited segments of `rest`, which is `surplus` characters longer than its match."""
    length_diff = F.col("surplus")
    shift = F.col("shift")
    with_patterns = df.withColumn("n", F.length("rest") - length_diff).select(
        "*", _edit_patterns(shifts)
    )
    a, b, c, d = (
        (F.col("n") * F.col(boundary) / _N_PIECES).cast("int") for boundary in "abcd"
    )
    b, c, d = b + shift, c + shift, d + length_diff

    def slice_rest(start: Column, end: Column) -> Column:
        return F.substring("rest", start + 1, end - start)

    unedited = (
        slice_rest(F.lit(0), a),
        slice_rest(b, c),
        slice_rest(d, F.col("n") + length_diff),
    )
    is_feasible = (
        (F.col("n") >= 0)
        & (F.abs(length_diff - shift) <= F.col("slack"))
        & (a <= b)
        & (c <= d)
    )
    refined = with_computed_columns(
        with_patterns.filter(is_feasible),
        finer=F.xxhash64("block", "n", "a", "c", *unedited),
    )
    edited = F.concat(slice_rest(a, b), slice_rest(c, d))
    return refined.select(
        "text", F.col("finer").alias("block"), edited.alias("rest"), "surplus"
    )


def _find_oversized_blocks(
    probes: DataFrame, targets: DataFrame, max_block_pairs: int
) -> DataFrame:
    """Return blocks that are too large to join, with `has_pairs` flagging those with candidate pairs.

    Blocks whose targets differ in at most two characters can't be split; the alphabet bounds their size.
    """
    members = targets.select(
        "block", F.length("rest").alias("target_length")
    ).unionByName(probes.select("block"), allowMissingColumns=True)
    n_pairs = F.count("target_length").cast("double") * F.count_if(
        F.isnull("target_length")
    )
    exceeds_limit = F.greatest(n_pairs, F.count("*")) > max_block_pairs
    is_oversized = exceeds_limit & (
        (n_pairs == 0) | (F.max("target_length") > MAX_EDITS)
    )
    blocks = members.groupBy("block").agg(
        F.when(is_oversized, n_pairs > 0).alias("has_pairs")
    )
    return blocks.dropna(subset="has_pairs")


def _split_by_block_size(
    df: DataFrame, oversized_blocks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that can be joined directly and the rows whose blocks need further refinement."""
    flagged = stage(
        salted_join(df, oversized_blocks, ["block"], "left", spread_by="text")
    )
    joinable = flagged.filter(F.isnull("has_pairs"))
    to_refine = flagged.filter("has_pairs")
    return joinable.drop("has_pairs"), to_refine.drop("has_pairs").distinct()


def _verify_candidate_pairs(probes: DataFrame, targets: DataFrame) -> DataFrame:
    candidates = probes.select("block", F.col("text").alias("left")).join(
        targets.select("block", F.col("text").alias("right")).hint("shuffle_hash"),
        "block",
    )
    with_distance = with_computed_columns(
        candidates, distance=F.levenshtein("left", "right", MAX_EDITS)
    )
    return with_distance.filter(F.col("distance") >= 0).drop("block")
