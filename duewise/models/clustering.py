"""Cluster unrecognised schedule texts by semantic similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.functions import phrases
from duewise.functions.patterns import UNKNOWN
from duewise.models.spelling import with_concepts
from duewise.operators.graph import connected_components
from duewise.operators.ranking import latest_per_key, add_global_row_number
from duewise.operators.skew import salted_join
from duewise.operators.texts import classify_texts
from duewise.workspace import stage, stage_counted

# Concepts that distinguish rules with the same time units.
_QUALIFIERS = ["#", "business", "first", "last", "<nth>", "event"]

_MIN_WORD_OVERLAP = 0.5


def cluster_unknown(texts: DataFrame) -> DataFrame:
    """Return one row per distinct unrecognised text, with its `n_rows` and assigned cluster.

    Each text is reduced to its rule clause, spell-corrected and mapped to concepts, so clustering
    ignores the subject, typos, language and specific numbers or weekdays. Texts with no time
    concept are grouped by word overlap. `cluster_no` ranks clusters by `cluster_rows`;
    `cluster_wording` is the cluster's most frequent wording and `meaning` holds its concepts.
    """
    classified = classify_texts(texts.filter(F.isnotnull("recurrence_text")))
    unknown_text = F.when(F.col("pattern_type") == UNKNOWN, F.col("recurrence_text"))
    clause = phrases.extract_rule_clause(F.col("recurrence_text"))
    text_counts, n_rows = stage_counted(
        classified.groupBy(
            unknown_text.alias("recurrence_text"), clause.alias("clause")
        ).agg(F.count("*").alias("n_rows"))
    )
    n_unknown = F.sum(F.when(F.isnotnull("recurrence_text"), F.col("n_rows"))).alias(
        "n_unknown"
    )
    clauses = with_concepts(
        text_counts.groupBy("clause").agg(F.sum("n_rows").alias("n_rows"), n_unknown)
    )
    clusters = _cluster_clauses(clauses.filter(F.isnotnull("n_unknown")))

    unknown_counts = text_counts.filter(F.isnotnull("recurrence_text"))
    return salted_join(
        unknown_counts, clusters, ["clause"], spread_by="recurrence_text", n_rows=n_rows
    ).select(
        "recurrence_text",
        "n_rows",
        "cluster_no",
        "cluster_rows",
        "cluster_wording",
        "meaning",
    )


def _cluster_clauses(clauses: DataFrame) -> DataFrame:
    canonical_clauses = clauses.withColumn(
        "terms", _distinct_terms(F.col("concepts"))
    ).select(
        "clause",
        "n_unknown",
        phrases.mask_numbers(F.col("phrase")).alias("wording"),
        _canonical_form(F.col("terms")).alias("meaning"),
    )
    canonical_clauses, n_rows = stage_counted(
        canonical_clauses.withColumn("node", F.xxhash64("meaning"))
    )
    join_options = {"spread_by": "clause", "n_rows": n_rows}

    components = connected_components(_build_similarity_edges(canonical_clauses))
    with_components = salted_join(
        canonical_clauses, components, ["node"], "left", **join_options
    )
    members = stage(
        with_components.withColumn("cluster", F.coalesce("component", "node"))
    )

    wording_counts = members.groupBy("cluster", "wording", "meaning").agg(
        F.sum("n_unknown").alias("n")
    )
    most_frequent = F.max(F.struct("n", "wording", "meaning"))
    clusters = wording_counts.groupBy("cluster").agg(
        F.sum("n").alias("cluster_rows"),
        most_frequent["wording"].alias("cluster_wording"),
        F.array_join(most_frequent["meaning"], " ").alias("meaning"),
    )
    ranked = add_global_row_number(
        clusters, [F.desc("cluster_rows"), "meaning"], "cluster_no"
    )
    return salted_join(
        members.select("clause", "cluster"), ranked, ["cluster"], **join_options
    )


def _distinct_terms(concepts: Column) -> Column:
    """Return the distinct concepts, normalising explicit and implicit month intervals to "every month"."""
    normalised = F.regexp_replace(
        concepts, r"\bevery (?:cycle|\d+ month)\b", "every month"
    )
    return F.array_distinct(phrases.generalize_concepts(normalised))


def _canonical_form(terms: Column) -> Column:
    """Return the sorted, non-redundant rule concepts, or all terms sorted if there is no time concept."""

    def has_term(term: str) -> Column:
        return F.array_contains(terms, term)

    implied_terms = F.array(
        F.when(has_term("month"), "day"), F.when(has_term("<weekday>"), "week")
    )
    rule_terms = F.array_except(
        F.array_intersect(terms, F.lit(phrases.TIME_CONCEPTS + _QUALIFIERS)),
        implied_terms,
    )
    return F.sort_array(
        F.when(phrases.has_time_concept(terms), rule_terms).otherwise(terms)
    )


def _build_similarity_edges(canonical_clauses: DataFrame) -> DataFrame:
    """Build edges between similar nodes that have no time concept.

    Each node is compared with the most frequent node for each of its words, and linked to it if
    their Jaccard similarity is at least `_MIN_WORD_OVERLAP`.
    """
    nodes = (
        canonical_clauses.filter(~phrases.has_time_concept(F.col("meaning")))
        .groupBy("node", "meaning")
        .agg(F.sum("n_unknown").alias("n"))
    )
    node_words, n_rows = stage_counted(
        nodes.select("node", "n", F.explode("meaning").alias("word"))
    )
    leaders = latest_per_key(node_words, ["word"], ["n", "node"]).select(
        "word", F.col("node").alias("leader")
    )
    with_leaders = salted_join(
        node_words, leaders, ["word"], spread_by="node", n_rows=n_rows
    )
    candidates = (
        with_leaders.filter(F.col("node") != F.col("leader"))
        .select("node", "leader")
        .distinct()
    )

    leader_terms = nodes.select("node", "meaning").toDF("leader", "leader_meaning")
    pairs = salted_join(
        candidates.join(nodes, "node"),
        leader_terms,
        ["leader"],
        spread_by="node",
        n_rows=n_rows,
    )
    term_cols = ("meaning", "leader_meaning")
    is_similar = (
        F.size(F.array_intersect(*term_cols))
        >= F.size(F.array_union(*term_cols)) * _MIN_WORD_OVERLAP
    )
    return pairs.filter(is_similar).select("node", "leader").toDF("a", "b")
