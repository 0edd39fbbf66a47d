"""Correct typos in rule clauses by fuzzy matching against much more frequent clauses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewise.functions import phrases
from duewise.operators.similarity import find_nearest_matches
from duewise.operators.skew import salted_join
from duewise.workspace import stage, stage_counted

# Treat a text as a typo if a close match is at least this many times as frequent.
_TYPO_RATIO = 3

# Shorter texts can match almost anything within an edit distance of two.
_MIN_LENGTH = 4


def with_concepts(clauses: DataFrame) -> DataFrame:
    """Add the spell-corrected `phrase` and its `concepts` to rows with a rule `clause` and `n_rows`.

    Matching compares whole clauses with numbers masked, which also fixes missing spaces. Clauses
    containing only known words are not corrected, so "every Sunday" is never treated as a typo
    for the more frequent "every Monday".
    """
    normalised = clauses.withColumn("tidy", phrases.tidy(F.col("clause")))
    clauses, n_rows = stage_counted(
        normalised.withColumn("text", phrases.mask_numbers(F.col("tidy")))
    )
    text_counts = stage(
        clauses.filter(F.length("text") >= _MIN_LENGTH)
        .groupBy("text")
        .agg(F.sum("n_rows").alias("weight"))
    )
    frequent_texts = text_counts.filter(F.col("weight") >= _TYPO_RATIO)
    typo_candidates = text_counts.filter(phrases.has_unknown_word(F.col("text")))
    same_number_count = F.regexp_count("text", F.lit("#")) == F.regexp_count(
        "match", F.lit("#")
    )
    meets_typo_ratio = F.col("match_weight") >= F.col("weight") * _TYPO_RATIO
    corrections = find_nearest_matches(
        typo_candidates, frequent_texts, same_number_count & meets_typo_ratio
    ).select("text", "match")

    corrected = salted_join(
        clauses, corrections, ["text"], "left", spread_by="clause", n_rows=n_rows
    )
    phrase = F.coalesce(phrases.unmask_numbers(F.col("match"), F.col("tidy")), "tidy")
    return (
        corrected.withColumn("phrase", phrase)
        .withColumn("concepts", phrases.concepts(F.col("phrase")))
        .drop("tidy", "text", "match")
    )
