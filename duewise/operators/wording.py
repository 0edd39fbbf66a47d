"""Profile `recurrence_text` values to find frequent texts and templates that match no pattern."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewise.functions.patterns import UNKNOWN, text_pattern
from duewise.functions.text import template
from duewise.operators.ranking import add_running_totals
from duewise.operators.rows import (
    FOLDED_TEXT_COLUMN,
    with_computed_columns,
    with_folded_text,
)
from duewise.operators.similarity import find_nearest_matches
from duewise.workspace import stage

_N_BUCKETS = 1 << 14


def find_unknown_templates(texts: DataFrame) -> DataFrame:
    """Rank the templates of unrecognised texts by descending row count, with their cumulative share."""
    unknown = _with_template(texts).filter(~F.col("is_known"))
    counts = unknown.groupBy("template").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("recurrence_text").alias("n_texts"),
    )
    ranked = add_running_totals(
        counts,
        [F.desc("n_rows"), "template"],
        template_no=F.lit(1),
        covered=F.col("n_rows"),
    )
    return ranked.select(
        "template",
        "n_rows",
        "n_texts",
        F.col("template_no").cast("int"),
        (F.col("covered") / F.col("covered_total")).alias("cumulative_share"),
    )


def suggest_template_repairs(texts: DataFrame) -> DataFrame:
    """Match each never-recognised template to the nearest recognised one within edit distance 2.

    Ties are broken by highest frequency, then by lexicographic order.
    """
    templates = stage(
        _with_template(texts)
        .groupBy(F.col("template").alias("text"))
        .agg(F.count("*").alias("weight"), F.max("is_known").alias("is_known"))
    )
    matches = find_nearest_matches(
        templates.filter(~F.col("is_known")), templates.filter("is_known")
    )
    column_mapping = {"text": "template", "weight": "n_rows", "match": "suggestion"}
    return matches.select(*column_mapping, "distance").withColumnsRenamed(
        column_mapping
    )


def find_frequent_texts(texts: DataFrame, min_share: float) -> DataFrame:
    """Return texts that make up at least `min_share` of non-null values, with `n_rows` and `total_rows`.

    Two passes avoid shuffling the long tail of rare texts. The first counts rows in a fixed number of
    hash buckets. A frequent text must be in a frequent bucket, so the second counts only those texts.
    """
    bucketed = texts.filter(F.isnotnull("recurrence_text")).select(
        "recurrence_text",
        F.pmod(F.xxhash64("recurrence_text"), _N_BUCKETS).alias("bucket"),
    )
    n_rows = F.count("*").alias("n_rows")
    is_frequent = F.col("n_rows") / F.col("total_rows") >= min_share
    bucket_counts = bucketed.groupBy("bucket").agg(n_rows)
    with_total = bucket_counts.withColumn(
        "total_rows", F.sum("n_rows").over(Window.partitionBy())
    )
    candidates = bucketed.join(
        F.broadcast(with_total.filter(is_frequent).drop("n_rows")), "bucket"
    )
    return (
        candidates.groupBy("recurrence_text", "total_rows")
        .agg(n_rows)
        .filter(is_frequent)
    )


def _with_template(texts: DataFrame) -> DataFrame:
    normalised = with_folded_text(texts.filter(F.isnotnull("recurrence_text")))
    classified = with_computed_columns(
        normalised, is_known=text_pattern(F.col(FOLDED_TEXT_COLUMN)) != UNKNOWN
    )
    return classified.withColumn("template", template(F.col(FOLDED_TEXT_COLUMN))).drop(
        FOLDED_TEXT_COLUMN
    )
