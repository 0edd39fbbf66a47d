"""Detect personal data (PII) using weak supervision, without manual labels.

Regex, gazetteer and context labelers vote on every candidate span (see `labelers`).
Expectation-maximisation estimates each labeler's reliability from their agreement across the corpus,
which turns a span's votes into a soft label. A logistic regression trained on the soft labels makes
the final prediction. Its features also include the span's shape and the preceding word, so it can
classify spans on which the labelers tie or abstain (Ratner et al., "Data programming", 2016).

Base spans, the validated matches of the strict email, ip, card and phone patterns, are always kept.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewise.llm.batches import arrow_type, map_texts
from duewise.llm.corpus import text_or_empty
from duewise.llm.gazetteers import CUES
from duewise.llm.labelers import LABELERS, Candidate, find_candidates
from duewise.llm.training import fit
from duewise.workspace import stage

KINDS = list(CUES)

# Prior on labeler reliability, as pseudo-counts: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_RELIABILITY_RANGE = (0.55, 0.99)
_EM_STEPS = 200

_CANDIDATES_TYPE = "array<struct<start: int, kind_no: int, end: int, is_base: boolean, votes: array<int>, traits: array<string>>>"


def find_personal_data(docs: DataFrame, examples_per_pattern: int = 1_000) -> DataFrame:
    """Return `doc_id` and detected `spans` for each row, including duplicates. Null or empty text has no spans.

    A span has a `kind`, `start` and `end` (code points, end exclusive), `is_base` and the classifier's
    `probability`. Spans are sorted by start, then by kind in `KINDS` order. Reliabilities are estimated
    from all candidates; the classifier is trained on at most `examples_per_pattern` distinct candidates
    per kind and vote pattern.
    """
    candidates_type = arrow_type(_CANDIDATES_TYPE)

    def extract_candidates(texts: pa.Array) -> list[pa.Array]:
        spans = [
            [_featurize_candidate(span) for span in find_candidates(text)]
            for text in texts.to_pylist()
        ]
        return [pa.array(spans, candidates_type)]

    annotated = map_texts(
        docs, ["doc_id"], extract_candidates, f"candidates {_CANDIDATES_TYPE}"
    )
    annotated = stage(annotated.withColumn("row", F.monotonically_increasing_id()))
    candidates = annotated.select("row", "doc_id", F.inline("candidates"))
    predictions = _classify_candidates(
        candidates, estimate_reliabilities(candidates), examples_per_pattern
    )

    is_accepted = F.col("is_base") | (F.col("probability") > 0.5)
    accepted_span = F.when(
        is_accepted, F.struct("start", "kind_no", "end", "is_base", "probability")
    )
    spans = F.transform(
        F.sort_array(F.collect_list(accepted_span)), _decode_span_kind
    ).alias("spans")
    without_candidates = annotated.filter(F.size("candidates") == 0).select(
        "doc_id", F.array()
    )
    return (
        predictions.groupBy("row", "doc_id")
        .agg(spans)
        .drop("row")
        .union(without_candidates)
    )


def redacted(text_col: str = "text", spans_col: str = "spans") -> Column:
    """Return the text with each span from `find_personal_data` replaced by its kind, e.g. `<email>`."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(
            text_or_empty(text_col), acc["done"] + 1, span["start"] - acc["done"]
        )
        redacted_text = F.concat(
            acc["text"], preceding_text, F.lit("<"), span["kind"], F.lit(">")
        )
        return F.struct(
            redacted_text.alias("text"),
            F.greatest(acc["done"], span["end"]).alias("done"),
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text_or_empty(text_col), acc["done"] + 1))

    return F.aggregate(
        spans_col,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("done")),
        redact_span,
        append_remainder,
    )


def estimate_reliabilities(
    candidates: DataFrame, n_labelers: int = len(LABELERS)
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, from the `votes` of all candidates.

    Spark counts the vote patterns, of which there are at most 3 ** `n_labelers`, and EM runs on those
    counts. Patterns with a single vote carry no information about the labeler and are excluded.
    """
    pattern_counts = candidates.groupBy("votes").count().collect()
    votes = np.array([row.votes for row in pattern_counts]).reshape(-1, n_labelers)
    counts = np.array([row["count"] for row in pattern_counts]) * (
        np.abs(votes).sum(axis=1) > 1
    )
    reliabilities = np.full(n_labelers, _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_EM_STEPS):
        posterior = 1 / (1 + np.exp(-votes @ _log_odds(reliabilities)))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        reliabilities = np.clip(
            (n_correct + _PRIOR_RIGHT) / (counts @ np.abs(votes) + _PRIOR_VOTES),
            *_RELIABILITY_RANGE,
        )
    return reliabilities


def _classify_candidates(
    candidates: DataFrame, reliabilities: np.ndarray, examples_per_pattern: int
) -> DataFrame:
    """Train a classifier on the weighted votes and add its predicted `probability`.

    Every vote pattern gets the same total weight, so that common, easy cases do not dominate
    rare ones. Each example is emitted once per class, weighted by its soft label.
    """
    log_odds = sum(
        F.col("votes")[i] * float(weight)
        for i, weight in enumerate(_log_odds(reliabilities))
    )
    pattern_window = Window.partitionBy("kind_no", "votes")
    sample_rank = F.row_number().over(pattern_window.orderBy(F.xxhash64("traits")))
    distinct_candidates = (
        candidates.select("kind_no", "votes", "traits").filter(log_odds != 0).distinct()
    )
    sample = distinct_candidates.withColumn("turn", sample_rank).filter(
        F.col("turn") <= examples_per_pattern
    )

    soft_label = 1 / (1 + F.exp(-log_odds))
    labelled = sample.withColumn(
        "share", 1 / F.count("*").over(pattern_window)
    ).withColumn("label", F.explode(F.lit([0, 1])))
    weight = F.col("share") * F.when(F.col("label") == 1, soft_label).otherwise(
        1 - soft_label
    )
    examples = stage(labelled.select("traits", "label", weight.alias("weight")))
    if examples.isEmpty():
        return candidates.withColumn("probability", soft_label)

    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=1 << 16, binary=True
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1e-3,
        standardization=False,
        fitIntercept=False,
        maxIter=25,
    )
    predictions = fit(estimator, hasher.transform(examples)).transform(
        hasher.transform(candidates)
    )
    return predictions.select(
        *candidates.columns, vector_to_array("probability")[1].alias("probability")
    )


def _featurize_candidate(span: Candidate) -> tuple:
    """Return a candidate's position, labeler votes and classifier features, in `_CANDIDATES_TYPE` field order."""
    votes = {name: labeler(span) for name, labeler in LABELERS.items()}
    features = [
        *(f"{name}={vote}" for name, vote in votes.items() if vote),
        f"{span.kind} of {len(span.value.split())} parts",
        f"{span.kind} of about {len(span.value) // 4 * 4} characters",
        f"{span.kind} after {span.words_before()[-1:]}",
    ]
    return (
        span.start,
        KINDS.index(span.kind),
        span.end,
        span.is_base,
        list(votes.values()),
        features,
    )


def _decode_span_kind(span: Column) -> Column:
    fields = (
        span[name].alias(name) for name in ("start", "end", "is_base", "probability")
    )
    return F.struct(F.get(F.lit(KINDS), span["kind_no"]).alias("kind"), *fields)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
