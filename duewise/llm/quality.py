"""Select documents that resemble a target distribution using importance resampling (DSIR).

Target and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the
log weights and taking the top k samples k documents without replacement in proportion to the weights
(Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling", 2023).

All n-grams in a text contribute, but the weight is normalized to a fixed passage length so that
documents are ranked by content rather than size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.llm.batches import (
    Batches,
    SpanReader,
    find_runs,
    flatten_bytes,
    is_alphanumeric,
    is_space,
    map_batches,
    make_record_batch,
    splitmix64,
    slice_batches,
    apply_text_udf,
    sanitize_utf8,
)
from duewise.llm.corpus import look_up, row_key, deterministic_uniform
from duewise.operators.ranking import add_global_row_number
from duewise.workspace import stage, stage_counted

PASSAGE_TOKENS = 128

_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS

# Additive smoothing: a pseudo-count added to each bucket in both models to limit the effect of rare buckets.
_SMOOTHING_COUNT = 20

_ECHO_TOKEN = 0x5851F42D4C957F2D
_START_TOKEN = 0x14057B7EF767814F


def classify_quality(
    docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return one row per document: `doc_id, log_weight`, its sampling rank `place`, and `kept` for the top `k`.

    The target set is the documents with `quality` 1 in `labels`. `k` defaults to the number of documents
    above the weight threshold that best separates labels 1 and 0, or to all documents if either class
    is missing. Null labels are ignored and conflicting labels resolve to 0. A text with no tokens has
    a null weight and is never sampled. Duplicate rows get consecutive ranks.
    """
    _, ranked = _importance_resample(docs, labels, k, seed)
    return ranked.select("key.doc_id", "log_weight", "place", "kept")


def select_quality_documents(
    docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the documents kept by `classify_quality` and their duplicates, with all columns.

    Weights are recomputed during the scan and filtered by the lowest sampled priority to avoid shuffling text.
    """
    log_weight, ranked = _importance_resample(docs, labels, k, seed)
    min_priority = ranked.filter("kept").agg(F.min("priority")).first()[0]
    return docs.filter(log_weight + _gumbel_noise(seed, row_key()) >= min_priority)


def log_importance_weight(raw: DataFrame, target: DataFrame) -> Column:
    """Fit n-gram models on all of `raw` and `target`, and return the log importance weight of the `text` column."""
    raw_counts = _count_ngrams(raw)
    target_counts = _count_ngrams(target)
    scaled_counts = (
        target_counts * (raw_counts.sum() / target_counts.sum())
        if target_counts.any()
        else raw_counts
    )
    ratios = (scaled_counts + _SMOOTHING_COUNT) / (raw_counts + _SMOOTHING_COUNT)
    log_ratios = raw.sparkSession.sparkContext.broadcast(np.log(ratios))

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        buckets, offsets = _hash_ngrams(texts)
        n_tokens = np.diff(offsets)
        text_indices = np.repeat(np.arange(len(texts)), n_tokens)
        totals = np.bincount(
            text_indices, log_ratios.value[buckets].sum(axis=0), len(texts)
        )
        return pa.array(
            totals * PASSAGE_TOKENS / np.maximum(n_tokens, 1), mask=n_tokens == 0
        )

    return apply_text_udf(raw.sparkSession, compute_log_weights, "double")


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Rank `key, log_weight` rows for weighted sampling without replacement, adding `priority`, `place` and `kept`."""
    perturbed = weights.withColumn(
        "priority", F.col("log_weight") + _gumbel_noise(seed, F.col("key"))
    )
    ranked = add_global_row_number(
        perturbed, [F.desc_nulls_last("priority"), "key"], "place"
    )
    return ranked.withColumn("kept", (F.col("place") <= k) & F.isnotnull("log_weight"))


def _gumbel_noise(seed: int, key: Column) -> Column:
    return -F.log(-F.log(deterministic_uniform(seed, key)))


def _importance_resample(
    docs: DataFrame, labels: DataFrame, k: int | None, seed: int
) -> tuple[Column, DataFrame]:
    """Return the log weight expression and the documents ranked by `gumbel_top_k`."""
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    labels, n_labels = stage_counted(
        valid_labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("is_good"))
    )
    target = look_up(
        docs.select("doc_id", "text"),
        labels.filter("is_good"),
        n_labels,
        ["doc_id"],
        "left_semi",
    )
    log_weight = log_importance_weight(docs, target)
    weights = stage(docs.select(row_key().alias("key"), log_weight.alias("log_weight")))
    if k is None:
        labelled = look_up(
            weights.select("key.doc_id", "log_weight"), labels, n_labels, ["doc_id"]
        )
        k = weights.filter(
            F.col("log_weight") >= _find_weight_threshold(labelled)
        ).count()
    return log_weight, gumbel_top_k(weights, k, seed)


def _find_weight_threshold(labelled: DataFrame) -> float:
    """Return the log weight threshold with the fewest misclassifications, at the midpoint of the widest such gap.

    The collected histogram has at most a few thousand rows because log weights are bounded.
    """
    margin = F.sum(F.when(F.col("is_good"), 1).otherwise(-1))
    histogram = labelled.dropna().groupBy(F.floor("log_weight")).agg(margin).collect()
    bins, margins = np.array(sorted(histogram), np.int64).reshape(-1, 2).T
    error_deltas = np.cumsum(margins)[:-1]
    if error_deltas.min(initial=0) == 0:
        return -np.inf
    best_split = np.lexsort([-np.diff(bins), error_deltas])[0]
    return float(bins[best_split] + 1 + bins[best_split + 1]) / 2


def _count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task pre-aggregates before the shuffle."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(_N_BUCKETS, np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(
                _hash_ngrams(batch.column(0))[0].ravel(), minlength=_N_BUCKETS
            )
        yield make_record_batch(np.flatnonzero(counts), counts[counts > 0])

    partial_counts = map_batches(
        docs.select(sanitize_utf8().alias("text")),
        count_partition,
        "bucket long, n long",
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    return np.bincount(buckets.to_numpy(), totals.to_numpy(), _N_BUCKETS)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram and bigram ending at each token, and per-text token offsets.

    Tokens are case-sensitive runs of alphanumerics or runs of punctuation. A token that repeats either
    of the previous two is replaced by a sentinel, so repetitive text has similar features regardless
    of which word is repeated.
    """
    data, text_offsets = flatten_bytes(texts)
    is_word = is_alphanumeric(data) | (data >= 0x80)
    starts, lengths = find_runs(is_word.view(np.uint8) + ~is_space(data), text_offsets)
    tokens = SpanReader(data).hashes(starts, lengths)
    offsets = np.searchsorted(starts, text_offsets)
    positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    repeat_masks = [
        (tokens == np.roll(tokens, lag)) & (positions >= lag) for lag in (1, 2)
    ]
    tokens[repeat_masks[0] | repeat_masks[1]] = _ECHO_TOKEN
    prev_tokens = np.where(positions > 0, np.roll(tokens, 1), np.uint64(_START_TOKEN))
    return (
        np.stack([tokens, splitmix64(prev_tokens * 3 + tokens)]) >> (64 - _BUCKET_BITS)
    ).view(np.int64), offsets
