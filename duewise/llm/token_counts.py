"""Exact token counting without shuffling pre-tokens.

A text's token count is the sum of its pre-tokens' token counts. Frequent pre-tokens are looked up
in a fixed-size broadcast hash table; the rest are encoded through each worker's cache. The
table is built from a sample, which affects only performance, never the result.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewise.llm.batches import (
    Batches,
    SpanReader,
    counts_to_offsets,
    flatten_bytes,
    map_batches,
    map_texts,
    make_record_batch,
    splitmix64,
    slice_batches,
    sanitize_utf8,
)
from duewise.llm.pretokens import Encoder, SharedEncoder

_SAMPLING_TASKS = 8
_ENTRIES_PER_TASK = 50_000
_SLOT_BITS = 19
_MAX_KEY_BYTES = 15


class TokenLengthTable:
    """A 9 MB direct-mapped hash table of token counts for short pre-tokens. Stores full keys, so hits are exact."""

    def __init__(self, pretokens: pa.Array, n_tokens: np.ndarray):
        """Build the table, keeping the first pre-token on a slot collision."""
        data, offsets = flatten_bytes(pretokens)
        slots, heads, tails = self._keys(data, offsets)
        occupied_slots, first_indices = np.unique(slots, return_index=True)
        self._heads, self._tails = np.zeros((2, 1 << _SLOT_BITS), np.uint64)
        self._n_tokens = np.zeros(1 << _SLOT_BITS, np.uint8)
        self._heads[occupied_slots], self._tails[occupied_slots] = (
            heads[first_indices],
            tails[first_indices],
        )
        self._n_tokens[occupied_slots] = n_tokens[first_indices]

    def look_up(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token, or -1 on a miss."""
        slots, heads, tails = self._keys(data, offsets)
        is_hit = (self._heads[slots] == heads) & (self._tails[slots] == tails)
        return np.where(is_hit, self._n_tokens[slots], np.int64(-1))

    @staticmethod
    def _keys(
        data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute slots and keys (15 text bytes, 1 length byte). Longer pre-tokens get a length that never matches."""
        reader = SpanReader(data)
        starts = offsets[:-1]
        lengths = np.minimum(np.diff(offsets), _MAX_KEY_BYTES + 1)
        heads = reader.heads(starts, lengths)
        tails = reader.heads(starts + 8, lengths - 8) << 8 | lengths.astype(np.uint64)
        slots = splitmix64(heads + tails * np.uint64(0x9E3779B97F4A7C15)) >> (
            64 - _SLOT_BITS
        )
        return slots.view(np.int64), heads, tails


def count_tokens(
    docs: DataFrame, tokenizer_file: str, sample_docs: int = 10_000
) -> DataFrame:
    """Return `doc_id, n_bytes, n_tokens` for each document, including duplicates. Null and empty texts count as 0.

    Counts match `tokenizers` (for a .json file) or `sentencepiece` (.model) on the full text, with no
    added special tokens, truncation or padding. About `sample_docs` documents are sampled first to choose the
    pre-tokens for the broadcast table.
    """
    spark = docs.sparkSession
    shared_encoder = SharedEncoder(spark, tokenizer_file)
    length_table = spark.sparkContext.broadcast(
        build_length_table(docs, shared_encoder, sample_docs)
    )

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        encoder = shared_encoder.get()
        pretokens, offsets = encoder.cut(texts)
        n_tokens = length_table.value.look_up(*flatten_bytes(pretokens))
        misses = np.flatnonzero(n_tokens < 0)
        n_tokens[misses] = _encoded_lengths(encoder, pretokens.take(misses))
        return [
            np.diff(flatten_bytes(texts)[1]),
            np.diff(counts_to_offsets(n_tokens)[offsets]),
        ]

    return map_texts(docs, ["doc_id"], count_batch, "n_bytes long, n_tokens long")


def build_length_table(
    docs: DataFrame, shared_encoder: SharedEncoder, sample_docs: int
) -> TokenLengthTable:
    """Build the table from a sample's most frequent pre-tokens, using a fixed number of tasks with capped output."""

    def find_top_pretokens(batches: Batches) -> Batches:
        encoder = shared_encoder.get()
        frequencies = Counter()
        for batch in slice_batches(batches):
            candidates, _ = encoder.cut(batch.column(0))
            values, counts = (
                candidates.filter(
                    np.diff(flatten_bytes(candidates)[1]) <= _MAX_KEY_BYTES
                )
                .value_counts()
                .flatten()
            )
            frequencies.update(
                dict(
                    zip(
                        values.to_numpy(zero_copy_only=False),
                        counts.to_numpy().tolist(),
                        strict=True,
                    )
                )
            )
            if len(frequencies) > 4 * _ENTRIES_PER_TASK:
                frequencies = Counter(dict(frequencies.most_common(_ENTRIES_PER_TASK)))
        top_counts = dict(frequencies.most_common(_ENTRIES_PER_TASK))
        pretokens = pa.array(top_counts.keys(), pa.binary())
        yield make_record_batch(
            pretokens,
            pa.array(top_counts.values(), pa.int64()),
            _encoded_lengths(encoder, pretokens),
        )

    sample = docs.sample(fraction=min(1.0, sample_docs / max(docs.count(), 1)), seed=0)
    texts = sample.repartition(_SAMPLING_TASKS, F.xxhash64("doc_id", "text")).select(
        sanitize_utf8().alias("text")
    )
    partial_counts = map_batches(
        texts, find_top_pretokens, "pretoken binary, n_seen long, n_tokens long"
    ).toArrow()
    ranked = partial_counts.sort_by([("n_seen", "descending")])
    return TokenLengthTable(
        ranked["pretoken"].combine_chunks(), ranked["n_tokens"].to_numpy()
    )


def _encoded_lengths(encoder: Encoder, pretokens: pa.Array) -> np.ndarray:
    _, offsets = flatten_bytes(encoder.encode_pretokens(pretokens))
    return np.diff(offsets) // 4
