"""Word shingling and min-max hash signatures for locality-sensitive hashing (LSH).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two unbiased signature values per
hash evaluation, and since they are negatively correlated, their mean has lower variance than
that of two independent minima (Ji, Li, Yan, Tian and Zhang, "Min-max hash for Jaccard similarity", 2013).
"""

import math

import numpy as np
import pyarrow as pa

from duewise.llm.batches import (
    SpanReader,
    find_runs,
    flatten_bytes,
    is_space,
    is_in_ascii_range,
    splitmix64,
    is_run_start,
)

# Rows per band are chosen so that two sets at the similarity threshold match in about this fraction of bands.
_TARGET_BAND_MATCH_RATE = 0.3
_MAX_BAND_ROWS = 16
_SHINGLE_BATCH_SIZE = 1024


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `shingle_size` words.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_size`
    words produces a single shingle containing all of them, and a text with no words produces an empty set.
    """
    data, offsets = flatten_bytes(texts)
    starts, lengths = find_runs(~is_space(data), offsets)
    lowercased = data + is_in_ascii_range(data, "A", "Z") * np.uint8(0x20)
    word_hashes = np.pad(
        SpanReader(lowercased).hashes(starts, lengths), (0, shingle_size)
    )
    word_offsets = np.searchsorted(starts, offsets)
    remaining_words = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
        len(starts)
    )

    shingles = np.zeros(len(starts), np.uint64)
    for i in range(shingle_size):
        shingles = splitmix64(
            shingles + word_hashes[i : i + len(starts)] * (remaining_words > i)
        )
    shingle_sets = []
    for start, end in zip(
        word_offsets[:-1].tolist(), word_offsets[1:].tolist(), strict=True
    ):
        sorted_shingles = np.sort(
            shingles[start : max(end - shingle_size + 1, min(start + 1, end))]
        )
        shingle_sets.append(sorted_shingles[is_run_start(sorted_shingles)])
    return shingle_sets


class MinMaxHasher:
    """Computes signatures with enough LSH bands to keep the false negative rate at `threshold` below `miss_rate`."""

    def __init__(self, threshold: float, miss_rate: float, seed: int = 0):
        band_sizes = [
            size
            for size in range(1, _MAX_BAND_ROWS + 1)
            if threshold**size >= _TARGET_BAND_MATCH_RATE
        ]
        self.band_rows = max(band_sizes, default=1)
        band_miss_prob = max(1 - threshold**self.band_rows, miss_rate)
        self.n_bands = 2 * math.ceil(math.log(miss_rate, band_miss_prob) / 2)
        n_permutations = self.n_bands * self.band_rows // 2
        factors, self._shifts = np.random.default_rng(seed).integers(
            0, 1 << 32, (2, n_permutations), np.uint32
        )
        self._factors = factors | 1

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return all minima followed by all maxima, so no band contains both values from the same permutation."""
        minima = np.full_like(self._factors, 0xFFFFFFFF)
        maxima = np.zeros_like(self._factors)
        for offset in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                shingles[offset : offset + _SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                * self._factors
            )
            permuted += self._shifts
            minima = np.minimum(minima, permuted.min(axis=0))
            maxima = np.maximum(maxima, permuted.max(axis=0))
        return np.concatenate([minima, maxima])

    def band_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket keys of each shingle set by hashing each band's index and values."""
        bands = np.array([self.signature(s) for s in shingle_sets]).reshape(
            len(shingle_sets), self.n_bands, -1
        )
        keys = splitmix64(np.arange(self.n_bands, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = splitmix64(keys + bands[:, :, row])
        return keys.view(np.int64)
