"""Winnowing: reduce texts to short anchor sequences that preserve repeated substrings.

Each window of `length` bytes selects an anchor (minimizer): the position, among its first `reach`,
whose next eight bytes have the lowest hash. The anchor's `symbol` is a hash of the `span` bytes
starting there, which lie inside the window. Identical windows therefore always produce the same
symbol, while adjacent windows usually share an anchor, giving about 2 / `reach` anchors per byte.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from duewise.llm.batches import (
    SpanReader,
    flatten_bytes,
    make_list_array,
    is_run_start,
    make_struct_array,
)

# The windows that select the anchor at `start` cover the byte range [`first`, `last`).
ANCHORS_SCHEMA = (
    "anchors array<struct<symbol: long, start: int, first: int, last: int>>"
)

GAP_BITS = 8

_WINDOW_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Windows:
    """Selects anchors using sliding windows of `length` bytes (at least 16)."""

    length: int

    def __post_init__(self):
        if self.length < 16:
            raise ValueError("Repeats must be at least 16 bytes long")

    @property
    def reach(self) -> int:
        """Number of candidate positions per window, which is also the maximum gap between anchors."""
        return min(self.length // 2, (1 << GAP_BITS) - 1)

    @property
    def span(self) -> int:
        """Number of bytes hashed into each symbol. Exceeds `reach`, so consecutive symbols overlap."""
        return self.length - self.reach + 1

    def anchors(self, texts: pa.Array) -> pa.Array:
        """Return the ordered anchors of each text. Texts shorter than one window have no anchors."""
        data, offsets = flatten_bytes(texts)
        reader = SpanReader(data)
        n_windows = max(len(data) - self.length + 1, 0)
        first, start = self._choose(reader, n_windows)
        text_idx = np.searchsorted(offsets, start, "right") - 1
        last = np.minimum(
            np.append(first, n_windows)[1:] + self.length - 1, offsets[text_idx + 1]
        )
        first = np.maximum(first, offsets[text_idx])

        is_valid = last - first >= self.length
        positions = {"start": start, "first": first, "last": last}
        anchors = make_struct_array(
            symbol=reader.window_hashes(start[is_valid], self.span).view(np.int64),
            **{
                name: (pos - offsets[text_idx])[is_valid].astype(np.int32)
                for name, pos in positions.items()
            },
        )
        return make_list_array(
            anchors, np.searchsorted(text_idx[is_valid], np.arange(len(offsets)))
        )

    def _choose(self, reader: SpanReader, n_windows: int) -> np.ndarray:
        """Return the first window that selects each anchor and the anchor's position, ignoring text boundaries."""
        batch_results = [np.empty((2, 0), np.int64)]
        for offset in range(0, n_windows, _WINDOW_BATCH_SIZE):
            words = reader.words[
                offset : min(offset + _WINDOW_BATCH_SIZE, n_windows) + self.reach - 1
            ]
            minima = words * np.uint64(0x9E3779B97F4A7C15) >> 32 << 32 | np.arange(
                len(words), dtype=np.uint64
            )
            width = 1
            while width < self.reach:
                step = min(width, self.reach - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            run_starts = np.flatnonzero(is_run_start(minima))
            batch_results.append(
                offset + np.stack([run_starts, minima[run_starts].astype(np.uint32)])
            )
        selected = np.concatenate(batch_results, axis=1)
        return selected[:, is_run_start(selected[1])]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, already sorted by start. Return each group's first index and end offset."""
    running_max_end = np.maximum.accumulate(ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > running_max_end[:-1]
    return np.flatnonzero(is_first), running_max_end[np.roll(is_first, -1)]
