"""Bin packing from a histogram of item lengths.

Items of equal length are interchangeable, so the plan operates on groups (lots) of identical bins.
Plan size and running time depend only on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from typing import NamedTuple

import numpy as np


class Lot(NamedTuple):
    """A group of `n_bins` identical bins, each with free capacity `gap` and `contents` as (length, count) pairs."""

    gap: int
    n_bins: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, items_per_bin: int, n_bins: int) -> "Lot":
        """Return a new lot of `n_bins` of these bins, each with `items_per_bin` more items of size `length`."""
        return Lot(
            self.gap - length * items_per_bin,
            n_bins,
            (*self.contents, (length, items_per_bin)),
        )


def plan_bins(histogram: dict[int, int], capacity: int) -> list[Lot]:
    """Pair the items larger than a third of the capacity, then pack the rest using best-fit decreasing."""
    large_items = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    lots = sorted(_pair_large_pieces(large_items, capacity))
    for length in sorted(histogram.keys() - large_items.keys(), reverse=True):
        _pack_best_fit(lots, length, histogram[length], capacity)
    return lots


def _pair_large_pieces(histogram: dict[int, int], capacity: int) -> list[Lot]:
    """Greedily pair the longest remaining item with the longest one that fits, producing a maximum matching."""
    remaining = dict(histogram)
    lengths = sorted(histogram)
    lots = []
    while lengths:
        longest = lengths[-1]
        n_candidates = bisect_right(
            lengths, capacity - longest, hi=len(lengths) - (remaining[longest] == 1)
        )
        bin_items = [longest, lengths[n_candidates - 1]] if n_candidates else [longest]
        lot = Lot(
            capacity,
            min(remaining[length] // bin_items.count(length) for length in bin_items),
        )
        for length in bin_items:
            lot = lot.adding(length, 1, lot.n_bins)
            remaining[length] -= lot.n_bins
            if not remaining[length]:
                lengths.remove(length)
        lots.append(lot)
    return lots


def _pack_best_fit(lots: list[Lot], length: int, n_items: int, capacity: int) -> None:
    """Pack items into `lots` in place using best fit. A chosen bin remains the best fit until no more items fit."""
    while n_items:
        best_fit_idx = bisect_left(lots, (length,))
        is_new = best_fit_idx == len(lots)
        lot = Lot(capacity, n_items) if is_new else lots.pop(best_fit_idx)
        items_per_bin = min(lot.gap // length, n_items)
        n_bins = min(lot.n_bins, n_items // items_per_bin)
        insort(lots, lot.adding(length, items_per_bin, n_bins))
        if n_bins < lot.n_bins and not is_new:
            insort(lots, lot._replace(n_bins=lot.n_bins - n_bins))
        n_items -= items_per_bin * n_bins


class BinAssigner:
    """Assigns an item to a bin and offset based on its global rank by length."""

    def __init__(self, lots: list[Lot]):
        blocks, first_bin = [], 0
        for lot in lots:
            offset = 0
            for length, items_per_bin in lot.contents:
                blocks.append(
                    (
                        length,
                        first_bin,
                        offset,
                        items_per_bin,
                        items_per_bin * lot.n_bins,
                    )
                )
                offset += length * items_per_bin
            first_bin += lot.n_bins
        columns = np.array(sorted(blocks), np.int64).reshape(-1, 5).T
        self._length, self._first_bin, self._offset, self._copies, n_slots = columns
        self._first_place = np.cumsum(n_slots) - n_slots

    def seats(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bin index and offset within the bin for each rank. All three are zero-based."""
        block_idx = np.searchsorted(self._first_place, ranks, "right") - 1
        bin_idx, slot_idx = np.divmod(
            ranks - self._first_place[block_idx], self._copies[block_idx]
        )
        return (
            self._first_bin[block_idx] + bin_idx,
            self._offset[block_idx] + slot_idx * self._length[block_idx],
        )
