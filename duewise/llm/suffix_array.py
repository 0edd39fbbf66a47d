"""Generalized suffix array construction on Spark using the difference-cover algorithm (DC3).

1. Sort the symbol triples at the sampled positions (those not divisible by 3) and replace each
   with its rank.
2. Recurse on the reduced strings, which are a third shorter, to rank the sampled suffixes.
3. Merge in the remaining suffixes: any two suffixes both reach sampled positions at the same offset
   of at most two, so comparing them takes at most two symbols and one rank.

Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction" (2006). As in Kulla and
Sanders, "Scalable parallel suffix array construction" (2007), every sort is a sample sort: records
are shuffled into buckets of roughly equal size, and a rank combines the bucket number with the rank within
that bucket. Tied records are salted across several tasks, so repetitive text doesn't create a hot key.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duewise.llm.batches import (
    Batches,
    make_binary_array,
    flatten_bytes,
    make_list_array,
    map_batches,
    map_groups,
    make_record_batch,
    splitmix64,
    is_run_start,
)
from duewise.workspace import release_staged, stage

DEFAULT_BUCKET_SIZE = 1 << 17

# These cap the sample collected to the driver at 260 MB and the broadcast splitters at 17 MB.
_MAX_BUCKETS = 1 << 18
_SAMPLES_PER_BUCKET = 16

_STRING, _POSITION, _KEYS = 0, 1, 2


class _SortSpec(NamedTuple):
    """Defines how to build and rank sort records: rows of `width` integers starting with a string id and position."""

    width: int
    records: Callable[..., np.ndarray]
    local_ranks: Callable[[np.ndarray], np.ndarray]


def build_suffix_array(
    strings: DataFrame,
    n_symbols: int,
    depth: int,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Sort all suffixes by at least their first `depth` symbols and return them as staged, consecutive blocks.

    `strings` has a unique long id `string`, its `symbols` (positive longs) and `tags`, one per suffix, which
    are passed through to the output. It holds about `n_symbols` symbols and is read several times. Each
    output row has a `block` number and the arrays `string`, `position` and `tag` in suffix order.
    """

    def sort_bucket(group: pa.Table) -> pa.RecordBatch:
        records = _deserialize_records(group, _SUFFIX_SORT.width)
        records = records[np.argsort(_SUFFIX_SORT.local_ranks(records))]
        columns = (
            make_list_array(records[:, column], [0, len(records)])
            for column in (_STRING, _POSITION, -1)
        )
        return make_record_batch(group["target"].to_numpy()[:1], *columns)

    ranked = _with_sample_ranks(
        strings.select("string", "symbols", "tags"), n_symbols, depth, bucket_size
    )
    schema = "block long, string array<long>, position array<long>, tag array<long>"
    buckets = _range_partition_records(ranked, n_symbols, _SUFFIX_SORT, bucket_size)
    blocks = stage(map_groups(buckets, "target", sort_bucket, schema))
    release_staged(ranked)
    return blocks


def _with_sample_ranks(
    strings: DataFrame, n_symbols: int, depth: int, bucket_size: int
) -> DataFrame:
    """Add the `ranks` of the sampled suffixes, in `_sample_positions` order."""
    n_sampled = 2 * n_symbols // 3
    reduced = _rank_records(
        strings.select("string", "symbols"), n_sampled, _TRIPLE_SORT, bucket_size
    )
    intermediates = ()
    if depth > 3:
        staged_reduced = stage(reduced)
        ranked_reduced = _with_sample_ranks(
            staged_reduced, n_sampled, -(-depth // 3), bucket_size
        )
        reduced = _rank_records(ranked_reduced, n_sampled, _SUFFIX_SORT, bucket_size)
        intermediates = (staged_reduced, ranked_reduced)
    ranked = stage(strings.join(reduced.toDF("string", "ranks"), "string"))
    release_staged(*intermediates)
    return ranked


def _sample_positions(length: int) -> np.ndarray:
    """Return the sampled positions in reduced-string order: 1, 4, 7, ..., one past the end, 2, 5, 8, ..."""
    return np.concatenate([np.arange(1, length, 3), [length], np.arange(2, length, 3)])


def _build_triple_records(string: int, symbols: np.ndarray) -> np.ndarray:
    padded = np.pad(symbols, (0, 3))
    positions = _sample_positions(len(symbols))
    triple = (padded[positions + offset] for offset in range(3))
    return np.column_stack(
        [np.full(len(positions), string), np.arange(len(positions)), *triple]
    )


def _rank_triples(records: np.ndarray) -> np.ndarray:
    order = np.lexsort(records[:, _KEYS:].T[::-1])
    is_new = np.logical_or.reduce(
        [is_run_start(symbols[order]) for symbols in records[:, _KEYS:].T]
    )
    ranks = np.empty(len(records), np.int64)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _build_suffix_records(
    string: int, symbols: np.ndarray, ranks: np.ndarray, tags: np.ndarray | int = 0
) -> np.ndarray:
    """Build a record per suffix: first two symbols, ranks at the first three positions (0 if not sampled), and tag."""
    n = len(symbols)
    rank_at = np.zeros(n + 2, np.int64)
    rank_at[_sample_positions(n)] = ranks
    rank_at[n] = 0
    columns = (
        string,
        np.arange(n),
        symbols,
        np.append(symbols, 0)[1:],
        rank_at[:n],
        rank_at[1:-1],
        rank_at[2:],
        tags,
    )
    return np.column_stack(np.broadcast_arrays(*columns))


def _merge_suffixes(records: np.ndarray) -> np.ndarray:
    """Rank suffixes by counting the smaller suffixes in each residue class, merging the classes pairwise."""
    residues = records[:, _POSITION] % 3
    tie_breakers = _hash_record_positions(records)
    symbols = records[:, _KEYS : _KEYS + 2].T
    sample_ranks = records[:, _KEYS + 2 : _KEYS + 5].T
    ranks = np.zeros(len(records), np.int64)
    for left_residue, right_residue, offset in ((0, 1, 1), (1, 2, 0), (2, 0, 2)):
        indices = np.flatnonzero(
            (residues == left_residue) | (residues == right_residue)
        )
        sort_keys = [*symbols[:offset], sample_ranks[offset], tie_breakers]
        merged = indices[np.lexsort([key[indices] for key in reversed(sort_keys)])]
        is_left = residues[merged] == left_residue
        ranks[merged] += np.where(is_left, np.arange(len(merged)), np.cumsum(is_left))
    return ranks


_TRIPLE_SORT = _SortSpec(5, _build_triple_records, _rank_triples)
_SUFFIX_SORT = _SortSpec(8, _build_suffix_records, _merge_suffixes)


def _rank_records(
    strings: DataFrame, n_records: int, sort_spec: _SortSpec, bucket_size: int
) -> DataFrame:
    """Rank the records of all strings globally and return the ranks for each `string` as its `symbols`."""

    def rank_bucket(group: pa.Table) -> pa.RecordBatch:
        records = _deserialize_records(group, sort_spec.width)
        bucket = group["target"][0].as_py() // _MAX_BUCKETS
        ranks = (bucket << 32) + sort_spec.local_ranks(records) + 1
        return _serialize_records(
            records[:, _STRING], np.column_stack([records[:, _POSITION], ranks])
        )

    def rebuild_string(group: pa.Table) -> pa.RecordBatch:
        positions, ranks = _deserialize_records(group, 2).T
        ranks_by_position = np.empty(len(ranks), np.int64)
        ranks_by_position[positions] = ranks
        return make_record_batch(
            group["target"].to_numpy()[:1],
            make_list_array(ranks_by_position, [0, len(ranks)]),
        )

    buckets = _range_partition_records(strings, n_records, sort_spec, bucket_size)
    ranks = map_groups(buckets, "target", rank_bucket, "target long, records binary")
    return map_groups(
        ranks, "target", rebuild_string, "string long, symbols array<long>"
    )


def _range_partition_records(
    strings: DataFrame, n_records: int, sort_spec: _SortSpec, bucket_size: int
) -> DataFrame:
    """Assign each record to the bucket between two splitters, or to an equality bucket if it equals a splitter.

    An equality bucket contains only ties, so it can be salted with one salt value per matching splitter.
    """
    splitters = strings.sparkSession.sparkContext.broadcast(
        _sample_splitters(strings, n_records, sort_spec, bucket_size)
    )

    def assign_buckets(batches: Batches) -> Batches:
        for records in _read_records(
            batches, sort_spec, max(bucket_size, len(splitters.value))
        ):
            ranks = sort_spec.local_ranks(np.concatenate([records, splitters.value]))
            record_ranks = ranks[: len(records)]
            splitter_ranks = np.sort(ranks[len(records) :])
            lower = np.searchsorted(splitter_ranks, record_ranks, "left")
            upper = np.searchsorted(splitter_ranks, record_ranks, "right")
            salts = _hash_record_positions(records) % np.maximum(upper - lower, 1)
            yield _serialize_records((lower + upper) * _MAX_BUCKETS + salts, records)

    return map_batches(strings, assign_buckets, "target long, records binary")


def _sample_splitters(
    strings: DataFrame, n_records: int, sort_spec: _SortSpec, bucket_size: int
) -> np.ndarray:
    """Sample splitter records for evenly sized buckets. Sampling affects bucket balance, not the sort order."""
    n_buckets = min(-(-n_records // bucket_size), _MAX_BUCKETS)
    if n_buckets <= 1:
        return np.empty((0, sort_spec.width), np.int64)
    sample_modulus = max(1, n_records // (n_buckets * _SAMPLES_PER_BUCKET))

    def sample_records(batches: Batches) -> Batches:
        for records in _read_records(batches, sort_spec, bucket_size):
            sampled = records[_hash_record_positions(records) % sample_modulus == 0]
            yield _serialize_records(np.zeros(len(sampled), np.int64), sampled)

    sample = _deserialize_records(
        map_batches(strings, sample_records, "target long, records binary").toArrow(),
        sort_spec.width,
    )
    return sample[
        np.argsort(sort_spec.local_ranks(sample))[
            _SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET
        ]
    ]


def _read_records(
    batches: Batches, sort_spec: _SortSpec, min_records: int
) -> Iterator[np.ndarray]:
    """Yield the sort records for a partition's strings in chunks of at least `min_records`, except for the last."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for row in range(batch.num_rows):
            arrays = {
                name: batch[name][row].values.to_numpy()
                for name in batch.schema.names[1:]
            }
            buffer.append(sort_spec.records(batch["string"][row].as_py(), **arrays))
            n_buffered += len(buffer[-1])
            if n_buffered >= min_records:
                yield np.concatenate(buffer)
                buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _hash_record_positions(records: np.ndarray) -> np.ndarray:
    string, position = records[:, :_KEYS].view(np.uint64).T
    return splitmix64(splitmix64(string) + position + 1).view(np.int64)


def _serialize_records(targets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one binary row per target, which Spark shuffles far faster than one row per record."""
    order = np.argsort(targets, kind="stable")
    run_starts = np.flatnonzero(is_run_start(targets[order]))
    offsets = np.append(run_starts, len(order)) * records.shape[1] * records.itemsize
    return make_record_batch(
        targets[order[run_starts]],
        make_binary_array(records[order].ravel().view(np.uint8), offsets),
    )


def _deserialize_records(table: pa.Table, width: int) -> np.ndarray:
    return (
        flatten_bytes(table["records"].combine_chunks())[0]
        .view(np.int64)
        .reshape(-1, width)
    )
