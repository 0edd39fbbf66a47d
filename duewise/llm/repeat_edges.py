"""Exact duplicate check for windows the suffix array leaves open (unresolved), mostly at repeat boundaries.

Identical windows select the same symbol, so an open window only needs to be compared with the windows
around other anchors with that symbol. Those few hundred bytes per anchor are extracted and shuffled by symbol.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewise.llm.anchors import Windows, merge_spans
from duewise.llm.batches import (
    Batches,
    SpanReader,
    flatten_bytes,
    map_batches,
    make_record_batch,
    slice_batches,
    expand_ranges,
)
from duewise.llm.corpus import look_up
from duewise.workspace import stage, stage_counted

_ANCHORS_PER_SALT_BUCKET = 2_000


def check_open_anchors(
    anchors: DataFrame, keys: DataFrame, texts: DataFrame, windows: Windows
) -> DataFrame:
    """Return spans `doc, start, end` covering every repeated window of an open anchor, and only repeated windows.

    `keys` maps `doc` to `key`, and `texts` maps `key` to `text`. Frequent symbols are salted across
    tasks. Each task finds local duplicates and emits one row per distinct window for a global comparison.
    """
    n_salts = (
        F.ceil(F.count("*") / _ANCHORS_PER_SALT_BUCKET).cast("int").alias("n_lanes")
    )
    symbols = anchors.groupBy("symbol").agg(F.max("is_open").alias("has_open"), n_salts)
    open_symbols, n_open = stage_counted(symbols.filter("has_open").drop("has_open"))
    candidates = look_up(
        anchors, open_symbols, n_open, ["symbol"], spread_by="doc"
    ).groupBy("doc")
    candidates = candidates.agg(
        F.collect_list(F.struct("symbol", "n_lanes", "first", "last", "is_open")).alias(
            "wanted"
        )
    )

    candidate_texts = (
        candidates.join(keys, "doc").join(texts, "key").select("doc", "wanted", "text")
    )
    excerpts = map_batches(
        candidate_texts,
        _extract_excerpts,
        "symbol long, n_lanes int, doc long, first int, excerpt binary",
    )
    salt = F.pmod(F.hash("doc", "first"), F.col("n_lanes"))
    by_symbol = excerpts.repartition("symbol", salt).sortWithinPartitions("symbol")
    schema = "doc long, start int, end int, symbol long, window long"
    local_results = stage(
        map_batches(
            by_symbol, lambda batches: _compare_windows(batches, windows.length), schema
        )
    )

    n_occurrences = F.count("*").over(Window.partitionBy("symbol", "window"))
    global_matches = (
        local_results.filter(F.isnotnull("window"))
        .withColumn("n_seen", n_occurrences)
        .filter("n_seen > 1")
    )
    return (
        local_results.filter(F.isnull("window"))
        .union(global_matches.drop("n_seen"))
        .select("doc", "start", "end")
    )


def _extract_excerpts(batches: Batches) -> Batches:
    """Extract each candidate anchor's window bytes. Covered anchors are only match targets, so deduplicate them."""
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        row_indices = batch["wanted"].value_parent_indices().to_numpy()
        symbol, n_salts, first, last, is_open = map(
            np.asarray, batch["wanted"].flatten().flatten()
        )
        content, doc_offsets = data.tobytes(), offsets[row_indices]
        excerpts = pa.array(
            [
                content[a:b]
                for a, b in zip(doc_offsets + first, doc_offsets + last, strict=True)
            ],
            pa.binary(),
        )
        dedup_keys = np.where(
            is_open,
            -1 - np.arange(len(row_indices)),
            excerpts.dictionary_encode().indices,
        )
        _, unique_indices = np.unique(dedup_keys, return_index=True)
        yield make_record_batch(
            symbol, n_salts, batch["doc"].take(row_indices), first, excerpts
        ).take(unique_indices)


def _compare_windows(batches: Batches, length: int) -> Batches:
    """Yield spans of windows repeated within a slice, then distinct `window` hashes of symbols that may span slices."""
    for batch in slice_batches(batches):
        symbol, n_salts, doc, first = (
            column.to_numpy() for column in batch.columns[:-1]
        )
        data, offsets = flatten_bytes(batch["excerpt"])
        n_windows = np.diff(offsets) - length + 1
        row_indices = np.repeat(np.arange(len(doc)), n_windows)
        start = expand_ranges(first, n_windows).astype(np.int32)
        hashes = (
            SpanReader(data)
            .window_hashes(expand_ranges(offsets[:-1], n_windows), length)
            .view(np.int64)
        )
        _, unique_indices, inverse, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )

        duplicates = np.flatnonzero(counts[inverse] > 1)
        positions = (row_indices[duplicates] << 32) + start[duplicates]
        first_indices, ends = merge_spans(positions, positions + length)
        duplicates = duplicates[first_indices]
        nulls = pa.nulls(len(first_indices), pa.int64())
        yield make_record_batch(
            doc[row_indices[duplicates]],
            start[duplicates],
            ends.astype(np.int32),
            nulls,
            nulls,
        )

        may_span_slices = (n_salts > 1) | (symbol == symbol[0]) | (symbol == symbol[-1])
        pending = unique_indices[may_span_slices[row_indices[unique_indices]]]
        yield make_record_batch(
            doc[row_indices[pending]],
            start[pending],
            start[pending] + length,
            symbol[row_indices[pending]],
            hashes[pending],
        )
