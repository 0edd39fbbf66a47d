"""Exact substring deduplication: use a suffix array to remove every passage that repeats in a corpus.

The suffix array is built over anchors (see `anchors`) rather than bytes, which makes it about fifty times
smaller. Anchors with a unique symbol are excluded because they cannot be part of a repeat.

1. Sort all suffixes of the remaining anchors with the difference-cover algorithm.
2. Compare adjacent suffixes. A common prefix spanning at least one window of bytes is a repeat.
3. A repeat may extend a few bytes beyond its outermost anchors. `repeat_edges` checks every window
   that could repeat and isn't covered yet, which makes the result byte-exact.

Passages are compared by their 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewise.llm.anchors import ANCHORS_SCHEMA, GAP_BITS, Windows, merge_spans
from duewise.llm.batches import (
    Batches,
    SpanReader,
    make_binary_array,
    counts_to_offsets,
    flatten_bytes,
    make_list_array,
    map_batches,
    map_groups,
    map_texts,
    make_record_batch,
    slice_batches,
    make_struct_array,
    sanitize_utf8,
)
from duewise.llm.corpus import look_up, releasing_shuffles, row_key
from duewise.llm.repeat_edges import check_open_anchors
from duewise.llm.suffix_array import DEFAULT_BUCKET_SIZE, build_suffix_array
from duewise.workspace import release_staged, stage, stage_counted

_STRINGS_PER_BUCKET = 8


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_size: int = DEFAULT_BUCKET_SIZE
) -> DataFrame:
    """Remove repeated passages, returning `doc_id, n_bytes`, the `removed` spans and the `kept` bytes per document.

    A byte is removed if it lies in a window of `min_bytes` UTF-8 bytes that also occurs elsewhere, in the
    same or another document, including overlaps. All occurrences are removed, even across duplicate
    rows. Spans are maximal and sorted, with `start` inclusive and `end` exclusive. `kept` is
    binary because a span may end inside a character. Null, empty and short texts are left unchanged.
    """
    windows = Windows(min_bytes)
    texts = docs.select(row_key().alias("key"), sanitize_utf8().alias("text"))
    with releasing_shuffles(docs.sparkSession):
        doc_anchors = map_texts(
            texts, ["key"], lambda batch: [windows.anchors(batch)], ANCHORS_SCHEMA
        )
        distinct_docs = doc_anchors.groupBy("key").agg(
            F.count("*").alias("n_rows"), F.first("anchors").alias("anchors")
        )
        indexed_docs = stage(
            distinct_docs.withColumn("doc", F.monotonically_increasing_id())
        )
        keys = stage(indexed_docs.select("doc", "key"))
        strings = _build_anchor_strings(indexed_docs, windows, bucket_size)
        release_staged(indexed_docs)

        n_symbols, depth = strings.agg(F.sum("n_symbols"), F.max("depth")).first()
        suffixes = build_suffix_array(strings, n_symbols or 0, depth or 1, bucket_size)
        anchors = stage(
            _compute_anchor_coverage(strings, _find_adjacent_prefix_matches(suffixes))
        )
        release_staged(strings, suffixes)

        matched_spans = anchors.filter("repeat_end > 0").select(
            "doc", "start", F.col("repeat_end").alias("end")
        )
        spans = matched_spans.union(check_open_anchors(anchors, keys, texts, windows))
        spans_by_doc = spans.groupBy("doc").agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        )
        spans_by_key = stage(spans_by_doc.join(keys, "doc"))
        release_staged(anchors, keys)
    return _remove_spans(
        texts.join(spans_by_key, "key", "left").select("key.doc_id", "spans", "text")
    )


def _build_anchor_strings(
    indexed_docs: DataFrame, windows: Windows, bucket_size: int
) -> DataFrame:
    """Group anchors with repeated symbols into input for `build_suffix_array`, a few documents per `string`."""
    anchors = indexed_docs.select("doc", "n_rows", F.inline("anchors"))
    symbol_counts = anchors.groupBy("symbol").agg(F.sum("n_rows").alias("n_seen"))
    repeated, n_repeated = stage_counted(symbol_counts.filter("n_seen > 1"))
    n_strings = (
        repeated.agg(F.sum("n_seen")).first()[0] or 0
    ) * _STRINGS_PER_BUCKET // bucket_size + 1
    candidates = look_up(
        anchors.drop("n_rows"),
        repeated.select("symbol"),
        n_repeated,
        ["symbol"],
        spread_by="doc",
    )
    schema = (
        "string long, n_symbols long, depth long, symbols array<long>, tags array<long>,"
        " anchors array<struct<doc: long, symbol: long, start: int, first: int, last: int, prefix_end: int>>"
    )
    bucketed = candidates.withColumn(
        "string", F.pmod(F.xxhash64("doc"), F.lit(n_strings))
    )
    return stage(
        map_groups(
            bucketed,
            "string",
            lambda group: _encode_anchor_string(group, windows),
            schema,
        )
    )


def _encode_anchor_string(group: pa.Table, windows: Windows) -> pa.RecordBatch:
    """Encode each symbol with the gap to the next (0 at the end of a run), so equal strings imply equal bytes.

    Each suffix is tagged with the hash of its shortest prefix that spans a window, or 0 if there is none.
    """
    group = group.sort_by([("doc", "ascending"), ("start", "ascending")])
    fields = {
        name: group[name].to_numpy()
        for name in ("doc", "symbol", "start", "first", "last")
    }
    deltas = np.diff(fields["start"])
    gaps = np.append(
        np.where((np.diff(fields["doc"]) == 0) & (deltas <= windows.reach), deltas, 0),
        0,
    )
    symbols = (
        (fields["symbol"].view(np.uint64) >> (GAP_BITS + 2) << GAP_BITS).view(np.int64)
        + gaps
        + 1
    )

    indices = np.arange(len(gaps))
    offsets = counts_to_offsets(gaps[:-1])
    run_ids = counts_to_offsets(gaps == 0)
    last_indices = np.searchsorted(offsets, offsets + windows.length - windows.span)
    has_prefix = run_ids[last_indices] == run_ids[indices]
    last_indices = np.where(has_prefix, last_indices, indices)
    prefix_hashes = SpanReader(symbols.view(np.uint8)).hashes(
        8 * indices, 8 * (last_indices - indices + 1)
    )
    tags = np.where(has_prefix, prefix_hashes.view(np.int64), 0)

    anchors = make_struct_array(
        **fields, prefix_end=fields["start"][last_indices] + np.int32(windows.span)
    )
    metadata = (
        [group["string"][0].as_py()],
        [len(indices)],
        [(last_indices - indices).max() + 1],
    )
    return make_record_batch(
        *metadata,
        *(
            make_list_array(values, [0, len(indices)])
            for values in (symbols, tags, anchors)
        )
    )


def _find_adjacent_prefix_matches(suffixes: DataFrame) -> DataFrame:
    """Return, per `string`, the `positions` of suffixes that share their prefix with an adjacent suffix.

    The pair that crosses a block boundary isn't compared here; it is deferred to the exact check.
    """

    def matches_neighbour(suffix, index):
        return (suffix["tag"] != 0) & suffix["tag"].isin(
            F.get("tag", index - 1), F.get("tag", index + 1)
        )

    matches = suffixes.select(
        F.inline(F.filter(F.arrays_zip("string", "position", "tag"), matches_neighbour))
    )
    return (
        matches.repartition("string")
        .groupBy("string")
        .agg(F.collect_list("position").alias("positions"))
    )


def _compute_anchor_coverage(strings: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each anchor with the `repeat_end` of the repeat it starts (0 if none) and an `is_open` flag.

    An anchor is open unless the repeats cover every byte of the windows that selected it.
    """

    def compute_coverage(group: pa.Table) -> pa.RecordBatch:
        doc, symbol, start, first, last, prefix_end = (
            field.to_numpy() for field in group["anchors"][0].values.flatten()
        )
        match_positions = np.sort(
            group["positions"].combine_chunks().flatten().to_numpy()
        )
        doc_offsets = counts_to_offsets(np.diff(doc) != 0) << 32
        first_indices, ends = merge_spans(
            (doc_offsets + start)[match_positions],
            (doc_offsets + prefix_end)[match_positions],
        )
        start_anchors = match_positions[first_indices]
        repeat_end = np.zeros(len(doc), np.int32)
        repeat_end[start_anchors] = ends - doc_offsets[start_anchors]
        coverage_end = np.append(0, ends)[
            np.searchsorted(
                (doc_offsets + start)[start_anchors], doc_offsets + first, "right"
            )
        ]
        return make_record_batch(
            doc,
            symbol,
            start,
            first,
            last,
            repeat_end,
            coverage_end < doc_offsets + last,
        )

    joined = strings.select("string", "anchors").join(matches, "string", "left")
    schema = "doc long, symbol long, start int, first int, last int, repeat_end int, is_open boolean"
    return map_groups(joined, "string", compute_coverage, schema)


def _remove_spans(docs: DataFrame) -> DataFrame:
    """Merge each row's sorted `spans` and remove them from its `text`."""

    def remove_from_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            row_indices = batch["spans"].value_parent_indices().to_numpy()
            starts, ends = (
                field.to_numpy() + (row_indices << 32)
                for field in batch["spans"].flatten().flatten()
            )
            first_indices, ends = merge_spans(starts, ends)
            row_indices, starts, ends = (
                row_indices[first_indices],
                starts[first_indices].astype(np.int32),
                ends.astype(np.int32),
            )
            span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))

            boundaries = np.column_stack(
                [offsets[row_indices] + starts, offsets[row_indices] + ends]
            ).ravel()
            keep_mask = np.repeat(
                np.arange(len(boundaries) + 1) % 2 == 0,
                np.diff(boundaries, prepend=0, append=len(data)),
            )
            retained_bytes = make_binary_array(
                data[keep_mask],
                offsets - counts_to_offsets(ends - starts)[span_offsets],
            )
            removed_spans = make_list_array(
                make_struct_array(start=starts, end=ends), span_offsets
            )
            yield make_record_batch(
                batch["doc_id"], np.diff(offsets), removed_spans, retained_bytes
            )

    return map_batches(
        docs,
        remove_from_batches,
        "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary",
    )
