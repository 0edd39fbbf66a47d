"""Tests for bin packing against a sequential reference, and for round-tripping documents through sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duewise.llm import queries
from duewise.llm.bin_plan import BinAssigner, plan_bins
from duewise.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from duewise.llm.pretokens import resolve_tokenizer_path
from tests.llm.brute_force import bin_loads, token_ids
from tests.llm.corpora import documents, make_edge_case_rows, read_sample_rows
from tests.support import to_multiset


def check_contiguous_bin_loads(assignments):
    """Assert that `(bin, offset, length)` assignments are contiguous from 0 per bin and return sorted bin loads."""
    loads = defaultdict(int)
    for bin_id, offset, length in sorted(assignments):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    return sorted(loads.values())


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*token_ids(text, queries.PACKING_TOKENIZER), 1], "<u4")
        for start in range(0, len(ids), capacity):
            yield doc_id, start, ids[start : start + capacity]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_bin_plan_matches_sequential_packing(lengths):
    bins, offsets = BinAssigner(plan_bins(Counter(lengths), 30)).seats(
        np.arange(len(lengths))
    )
    assert check_contiguous_bin_loads(
        zip(bins, offsets, sorted(lengths), strict=True)
    ) == bin_loads(lengths, 30)


def test_bin_plan_stays_compact_for_trillions_of_pieces():
    histogram = {length: 10**12 // (length + 200) for length in range(1, 4097)}
    bin_groups = plan_bins(histogram, 4096)
    assert sum(len(group.contents) for group in bin_groups) < 200_000
    assert (
        sum(group.n_bins for group in bin_groups)
        < 1.001 * sum(length * n for length, n in histogram.items()) / 4096
    )


def test_query_packs_all_pieces_into_nearly_full_sequences(spark, sample_dir):
    packed = queries.packed_pieces(spark, sample_dir).collect()
    pieces = expected_pieces(read_sample_rows(sample_dir), 4096)
    assert Counter(row[:5] for row in packed) == Counter(
        (doc_id, start // 4096, start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in pieces
    )
    loads = check_contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert max(loads) <= 4096 and len(loads) <= 1.01 * sum(loads) / 4096 + 1


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_pieces_round_trip_through_assembled_sequences(spark, rows):
    pieces_df = split_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(queries.PACKING_TOKENIZER), 64, 1
    )
    actual = Counter()
    for row in assemble_sequences(pack_pieces(pieces_df, 64)).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(
            (doc_id, ids.tobytes())
            for doc_id, ids in zip(row.doc_ids, parts, strict=True)
        )
        assert len(row.ids) == 4 * row.length <= 4 * 64
    assert actual == Counter(
        (doc_id, ids.tobytes()) for doc_id, _, ids in expected_pieces(rows, 64)
    )


def test_packing_is_unaffected_by_partitioning_and_column_name_collisions(spark):
    pieces_df = spark.range(500).selectExpr(
        "id % 400 AS row", "id % 4 + 1 AS length", "'x' AS offset", "0 AS place"
    )
    assert to_multiset(pack_pieces(pieces_df.repartition(7), 10)) == to_multiset(
        pack_pieces(pieces_df, 10)
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.sql("VALUES (11), (NULL), (10) AS pieces(length)"), 10)
