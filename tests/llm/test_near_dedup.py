"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from unittest import mock

import numpy as np
import pytest

from duewise.llm import near_links, queries
from duewise.llm.minmax_hash import MinMaxHasher
from duewise.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    LARGE_INPUT_SETTINGS,
    assert_subset_of_docs,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support import to_multiset, settings


def make_near_duplicate_clusters():
    """Build variants above and below the similarity threshold, a chain with dissimilar ends, and boundary pairs."""
    rng = random.Random(3)
    original = [f"w{n}" for n in range(100)]
    variants = [
        [f"v{n}" if rng.random() < 0.03 else word for n, word in enumerate(original)]
        for _ in range(250)
    ]
    chain = [[f"c{n}" for n in range(start, start + 60)] for start in range(0, 90, 3)]
    pairs = [
        [f"{prefix}{n}" for n in range(length)]
        for prefix, length in (("p", 22), ("p", 19), ("q", 21), ("q", 18))
    ]
    texts = [" ".join(words) for words in variants + chain + pairs]
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hasher = MinMaxHasher(0.8, 1e-6)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**63, (400, 100), np.uint64)
    matches = np.array(
        [
            hasher.signature(union[:80]) == hasher.signature(union[20:])
            for union in unions
        ]
    )
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.6, 0.6], abs=0.01
    )
    assert (1 - 0.8**hasher.band_rows) ** hasher.n_bands < 1e-6


def test_near_duplicates_query_matches_brute_force(spark, sample_dir):
    expected = brute_force.near_duplicates(read_sample_rows(sample_dir), 3, 0.85)
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == expected


def test_finds_clusters_spanning_many_blocks(spark):
    rows = make_near_duplicate_clusters()
    with settings(spark, LARGE_INPUT_SETTINGS):
        actual = to_multiset(
            find_near_duplicates(documents(spark, rows), 3, 0.85, block_shingles=700)
        )
    assert actual == brute_force.near_duplicates(rows, 3, 0.85)


def test_distinguishes_templated_pages_without_all_pairs_comparison(spark):
    template = " ".join(f"w{n}" for n in range(90))
    rows = [
        (page, template + "".join(f" p{page}x{n}" for n in range(11)))
        for page in range(300)
    ]
    with mock.patch.object(near_links, "_links", wraps=near_links._links) as links_spy:
        assert (
            find_near_duplicates(documents(spark, rows), 3, 0.85, block_shingles=500)
            .filter("kept")
            .count()
            == 300
        )
    first_pass_count, second_pass_count = (
        call.args[0].count() for call in links_spy.call_args_list
    )
    assert second_pass_count < first_pass_count


def test_edge_case_dedup_keeps_one_row_per_cluster_and_all_blank_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (None, "one two"),
        (3, "another text under a used id"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert_subset_of_docs(deduped_df, docs)
    assert to_multiset(deduped_df.select("doc_id", "text")) == dict.fromkeys(
        set(rows) - {(5, "ONE  TWO\n"), (None, "one two")}, 1
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
