"""Tests for source mixing: hand-computed targets and per-document copy counts."""

from collections import Counter

import pytest

from duewise.llm import queries
from duewise.llm.mixing import mix_sources, named_weights, plan_mix
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.corpora import (
    LARGE_INPUT_SETTINGS,
    assert_subset_of_docs,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support import to_multiset, settings


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    # In code point order the weights are B 3, a 1, b 2, é 3, null 1, and the total budget is 4,500 words.
    # B and é are capped at 450 words per unit weight, b at 1,075, which leaves 1,550 each for a and null.
    n_docs = {"B": 10, "a": 130, "b": 60, None: 100}
    rows = [("w " * 10, source) for source, n in n_docs.items() for _ in range(n)] + [
        (None, "é")
    ]
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    plan_df = plan_mix(docs, **queries.MIX_CONFIG)
    source_stats = {
        row.source: (row.source_size, row.target) for row in plan_df.collect()
    }
    assert source_stats == {
        "B": (100, 200),
        "a": (1300, 1550),
        "b": (600, 1200),
        "é": (0, 0),
        None: (1000, 1550),
    }
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert to_multiset(
            plan_mix(docs.repartition(5), **queries.MIX_CONFIG)
        ) == to_multiset(plan_df)


def test_sampled_size_approximates_target_for_each_source(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(WORD_PATTERN.findall(text))
        for doc_id, text in read_sample_rows(sample_dir)
    }
    targets = {row.source: row.target for row in plan}
    sampled_sizes = Counter()
    for row in plan:
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            and row.taken == row.copies * row.size <= 2 * row.size
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.1)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))


def test_mixed_row_counts_match_planned_copies(spark):
    regular_rows = [(100 + n, "a b c", f"s{n % 2}") for n in range(200)]
    docs = documents(
        spark, [(*row, "odd") for row in make_edge_case_rows()] + regular_rows
    )
    mix_config = {
        "weigh": named_weights({"odd": 1, "s0": 1}),
        "budget": 2.0,
        "max_rate": 2.5,
    }
    planned_copies = Counter()
    for row in plan_mix(docs, **mix_config).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed_df = mix_sources(docs, **mix_config)
    assert_subset_of_docs(mixed_df, docs)
    assert to_multiset(mixed_df.select("doc_id", "source")) == +planned_copies
    assert mixed_df.filter("source = 's0'").count() == pytest.approx(250, abs=5)
    assert mixed_df.filter("source = 's1'").isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    assert mix_sources(documents(spark, rows), **queries.MIX_CONFIG).isEmpty()
