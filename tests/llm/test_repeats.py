"""Tests for suffix array ordering, and for repeated passage removal against brute-force window counts."""

import random

import pytest

from duewise.llm import queries
from duewise.llm.repeats import remove_repeats
from duewise.llm.suffix_array import build_suffix_array
from duewise.workspace import stage
from tests.llm import brute_force
from tests.llm.corpora import (
    LARGE_INPUT_SETTINGS,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import to_multiset, settings


def make_repetitive_rows(length):
    """Build repeats just below, at and above `length`, within and across texts, plus one shared by 2,500 rows."""
    rng = random.Random(length)
    source = generate_prose(rng, 400)

    def random_text(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    def random_excerpt():
        start = rng.randrange(len(source) // 2)
        return source[start : start + rng.randint(length // 2, 2 * length)]

    texts = [
        random_text(rng.randrange(9))
        + random_excerpt()
        + random_text(rng.randrange(3))
        + random_excerpt()
        for _ in range(40)
    ]
    for size in (length - 1, length, length + 1):
        passage = random_text(size)
        intra_doc_repeat = random_text(size)
        texts += [
            f"<{passage}>",
            passage,
            f"({intra_doc_repeat}|{intra_doc_repeat})",
            random_text(1) * size,
            (random_text(3) * size)[: size + 3],
        ]
    split_passage = random_text(2 * length - 2)
    shared_passage = random_text(length - 6)
    texts += [split_passage[: length - 1], split_passage[length - 1 :], split_passage]
    texts += [random_text(4) + shared_passage + random_text(4) for _ in range(2500)]
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize(("depth", "bucket_size"), [(3, 10_000), (27, 150)])
def test_suffix_array_is_sorted(spark, depth, bucket_size):
    rng = random.Random(1)
    strings = [
        rng.choices([1, 2, 2**61], [8, 2, 1], k=n)
        for n in (1, 2, 3, 4, 5, 6, 300, 301, 302)
    ] + [[1] * 400]
    rows = [
        (string_id, symbols, list(range(len(symbols))))
        for string_id, symbols in enumerate(strings)
    ]
    strings_df = stage(
        spark.createDataFrame(
            rows, "string long, symbols array<long>, tags array<long>"
        )
    )
    blocks = sorted(
        build_suffix_array(
            strings_df, sum(map(len, strings)), depth, bucket_size
        ).collect()
    )

    suffixes = [
        suffix
        for block in blocks
        for suffix in zip(block.string, block.position, block.tag, strict=True)
    ]
    assert sorted(suffixes) == [
        (string_id, pos, pos) for string_id, _, positions in rows for pos in positions
    ]
    prefixes = [strings[string_id][pos : pos + depth] for string_id, pos, _ in suffixes]
    assert prefixes == sorted(prefixes)
    assert max(len(block.tag) for block in blocks) < 2.5 * bucket_size


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    expected = brute_force.repeated_passages(read_sample_rows(sample_dir), 200)
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("length", "changed_settings"), [(200, {}), (17, LARGE_INPUT_SETTINGS)]
)
def test_removal_boundaries_are_byte_exact(spark, length, changed_settings):
    rows = make_repetitive_rows(length) + make_edge_case_rows()
    with settings(spark, changed_settings):
        cleaned_df = remove_repeats(documents(spark, rows), length, bucket_size=8_000)
        assert to_multiset(
            queries.summarise_removals(cleaned_df)
        ) == brute_force.repeated_passages(rows, length)


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, "too short"), (3, None)]])
def test_removes_nothing_from_short_or_empty_input(spark, rows):
    cleaned_df = remove_repeats(documents(spark, rows))
    assert to_multiset(
        queries.summarise_removals(cleaned_df)
    ) == brute_force.repeated_passages(rows, 200)
