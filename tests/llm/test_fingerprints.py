"""Tests for Merkle tree fingerprints: equality checks and edit detection."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duewise.llm.fingerprints import (
    find_changed_paragraphs,
    compare_trees,
    compare_versions,
    fingerprint_documents,
    build_merkle_tree,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose
from tests.support import to_multiset

short_texts = st.text("a.? \n\r", max_size=7)


@settings(max_examples=500, deadline=None, database=None)
@given(short_texts, short_texts)
def test_root_digests_match_iff_texts_are_equal(old, new):
    trees = build_merkle_tree(old), build_merkle_tree(new)
    assert (trees[0].digest == trees[1].digest) == (old == new) and trees[0].end == len(
        old
    )
    assert 0 <= compare_trees(*trees)[1] == compare_trees(*reversed(trees))[1] <= 1


def test_locates_inserted_line_and_preserves_other_section_digests():
    lines = generate_prose(random.Random(0), 3_000).splitlines(keepends=True)
    before = "".join(lines[:40])
    inserted = "A new line. With two sentences.\n"
    after = "".join(lines[40:])
    old = build_merkle_tree(before + after)
    new = build_merkle_tree(before + inserted + after)
    _, similarity, edits = compare_trees(old, new)
    assert edits == [(len(before), len(before + inserted))]
    assert similarity == pytest.approx(1 - len(inserted) / (old.end + new.end))
    assert (
        len(
            {child.digest for child in old.children}
            - {child.digest for child in new.children}
        )
        <= 1
    )


def test_locates_edit_in_text_without_punctuation():
    words = generate_prose(random.Random(0), 3_000).replace(".", "").split()
    before = " ".join(words[:1_000])
    after = " ".join(words[1_000:])
    _, similarity, edits = compare_trees(
        build_merkle_tree(f"{before} {after}"),
        build_merkle_tree(f"{before} a new bit {after}"),
    )
    [(start, end)] = edits
    assert start <= len(before) + 1 < end < start + 400 and similarity > 0.97


@pytest.mark.parametrize("unit", ["z", "ab ", " ", ".", "日本語"])
def test_replacing_half_of_repetitive_text_halves_similarity(unit):
    text = unit * 3_000
    old = build_merkle_tree(text)
    new = build_merkle_tree(text[: len(text) // 2].ljust(len(text), "q"))
    assert old.end == new.end == len(text)
    assert compare_trees(old, new)[1] == pytest.approx(0.5, abs=0.06)


def test_finds_changed_paragraphs_from_stored_fingerprints(spark):
    rng = random.Random(0)
    old = {
        doc_id: generate_prose(rng, 600).splitlines(keepends=True)
        for doc_id in range(20)
    }
    new = {
        doc_id: [line.upper() if rng.random() < 0.1 else line for line in lines]
        for doc_id, lines in old.items()
    }
    new |= {0: old[0], 1: old[1][5:], 2: old[3], 3: [], 99: old[4]}
    expected = {
        (doc_id, len("".join(lines[:i])), len("".join(lines[: i + 1]))): 1
        for doc_id, lines in new.items()
        for i, line in enumerate(lines)
        if line not in old.get(doc_id, [])
    }
    version_dfs = (
        documents(
            spark, [(doc_id, "".join(lines)) for doc_id, lines in version.items()] * 2
        )
        for version in (old, new)
    )
    assert (
        to_multiset(find_changed_paragraphs(*map(fingerprint_documents, version_dfs)))
        == expected
    )


def test_change_detection_handles_edge_cases_and_empty_input(spark):
    edge_case_df, empty_df = (
        fingerprint_documents(documents(spark, rows))
        for rows in (make_edge_case_rows(), [])
    )
    assert {
        row.doc_id
        for row in find_changed_paragraphs(edge_case_df, edge_case_df).collect()
    } == {None}
    assert find_changed_paragraphs(edge_case_df, empty_df).isEmpty()
    n_new_chars = sum(
        row.end - row.start
        for row in find_changed_paragraphs(empty_df, edge_case_df).collect()
    )
    assert n_new_chars == sum(len(text or "") for _, text in set(make_edge_case_rows()))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_fingerprint_paragraphs_cover_full_text(spark, rows):
    texts = dict(rows)
    fingerprint_rows = fingerprint_documents(documents(spark, rows)).collect()
    assert len(fingerprint_rows) == len(rows)
    assert len({row.fingerprint for row in fingerprint_rows}) == len(
        {text or "" for text in texts.values()}
    )
    for row in fingerprint_rows:
        text = texts[row.doc_id] or ""
        assert (
            "".join(
                text[span.start : span.end]
                for section in row.sections
                for span in section.paragraphs
            )
            == text
        )


def test_compares_versions_row_by_row(spark):
    docs = documents(spark, [(1, "One. Two. Six."), (None, None)])
    versions_df = docs.withColumns(
        {
            "row": F.expr("replace(text, 'Two', 'Ten')"),
            "key": F.lit(None).cast("string"),
        }
    )
    blank, edited = (
        compare_versions(versions_df, ["row", "key"]).orderBy("doc_id").collect()
    )
    assert blank.row == blank.key == (blank.fingerprint, 1.0, [])
    assert edited.row[1:] == (pytest.approx(9 / 14), [(5, 10)]) and edited.key == (
        blank.fingerprint,
        0.0,
        [],
    )
