"""Tests for PII detection with base regexes and weak supervision. All personal data here is synthetic."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duewise.llm import queries
from duewise.llm.labelers import find_candidates
from duewise.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    redacted,
)
from tests.llm.brute_force import base_spans
from tests.llm.corpora import documents, make_edge_case_rows, read_sample_rows

FRAGMENTS = [
    *"@.+- ()0149a_é",
    "255",
    "256",
    "1.2.3.4",
    "0000",
    "4111 1111",
    "41111111",
    "x@y.z",
    "+44 20",
]

REDACTIONS = {
    "Dear Maria Schmidt, welcome.": "Dear <name>, welcome.",
    "It was signed by John Smith today.": "It was signed by <name> today.",
    "Please call (415) 555-0134 soon.": "Please call <phone> soon.",
    "Her SSN is 123-45-6789.": "Her SSN is <national_id>.",
    "Pay to DE89 3704 0044 0532 0130 00 now.": "Pay to <iban> now.",
    "Write to jo.doe [at] example [dot] com please.": "Write to <email> please.",
    "He was born on 1984-03-07 and lives at 12 Example Street.": "He was born on <birth_date> and lives at <address>.",
    "\U0001f4c5 é a@example.com, +1 (415) 555-0134": "\U0001f4c5 é <email>, <phone>",
}
NON_PII_TEXTS = [
    "The Annual Report came out on 2024-03-07.",
    "See order 1234 5678 9012 3456 and ticket 000-00-0000.",
    "Build 300.1.2.4 of Open Ledger is out.",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert sorted(span[:3] for span in find_candidates(text) if span.is_base) == sorted(
        base_spans(text)
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1", "Aa ", "a:", "AB12"]
)
def test_scans_repetitive_text_without_backtracking(unit):
    assert len(find_candidates(unit * 100_000 + " @ [at] (at)")) <= 50_000


def test_estimates_labeler_reliabilities_without_labels(spark):
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    is_correct = rng.random((20_000, 4)) < true_reliabilities
    has_vote = rng.random((20_000, 4)) < 0.7
    votes = rng.choice([-1, 1], (20_000, 1)) * np.where(is_correct, 1, -1) * has_vote
    candidates_df = spark.createDataFrame(pa.table({"votes": votes.tolist()}))
    assert estimate_reliabilities(candidates_df, 4) == pytest.approx(
        true_reliabilities, abs=0.03
    )


def test_query_reports_all_base_spans_without_false_positives(spark, sample_dir):
    results_by_id = {
        row.doc_id: row[1:]
        for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in read_sample_rows(sample_dir):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in base_spans(text)
        )
        counts = [
            serialized_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert results_by_id.pop(doc_id) == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert not results_by_id


def test_classifier_detects_pii_missed_by_strict_patterns(spark, sample_dir):
    expected = REDACTIONS | {text: text for text in NON_PII_TEXTS}
    docs = documents(
        spark, [*read_sample_rows(sample_dir), *enumerate(expected, start=-100)]
    )
    pii_df = docs.filter("doc_id < 0").join(find_personal_data(docs), "doc_id")
    assert dict(pii_df.select("text", redacted()).collect()) == expected


@pytest.mark.parametrize(
    "rows",
    [
        [*make_edge_case_rows(), (None, "at 8.8.8.8"), (30, "a@b.c"), (30, "a@b.c")],
        [(1, "x")],
        [],
    ],
)
def test_returns_one_result_per_edge_case_row(spark, rows):
    results = find_personal_data(documents(spark, rows)).collect()
    actual = [(row.doc_id, [span[:3] for span in row.spans]) for row in results]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, base_spans(text or "")) for doc_id, text in rows), key=str
    )
