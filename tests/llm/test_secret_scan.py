"""Tests for secret detection rules and the random forest filter on held-out data. All credentials are synthetic."""

import random
import string

import pytest
from pyspark.sql import functions as F

from duewise.llm.secret_scan import (
    build_corpus_dictionary,
    find_candidates,
    scan_secrets,
    train_secret_filter,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose
from tests.support import to_multiset


def make_secret_candidate_rows(seed, n_rows):
    """Build rows with one candidate each: a secret for even IDs and a false positive for odd IDs."""
    rng = random.Random(seed)

    def random_string(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randint(20, 40)))

    def make_text_and_path(is_secret):
        hexadecimal = random_string("0123456789abcdef")
        alphanumeric = random_string(string.ascii_letters + string.digits)
        secrets = [
            (f'token = "{hexadecimal}"', "src/app.py"),
            (alphanumeric, "deploy/prod.env"),
            (f"password={alphanumeric}", None),
        ]
        false_positives = [
            (f"commit {hexadecimal}", "src/app.py"),
            (alphanumeric, "vendor/yarn.lock"),
            (
                f"password={rng.choice(['your', 'insert'])}_{rng.choice(['secret', 'password'])}_here",
                None,
            ),
            (
                "".join(rng.choices(["annual", "report", "ledger", "closing"], k=4)),
                "deploy/prod.env",
            ),
        ]
        line, path = rng.choice(secrets if is_secret else false_positives)
        return (
            f"{generate_prose(rng, 12)}{line} {generate_prose(rng, 8)} annual report ledger closing",
            path,
        )

    return [(doc_id, *make_text_and_path(doc_id % 2 == 0)) for doc_id in range(n_rows)]


@pytest.fixture(scope="module")
def secret_filter(spark):
    docs = documents(spark, make_secret_candidate_rows(0, 600))
    label = F.when(F.col("doc_id") >= 10, F.col("doc_id") % 2 == 0)
    return train_secret_filter(
        find_candidates(docs).withColumn("is_secret", label),
        build_corpus_dictionary(docs),
    )


def test_each_rule_matches_exactly_once(spark):
    key = "A" * 20 + "\n" + "B" * 20
    text = f"é db://me:hunter2@host API_KEY: '{'k1' * 10}' {'Zz' * 8} -----BEGIN RSA PRIVATE KEY-----\n{key}\n-----END"
    candidates = find_candidates(documents(spark, [(1, text)])).collect()
    assert all(text[row.start : row.end] == row.value for row in candidates)
    expected = [
        ("assignment", "k1" * 10),
        ("long_string", "Zz" * 8),
        ("private_key", key),
        ("url_password", "hunter2"),
    ]
    assert sorted((row.rule, row.value) for row in candidates) == expected


def test_separates_held_out_secrets_from_false_positives(spark, secret_filter):
    classified_df = scan_secrets(
        documents(spark, make_secret_candidate_rows(1, 400)), secret_filter
    )
    confusion_matrix = to_multiset(
        classified_df.select(F.col("doc_id") % 2 == 0, "is_secret")
    )
    assert (
        confusion_matrix.total() == 400
        and confusion_matrix[True, True] >= 196
        and confusion_matrix[False, False] >= 196
    )


def test_scan_handles_edge_cases_and_empty_input(spark, secret_filter):
    secret_row = (None, 'token = "0f3a9c41d27be8560f3a9c41d27b"')
    classified_df = scan_secrets(
        documents(spark, [*make_edge_case_rows(), secret_row, secret_row]),
        secret_filter,
    )
    assert to_multiset(classified_df.select("doc_id", "start", "end", "is_secret")) == {
        (9, 0, 5000, False): 1,
        (None, 9, 37, True): 2,
    }
    assert scan_secrets(documents(spark, []), secret_filter).isEmpty()


def test_training_requires_both_label_classes(spark):
    candidates_df = find_candidates(documents(spark, make_secret_candidate_rows(0, 4)))
    with pytest.raises(ValueError, match="both"):
        train_secret_filter(candidates_df.withColumn("is_secret", F.lit(True)), [])
