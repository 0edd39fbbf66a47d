"""Tests for exact deduplication against the reference SQL, including frequent and rare digest handling."""

from collections import Counter

import duckdb

from duewise.llm import queries
from duewise.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
    text_digest,
)
from duewise.sql_specs import load_sql_spec
from tests.llm.corpora import assert_subset_of_docs, documents, make_edge_case_rows
from tests.support import to_multiset


def run_reference_sql(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return Counter(connection.sql(load_sql_spec("exact_duplicates")).fetchall())


def make_skewed_rows():
    return [
        (100 + n, ["Hot", "hOT"][n % 2] if n % 3 == 0 else f"text {n // 2}")
        for n in range(3000)
    ] + make_edge_case_rows()


def test_query_matches_reference_sql(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert to_multiset(
        queries.exact_duplicates(spark, sample_dir)
    ) == run_reference_sql(docs)


def test_small_sketch_finds_hot_digest_without_changing_results(spark):
    docs = documents(spark, make_skewed_rows())
    digests = docs.select("doc_id", text_digest().alias("text_sha256"))
    assert to_multiset(
        find_frequent_digests(digests, docs.count(), counters=32).drop("text_sha256")
    ) == {(3097, 1000): 1}
    assert to_multiset(find_exact_duplicates(docs, counters=32)) == run_reference_sql(
        docs
    )


def test_keeps_one_complete_row_per_duplicate_group(spark):
    docs = documents(spark, make_skewed_rows())
    deduplicated = drop_exact_duplicates(docs, counters=32)
    assert_subset_of_docs(deduplicated, docs)
    assert to_multiset(deduplicated.select("doc_id")) == {
        (doc_id,): 1 for doc_id, _, _, is_kept, _ in run_reference_sql(docs) if is_kept
    }


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        find_exact_duplicates(docs).isEmpty() and drop_exact_duplicates(docs).isEmpty()
    )
