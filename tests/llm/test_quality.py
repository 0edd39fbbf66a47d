"""Tests for importance resampling: accuracy on held-out labels and the sampling distribution."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from duewise.llm.corpus import read_documents, read_labels
from duewise.llm.quality import classify_quality, gumbel_top_k, select_quality_documents
from tests.llm.corpora import (
    LARGE_INPUT_SETTINGS,
    assert_subset_of_docs,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import to_multiset, settings


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_predictions_match_held_out_labels(spark, sample_dir):
    train_labels_df = read_labels(spark, sample_dir).filter("doc_id % 2 = 0")
    predictions = {
        row.doc_id: row.kept
        for row in classify_quality(
            read_documents(spark, sample_dir), train_labels_df
        ).collect()
    }
    held_out = [
        row
        for row in read_sample_rows(sample_dir, "labels", ("doc_id", "quality"))
        if row[0] % 2
    ]
    confusion_matrix = Counter(
        (quality, predictions[doc_id]) for doc_id, quality in held_out
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_samples_documents_in_proportion_to_weight(spark):
    weights_df = spark.range(40_000).select(
        F.col("id").alias("key"), (F.col("id") % 2 * math.log(3)).alias("log_weight")
    )
    sample_counts = to_multiset(
        gumbel_top_k(weights_df, 2_000).filter("kept").select(F.col("key") % 2)
    )
    assert sample_counts.total() == 2_000 and sample_counts[1,] == pytest.approx(
        1_500, abs=70
    )


def test_drops_low_quality_documents_and_preserves_clean_ones(spark):
    # The low-quality documents are synthetic: all caps with exclamation marks, or a single repeated word.
    rng = random.Random(2)
    clean = [(n, generate_prose(rng, 200)) for n in range(100)]
    low_quality = [
        (
            100 + n,
            (
                generate_prose(rng, 150).upper().replace(" ", "!! ")
                if n % 2
                else generate_prose(rng, 1) * 150
            ),
        )
        for n in range(30)
    ]
    docs = documents(
        spark,
        [
            *clean,
            clean[70],
            (None, generate_prose(rng, 200)),
            *low_quality,
            (200, None),
            (201, " "),
        ],
    )
    train_labels = (
        [(n, 1) for n in range(50)]
        + [(100 + n, 0) for n in range(10)]
        + [(100, 1), (None, 1), (60, None)]
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        selected_df = select_quality_documents(docs, labels(spark, train_labels))
        assert_subset_of_docs(selected_df, docs)
        assert Counter(row.doc_id for row in selected_df.collect()) == Counter(
            [*range(100), 70, None]
        )


@pytest.mark.parametrize(
    ("rows", "known"),
    [
        (make_edge_case_rows(), []),
        (make_edge_case_rows(), [(21, 1)]),
        (make_edge_case_rows(), [(9, 0)]),
        ([], []),
    ],
)
def test_drops_only_blank_texts_when_label_class_is_missing(spark, rows, known):
    classified_df = classify_quality(documents(spark, rows), labels(spark, known))
    assert to_multiset(classified_df.select("doc_id", "kept")) == Counter(
        (doc_id, bool(text and text.strip())) for doc_id, text in rows
    )
