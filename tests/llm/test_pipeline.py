"""End-to-end tests that each pipeline stage consumes the previous stage's output."""

from collections import Counter
from unittest import mock

import pytest

import corpus_pipeline
from duewise.llm import queries
from duewise.llm.corpus import read_documents
from duewise.workspace import stage
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_rows, read_sample_rows


def run_and_capture_stages(spark, data_dir):
    """Run the pipeline and return the collected output of each stage."""
    stage_dfs = []

    def capture_stage(df):
        stage_dfs.append(stage(df))
        return stage_dfs[-1]

    with mock.patch.object(corpus_pipeline, "stage", capture_stage):
        assert corpus_pipeline.run_pipeline(spark, data_dir) is stage_dfs[-1]
    assert all(
        df.dtypes == read_documents(spark, data_dir).dtypes for df in stage_dfs[:-1]
    )
    return [
        [(row.doc_id, row.text) for row in df.collect()] for df in stage_dfs[:-1]
    ], stage_dfs[-1].collect()


def count_words(rows):
    return sum(len(brute_force.WORD_PATTERN.findall(text)) for _, text in rows)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    (filtered, exact_deduped, near_deduped, mixed), packed = run_and_capture_stages(
        spark, sample_dir
    )
    retained_ids = dict(filtered).keys()
    labels = read_sample_rows(sample_dir, "labels", ("doc_id", "quality"))
    assert sum(
        (doc_id in retained_ids) != quality for doc_id, quality in labels
    ) <= 0.01 * len(labels)
    assert sorted(exact_deduped) == sorted(
        {
            text.encode().lower(): (doc_id, text) for doc_id, text in sorted(filtered)
        }.values()
    )
    clusters = brute_force.near_duplicates(exact_deduped, 5, 0.8)
    assert sorted(doc_id for doc_id, _ in near_deduped) == sorted(
        doc_id for doc_id, *_, is_kept in clusters if is_kept
    )
    assert set(mixed) <= set(near_deduped) and count_words(mixed) == pytest.approx(
        1.5 * count_words(near_deduped), rel=0.02
    )

    n_tokens = Counter()
    for doc_id, text in mixed:
        n_tokens[doc_id] += (
            len(brute_force.token_ids(text, queries.PACKING_TOKENIZER)) + 1
        )
    for piece in packed:
        n_tokens[piece.doc_id] -= piece.length
    assert not any(n_tokens.values())


@pytest.mark.parametrize(("rows", "n_left"), [(make_edge_case_rows(), 12), ([], 0)])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, n_left):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.sql("SELECT 21L AS doc_id, 1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (*_, near_deduped, mixed), packed = run_and_capture_stages(spark, str(tmp_path))
    assert len(near_deduped) == n_left
    assert Counter(piece.doc_id for piece in packed if piece.piece == 0) == Counter(
        doc_id for doc_id, _ in mixed
    )
