"""Tests that cached encoding and token counts match the tokenizer library's output on unsplit texts."""

from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from duewise.llm import pretokens, queries
from duewise.llm.batches import flatten_bytes
from duewise.llm.pretokens import Encoder, resolve_tokenizer_path
from duewise.llm.token_counts import TokenLengthTable, count_tokens
from tests.llm.brute_force import token_ids
from tests.llm.corpora import documents, make_edge_case_rows, read_sample_rows
from tests.support import to_multiset

SPACES = " \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u202f\u3000"
FRAGMENTS = [
    *SPACES,
    *"\u0338\u0301.,;'=<|aZ9ΣİéДあ▁",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<s>",
]
SENTENCEPIECE_TOKENIZER = "piece_bpe_32k.model"


@cache
def encoder(name):
    return Encoder(Path(resolve_tokenizer_path(name)).read_bytes())


def reference_token_counts(rows, name=queries.COUNTING_TOKENIZER):
    return Counter(
        (doc_id, len((text or "").encode()), len(token_ids(text, name)))
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "name",
    [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER, SENTENCEPIECE_TOKENIZER],
)
@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
            "".join
        ),
        min_size=1,
    )
)
def test_pretokenization_preserves_token_ids(name, texts):
    ids, offsets = encoder(name).encode_texts(pa.array(texts))
    assert [encoded.tolist() for encoded in np.split(ids, offsets[1:-1])] == [
        token_ids(text, name) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(pretokens, "_GENERATION_SIZE", 50)
    for _, text in make_edge_case_rows()[1:] * 2:
        ids, _ = encoder(queries.PACKING_TOKENIZER).encode_texts(pa.array([text]))
        assert ids.tolist() == token_ids(text, queries.PACKING_TOKENIZER)


def test_rejects_tokenizer_incompatible_with_pretokenization():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="merges across"):
        Encoder(tokenizer.to_str().encode()).check_cuts()


def test_token_length_lookup_requires_exact_key_match():
    table = TokenLengthTable(
        pa.array([b"a", b" ", b"fifteen bytes.."]), np.array([1, 0, 4])
    )
    lookup_keys = pa.array(
        [
            b"a",
            b"a\0",
            b" ",
            b"fifteen bytes..",
            b"fifteen bytes...",
            b"fifteen bytes.!",
        ]
    )
    assert table.look_up(*flatten_bytes(lookup_keys)).tolist() == [1, -1, 0, 4, -1, -1]


def test_token_counts_query_matches_tokenizer_library(spark, sample_dir):
    results = queries.token_counts(spark, sample_dir).collect()
    assert Counter(row[:3] for row in results) == reference_token_counts(
        read_sample_rows(sample_dir)
    )
    assert all(row.over_limit == (row.n_tokens > 512) for row in results)


@pytest.mark.parametrize(
    ("rows", "sample_docs"),
    [(make_edge_case_rows(), 0), (make_edge_case_rows(), 100), ([], 100)],
)
def test_edge_case_counts_match_with_and_without_lookup_table(spark, rows, sample_docs):
    counts_df = count_tokens(
        documents(spark, rows),
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER),
        sample_docs,
    )
    assert to_multiset(counts_df) == reference_token_counts(rows)


def test_sentencepiece_counts_match_tokenizer_library(spark, sample_dir):
    rows = make_edge_case_rows() + read_sample_rows(sample_dir)
    counts_df = count_tokens(
        documents(spark, rows), resolve_tokenizer_path(SENTENCEPIECE_TOKENIZER)
    )
    assert to_multiset(counts_df) == reference_token_counts(
        rows, SENTENCEPIECE_TOKENIZER
    )
