"""Split texts into pre-tokens and cache their encodings on each worker.

A BPE tokenizer never merges across certain boundaries: the splits of its regex or, for SentencePiece,
positions that no vocabulary piece spans. Splitting there gives short strings that can be encoded
independently. They repeat frequently, so nearly all lookups are cache hits.
"""

import hashlib
import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from duewise.llm.batches import (
    make_binary_array,
    flatten_bytes,
    is_alphanumeric,
    is_space,
)
from duewise.llm.vocabularies import load_vocabulary

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Each worker keeps two cache generations of this many entries, about 40 MB each.
_GENERATION_SIZE = 300_000
_MAX_CACHED_LENGTH = 64

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)

_PROBE_TEXT = "It's 12.5%,  été (A-b)!\n\n\tx  y \r\nend.\nΟΔΟΣ z. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ[TOKENIZER_FOLDER_VARIABLE], name)


class Encoder:
    """A tokenizer with a bounded pre-token cache. Token ids are little-endian uint32."""

    def __init__(self, definition: bytes):
        self._vocabulary = load_vocabulary(definition)
        punctuation = set(string.punctuation) - set("".join(self._vocabulary.specials))
        self._starts_pretoken = np.zeros(256, bool)
        self._starts_pretoken[
            [ord(char) for char in punctuation.union(self._vocabulary.separators)]
        ] = True
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pre-tokens, returning a flat array and per-text offsets.

        A pre-token starts at a separator after a word, or at punctuation after an ASCII letter or
        digit, unless that punctuation character appears in a special token.
        """
        data, text_offsets = flatten_bytes(self._vocabulary.with_lead(texts))
        space_mask = is_space(data)
        alnum_mask = is_alphanumeric(data)
        after_word = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
        may_follow_space = (
            data.take(after_word - 2, mode="clip") == _TWO_BYTE_SPACE_LEAD
        ) | np.isin(data.take(after_word - 3, mode="clip"), _THREE_BYTE_SPACE_LEADS)
        after_alnum = (
            np.flatnonzero(alnum_mask[:-1] & ~(alnum_mask | space_mask)[1:]) + 1
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        for positions in (after_word[~may_follow_space], after_alnum):
            is_boundary[positions] = self._starts_pretoken[data[positions]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return make_binary_array(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def encode_pretokens(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token as binary."""
        dict_encoded = pretokens.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        if len(self._recent) > _GENERATION_SIZE:
            self._older, self._recent = self._recent, {}
        get_cached = self._recent.get
        return pa.array(
            [get_cached(p) or self._fetch(p) for p in distinct], pa.binary()
        ).take(dict_encoded.indices)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and per-text offsets."""
        pretokens, text_offsets = self.cut(texts)
        id_bytes, byte_offsets = flatten_bytes(self.encode_pretokens(pretokens))
        return id_bytes.view("<u4"), byte_offsets[text_offsets] // 4

    def check_cuts(self) -> None:
        """Raise `ValueError` if pre-tokenization changes the token ids of a probe text covering every boundary type."""
        probe = _PROBE_TEXT + self._vocabulary.hard_cases()
        if self.encode_texts(pa.array([probe]))[
            0
        ].tolist() != self._vocabulary.encode_text(probe):
            raise ValueError(
                "This tokenizer merges across words or punctuation, so pre-tokens can't be cached"
            )

    def _fetch(self, pretoken: bytes) -> bytes:
        ids = self._recent.get(pretoken, self._older.get(pretoken))
        if ids is None:
            ids = np.array(
                self._vocabulary.encode_part(pretoken.decode()), "<u4"
            ).tobytes()
        if len(pretoken) <= _MAX_CACHED_LENGTH:
            self._recent[pretoken] = ids
        return ids


class SharedEncoder:
    """Broadcasts a tokenizer file to the executors, where each worker reuses one `Encoder` across tasks."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_bytes()
        Encoder(definition).check_cuts()
        self._digest = hashlib.sha256(definition).digest()
        self._definition = spark.sparkContext.broadcast(definition)

    def get(self) -> Encoder:
        """Return this worker's encoder, creating it on first use."""
        cache = _get_worker_encoder_cache(self._digest)
        if not cache:
            cache.append(Encoder(self._definition.value))
        return cache[0]


@lru_cache(maxsize=1)
def _get_worker_encoder_cache(digest: bytes) -> list[Encoder]:
    """Return this process's encoder cache. Only the most recently used tokenizer is retained."""
    return []
