"""Secret scanning: high-recall regexes find candidates, then a random forest filters out false positives.

A finding is a candidate `value` with the text `before` and `after` it and the `path` of its
document. The forest is trained on manually labelled findings. Features include the value's
length, character-class transitions and dictionary coverage, as well as the path and the
neighbouring words. A null text has no findings; other null strings are treated as empty.
"""

import math
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewise.llm.batches import (
    SLICE_BYTES,
    Batches,
    arrow_type,
    map_batches,
    map_texts,
    make_record_batch,
    slice_batches,
    sanitize_utf8,
)
from duewise.llm.corpus import deterministic_uniform, wrap_in_struct
from duewise.llm.training import fit
from duewise.workspace import stage

FINDING_COLUMNS = ("before", "after", "path", "value")

_FINDINGS_TYPE = "array<struct<rule: string, start: int, end: int, value: string, before: string, after: string>>"
_SECRET_NAME = r"(?i:password|passwd|pwd|secret|token|key|credential)"

# Rules in priority order: (name, prefilter characters of which the text must contain one, regex capturing the value).
_RULES = [
    (
        "private_key",
        "-",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=]{16,}(?:\s+[A-Za-z0-9+/=]+)*+)",
    ),
    ("url_password", "@", r"://[^\s:/@]{1,128}:([^\s/@]{4,}+)@"),
    ("assignment", "=:", _SECRET_NAME + r"""["']? {0,8}[:=] {0,8}["']?([^\s"']{6,})"""),
    ("long_string", "", r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,}={0,2})"),
]
_CONTEXT_CHARS = 48

# Keywords near a value or in its path that make a real secret more or less likely.
_NEIGHBOUR_WORDS = [
    {
        "api",
        "auth",
        "bearer",
        "credential",
        "key",
        "passwd",
        "password",
        "private",
        "pwd",
        "secret",
        "token",
    },
    {
        "checksum",
        "commit",
        "digest",
        "etag",
        "hash",
        "id",
        "integrity",
        "md",
        "revision",
        "sha",
        "uuid",
        "version",
    },
    {"dummy", "example", "fake", "placeholder", "sample", "test"},
]
_PATH_WORDS = [
    {"conf", "config", "credentials", "deploy", "env", "prod", "secrets", "settings"},
    {
        "doc",
        "docs",
        "example",
        "examples",
        "fixtures",
        "readme",
        "sample",
        "test",
        "tests",
    },
    {"changelog", "dist", "lock", "min", "modules", "sum", "vendor"},
]
_PLACEHOLDER_WORDS = {
    "access",
    "change",
    "changeme",
    "here",
    "insert",
    "redacted",
    "replace",
    "value",
    "xxx",
    "your",
}

_CHARACTER_KINDS = {
    **dict.fromkeys(string.ascii_lowercase, "a"),
    **dict.fromkeys(string.ascii_uppercase, "A"),
    **dict.fromkeys(string.digits, "0"),
}
_LETTERS = re.compile(r"[a-z]+")
_N_NEIGHBOURS = 3
_NEIGHBOUR_BUCKETS = 8


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel
    dictionary: Sequence[str]

    def judge(self, findings: DataFrame) -> DataFrame:
        """Classify findings, adding or replacing the `probability` and `is_secret` columns."""
        featurized = _with_features(
            findings.drop("probability", "is_secret"), self.dictionary
        )
        probability = vector_to_array("probability")[1]
        predictions = self.forest.transform(featurized)
        return predictions.select(
            "row.*",
            probability.alias("probability"),
            (probability >= 0.5).alias("is_secret"),
        )


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return one finding per regex match in each row: `doc_id, path, rule, start, end, value, before, after`.

    Offsets are in code points, with `end` exclusive. When matches overlap, the earlier rule takes precedence.
    """
    findings_type = arrow_type(_FINDINGS_TYPE)

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(map(_scan_text, texts.to_pylist()), findings_type)]

    scanned = map_texts(
        docs,
        ["doc_id", F.col(path).cast("string").alias("path")],
        scan_batch,
        f"found {_FINDINGS_TYPE}",
    )
    return scanned.select("doc_id", "path", F.inline("found"))


def train_secret_filter(
    labelled: DataFrame,
    dictionary: Sequence[str],
    max_examples: int = 20_000,
    n_trees: int = 40,
    seed: int = 0,
) -> SecretFilter:
    """Fit the forest on a hash-based sample of at most `max_examples` findings with a boolean `is_secret` label.

    Findings with a null label are ignored. Raises `ValueError` unless both classes are present.
    """
    valid_findings = labelled.filter(F.isnotnull("is_secret")).select(
        *FINDING_COLUMNS, "is_secret"
    )
    sample_key = deterministic_uniform(seed, *valid_findings.columns)
    sample = (
        valid_findings.filter(sample_key * valid_findings.count() < max_examples)
        .orderBy(sample_key)
        .limit(max_examples)
    )
    label = F.col("row.is_secret").cast("int").alias("label")
    examples = stage(_with_features(sample, dictionary).select(label, "features"))
    if examples.select("label").distinct().count() < 2:
        raise ValueError("Training needs both secrets and false positives")
    estimator = RandomForestClassifier(
        numTrees=n_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
    )
    return SecretFilter(fit(estimator, examples), dictionary)


def scan_secrets(
    docs: DataFrame, secret_filter: SecretFilter, path: str = "source"
) -> DataFrame:
    """Find and classify candidate secrets, returning `doc_id, rule, start, end, probability, is_secret`.

    The matched values are omitted, so the result is safe to share.
    """
    predictions = secret_filter.judge(stage(find_candidates(docs, path)))
    return predictions.select(
        "doc_id", "rule", "start", "end", "probability", "is_secret"
    )


def build_corpus_dictionary(docs: DataFrame, n_words: int = 50_000) -> list[str]:
    """Return the most frequent words of 3 to 32 letters in the corpus, lowercased.

    The minimum relative frequency is 1 / (2 * `n_words`), which bounds the rows to rank regardless of corpus size.
    """

    def count_words(batches: Batches) -> Batches:
        for batch in slice_batches(batches, 8 * SLICE_BYTES):
            words, counts = (
                pc.ascii_split_whitespace(pc.ascii_lower(batch.column(0)))
                .flatten()
                .value_counts()
                .flatten()
            )
            yield make_record_batch(words, counts).filter(pc.utf8_is_alpha(words))

    partial_counts = map_batches(
        docs.select(sanitize_utf8().alias("text")), count_words, "word string, n long"
    )
    totals = stage(
        partial_counts.filter(F.length("word").between(3, 32))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    frequent_words = totals.filter(
        F.col("n") >= (totals.agg(F.sum("n")).first()[0] or 0) / (2 * n_words)
    )
    return [
        row.word for row in frequent_words.orderBy(F.desc("n"), "word").take(n_words)
    ]


def _scan_text(text: str) -> list[tuple]:
    findings, is_matched = [], bytearray(len(text))
    for rule, prefilter_chars, pattern in _RULES:
        if prefilter_chars and not any(char in text for char in prefilter_chars):
            continue
        for start, end in (match.span(1) for match in re.finditer(pattern, text)):
            if not any(is_matched[start:end]):
                is_matched[start:end] = b"\1" * (end - start)
                before = text[max(start - _CONTEXT_CHARS, 0) : start]
                after = text[end : end + _CONTEXT_CHARS]
                findings.append((rule, start, end, text[start:end], before, after))
    return findings


def _with_features(findings: DataFrame, dictionary: Iterable[str]) -> DataFrame:
    """Return each finding as a `row` struct with its `features` vector."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in _PLACEHOLDER_WORDS.union(dictionary, *_NEIGHBOUR_WORDS, *_PATH_WORDS):
        if len(word) >= 3:
            automaton.add_word(word)
    automaton.make_automaton()
    broadcast_automaton = findings.sparkSession.sparkContext.broadcast(automaton)

    def extract_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            features = [
                _value_features(value, broadcast_automaton.value)
                + _context_features(before, after, path)
                for before, after, path, value in zip(
                    *(column.to_pylist() for column in batch.columns[1:]), strict=True
                )
            ]
            yield make_record_batch(
                batch["row"], pa.array(features, pa.list_(pa.float64()))
            )

    inputs = wrap_in_struct(
        findings, **{name: sanitize_utf8(name) for name in FINDING_COLUMNS}
    )
    featurized = map_batches(
        inputs,
        extract_features,
        inputs.select("row").schema.toDDL() + ", features array<double>",
    )
    return featurized.withColumn("features", array_to_vector("features"))


def _value_features(value: str, automaton: ahocorasick.Automaton) -> list[float]:
    """Compute length, entropy, dictionary coverage and character-class transition frequencies."""
    n = max(len(value), 1)
    entropy = -sum(
        count / n * math.log2(count / n) for count in Counter(value).values()
    )
    coverage = sum(length for _, length in automaton.iter_long(value.lower())) / n
    transitions = Counter(pairwise(_CHARACTER_KINDS.get(char, "-") for char in value))
    return [
        len(value),
        entropy,
        coverage,
        *(transitions[pair] / n for pair in product("aA0-", repeat=2)),
    ]


def _context_features(before: str, after: str, path: str) -> list[float]:
    """Compute keyword proximity, the hashed preceding word, an assignment flag and path category flags."""
    preceding = _LETTERS.findall(before.lower())[::-1][:_N_NEIGHBOURS]
    following = _LETTERS.findall(after.lower())[:_N_NEIGHBOURS]
    path_words = _LETTERS.findall(path.lower())
    nearest_word_bucket = (
        zlib.crc32("".join(preceding[:1]).encode()) % _NEIGHBOUR_BUCKETS
    )
    features = [
        *(
            sum(
                0.5**distance
                for distance, word in enumerate(preceding)
                if word in keywords
            )
            for keywords in _NEIGHBOUR_WORDS
        ),
        *(not keywords.isdisjoint(following) for keywords in _NEIGHBOUR_WORDS),
        *(bucket == nearest_word_bucket for bucket in range(_NEIGHBOUR_BUCKETS)),
        before.rstrip("\"' ").endswith(("=", ":")),
        *(not keywords.isdisjoint(path_words) for keywords in _PATH_WORDS),
    ]
    return [float(feature) for feature in features]
