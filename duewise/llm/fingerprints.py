"""Merkle tree document fingerprints: equal roots mean equal texts, and differing subtrees locate edits.

The root hashes a text's sections, each section hashes its paragraphs, and each paragraph (one line)
hashes its sentences. Sections use content-defined chunking: they end at a blank line or at a paragraph
selected by its hash (about one in four), so insertions leave the surrounding subtrees unchanged. Long
sentences are split into multiple leaves the same way, so edits can also be located in unpunctuated text.
Null is treated as empty, and an empty text produces a root with no children.
"""

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewise.llm.batches import (
    Batches,
    arrow_type,
    map_batches,
    map_texts,
    make_record_batch,
    slice_batches,
    sanitize_utf8,
)
from duewise.workspace import stage

_LINE = re.compile(r"[^\n]*\n|[^\n]+")
_SENTENCE = re.compile(r"[^.?!。？！]*+[.?!。？！]+\s*|[^.?!。？！]+")
_WORD = re.compile(r"\S{1,32}\s?|\s{1,32}")
_PARAGRAPHS_PER_SECTION = 4
_WORDS_PER_PHRASE = 8
_SHORTEST_PHRASE, _LONGEST_SENTENCE = 24, 160

_NODE_FIELDS = "digest: binary, start: int, end: int"
_SECTIONS_TYPE = (
    f"array<struct<{_NODE_FIELDS}, paragraphs: array<struct<{_NODE_FIELDS}>>>>"
)
_COMPARISON_TYPE = "struct<fingerprint: string, likeness: double, edits: array<struct<start: int, end: int>>>"


class Node(NamedTuple):
    """A Merkle tree node covering the code point range [`start`, `end`)."""

    digest: bytes
    start: int
    end: int
    children: Sequence["Node"] = ()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` (hex root digest) and `sections` with nested paragraphs."""
    sections_type = arrow_type(_SECTIONS_TYPE)

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        roots = [build_merkle_tree(text) for text in texts.to_pylist()]
        sections = [
            [
                (*node[:3], [child[:3] for child in node.children])
                for node in root.children
            ]
            for root in roots
        ]
        return [
            pa.array([root.digest.hex() for root in roots]),
            pa.array(sections, sections_type),
        ]

    return map_texts(
        docs,
        ["doc_id"],
        compute_fingerprints,
        f"fingerprint string, sections {_SECTIONS_TYPE}",
    )


def compare_versions(
    docs: DataFrame, version_cols: Sequence[str], keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compare each row's `text` with the texts in `version_cols`, without a shuffle.

    Return `keep_cols`, the `fingerprint` of `text`, and one struct per version column containing the
    version's `fingerprint`, its `edits` (spans with no match in `text`) and `likeness`, the fraction of
    both texts covered by matching subtrees. Identical texts, including empty ones, have a `likeness` of 1.
    """
    comparison_type = arrow_type(_COMPARISON_TYPE)

    def compare_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            passthrough, *versions, texts = batch.columns
            roots = [build_merkle_tree(text) for text in texts.to_pylist()]
            diffs = (
                map(
                    compare_trees,
                    roots,
                    (build_merkle_tree(text.as_py()) for text in col),
                )
                for col in versions
            )
            fingerprints = pa.array([root.digest.hex() for root in roots])
            yield make_record_batch(
                passthrough,
                fingerprints,
                *(pa.array(diff, comparison_type) for diff in diffs),
            )

    text_cols = (
        sanitize_utf8(name).alias(f"text_{i}")
        for i, name in enumerate([*version_cols, "text"])
    )
    input_df = docs.select(F.struct(*keep_cols).alias("_kept"), *text_cols)
    comparison_fields = "".join(f", {name} {_COMPARISON_TYPE}" for name in version_cols)
    schema = f"{input_df.select('_kept').schema.toDDL()}, fingerprint string{comparison_fields}"
    return map_batches(input_df, compare_batches, schema).select(
        "_kept.*", "fingerprint", *version_cols
    )


def find_changed_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two `fingerprint_documents` outputs and return `doc_id, start, end` for each new paragraph.

    The text itself is not needed: each tree level is anti-joined on digests, and only unmatched nodes are expanded.
    Paragraphs that were only moved or repeated are not reported. Duplicate rows count once, and a document
    whose id is null or missing from `old` is treated as entirely new.
    """

    def anti_join_nodes(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(
            right_df.select("doc_id", "digest").distinct(),
            ["doc_id", "digest"],
            "left_anti",
        )

    root_dfs = (
        df.select("doc_id", F.col("fingerprint").alias("digest"), "sections")
        for df in (old, new)
    )
    old, new = (stage(df.dropDuplicates(["doc_id", "digest"])) for df in root_dfs)
    for children_col in ("sections", "paragraphs"):
        unmatched_dfs = anti_join_nodes(old, new), anti_join_nodes(new, old)
        old, new = (
            stage(df.select("doc_id", F.inline(children_col))) for df in unmatched_dfs
        )
    return anti_join_nodes(new, old).select("doc_id", "start", "end")


def build_merkle_tree(text: str) -> Node:
    """Build a Merkle tree whose leaves cover the text without gaps."""
    sections, paragraphs, end = [], [], 0
    for line in _LINE.findall(text):
        leaves = []
        for sentence in _SENTENCE.findall(line):
            for chunk in (
                _split_phrases(sentence)
                if len(sentence) > _LONGEST_SENTENCE
                else (sentence,)
            ):
                start, end = end, end + len(chunk)
                leaves.append(
                    Node(hashlib.blake2s(b"\0" + chunk.encode()).digest(), start, end)
                )
        paragraphs.append(_make_parent_node(leaves))
        if (
            line.isspace()
            or paragraphs[-1].digest[0] % _PARAGRAPHS_PER_SECTION == 0
            or end == len(text)
        ):
            sections.append(_make_parent_node(paragraphs))
            paragraphs = []
    return _make_parent_node(sections)


def compare_trees(old: Node, new: Node) -> tuple[str, float, list[tuple[int, int]]]:
    """Return the new root's hex digest, the similarity score and the edited spans, skipping matching subtrees."""
    old_nodes, new_nodes = _find_unmatched_nodes([old], [new]), _find_unmatched_nodes(
        [new], [old]
    )
    while any(node.children for node in old_nodes + new_nodes):
        old_nodes, new_nodes = (
            [child for node in side for child in node.children]
            for side in (old_nodes, new_nodes)
        )
        old_nodes, new_nodes = _find_unmatched_nodes(
            old_nodes, new_nodes
        ), _find_unmatched_nodes(new_nodes, old_nodes)
    edits = []
    for leaf in new_nodes:
        start = edits.pop()[0] if edits and edits[-1][1] == leaf.start else leaf.start
        edits.append((start, leaf.end))
    n_changed_chars = sum(leaf.end - leaf.start for leaf in old_nodes + new_nodes)
    return new.digest.hex(), 1 - n_changed_chars / max(old.end + new.end, 1), edits


def _split_phrases(sentence: str) -> Iterator[str]:
    """Split a sentence at content-defined boundaries based on word hashes, falling back to a length limit."""
    phrase = ""
    for word in _WORD.findall(sentence):
        phrase += word
        if len(phrase) < _SHORTEST_PHRASE:
            continue
        if (
            zlib.crc32(word.encode()) % _WORDS_PER_PHRASE == 0
            or len(phrase) >= _LONGEST_SENTENCE
        ):
            yield phrase
            phrase = ""
    if phrase:
        yield phrase


def _make_parent_node(children: list[Node]) -> Node:
    digest = hashlib.blake2s(
        b"\1" + b"".join([child.digest for child in children])
    ).digest()
    return (
        Node(digest, children[0].start, children[-1].end, children)
        if children
        else Node(digest, 0, 0)
    )


def _find_unmatched_nodes(nodes: list[Node], other_nodes: list[Node]) -> list[Node]:
    digest_counts = Counter([other.digest for other in other_nodes])
    unmatched = []
    for node in nodes:
        if digest_counts.get(node.digest):
            digest_counts[node.digest] -= 1
        else:
            unmatched.append(node)
    return unmatched
