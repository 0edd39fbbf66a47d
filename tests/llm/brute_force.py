"""Brute-force reference implementations used to verify the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from duewise.llm.pretokens import resolve_tokenizer_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, n_words: int) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words + 1, 1))}
        if words
        else set()
    )


def near_duplicates(
    rows: list[tuple[int, str | None]], n_words: int, threshold: float
) -> Counter:
    """Cluster documents by Jaccard similarity, comparing every pair that shares a shingle."""
    shingle_sets = {doc_id: shingles(text, n_words) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    min_jaccard = Fraction(str(threshold))
    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if clusters[a] is not clusters[b] and overlap >= min_jaccard * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return Counter(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id, _ in rows
    )


def repeated_passages(rows: list[tuple[int, str | None]], length: int) -> Counter:
    """Summarize repeated-passage removal per document by counting every sliding window of `length` bytes."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + length]
        for _, data in encoded_docs
        for i in range(len(data) - length + 1)
    )
    results = Counter()
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        cleaned = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        n_spans = sum(is_removed for is_removed, _ in groupby(removal_mask))
        results[
            doc_id,
            len(data),
            len(data) - len(cleaned),
            n_spans,
            hashlib.sha256(cleaned).hexdigest(),
        ] += 1
    return results


def token_ids(text: str | None, tokenizer_name: str) -> list[int]:
    """Encode the full text in a single call to the tokenizer library."""
    if tokenizer_name.endswith(".model"):
        return _load_sentencepiece_processor(tokenizer_name).encode(text or "")
    return _tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids


def bin_loads(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted bin loads after pairing large items and packing the rest with best-fit decreasing."""
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_items:
        loads.append(large_items.pop())
        if candidate_items := [
            length for length in large_items if loads[-1] + length <= capacity
        ]:
            large_items.remove(candidate_items[-1])
            loads[-1] += candidate_items[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Find PII spans using simple regexes and their validators."""

    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def passes_luhn(value: str) -> bool:
        doubled = "".join(
            str(int(digit) * (1 + i % 2))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = (
        (kind, match, is_valid)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def _load_sentencepiece_processor(name: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
