"""Test the edit-distance join against a brute-force comparison of all pairs. The corrupted texts are synthetic."""

import random
import string
from collections import Counter

import pytest

from duewise.operators.similarity import find_similar_pairs
from duewise.plans.texts import suggest_text_repairs
from duewise.sql_specs import load_sql_spec
from tests.support import to_multiset, connect_duckdb


def distance(a, b, limit=2):
    """Return the Levenshtein distance, capped at `limit + 1`."""
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or not limit or abs(len(a) - len(b)) > limit:
        return min(max(len(a), len(b)), limit + 1)
    return 1 + min(
        distance(x, y, limit - 1) for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def mutate(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "é", "\U0001f4c5"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(
    "max_block_pairs", [10**9, 3], ids=["one level", "blocks cut again"]
)
def test_similar_pairs_match_brute_force(spark, max_block_pairs):
    rng = random.Random(3)
    base_texts = [
        "",
        "a",
        "ab",
        "abab",
        "aaaaaaa",
        "day # of every month",
        "毎月#日に実施",
    ]
    left, right = (
        {mutate(rng, base_text) for base_text in base_texts for _ in range(40)}
        for _ in range(2)
    )
    expected = Counter(
        (a, b, edits) for a in left for b in right if (edits := distance(a, b)) <= 2
    )
    input_dfs = (
        spark.createDataFrame([(text,) for text in side], "text string")
        for side in (left, right)
    )
    assert to_multiset(find_similar_pairs(*input_dfs, max_block_pairs)) == expected


def test_long_texts_are_compared_without_truncation(spark):
    text = "".join(random.Random(1).choices(string.ascii_lowercase, k=20_000))
    df = spark.createDataFrame([(f"#{text}#",), (f"{text}###",)], ["text"])
    assert to_multiset(
        find_similar_pairs(df, spark.createDataFrame([(text,)], ["text"]))
    ) == {(f"#{text}#", text, 2): 1}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_repairs_suggest_closest_known_template(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with connect_duckdb(data_dir) as connection:
        rows = connection.sql(
            f"SELECT template, pattern_type FROM ({load_sql_spec('text_templates')})"
        ).fetchall()
    row_counts = Counter(template for template, _ in rows)
    known_templates = {template for template, pattern in rows if pattern != "unknown"}
    expected = Counter()
    for unknown in row_counts.keys() - known_templates:
        edits, _, best_match = min(
            (distance(unknown, known), -row_counts[known], known)
            for known in known_templates
        )
        if edits <= 2:
            expected[unknown, row_counts[unknown], best_match, edits] = 1
    assert expected
    assert to_multiset(suggest_text_repairs(spark, data_dir)) == expected
