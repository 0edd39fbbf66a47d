"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.llm.corpus import BROADCAST_ROWS_SETTING
from duewise.operators.skew import SHARD_ROWS_SETTING
from duewise.workspace import stage

# Force the large-input code paths on small tables: shuffle joins for lookups and sharding for hot keys.
LARGE_INPUT_SETTINGS = {
    BROADCAST_ROWS_SETTING: 0,
    SHARD_ROWS_SETTING: 300,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "size",
    "place",
    "length",
    "kept",
    "rate",
    "copies",
    "text_sha256",
    "_text",
    "a.b c",
]

_SYLLABLES = "an be co de en fi go hu in jo ka le mi no or pe qu ra si tu ñu é".split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate `n_words` synthetic words with random punctuation and line breaks."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, blanks, duplicate rows and IDs, whitespace variants, special tokens and long texts."""
    rng = random.Random(0)
    duplicate_text = generate_prose(rng, 80)
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "One two",
        "ONE  TWO\n",
        "É é İ ẞ ΟΔΟΣ. 日本語。\U0001f4c5\0 e\u0301 \u0301a",
        "a\u00a0 b \u2003 c\u3000\nd\u0085 e\x1c f\u200b g",
        "it's  <|endoftext|>  we'll<|startoftext|>1,5. <|ENDOFTEXT|> 'S x'd'",
        "z" * 5_000,
        "ab " * 3_000,
        generate_prose(rng, 30_000),
    ]
    id_edge_cases = [(None, generate_prose(rng, 60)), (-(2**63), "low")]
    return [
        *enumerate(texts),
        (20, duplicate_text),
        (20, duplicate_text),
        (21, generate_prose(rng, 70)),
        *id_edge_cases,
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Stage `(doc_id, text[, source])` rows as a three-file table, adding all `CONFLICTING_COLUMN_NAMES` columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    docs = spark.createDataFrame(table).repartition(3)
    return stage(
        docs.select(
            "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )
    )


def read_sample_rows(
    data_dir: str,
    table_name: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    """Read the selected columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def assert_subset_of_docs(result: DataFrame, docs: DataFrame) -> None:
    """Assert that `result` has the same columns and types as `docs` and a subset of its rows."""
    assert result.dtypes == docs.dtypes
    assert set(result.collect()) <= set(docs.collect())
