"""Queries that run each operator on the full `documents` table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.llm.corpus import read_documents, read_labels
from duewise.llm.exact_dedup import find_exact_duplicates
from duewise.llm.mixing import round_robin_weights, plan_mix
from duewise.llm.near_dedup import find_near_duplicates
from duewise.llm.packing import split_into_pieces, pack_pieces
from duewise.llm.personal_data import find_personal_data
from duewise.llm.pretokens import resolve_tokenizer_path
from duewise.llm.quality import classify_quality
from duewise.llm.repeats import remove_repeats
from duewise.llm.token_counts import count_tokens

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

MIX_CONFIG = {"weigh": round_robin_weights([3, 1, 2]), "budget": 1.5, "max_rate": 2.0}


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed position of each document piece, replacing its token ids with a checksum."""
    pieces = split_into_pieces(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def summarise_removals(cleaned: DataFrame) -> DataFrame:
    """Summarise `remove_repeats` output as removal counts and a SHA-256 digest of the retained bytes."""
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return build_packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix with a 150% budget and at most 2x upsampling per source."""
    return plan_mix(read_documents(spark, data_dir), **MIX_CONFIG)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a 0.85 similarity threshold."""
    return find_near_duplicates(
        read_documents(spark, data_dir), n_words=3, threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts for repeats of at least 200 bytes, and a digest of the retained bytes."""
    return summarise_removals(
        remove_repeats(read_documents(spark, data_dir), min_bytes=200)
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled as good, and whether it is sampled."""
    return classify_quality(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the base spans."""
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and that group's canonical document."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
