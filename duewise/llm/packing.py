"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Best-fit bin packing is applied globally rather than per partition. Spark builds a histogram of
piece lengths and assigns row numbers ordered by length. A plan computed from the histogram alone
then maps each row number to a sequence and an offset.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewise.llm.batches import (
    Batches,
    make_binary_array,
    counts_to_offsets,
    make_list_array,
    map_batches,
    map_texts,
    make_record_batch,
    expand_ranges,
)
from duewise.llm.bin_plan import BinAssigner, plan_bins
from duewise.llm.corpus import wrap_in_struct
from duewise.llm.pretokens import SharedEncoder
from duewise.operators.ranking import add_global_row_number
from duewise.workspace import stage

ID_BYTES = 4


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into pieces of at most `capacity` tokens.

    Returns `doc_id, piece, start, length, ids`, where `ids` is binary (little-endian uint32). Null or
    empty text yields one piece containing only `eos_id`. Duplicate rows yield duplicate pieces.
    """
    shared_encoder = SharedEncoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = shared_encoder.get().encode_texts(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        n_pieces = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], n_pieces) + capacity * expand_ranges(
            np.zeros_like(n_pieces), n_pieces
        )
        pieces = make_binary_array(
            ids.view(np.uint8), ID_BYTES * np.append(starts, len(ids))
        )
        return [make_list_array(pieces, counts_to_offsets(n_pieces))]

    split_docs = map_texts(docs, ["doc_id"], tokenize_and_split, "pieces array<binary>")
    return split_docs.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`, replacing any existing columns with those names.

    Pieces longer than a third of the capacity are greedily paired, at most two per sequence; the rest
    are packed by best-fit decreasing. Sequences are numbered from 0 and have no gaps. Ties in length
    are broken by row hash, so the result is deterministic.
    Raises `ValueError` for a length outside 1..`capacity`.
    """
    is_valid_length = F.col("length").between(1, capacity)
    length = F.when(is_valid_length, F.col("length")).otherwise(0)
    wrapped = wrap_in_struct(
        pieces.drop("sequence_id", "offset"),
        length=length,
        copy=F.monotonically_increasing_id(),
    )
    wrapped = stage(wrapped.withColumn("tie_break", F.xxhash64("row")))
    histogram = dict(wrapped.groupBy("length").count().collect())
    if 0 in histogram:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    assigner = pieces.sparkSession.sparkContext.broadcast(
        BinAssigner(plan_bins(histogram, capacity))
    )

    def assign_bins(batches: Batches) -> Batches:
        for batch in batches:
            yield make_record_batch(
                batch["row"], *assigner.value.seats(batch["place"].to_numpy() - 1)
            )

    numbered = add_global_row_number(
        wrapped, ["length", "tie_break", "copy"], "place"
    ).select("row", "place")
    schema = numbered.select("row").schema.toDDL() + ", sequence_id long, offset long"
    return map_batches(numbered, assign_bins, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one row per sequence: `sequence_id, length, ids, doc_ids, offsets`.

    `offsets` holds the start of each piece, for attention masks. Each group is bounded by `capacity` token ids.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
