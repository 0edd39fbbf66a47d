"""Utilities for running NumPy code over Arrow text batches in size-limited slices."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from duewise.llm.corpus import text_or_empty
from duewise.workspace import is_local

SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MAX_VECTORIZED_SPAN = 256


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that needs to import this package on the workers."""
    _add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Run `applyInArrow` with a function that needs to import this package. Callers must keep groups small."""
    _add_package_to_worker_path(df.sparkSession)
    column_names = DataType.fromDDL(schema).names
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(func(group).columns, column_names), schema
    )


def map_texts(
    docs: DataFrame,
    keep_cols: Sequence[Column | str],
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply `func` to document texts, returning `keep_cols` followed by the output columns in `schema`.

    `func` receives whole texts, about `SLICE_BYTES` at a time, and returns one array per output column.
    """
    input_df = docs.select(*keep_cols, sanitize_utf8().alias("_text"))
    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in input_df.dtypes[:-1]
    )

    def transform_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield make_record_batch(*batch.columns[:-1], *func(batch.columns[-1]))

    return map_batches(input_df, transform_batches, f"{passthrough_schema}, {schema}")


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to `text` as an Arrow UDF. Unlike with `map_texts`, the other columns stay in the JVM."""
    _add_package_to_worker_path(spark)

    @F.arrow_udf(return_type)
    def transform_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch.column(0))
                for batch in slice_batches([make_record_batch(texts)])
            ]
        )

    return transform_texts(sanitize_utf8())


def sanitize_utf8(column_name: str = "text") -> Column:
    """Make a text column safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column_name))


def arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark SQL DDL type string to the Arrow type Spark expects."""
    return to_arrow_type(DataType.fromDDL(ddl))


def make_record_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """Build a record batch with placeholder column names, since Spark matches columns by position."""
    return pa.record_batch(list(columns), names=[str(i) for i in range(len(columns))])


def slice_batches(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """Yield slices with at most `slice_bytes` of text (the last column). An oversized text gets its own slice."""
    for batch in batches:
        _, offsets = flatten_bytes(batch.columns[-1])
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right"))
                - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and the offsets of its values."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range from `first` to `last`, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or digits."""
    return is_in_ascii_range(data | np.uint8(0x20), "a", "z") | is_in_ascii_range(
        data, "0", "9"
    )


def find_runs(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of bytes with the same nonzero class, split at text boundaries."""
    is_boundary = np.empty(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[nonzero_runs]
    return starts, boundaries[nonzero_runs + 1] - starts


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers beginning at each `starts[i]`."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SpanReader:
    """Vectorized reader that loads spans of a byte buffer as 64-bit words."""

    def __init__(self, data: np.ndarray):
        self._data = np.concatenate([data, np.zeros(16, np.uint8)])
        self.words = np.ndarray(len(data) + 9, "<u8", self._data, strides=(1,))

    def heads(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the first eight bytes of each span, zero-padded."""
        return self.words[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def window_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a 64-bit hash of the `length` bytes at each start offset. `length` must be at least 8."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in [*range(0, length - 8, 8), length - 8]:
            hashes = splitmix64(hashes ^ self.words[offset:][starts])
        return hashes

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        hashes = splitmix64(
            self.heads(starts, lengths)
            + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, min(_MAX_VECTORIZED_SPAN, lengths.max(initial=0)), 8):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = splitmix64(
                hashes[pending] ^ self.heads(starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self._data[starts[i] : starts[i] + lengths[i]]
            )
        return hashes


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the Python workers' PYTHONPATH in local mode."""
    if is_local(spark):
        environment = spark.sparkContext.environment
        paths = filter(None, environment.get("PYTHONPATH", "").split(os.pathsep))
        environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys([*paths, str(Path(__file__).parents[2])])
        )
