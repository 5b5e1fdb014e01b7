"""Vectorized helpers for text kernels that process Arrow batches on executors."""

import gc
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from segmill.llm.documents import text_bytes

# Maximum text bytes per kernel call, unless one document is larger. Kernel memory is a fixed multiple of this.
SLICE_BYTES = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITESPACE = b" \t\n\v\f\r"

# Byte classes for tokenization: a word is a run of bytes of the same class, and class 0 is dropped.
WHITESPACE_BYTE_CLASSES = bytes(0 if byte in WHITESPACE else 1 for byte in range(256))
PUNCTUATION_BYTE_CLASSES = bytes(
    0 if byte in WHITESPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)

# 2^64 divided by the golden ratio: the Fibonacci hashing multiplier.
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` has the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Shift per-word ``values`` by ``lag`` positions within each text, padding the start with 0."""
        shifted = np.roll(values, lag)
        for step in range(lag):
            positions = self.bounds[:-1] + step
            shifted[positions[positions < self.bounds[1:]]] = 0
        return shifted


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    input_col: Column | None = None,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to size-limited slices of the text column, or of a binary ``input_col``."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _with_memory_cleanup(
            kernel(texts[rows]) for texts in batches for rows in iter_slices(texts)
        )

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(apply_kernel, result_type).asNondeterministic()(
        text_bytes() if input_col is None else input_col
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with the same Arrow batch size limit and memory cleanup as ``apply_text_kernel``."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: _with_memory_cleanup(func(batches)), schema)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling at most ``SLICE_BYTES``; a larger text gets its own slice."""
    offsets, start = get_offsets(texts), 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the buffer offset of each value in a binary array, followed by the end offset of the last value."""
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(
        values.buffers()[1], offset_dtype, values.offset + len(values) + 1
    )
    return offsets[values.offset :].astype(np.int64)


def concat_binary(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the values of a binary array, returning the bytes and the offsets into them."""
    offsets = get_offsets(values)
    data = values.buffers()[2]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def cut(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, class_table: bytes = WHITESPACE_BYTE_CLASSES, lower: bool = False
) -> TokenizedTexts:
    """Tokenize texts into runs of the same byte class; ``lower`` lowercases ASCII letters first."""
    data, offsets = concat_binary(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[run_offsets[:-1]] != 0)
    words = (
        cut(data.lower() if lower else data, run_offsets)
        .take(word_runs)
        .dictionary_encode()
    )
    return TokenizedTexts(
        words.indices.to_numpy(),
        words.dictionary,
        np.searchsorted(run_offsets[word_runs], offsets),
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value in a binary array."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(False)), np.uint64, len(values)
    )


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two 64-bit hashes, order-sensitively. The high bits of the result make a good bucket index."""
    return (
        first ^ (first >> np.uint64(29)) ^ np.asarray(second, np.uint64)
    ) * np.uint64(_GOLDEN_RATIO)


def make_hash_combiner(first: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return ``combine_hashes`` with ``first`` bound and its xorshift precomputed for repeated calls."""
    premixed = first ^ (first >> np.uint64(29))

    def combine_with(second):
        mixed = premixed ^ second
        return np.multiply(mixed, np.uint64(_GOLDEN_RATIO), out=mixed)

    return combine_with


def sum_by_offsets(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets, using 64-bit accumulators."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def make_struct_array(**fields) -> pa.StructArray:
    """Build a struct array with the given arrays as its fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a byte limit.

    The default batch of 10,000 rows is tens of megabytes for documents, and each task holds several copies.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES * 7 // 8)


def _with_memory_cleanup(results: Iterable) -> Iterator:
    """Free models and buffers left by earlier tasks before yielding ``results``, since Python workers are reused."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    yield from results
