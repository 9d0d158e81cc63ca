"""Vectorized operations on Arrow batches inside Spark tasks.

A ragged array is a flat array of values with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20
WHITESPACE = b" \t\n\v\f\r"
# Must be odd so that multiplication modulo 2^64 is invertible.
HASH_BASE = 0x9E3779B97F4A7C15


def iter_slices[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Yield consecutive slices of at most ``max_bytes`` (or one row) to bound memory use regardless of batch size."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from iter_slices(rows.slice(0, len(rows) // 2), max_bytes)
        yield from iter_slices(rows.slice(len(rows) // 2), max_bytes)
    elif len(rows):
        yield rows


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded slices. It must return the ``schema`` columns by name, all of equal length."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch, max_bytes):
                yield pa.RecordBatch.from_pydict(func(rows), schema=arrow_schema)
        # Spark keeps idle Python workers alive, and their allocators would otherwise retain peak memory.
        batch = rows = None
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    apply.__name__ = func.__name__
    return df.mapInArrow(apply, spark_schema)


def to_column_dict(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.column_names, batch.columns))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as dense zero-based integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array with no null lists."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten(), offsets - offsets[0]


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array with no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII ``separators`` and return the non-empty words with per-text offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    is_word_byte = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    is_boundary = np.concatenate([[True], ~is_word_byte])
    is_boundary[offsets] = True
    is_word_start = is_word_byte & is_boundary[:-1]
    word_bytes = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each string. The strings must be non-empty."""
    data, offsets = get_bytes_and_offsets(words)
    lengths = np.diff(offsets)
    powers = np.cumprod(np.full(lengths.max(initial=0), HASH_BASE, np.uint64))
    terms = powers[ranges(np.zeros_like(lengths), lengths)]
    terms *= data
    return mix64(np.add.reduceat(terms, offsets[:-1]) + lengths.astype(np.uint64))
