"""Convert ragged arrays between Spark, Arrow and NumPy in size-bounded batches.

A ragged array is a flat array of values plus ``offsets``: row ``i`` is ``offsets[i]:offsets[i + 1]``.
In a DataFrame, each row's values are packed into one binary value that Spark treats as opaque.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def pack_binary(values: np.ndarray, offsets: Iterable[int]) -> pa.Array:
    """Pack a ragged array into an Arrow binary array with one element per row."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack_binary(
    array: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string array, which must not contain nulls."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like ``pack_binary``, but encode counts as LEB128 varints, since most of them are small."""
    _, n_bits = np.frexp(counts | 1)
    byte_offsets = lengths_to_offsets((n_bits + 6) // 7)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions, remaining = byte_offsets[:-1], counts
    while len(remaining):
        data[positions] = remaining.astype(np.uint8)
        pending = np.flatnonzero(remaining > 0x7F)
        data[positions[pending]] |= 0x80
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    return pack_binary(data, byte_offsets[offsets])


def unpack_counts(array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``pack_counts`` into a flat array of counts."""
    data, _ = unpack_binary(array, np.uint8)
    # Decode each varint backwards from its last byte, the only one without the continuation bit.
    positions = np.flatnonzero(data <= 0x7F)
    counts = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 0x7F)
    while len(pending):
        positions[pending] -= 1
        counts[pending] = counts[pending] << 7 | data[positions[pending]] & 0x7F
        pending = pending[data[positions[pending] - 1] > 0x7F]
    return counts


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` of text. An oversized text gets its own slice."""
    _, offsets = unpack_binary(texts, np.uint8)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], max_bytes):
            yield batch[rows]


def make_text_udf(func: Callable[..., pa.Array], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any extra columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0])
        )
        return pa.concat_arrays(list(results))

    return F.arrow_udf(apply_in_slices, schema)


def choose_num_buckets(
    spark: SparkSession, n_values: int, values_per_bucket: int
) -> int:
    """Choose the number of hash buckets so that each fits in a task and all cores stay busy."""
    min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min_buckets, math.ceil(n_values / values_per_bucket))


def sort_by_bucket(
    bucket_ids: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order by bucket, the ids of non-empty buckets, and their offsets."""
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable")
    sorted_ids = bucket_ids[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
    return order, sorted_ids[starts], np.append(starts, len(bucket_ids))
