"""Conversions between Arrow batches and flat NumPy arrays within a task.

Ragged data is stored as a flat array of values plus *offsets*: item ``i`` consists of
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 1 << 16

Batches = Iterator[pa.RecordBatch]


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text"
) -> Batches:
    """Yield non-empty slices with about ``size`` bytes of ``column`` each, split on row boundaries."""
    for batch in batches:
        starts = counts_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        slice_ids = starts // size + np.arange(len(batch)) // MAX_SLICE_ROWS
        for start, end in pairwise(run_offsets(slice_ids)):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-item value counts to offsets."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all ``i``."""
    indices = (starts + counts - counts.cumsum()).repeat(counts)
    indices += np.arange(len(indices))
    return indices


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> 31)


def flag_first_and_duplicates(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for first occurrences and for values that occur more than once."""
    # Dictionary codes are assigned in order of first occurrence.
    codes = values.dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return is_first, np.bincount(codes)[codes] > 1


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into bytes and offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[filled.offset :][: len(filled) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each item's values into one element of an Arrow binary array."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_numbers(
    binaries: pa.Array, dtype: type[np.number]
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``binary_array`` into values and offsets."""
    data, byte_offsets = flatten_bytes(binaries)
    return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into values and offsets. Nulls are treated as empty."""
    return lists.flatten(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_single_batch(table: pa.Table) -> pa.RecordBatch:
    """Combine a non-empty table into a single record batch."""
    return pa.concat_batches(table.to_batches())
