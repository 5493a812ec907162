"""Utilities for ragged arrays: variable-length rows stored as a flat array plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the SplitMix64 output function."""
    hashes = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.arange(len(lengths)).repeat(lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])`."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def count_per_row(
    row_ids: np.ndarray, keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct `(row, key)` pairs in ascending order, with their counts."""
    packed = row_ids << key_bits | keys.astype(np.int64, copy=False)
    packed.sort()
    starts, counts = find_runs(packed)
    packed = packed[starts]
    return packed >> key_bits, packed & ((1 << key_bits) - 1), counts


def portions(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed `target_size` by at most one row's size."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // target_size)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and row offsets of a string or binary array that has no nulls."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one binary value per row, without copying the elements."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_list_array(
    row_ids: np.ndarray, row_count: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group records into one list of structs per row. Records must be sorted by `row_ids`."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = np.searchsorted(row_ids, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, records)
