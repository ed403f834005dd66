"""NumPy helpers for ragged arrays stored as flat values and list offsets (``bounds``)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rehash(values: np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the hash function selected by ``seed``."""
    return mix64(values + np.atleast_1d(seed + 1).astype(np.uint64) * GOLDEN_RATIO_64)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return np.diff(sizes_to_offsets(values)[bounds])


def row_sums(matrix: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` within each segment defined by ``bounds``."""
    totals = np.zeros((len(bounds) - 1, matrix.shape[1]))
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(matrix, bounds[non_empty])
    return totals


def count_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals that cover each of ``size`` positions."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists_of(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return an Arrow list array's offsets relative to its flattened values."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def is_in_row_list(
    hashes: np.ndarray, row_indices: np.ndarray, lists: pa.ListArray
) -> np.ndarray:
    """Check whether each 64-bit hash is in its row's list. Null lists are treated as empty."""
    list_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
    list_hashes = rehash(lists.flatten().to_numpy().view(np.uint64), list_indices)
    return np.isin(rehash(hashes.view(np.uint64), row_indices), list_hashes)


def flatten_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of an Arrow string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def binaries_of(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each list of numbers."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def sliding_integers(data: bytes, dtype: str) -> np.ndarray:
    """Read an integer of type ``dtype`` at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), dtype, data + bytes(8), strides=(1,))
