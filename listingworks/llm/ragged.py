"""NumPy helpers for flattened ragged arrays. ``bounds`` holds each sequence's start offset, then the end offset."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier (2^64 divided by the golden ratio), and the two SplitMix64 finaliser multipliers.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence sizes to bounds."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    indices = np.repeat(starts - bounds[:-1], sizes)
    indices += np.arange(bounds[-1])
    return indices


def run_bounds(*columns: np.ndarray | pa.Array) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = False
    for column in columns:
        not_equal = np.not_equal if isinstance(column, np.ndarray) else pc.not_equal
        is_boundary[1:-1] |= np.asarray(not_equal(column[1:], column[:-1]), bool)
    return np.flatnonzero(is_boundary)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the sorted indices of all values that occur more than once."""
    order = np.argsort(values)
    sizes = np.diff(run_bounds(values[order]))
    return np.sort(order[np.repeat(sizes > 1, sizes)])


def find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or -1 if it is missing.

    Each distinct value is looked up once, in ascending order, for CPU cache locality.
    """
    if not len(keys):
        return np.full(len(values), -1)
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    positions = np.empty(len(distinct), np.int64)
    positions[order] = np.minimum(np.searchsorted(keys, distinct[order]), len(keys) - 1)
    return np.where(keys[positions] == distinct, positions, -1)[
        encoded.indices.to_numpy()
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each ``values[start:end]``."""
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(_powers(HASH_BASE, len(values)) * values, out=prefix[1:])
    return mix64(
        (prefix[ends] - prefix[starts])
        * _powers(pow(HASH_BASE, -1, 2**64), len(values))[starts]
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def as_binary(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from ``data``, split at ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an array of non-null strings, without copying the bytes."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values``, split at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 if it is null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def flatten(lists: pa.ListArray) -> np.ndarray:
    """Flatten the lists into a single NumPy array."""
    return lists.flatten().to_numpy(zero_copy_only=False)
