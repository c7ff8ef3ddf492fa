"""NumPy and Arrow helpers for processing text within a task, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at once. Bounds memory usage without affecting results.
BLOCK_BYTES = 2 * 2**20
_ROW_OVERHEAD_BYTES = 64
# Longer spans are hashed individually instead of in vectorized eight-byte chunks.
_SHORT_SPAN = 24
_PREFIX_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def block_slices(texts: pa.Array) -> list[slice]:
    """Return contiguous row slices of about ``BLOCK_BYTES`` each. Longer texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // BLOCK_BYTES).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(texts)])]


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into blocks based on the byte size of ``column``."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in block_slices(batch[column]))
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since worker processes outlive their tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to the parent item index of each element in the flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand the given ranges into a flat array of indices."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def mask_to_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Look up the value for each key in ``wanted``, defaulting to zero. ``keys`` must be sorted."""
    result = np.zeros(wanted.shape, values.dtype)
    if len(keys):
        indices = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
        is_match = keys[indices] == wanted
        result[is_match] = values[indices[is_match]]
    return result


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``items`` at ``offsets`` into a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets * items.itemsize), pa.py_buffer(items)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    items: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Extract the given ranges of ``items`` into an Arrow binary array."""
    return split_at_offsets(
        items[positions(starts, stops - starts)], sizes_to_offsets(stops - starts)
    )


def build_byte_mask(members: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each span as a zero-padded, little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[starts] & _PREFIX_MASKS.take(sizes, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    sizes = stops - starts
    hashes, pending = splitmix64(sizes), slice(None)
    for offset in range(0, _SHORT_SPAN, 8):
        chunk = leading_bytes(data, starts[pending] + offset, sizes[pending] - offset)
        hashes[pending] = splitmix64(hashes[pending] ^ chunk)
        pending = np.flatnonzero(sizes > offset + 8)
    long_spans = map(slice, starts[pending].tolist(), stops[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[s]) for s in long_spans), np.uint64
    )
    return hashes
