"""NumPy and Arrow array helpers."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset, the exclusive prefix sum of ``sizes``."""
    return np.cumsum(sizes, dtype=np.int64) - sizes


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given item sizes, return each element's item index and its offset within that item."""
    item_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        item_indices,
        np.arange(len(item_indices)) - start_offsets(sizes)[item_indices],
    )


def runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    if len(keys):
        boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        yield from (
            slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(keys)])
        )


def group_indices(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices at which each distinct key occurs, in ascending order."""
    order = np.argsort(keys, kind="stable")
    return (order[run] for run in runs(keys[order]))


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices that exceed ``limit`` by at most their last item."""
    return runs(start_offsets(sizes) // limit)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, padded with eight zeros, and each text's byte length."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.pad(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], (0, 8)
    ), np.diff(offsets)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 at byte offset ``i``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_windows(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the windows of ``length`` bytes (at least eight) that begin at the given offsets."""
    words = sliding_uint64_view(data)
    hashes = np.uint64(length)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = (words[offset:][starts] ^ hashes) * GOLDEN_GAMMA
        hashes ^= hashes >> 32
    return hashes * GOLDEN_GAMMA


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix, zero-padding each row to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
