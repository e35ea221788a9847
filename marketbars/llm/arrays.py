"""NumPy helpers for offsets, ranges and hashing."""

from collections.abc import Sequence

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offsets of contiguous items, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the final end index."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any range. Ranges may overlap or exceed bounds."""
    starts, ends = (
        np.asarray(edges, np.int64).clip(0, size) for edges in (starts, ends)
    )
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, np.maximum(starts, ends), np.int32(-1))
    return np.cumsum(deltas[:size], dtype=np.int32) > 0


def valid_window_mask(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the start positions where a window of `length` crosses no boundary."""
    return range_coverage_mask(bounds[:-1], bounds[1:] - length + 1, int(bounds[-1]))


def sliding_uint64_view(
    data: bytes, padding: int = 0, byte_order: str = "<"
) -> np.ndarray:
    """Return a view of the uint64 at each byte offset, including `padding` trailing zero bytes."""
    padded = data + bytes(padding + 8)
    return np.ndarray(len(data) + padding, f"{byte_order}u8", padded, strides=(1,))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values."""
    values = (values ^ (values >> 31)) * _MIX_MULTIPLIER
    values ^= values >> 29
    return values


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit rolling hash of `length` values at each position, zero-padding the end."""
    size = len(values)
    prefix_sums = np.zeros(size + length, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(size, _HASH_BASE, np.uint64)),
        out=prefix_sums[1 : size + 1],
    )
    prefix_sums[size + 1 :] = prefix_sums[size]
    inverse_powers = np.cumprod(np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64))
    return mix_bits((prefix_sums[length:] - prefix_sums[:size]) * inverse_powers)
