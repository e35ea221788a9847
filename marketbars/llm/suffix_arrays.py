"""Vectorized suffix array construction, longest common prefix (LCP) and search for a single shard.

All three consider only the first `depth` bytes of a suffix and treat the data as zero-padded.
"""

import numpy as np

from marketbars.llm import arrays

_OFFSET_BITS = 21
MAX_BYTES = (1 << _OFFSET_BITS) - 1
_SEARCH_BATCH_SIZE = 1 << 11
_SEARCH_STRIDES = (64, 8, 1)


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return suffix offsets in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes that share their first `prefix_len` bytes form a group, ranked by its position. Sorting a
    group by the rank `prefix_len` bytes ahead doubles `prefix_len`. Singleton groups are final and
    skipped in later rounds. Both ranks and the offset are packed into one integer, which sorts fastest.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"A suffix array holds at most {MAX_BYTES} bytes")
    indices = np.arange(len(data))
    suffix_array = np.empty_like(indices)
    ranks = np.zeros(len(data) + depth, np.int32)
    prefixes = arrays.sliding_uint64_view(data, byte_order=">").astype(np.uint64)
    suffixes = np.argsort(prefixes)
    keys, prefix_len = prefixes[suffixes], 8
    while len(keys):
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        new_ranks = np.maximum.accumulate(indices * is_boundary[:-1]) + 1
        suffix_array[indices], ranks[suffixes] = suffixes, new_ranks
        if prefix_len >= depth:
            break
        unsorted = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = (
            new_ranks[unsorted] << _OFFSET_BITS | ranks[suffixes + prefix_len]
        ) << _OFFSET_BITS | suffixes
        keys.sort()
        suffixes = keys & MAX_BYTES
        keys = keys >> _OFFSET_BITS
        prefix_len = 2 * prefix_len
    return suffix_array


def build_lcp_array(data: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array`, capped at `depth`.

    Uses the algorithm of Kasai et al., which visits suffixes in text order and carries each length
    over to the next suffix. When both suffixes of a pair advance by one matching byte, the lengths
    differ by one, so only the last pair of each such run is compared.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    byte_values = np.frombuffer(data + b"\0", np.uint8)
    continues_run = (predecessors[1:] == predecessors[:-1] + 1) & (
        byte_values[: size - 1] == byte_values[predecessors[:-1]]
    )
    run_tails = np.flatnonzero(np.append(~continues_run, True))

    uint64_view = arrays.sliding_uint64_view(data, depth + 8)
    tail_predecessors = predecessors[run_tails]
    lengths = _count_trailing_zero_bytes(
        uint64_view[run_tails] ^ uint64_view[tail_predecessors]
    )
    active_pairs = np.flatnonzero(lengths == 8)
    for offset in range(8, depth, 8):
        left = run_tails[active_pairs] + offset
        right = tail_predecessors[active_pairs] + offset
        matched_bytes = _count_trailing_zero_bytes(
            uint64_view[left] ^ uint64_view[right]
        )
        lengths[active_pairs] += matched_bytes
        active_pairs = active_pairs[matched_bytes == 8]

    match_ends = run_tails + np.minimum(
        lengths, size - np.maximum(run_tails, tail_predecessors)
    )
    permuted_lcp = np.repeat(match_ends, np.diff(run_tails, prepend=-1)) - np.arange(
        size
    )
    return np.minimum(permuted_lcp, depth).astype(np.int32)[suffix_array]


def _count_trailing_zero_bytes(values: np.ndarray) -> np.ndarray:
    """Count the trailing (least significant) zero bytes of each 64-bit integer."""
    return (np.bitwise_count(~values & (values - 1)) >> 3).astype(np.int64)


def search(
    data: bytes, suffix_array: np.ndarray, query: bytes, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Binary search for the `depth` bytes at each start in `query`. Return suffix array indices or -1."""
    data_view = _substring_view(data, depth)
    query_view = _substring_view(query, depth)
    indices = np.empty(len(starts), np.int64)
    for batch_start in range(0, len(starts), _SEARCH_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SEARCH_BATCH_SIZE)
        patterns = query_view[starts[batch]]
        candidates = np.searchsorted(data_view, patterns, sorter=suffix_array).clip(
            max=len(suffix_array) - 1
        )
        indices[batch] = np.where(
            data_view[suffix_array[candidates]] == patterns, candidates, -1
        )
    return indices


def find_substrings(
    data: bytes, suffix_array: np.ndarray, query: bytes, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return an offset in `data` for the `depth` bytes at each start in `query`, or -1 if absent.

    `starts` must be ascending. If two overlapping substrings are the same distance apart in both
    inputs, the matches between them can be interpolated, so a long match needs few searches.
    """
    offsets = np.full(len(starts), -1)
    is_pending = np.ones(len(starts), bool)
    for stride in _SEARCH_STRIDES:
        sampled = np.flatnonzero(is_pending[::stride]) * stride
        indices = search(data, suffix_array, query, starts[sampled], depth)
        offsets[sampled], is_pending[sampled] = (
            np.where(indices >= 0, suffix_array[indices], -1),
            False,
        )

        gaps = np.diff(starts[::stride])
        is_aligned = (offsets[::stride][:-1] >= 0) & (
            np.diff(offsets[::stride]) == gaps
        )
        inferred = np.flatnonzero(np.repeat(is_aligned & (gaps <= depth), stride))
        anchors = inferred - inferred % stride
        offsets[inferred], is_pending[inferred] = (
            offsets[anchors] + starts[inferred] - starts[anchors],
            False,
        )
    return offsets


def _substring_view(data: bytes, depth: int) -> np.ndarray:
    """Return the `depth`-byte substring at every offset, as a strided view of one padded copy."""
    return np.ndarray(len(data), f"S{depth}", data + bytes(depth), strides=(1,))
