"""Task-local suffix algorithms: suffix array construction, longest common prefix (LCP) arrays, and sorted run merging."""

import numpy as np

from chartlens.llm.arrays import is_run_start
from chartlens.llm.words import view_as_uint64

# A sort key packs a suffix's rank, the rank of its continuation, and its position, so each gets a third of 63 bits.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1

_STRETCH = 32


def find_non_singletons(is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices of elements in groups of two or more, given a mask of group starts."""
    return np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))


def _pack_prefix_keys(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's prefix into an integer key, and return the keys and the prefix length.

    Unused byte values are dropped from the alphabet so that as many bytes as possible fit in a key.
    """
    codes = np.cumsum(np.bincount(data, minlength=256) > 0, dtype=np.int16)
    base = int(codes[-1]) + 1
    depth = max(
        count for count in range(1, 9) if base**count <= 1 << 2 * _POSITION_BITS
    )
    symbols = np.pad(codes.take(data), (0, depth))
    keys = np.zeros(len(data), np.int64)
    for offset in range(depth):
        keys *= base
        keys += symbols[offset : offset + len(data)]
    return keys, depth


def build_suffix_array(
    data: np.ndarray, min_match_length: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same first ``depth`` bytes form a group. Sorting each group by the rank of the suffix ``depth``
    bytes ahead doubles the depth. Singleton groups are fully sorted and are skipped in later rounds.

    Also returns the positions of suffixes that may share ``min_match_length`` bytes with another suffix: those still
    tied after all rounds of at most that depth.
    """
    if len(data) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds {MAX_SHARD_BYTES} bytes at most")
    keys, depth = _pack_prefix_keys(data)
    order = np.empty(len(data), np.int32)
    ranks = np.zeros(len(data) + 1, np.int32)
    active_indices = suffixes = candidates = np.arange(len(data), dtype=np.int32)
    while len(active_indices):
        keys <<= _POSITION_BITS
        keys |= suffixes
        keys.sort()
        order[active_indices] = suffixes = keys & MAX_SHARD_BYTES
        keys >>= _POSITION_BITS
        is_group_start = is_run_start(keys)
        ranks[suffixes] = active_ranks = (
            np.maximum.accumulate(active_indices * is_group_start) + 1
        )
        unsorted = find_non_singletons(is_group_start)
        active_indices = active_indices.take(unsorted)
        suffixes = suffixes.take(unsorted)
        keys = keys[: len(unsorted)]
        keys[:] = active_ranks.take(unsorted)
        keys <<= _POSITION_BITS
        keys |= ranks[depth:].take(suffixes)
        candidates = suffixes if depth <= min_match_length else candidates
        depth *= 2
    return order, np.sort(candidates)


def _count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each pair of little-endian 64-bit values."""
    diff_bits = left ^ right
    return np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3


def compute_lcp_array(
    data: np.ndarray, order: np.ndarray, positions: np.ndarray, limit: int
) -> np.ndarray:
    """Compute the LCP of each suffix in ``order`` with its predecessor, capped at ``limit`` (Kasai et al., 2001).

    Only the suffixes at the sorted ``positions`` are computed; all others get 0. Advancing one byte in the text reduces
    the LCP by at most one, so each comparison resumes where the previous one stopped. Many segments of the text are
    scanned in lockstep so that each step is vectorized.
    """
    size = len(data)
    uint64_view = view_as_uint64(data)
    predecessors = np.full(size, size, np.int32)
    lcp = np.zeros(size, np.min_scalar_type(limit))
    predecessors[order[1:]] = order[:-1]
    match_ends = np.zeros(len(positions) // _STRETCH + 1, np.int64)
    for step in range(_STRETCH):
        current = positions[step::_STRETCH]
        previous = predecessors[current]
        matched = np.maximum(match_ends[: len(current)] - current, 0)
        max_lengths = np.minimum(size - np.maximum(current, previous), limit)
        active = np.flatnonzero(matched < max_lengths)
        while len(active):
            increments = _count_matching_bytes(
                uint64_view[current[active] + matched[active]],
                uint64_view[previous[active] + matched[active]],
            )
            matched[active] += increments
            active = active[(increments == 8) & (matched[active] < max_lengths[active])]
        lcp[current] = np.minimum(matched, max_lengths)
        match_ends = current + lcp[current].astype(np.int64)
    return lcp.take(order)


def merge_runs(suffixes: np.ndarray) -> np.ndarray:
    """Return the indices that sort concatenated sorted runs of byte strings, merging pairwise by binary search."""
    runs = np.split(
        np.arange(len(suffixes)), np.flatnonzero(suffixes[1:] < suffixes[:-1]) + 1
    )
    while len(runs) > 1:
        merged = [
            np.insert(
                left, np.searchsorted(suffixes.take(left), suffixes.take(right)), right
            )
            for left, right in zip(runs[0::2], runs[1::2])
        ]
        runs = merged + runs[2 * len(merged) :]
    return runs[0]
