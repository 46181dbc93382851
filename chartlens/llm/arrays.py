"""NumPy helpers for hashing, grouping and ranges, shared by the executor-side code of several operators."""

import numpy as np

# The constants of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = left * _GOLDEN_RATIO + right
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values by repeatedly doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        span += step
    return hashes


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first value and every value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the inverse indices that map each input to its unique value.

    Equivalent to ``np.unique`` but about twice as fast: a plain sort with the positions packed into the low bits gives
    a nearly correct order, and a stable sort finishes nearly sorted input in one pass.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint32)
    order.sort()
    order = (order & index_mask).astype(np.int32)
    sorted_hashes = hashes[order]
    order = order[np.argsort(sorted_hashes, kind="stable")]
    sorted_hashes.sort(kind="stable")
    is_first = is_run_start(sorted_hashes)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes[is_first], inverse


def sum_by_index(indices: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    """Return the sum of the integer values for each group index."""
    return np.bincount(indices, values, size).astype(np.int64)


def least(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum of the integer values for each group index."""
    minimums = np.full(indices.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, indices, values.astype(np.int64))
    return minimums


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of all the given ranges, in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def window_starts(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every window of ``width`` elements that fits within one of the consecutive segments."""
    return concat_ranges(
        lengths_to_offsets(lengths)[:-1], np.maximum(lengths - width + 1, 0)
    )


def merge_windows(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping windows into spans and return their starts and lengths. ``starts`` must be sorted ascending."""
    is_span_start = np.diff(starts, prepend=-width) >= width
    return (
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + width - starts[is_span_start],
    )


def as_strings(rows: np.ndarray) -> np.ndarray:
    """View each matrix row as a single byte string, so it can be sorted, searched and shuffled as one value."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1] * rows.itemsize}").ravel()


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of each matrix row's common prefix with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1)
