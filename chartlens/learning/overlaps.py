"""Set similarity join for small vocabularies, where no element is rare enough to be a selective join key.

A fixed fraction of all pairs then qualifies, and joining on the elements would produce many rows per pair. Instead,
both sides are hash-partitioned into blocks. Each task compares two blocks using bitmaps and emits only the results it
derives from the matching pairs.
"""

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These limit memory usage per task and do not affect the results.
_BLOCK_ROWS = 1 << 15
_PAIR_BATCH_SIZE = 1 << 18
_WORD_BATCH_SIZE = 1 << 14


def compare_block_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to every pair of left and right blocks, covering each pair of rows exactly once."""
    n_left, n_right = (
        max(math.ceil(df.count() / _BLOCK_ROWS), 1) for df in (left_df, right_df)
    )
    n_left = max(
        n_left, left_df.sparkSession.sparkContext.defaultParallelism // n_right
    )
    n_tiles = n_left * n_right

    def group_by_tile(df: DataFrame, n_blocks: int, stride: int, other_stride: int):
        first_tile = F.pmod(F.xxhash64(*df.columns), n_blocks).cast("int") * stride
        tiles = F.sequence(
            first_tile,
            first_tile + (n_tiles // n_blocks - 1) * other_stride,
            F.lit(other_stride),
        )
        return (
            df.withColumn("_tile", F.explode(tiles))
            .repartitionById(n_tiles, "_tile")
            .groupBy("_tile")
        )

    return (
        group_by_tile(left_df, n_left, n_right, 1)
        .cogroup(group_by_tile(right_df, n_right, 1, n_right))
        .applyInArrow(compare_fn, schema)
    )


def find_overlapping_pairs(
    probes: pa.Array, sets: pa.Array, min_overlap_ratio: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe, set) row indices where the set contains at least ``min_overlap_ratio`` of the probe's elements.

    At least one element must be shared. Pairs are yielded in batches of bounded size, with each probe's contiguous.
    """
    if not len(probes) or not len(sets):
        return
    elements = sets.flatten().dictionary_encode()
    set_indices = pc.list_parent_indices(sets).to_numpy()
    # Bitmap index with one row per element and one bit per set. The last row is for elements not found in any set.
    index = np.zeros((len(elements.dictionary) + 1, math.ceil(len(sets) / 64)), "<u8")
    np.bitwise_or.at(
        index,
        (elements.indices.to_numpy(), set_indices // 64),
        1 << (set_indices % 64).astype("<u8"),
    )
    probe_elements = (
        pc.index_in(probes.flatten(), elements.dictionary)
        .fill_null(len(index) - 1)
        .to_numpy()
    )
    sizes = probes.value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    batch_size = max(_WORD_BATCH_SIZE // index.shape[1], 1)
    matches, n_matches = [], 0
    for size in np.unique(sizes).tolist():
        same_size_rows = np.flatnonzero(sizes == size)
        min_overlap = max(math.ceil(size * min_overlap_ratio), 1)
        for rows in np.split(
            same_size_rows, range(batch_size, len(same_size_rows), batch_size)
        ):
            matched_probes, matched_sets = _find_sets_with_min_overlap(
                index,
                probe_elements[offsets[rows] + np.arange(size)[:, None]],
                min_overlap,
            )
            matches.append((rows[matched_probes], matched_sets))
            if (n_matches := n_matches + len(matched_probes)) >= _PAIR_BATCH_SIZE:
                yield tuple(map(np.concatenate, zip(*matches)))
                matches, n_matches = [], 0
    if n_matches:
        yield tuple(map(np.concatenate, zip(*matches)))


def _find_sets_with_min_overlap(
    index: np.ndarray, probe_elements: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (probe, set) indices sharing at least ``min_overlap`` elements, given one column of elements per probe.

    Each pair has a bit-sliced counter (one bitmap per binary digit), initialized to overflow after ``min_overlap``
    increments.
    """
    overflow = np.zeros((probe_elements.shape[1], index.shape[1]), index.dtype)
    bit_slices = [
        ~overflow if -min_overlap >> bit & 1 else overflow.copy()
        for bit in range((min_overlap - 1).bit_length())
    ]
    for elements in probe_elements:
        carry = index[elements]
        for bit_slice in bit_slices:
            next_carry = bit_slice & carry
            bit_slice ^= carry
            carry = next_carry
        overflow |= carry
    word_indices = np.flatnonzero(overflow != 0)
    bit_indices = np.flatnonzero(
        np.unpackbits(
            overflow.take(word_indices).view(np.uint8), bitorder="little"
        ).view(bool)
    )
    return np.divmod(
        word_indices[bit_indices // 64] * 64 + bit_indices % 64, index.shape[1] * 64
    )
