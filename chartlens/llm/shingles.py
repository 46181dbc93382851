"""Convert documents to sets of word shingles, ordered for prefix filtering."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartlens.core.scratch import frees_scratch
from chartlens.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    combine_hashes,
    distinct,
    lengths_to_segment_ids,
    window_hashes,
    window_starts,
)
from chartlens.llm.blocks import (
    Block,
    run_corpus_lookup,
    store,
    map_blocks_with_lookups,
    build_word_blocks,
)


def _extract_shingles(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document index of every shingle in the block."""
    starts = window_starts(block.lengths, width)
    hashes = [window_hashes(block.hashes, width)[starts]]
    doc_idx = [lengths_to_segment_ids(block.lengths)[starts]]
    offsets = lengths_to_offsets(block.lengths)
    for length in range(1, width):
        short_doc_idx = np.flatnonzero(block.lengths == length)
        words = block.hashes[(offsets[short_doc_idx, None] + np.arange(length)).ravel()]
        hashes.append(combine_hashes(window_hashes(words, length)[::length], length))
        doc_idx.append(short_doc_idx.astype(np.int32))
    return np.concatenate(hashes), np.concatenate(doc_idx)


def _build_shingle_index(
    width: int, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingles and distinct (document index, shingle index) pairs, sorted by document."""
    shingles, doc_idx = _extract_shingles(width, block)
    shingles, shingle_idx = distinct(shingles)
    pairs = doc_idx.astype(np.int64) << 32 | shingle_idx
    pairs.sort()
    pairs = pairs[is_run_start(pairs)]
    return shingles, (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _count_document_frequency(width: int, block: Block) -> list[np.ndarray]:
    shingles, _, shingle_idx = _build_shingle_index(width, block)
    return [shingles, np.bincount(shingle_idx)]


def _set_fingerprints(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return an order-independent 128-bit fingerprint for each set, made of two sums of its element hashes."""
    prefix_sums = np.cumsum(
        np.pad([hashes, combine_hashes(hashes, 1)], [(0, 0), (1, 0)]), axis=1
    )
    return pa.array(
        [
            sums.tobytes()
            for sums in np.diff(prefix_sums[:, lengths_to_offsets(sizes)]).T
        ],
        pa.binary(),
    )


def _build_ordered_sets(
    width: int, threshold: Fraction, block: Block, holders: np.ndarray
) -> pa.Table:
    shingles, doc_idx, shingle_idx = _build_shingle_index(width, block)
    is_shared = holders[shingle_idx] > 1
    sizes = np.bincount(doc_idx, minlength=len(block.docs))
    n_shared = np.bincount(doc_idx[is_shared], minlength=len(block.docs))
    is_candidate = n_shared * threshold.denominator >= sizes * threshold.numerator
    shared_idx = np.flatnonzero(is_shared & is_candidate[doc_idx])
    shared_idx = shared_idx[
        np.lexsort((holders[shingle_idx[shared_idx]], doc_idx[shared_idx]))
    ]
    return pa.table(
        {
            "doc_id": block.docs.field("doc_id"),
            "size": sizes,
            "fingerprint": _set_fingerprints(shingles[shingle_idx], sizes),
            "shared": pa.ListArray.from_arrays(
                lengths_to_offsets(n_shared * is_candidate),
                shingles[shingle_idx[shared_idx]].view(np.int64),
            ),
        }
    )


@frees_scratch
def shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's ``doc_id``, the ``size`` and ``fingerprint`` of its shingle set, and its ``shared`` shingles.

    A shingle is ``width`` consecutive ASCII-lowercased words, or all the words of a shorter text. ``shared`` lists the
    shingles that also occur in another row, by ascending document frequency; the rest cannot be in any intersection.
    It is empty if there are too few to reach the threshold, which prunes most documents before pair generation.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    blocks = build_word_blocks(docs.select("doc_id", "text"), lower=True)
    doc_freqs = run_corpus_lookup(blocks, partial(_count_document_frequency, width))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, size long, fingerprint binary, shared array<long>"
    return store(
        map_blocks_with_lookups(
            blocks, [doc_freqs], partial(_build_ordered_sets, width, threshold), schema
        )
    )
