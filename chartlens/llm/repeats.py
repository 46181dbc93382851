"""Exact substring deduplication across documents, based on recompression (Jeż, 2015).

Recompression shortens a text level by level. Each level first replaces every run of one symbol with a new symbol, then
partitions the alphabet into left and right symbols and replaces every left-right pair. A symbol's name is a hash of
what it replaces, and its side is derived from that hash, so all tasks assign the same names with no shared dictionary.

A passage is therefore parsed identically wherever it occurs, except for a few symbols at its boundaries. Three Spark
stages rely on this:

1. Compute the lower levels for all text, and prune windows with an interior symbol that is unique to one document.
2. Compute all levels for the remaining text, and anchor each window on its longest interior symbol. Keep only anchors
   that occur more than once.
3. Group the occurrences of each anchor and extend them word by word in both directions. Two windows are equal if and
   only if they have the same anchor at the same offset and the extensions match up to both window boundaries.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlens.core.scratch import frees_scratch
from chartlens.llm.arrays import (
    as_strings,
    lengths_to_offsets,
    is_run_start,
    combine_hashes,
    distinct,
    least,
    merge_windows,
    lengths_to_segment_ids,
    concat_ranges,
    common_prefix_lengths,
    window_hashes,
    window_starts,
)
from chartlens.llm.blocks import (
    SHARD_KEYS,
    Block,
    run_corpus_lookup,
    block_schema,
    read_block,
    compute_num_shards,
    store,
    materialize_blocks,
    map_blocks_with_lookups,
    build_word_blocks,
)
from chartlens.llm.sieve import sparse_left_join
from chartlens.llm.words import iter_batch_slices, encode_texts, split_buffer

_ROW_KEY = ["doc_id", "text_key"]
_STRETCH = "doc_id long, text_key long, start long"
_EXTENDED_WORDS_PER_SHARD = 5_000_000


class Symbols(NamedTuple):
    """Symbols in text order, each covering ``sizes`` words from offset ``starts``.

    A symbol depends only on the words in ``context_starts:context_ends``, so it is produced wherever they recur.
    """

    names: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Collapse runs of the same symbol. A run's context includes both neighbours, which determine its boundaries."""
    run_starts = np.flatnonzero(is_run_start(symbols.names))
    run_lengths = np.diff(run_starts, append=len(symbols.names))
    names = symbols.names[run_starts]
    is_new = run_lengths > 1
    names[is_new] = combine_hashes(names[is_new], run_lengths[is_new].astype(np.uint64))
    starts = symbols.context_starts.take(run_starts - 1, mode="clip")
    ends = symbols.context_ends.take(run_starts + run_lengths, mode="clip")
    return (
        Symbols(
            names,
            symbols.starts[run_starts],
            symbols.sizes[run_starts] * run_lengths,
            starts,
            ends,
        ),
        is_new,
    )


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs. An unpaired symbol's context includes the neighbour it could have merged with."""
    is_left = combine_hashes(symbols.names, level) >> 63 == 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first_idx = np.flatnonzero(~np.roll(is_pair_start, 1))
    names = symbols.names[first_idx]
    sizes = symbols.sizes[first_idx]
    is_new = is_pair_start[first_idx]
    last_idx = first_idx + is_new
    pair_idx = np.flatnonzero(is_new)
    names[pair_idx] = combine_hashes(names[pair_idx], symbols.names[last_idx[pair_idx]])
    sizes[pair_idx] += symbols.sizes[last_idx[pair_idx]]
    starts = symbols.context_starts.take(first_idx - ~is_left[first_idx], mode="clip")
    ends = symbols.context_ends.take(last_idx + is_left[last_idx], mode="clip")
    return Symbols(names, symbols.starts[first_idx], sizes, starts, ends), is_new


class _Anchors(NamedTuple):
    """Runs of ``n_windows`` windows from ``firsts`` that share an anchor symbol. ``is_frequent`` flags hot keys."""

    firsts: np.ndarray
    n_windows: np.ndarray
    names: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    is_frequent: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Anchors":
        return _Anchors(*(values[indexer] for values in self))


def find_interior_symbols(
    words: np.ndarray, window: int, least_size: int = 1, levels: int | None = None
) -> Symbols:
    """Return the symbols whose context fits in a window and that span at least ``least_size`` words.

    Only the first ``levels`` levels are computed, or all levels if it is None.
    """
    # The sentinel at each end has a context too wide for any window, which propagates to every dependent symbol.
    starts = np.concatenate([[-window - 1], np.arange(len(words) + 1)]).astype(np.int32)
    ends = np.concatenate(
        [np.arange(len(words) + 1), [len(words) + window + 1]]
    ).astype(np.int32)
    symbols, results = (
        Symbols(np.pad(words, 1), starts, np.ones(len(starts), np.int32), starts, ends),
        [],
    )
    for level in islice(count(), levels):
        for compress in (_compress_runs, partial(_compress_pairs, level=level)):
            symbols, is_new = compress(symbols)
            fits_window = symbols.context_ends - symbols.context_starts <= window
            selected_idx = np.flatnonzero(
                is_new & fits_window & (symbols.sizes >= least_size)
            )
            results.append([values[selected_idx] for values in symbols])
        if not fits_window.any():
            break
    return Symbols(*map(np.concatenate, zip(*results)))


def _find_lower_level_symbols(window: int, block: Block) -> Symbols:
    """Return symbols up to the level where they average a fifth of a window.

    Symbols short enough to recur by chance are excluded.
    """
    return find_interior_symbols(
        block.hashes, window, window // 10, max(round(math.log(window / 5, 4 / 3)), 1)
    )


def _count_document_frequency(window: int, block: Block) -> list[np.ndarray]:
    """Return the block's distinct lower-level symbols and their document frequencies, capped at 2."""
    symbols = _find_lower_level_symbols(window, block)
    names, inverse = distinct(symbols.names)
    doc_idx = lengths_to_segment_ids(block.lengths)[symbols.context_starts]
    return [names, 1 + (least(inverse, doc_idx) != -least(inverse, -doc_idx))]


def _to_document_positions(block: Block, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Convert block offsets to row keys and word offsets within each document."""
    offsets = lengths_to_offsets(block.lengths)
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    word_offsets = block.column("start")[doc_idx] + starts - offsets[doc_idx]
    return {
        **{name: block.column(name)[doc_idx] for name in _ROW_KEY},
        "start": word_offsets,
    }


def _extract_candidate_spans(
    window: int, block: Block, holders: np.ndarray
) -> pa.Table:
    """Prune the block to the spans covered by windows whose lower-level symbols all occur in multiple documents."""
    symbols = _find_lower_level_symbols(window, block)
    is_unique = holders[distinct(symbols.names)[1]] == 1
    first_pruned = np.maximum(symbols.context_ends[is_unique] - window, 0)
    last_pruned = symbols.context_starts[is_unique]
    size = len(block.hashes) + 1
    unique_counts = np.cumsum(
        np.bincount(first_pruned, minlength=size)
        - np.bincount(last_pruned + 1, minlength=size)
    )
    windows = window_starts(block.lengths, window)
    starts, lengths = merge_windows(windows[unique_counts[windows] == 0], window)
    positions = pa.record_batch(_to_document_positions(block, starts)).to_struct_array()
    return Block(
        positions, lengths, block.hashes[concat_ranges(starts, lengths)]
    ).to_row()


def _max_over_covering_ranges(
    firsts: np.ndarray, lasts: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges covering each position, or 0 if there are none.

    As in a sparse table, each range is split into two overlapping ranges whose length is a power of two.
    """
    exponents = np.log2(lasts - firsts + 1).astype(int)
    max_values = np.zeros(size, np.int64)
    for exponent in range(exponents.max(initial=0), -1, -1):
        span, mask = 1 << exponent, exponents == exponent
        max_values[span:] = np.maximum(max_values[span:], max_values[:-span])
        for starts in (firsts[mask], lasts[mask] - span + 1):
            np.maximum.at(max_values, starts, values[mask])
    return max_values


def _select_anchors(window: int, block: Block) -> _Anchors:
    """Anchor each window on its longest interior symbol (the last on ties), or on its first word if it has none."""
    symbols = find_interior_symbols(block.hashes, window)
    windows = window_starts(block.lengths, window)
    order = np.argsort(symbols.sizes.astype(np.int64) << 32 | symbols.starts)
    window_ranges = (
        np.maximum(symbols.context_ends[order] - window, 0),
        symbols.context_starts[order],
    )
    ranks = _max_over_covering_ranges(
        *window_ranges, np.arange(1, len(order) + 1), len(block.hashes)
    )[windows]
    run_starts = np.flatnonzero(
        is_run_start(ranks)
        | is_run_start(windows - np.arange(len(windows)))
        | (ranks == 0)
    )
    firsts = windows[run_starts]
    has_symbol = ranks[run_starts] > 0
    names = block.hashes[firsts]
    starts = firsts.copy()
    sizes = np.ones_like(firsts)
    names[has_symbol], starts[has_symbol], sizes[has_symbol] = (
        values[order[ranks[run_starts][has_symbol] - 1]]
        for values in (symbols.names, symbols.starts, symbols.sizes)
    )
    return _Anchors(
        firsts,
        np.diff(run_starts, append=len(windows)),
        names,
        starts,
        sizes,
        np.zeros(len(firsts), bool),
    )


def _count_anchors(window: int, block: Block) -> list[np.ndarray]:
    names, inverse = distinct(_select_anchors(window, block).names)
    return [names, np.bincount(inverse)]


def _attach_shared_anchors(
    window: int, most_per_symbol: int, block: Block, counts: np.ndarray
) -> pa.Table:
    anchors = _select_anchors(window, block)
    counts = counts[distinct(anchors.names)[1]]
    shared_anchors = anchors._replace(is_frequent=counts > most_per_symbol).take(
        counts > 1
    )
    anchors_col = pa.array(
        [[values.astype(np.int64) for values in shared_anchors]],
        pa.list_(pa.list_(pa.int64())),
    )
    n_extended = pa.array(
        [np.where(shared_anchors.is_frequent, shared_anchors.n_windows, 1).sum()]
    )
    return (
        block.to_row()
        .append_column("anchors", anchors_col)
        .append_column("n_extended", n_extended)
    )


class _Extensions(NamedTuple):
    """A block's anchors, prepared for extension.

    ``slots`` maps each anchor to its index among the distinct anchors. ``addresses`` holds the shuffle keys of the
    distinct anchors in ascending order.
    """

    block: Block
    anchors: _Anchors
    slots: np.ndarray
    addresses: np.ndarray

    @classmethod
    def read(cls, window: int, row: pa.Table | pa.RecordBatch) -> "_Extensions":
        """Deserialize a row and key its anchors by symbol hash. Hot keys are split by window hash to avoid skew."""
        block = read_block(row)
        anchors = _Anchors(*(values.values.to_numpy() for values in row["anchors"][0]))
        n_splits = np.where(anchors.is_frequent, anchors.n_windows, 1)
        anchors = anchors._replace(n_windows=anchors.n_windows // n_splits).take(
            lengths_to_segment_ids(n_splits)
        )
        anchors = anchors._replace(
            firsts=anchors.firsts + concat_ranges(np.zeros_like(n_splits), n_splits)
        )
        first_hash, last_hash = window_hashes(block.hashes, window)[
            [anchors.firsts, anchors.firsts + anchors.n_windows - 1]
        ]
        keys, inverse = distinct(
            combine_hashes(
                combine_hashes(first_hash, last_hash), anchors.n_windows.view(np.uint64)
            )
        )
        keys[inverse] = np.where(
            anchors.is_frequent, first_hash, anchors.names.view(np.uint64)
        )
        order = np.argsort(keys, kind="stable")
        return cls(block, anchors, np.argsort(order)[inverse], keys[order])

    @property
    def holders(self) -> np.ndarray:
        return _to_document_positions(self.block, self.anchors.firsts)["doc_id"]


def _build_anchor_contexts(window: int, found: _Extensions) -> list[np.ndarray]:
    """Build the lookup columns for each distinct anchor.

    The columns are the shuffle key, the left and right contexts, the anchor size, the minimum and maximum number of
    words before the anchor in its windows, and the minimum document ID. Each context is the anchor's hash followed by
    the words on that side, nearest first.
    """
    representative_idx = np.empty(len(found.addresses), np.int64)
    representative_idx[found.slots] = np.arange(len(found.slots))
    anchors = found.anchors.take(representative_idx)
    words = sliding_window_view(np.pad(found.block.hashes, window), window)
    max_before = anchors.starts - anchors.firsts
    min_before = max_before - anchors.n_windows + 1
    contexts = (
        words[:, ::-1][anchors.starts + 1],
        words[anchors.starts + anchors.sizes + window - 1],
    )
    for context, context_length in zip(
        contexts, (max_before, window - anchors.sizes - min_before)
    ):
        context[np.arange(window) > context_length[:, None]] = 0
        context[:, 0] = anchors.names.view(np.uint64)
    min_doc_ids = least(found.slots, found.holders)
    return [
        found.addresses,
        *map(as_strings, contexts),
        anchors.sizes,
        min_before,
        max_before,
        min_doc_ids,
    ]


def _extend(
    window: int,
    _addresses: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    *about: np.ndarray,
) -> list:
    """Return a bitmask of duplicate windows for each anchor.

    Bit ``k`` is set if the window starting ``k`` words before the anchor also occurs in a document with a smaller ID.
    """
    sizes, min_before, max_before, doc_ids = about
    left_order = np.argsort(before)
    right_order = np.argsort(after)
    left_lcp, right_lcp = (
        common_prefix_lengths(
            context.take(order).view(np.uint64).reshape(len(order), -1)
        )
        - 1
        for context, order in ((before, left_order), (after, right_order))
    )
    right_lcp += sizes[right_order]
    (left_ids, right_ids), is_repeat = np.empty((2, len(sizes)), np.int64), np.zeros(
        (len(sizes), window), bool
    )
    for offset in range(window):
        left_ids[left_order], right_ids[right_order] = np.cumsum(
            left_lcp < offset
        ), np.cumsum(right_lcp < window - offset)
        active_idx = np.flatnonzero((min_before <= offset) & (offset <= max_before))
        window_ids = pd.factorize(left_ids[active_idx] << 32 | right_ids[active_idx])[0]
        is_repeat[active_idx, offset] = (
            least(window_ids, doc_ids[active_idx])[window_ids] < doc_ids[active_idx]
        )
    return [as_strings(np.packbits(is_repeat, axis=1))]


def _extract_verified_spans(
    window: int, found: _Extensions, bits: np.ndarray
) -> pa.Table:
    block, anchors, inverse, _ = found
    windows = concat_ranges(anchors.firsts, anchors.n_windows)
    anchor_idx = lengths_to_segment_ids(anchors.n_windows)
    is_global_repeat = np.unpackbits(
        bits.view(np.uint8).reshape(-1, bits.itemsize), axis=1
    ).view(bool)
    is_local_repeat = least(inverse, found.holders)[inverse] < found.holders
    is_repeat = (
        is_local_repeat[anchor_idx]
        | is_global_repeat[inverse[anchor_idx], anchors.starts[anchor_idx] - windows]
    )
    starts, lengths = merge_windows(windows[is_repeat], window)
    spans = _to_document_positions(block, starts)
    return pa.table({**spans, "end": spans["start"] + lengths})


@frees_scratch
def _build_candidate_blocks(rows: DataFrame, window: int) -> DataFrame:
    blocks = build_word_blocks(
        rows.where("doc_id IS NOT NULL").selectExpr(*_ROW_KEY, "0L AS start", "text")
    )
    n_shards = compute_num_shards(blocks, "n_words", SHARD_KEYS * max(1, window / 15))
    doc_freqs = run_corpus_lookup(
        blocks, partial(_count_document_frequency, window), n_shards=n_shards
    )
    schema = block_schema(StructType.fromDDL(_STRETCH))
    return materialize_blocks(
        map_blocks_with_lookups(
            blocks, [doc_freqs], partial(_extract_candidate_spans, window), schema
        )
    )


@frees_scratch
def _build_anchor_blocks(
    rows: DataFrame, window: int, most_per_symbol: int
) -> DataFrame:
    candidate_blocks = _build_candidate_blocks(rows, window)
    anchor_counts = run_corpus_lookup(candidate_blocks, partial(_count_anchors, window))
    schema = f"{block_schema(StructType.fromDDL(_STRETCH))}, anchors array<array<long>>, n_extended long"
    attach_anchors = partial(_attach_shared_anchors, window, most_per_symbol)
    return materialize_blocks(
        map_blocks_with_lookups(
            candidate_blocks, [anchor_counts], attach_anchors, schema
        )
    )


@frees_scratch
def _find_repeated_spans(rows: DataFrame, window: int) -> DataFrame:
    """Return one row per text that has duplicate passages, with their word ranges in ``removed``."""
    anchors_per_shard = max(_EXTENDED_WORDS_PER_SHARD // (2 * window), 1)
    reader = partial(_Extensions.read, window)
    anchor_blocks = _build_anchor_blocks(rows, window, anchors_per_shard // 4)
    n_shards = compute_num_shards(anchor_blocks, "n_extended", anchors_per_shard)
    bitmasks = run_corpus_lookup(
        anchor_blocks,
        partial(_build_anchor_contexts, window),
        partial(_extend, window),
        n_shards,
        read=reader,
    )
    spans_df = map_blocks_with_lookups(
        anchor_blocks,
        [bitmasks],
        partial(_extract_verified_spans, window),
        f"{_STRETCH}, end long",
        reader,
    )
    return store(
        spans_df.groupBy(_ROW_KEY).agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed")
        )
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"])
    ):
        data, offsets = encode_texts(chunk["text"])
        words, texts = split_buffer(data, offsets), []
        for row_idx, spans in enumerate(chunk["removed"].to_pylist()):
            first_word, boundaries = words.bounds[row_idx], [offsets[row_idx]]
            for span in spans:
                boundaries += [
                    words.starts[first_word + span["start"]],
                    words.ends[first_word + span["end"] - 1],
                ]
            boundaries.append(offsets[row_idx + 1] - 1)
            texts.append(
                b"".join(
                    data[start:end]
                    for start, end in zip(boundaries[0::2], boundaries[1::2])
                )
            )
        deduped_texts = pa.array(texts, pa.binary()).view(pa.string())
        yield chunk.drop_columns("text").append_column(
            "text", deduped_texts
        ).append_column("n_words", pa.array(words.counts))


@frees_scratch
def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller integer ID.

    Words are compared without normalization, and windows are matched against the original input, not the deduplicated
    output. Returns one row per input row: ``doc_id``, the remaining ``text`` with whitespace preserved, ``n_words``,
    ``n_removed``, and ``removed``, the removed ranges of word offsets.

    Empty or null text yields an empty string. Repeats within a document are kept, and rows with the same ID are not
    deduplicated against each other. Rows with a null ID are excluded from matching and keep all their words. Empty
    input returns no rows. Each text is processed by a single task, regardless of length. Words and symbols are compared
    by 64-bit hash.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    keyed_df = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"
    )
    joined_df = sparse_left_join(
        keyed_df, _find_repeated_spans(keyed_df, window), _ROW_KEY
    )
    annotated_df = joined_df.selectExpr(
        "doc_id", "coalesce(removed, array()) AS removed", "text"
    )
    deduped_df = annotated_df.mapInArrow(
        _remove_spans, StructType(list(annotated_df.schema)).add("n_words", "long")
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped_df.select(
        "doc_id", "text", "n_words", n_removed.alias("n_removed"), "removed"
    )
