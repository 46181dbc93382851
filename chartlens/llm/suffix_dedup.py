"""Exact substring deduplication across documents using suffix arrays (based on Lee et al., 2022).

The corpus is split into 2 MB *shards*. Every *window* of text has an *anchor*, a long content-defined substring chosen
by minimizer sampling (Grabowski and Raniszewski, 2015). A window whose anchor is unique in the corpus cannot be a
duplicate, so global anchor counts are used to prune each shard. The remaining text is indexed with a suffix array and
an LCP array, where equal windows are adjacent. This resolves duplicates within the shard and leaves the first
occurrence of each window.

First occurrences must then be compared across shards, but shuffling one suffix per byte would move 50 times the input
size. Instead, only suffixes at anchors that also occur in another shard are shuffled, range-partitioned by anchor hash.
Each range receives one sorted run per shard, merges the runs by binary search, and flags windows that occur in an
earlier document. To avoid skew, an anchor too frequent for one range is replaced by its windows, which are distributed
across all ranges.

Hashes are only used for pruning and partitioning. Every removal is confirmed by an exact byte comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.core.scratch import frees_scratch
from chartlens.llm.arrays import (
    as_strings,
    lengths_to_offsets,
    is_run_start,
    distinct,
    least,
    merge_windows,
    concat_ranges,
    common_prefix_lengths,
)
from chartlens.llm.blocks import (
    SHARD_KEYS,
    run_corpus_lookup,
    compute_num_shards,
    store,
    materialize_blocks,
    map_blocks_with_lookups,
)
from chartlens.llm.packets import compress, equal_ranges, expand
from chartlens.llm.sieve import sparse_left_join
from chartlens.llm.suffixes import (
    MAX_SHARD_BYTES,
    compute_lcp_array,
    find_non_singletons,
    merge_runs,
    build_suffix_array,
)
from chartlens.llm.words import hash_byte_windows, view_as_uint64, batch_by_size

_ROW_KEY = ["doc_id", "text_key"]
_CHUNK_TYPE = pa.struct(dict.fromkeys([*_ROW_KEY, "start", "length"], pa.int64()))
_SHARD_SCHEMA = "pieces array<struct<doc_id long, text_key long, start long, length long>>, n_bytes long, data binary"
_INDEX_SCHEMA = (
    f"{_SHARD_SCHEMA}, distances array<binary>, n_exports long, exports array<binary>"
)
# Multiplicative hash constant. Any large odd number works: it makes the order of 8-byte values non-lexicographic.
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# Anchor categories: occurs once, in a single shard, in multiple shards, or too often to fit in one range.
_UNIQUE, _LOCAL, _SHARED, _FREQUENT = range(4)


@dataclass(frozen=True)
class ShardingConfig:
    """Bytes per shard and suffixes per range. These bound task memory and never affect the result."""

    shard_bytes: int = MAX_SHARD_BYTES
    range_suffixes: int = 300_000


class _Shard(NamedTuple):
    """Document chunks sorted by document ID (``pieces``) and their concatenated bytes (``data``)."""

    pieces: pa.StructArray
    data: np.ndarray

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> "_Shard":
        data = pa.decompress(
            row["data"][0].as_buffer(), row["n_bytes"][0].as_py(), "zstd", asbytes=True
        )
        return cls(row["pieces"][0].values, np.frombuffer(data, np.uint8))

    def to_columns(self) -> dict:
        chunks = pa.ListArray.from_arrays([0, len(self.pieces)], self.pieces)
        return {
            "pieces": chunks,
            "n_bytes": [len(self.data)],
            "data": [pa.compress(self.data, "zstd", asbytes=True)],
        }

    def column(self, name: str) -> np.ndarray:
        return self.pieces.field(name).to_numpy()

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk index of each position and its byte offset within that chunk."""
        bounds = lengths_to_offsets(self.column("length"))
        chunk_ids = np.searchsorted(bounds, positions, side="right") - 1
        return chunk_ids, positions - bounds[chunk_ids]

    def holders(self, positions: np.ndarray) -> np.ndarray:
        return self.column("doc_id")[self.locate(positions)[0]]

    def starts_window(self, window: int) -> np.ndarray:
        """Return a mask of the positions where a full window fits before the end of the chunk."""
        fits = np.ones(len(self.data), bool)
        ends = np.cumsum(self.column("length"))
        fits[ends[:, None] - np.arange(1, window)] = False
        return fits

    def cut_to(
        self, window_starts: np.ndarray, window: int
    ) -> tuple["_Shard", np.ndarray]:
        """Return a shard of the spans covered by the given sorted windows, and each byte's original position."""
        starts, lengths = merge_windows(window_starts, window)
        (chunk_ids, offsets), source_positions = self.locate(starts), concat_ranges(
            starts, lengths
        )
        fields = [
            *(self.column(name)[chunk_ids] for name in _ROW_KEY),
            self.column("start")[chunk_ids] + offsets,
            lengths,
        ]
        return (
            _Shard(
                pa.StructArray.from_arrays(fields, type=_CHUNK_TYPE),
                self.data.take(source_positions),
            ),
            source_positions,
        )


class _Index(NamedTuple):
    """Deduplication index derived from a shard's suffix array.

    ``distances`` holds the distance from each window back to its first occurrence in the shard. ``exports`` holds the
    sorted suffixes sent to the cross-shard merge, encoded as ``2 * position`` for an anchor and ``2 * position + 1``
    for a window.
    """

    shard: _Shard
    distances: list[bytes]
    exports: np.ndarray
    addresses: np.ndarray | None = None

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> "_Index":
        exports = expand(row["exports"][0].as_py(), row["n_exports"][0].as_py())
        return cls(_Shard.read(row), row["distances"][0].as_py(), exports)

    def to_row(self) -> pa.Table:
        columns = {
            "distances": [self.distances],
            "n_exports": [len(self.exports)],
            "exports": [compress(self.exports)],
        }
        return pa.table({**self.shard.to_columns(), **columns})


def _max_anchor_offset(window: int) -> int:
    """Return the maximum offset of an anchor within its window. The anchor length is ``window`` minus this offset."""
    return min(window * 3 // 8, 31)


def _split_into_shards(
    window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack documents into shards. Chunks of a long document overlap so that each window falls in exactly one chunk."""
    chunks = (
        (doc_id, text_key, start, content[start : start + shard_bytes])
        for batch in batches
        for doc_id, text_key, content in zip(*batch.to_pydict().values())
        for start in range(0, len(content) - window + 1, shard_bytes - window + 1)
    )
    for shard_chunks in map(
        sorted, batch_by_size(chunks, lambda chunk: len(chunk[-1]), shard_bytes)
    ):
        metadata = pa.array(
            [(*location, len(content)) for *location, content in shard_chunks],
            _CHUNK_TYPE,
        )
        yield pa.record_batch(
            _Shard(
                metadata,
                np.frombuffer(b"".join(chunk[-1] for chunk in shard_chunks), "u1"),
            ).to_columns()
        )


def _select_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor position of every window: the minimizer (lowest hash) among the window's leading positions."""
    max_offset, span = _max_anchor_offset(window), 1
    min_keys = view_as_uint64(data)[:-1] << np.uint64(
        8 * max(8 - (window - max_offset), 0)
    )
    min_keys *= _HASH_MULTIPLIER
    min_keys &= ~np.uint64(MAX_SHARD_BYTES)
    min_keys |= np.arange(len(data), dtype=np.uint32)
    buffer = min_keys.copy()
    while span <= max_offset:
        step = min(span, max_offset + 1 - span)
        np.minimum(min_keys[:-step], min_keys[step:], out=buffer[:-step])
        min_keys, buffer, span = buffer, min_keys, span + step
    return min_keys.astype(np.int32) & MAX_SHARD_BYTES


def _get_distinct_anchors(
    shard: _Shard, anchors: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard's anchor positions, their distinct hashes, and each anchor's index into those hashes."""
    valid_anchors = anchors[shard.starts_window(window)]
    positions = valid_anchors[is_run_start(valid_anchors)]
    return positions, *distinct(
        hash_byte_windows(shard.data, positions, window - _max_anchor_offset(window))
    )


def _count_anchors(window: int, shard: _Shard) -> list[np.ndarray]:
    _, keys, inverse = _get_distinct_anchors(
        shard, _select_anchors(shard.data, window), window
    )
    return [keys, np.bincount(inverse)]


def _compute_first_occurrence_distances(
    shard: _Shard, order: np.ndarray, lcp: np.ndarray, window: int
) -> np.ndarray:
    """Return the distance from each window back to its first occurrence in the shard.

    Equal windows are adjacent in the suffix array, and the first occurrence belongs to the smallest document ID.
    """
    is_group_start = lcp < window
    tied = find_non_singletons(is_group_start)
    positions = order[tied]
    group_ids = np.cumsum(is_group_start[tied])
    is_window = shard.starts_window(window)[positions]
    positions = positions[is_window]
    group_ids = group_ids[is_window]
    distances = np.zeros(len(order), np.int32)
    distances[positions] = positions - least(group_ids, positions)[group_ids]
    return distances


def _build_shard_index(
    window: int, most_per_anchor: int, whole: _Shard, counts: np.ndarray
) -> pa.Table:
    """Index a shard's candidate duplicates, given the corpus-wide ``counts`` of its anchors."""
    anchors = _select_anchors(whole.data, window)
    positions, _, inverse = _get_distinct_anchors(whole, anchors, window)
    conditions = {
        _UNIQUE: counts == 1,
        _LOCAL: counts == np.bincount(inverse),
        _SHARED: counts <= most_per_anchor,
    }
    categories = np.zeros(len(anchors), np.int8)
    categories[positions] = np.select(
        list(conditions.values()), list(conditions), _FREQUENT
    )[inverse]
    categories = categories.take(anchors) * whole.starts_window(window)
    shard, source_positions = whole.cut_to(
        np.flatnonzero(categories != _UNIQUE), window
    )
    categories, anchor_offsets = (
        categories.take(source_positions),
        anchors.take(source_positions) - source_positions,
    )

    order, candidates = build_suffix_array(shard.data, window)
    distances = _compute_first_occurrence_distances(
        shard, order, compute_lcp_array(shard.data, order, candidates, window), window
    )
    by_anchor, by_window = (
        np.flatnonzero((categories == category) & (distances == 0))
        for category in (_SHARED, _FREQUENT)
    )
    export_mask = np.zeros((len(order), 2), bool)
    export_mask[by_anchor + anchor_offsets[by_anchor], 0] = export_mask[
        by_window, 1
    ] = True
    exported = order[(export_mask[:, 0] | export_mask[:, 1]).take(order)]
    indices, window_flags = np.nonzero(export_mask[exported])
    return _Index(
        shard, compress(distances), 2 * exported[indices] + window_flags
    ).to_row()


def _partition_exports_by_range(window: int, n_ranges: int, index: _Index) -> _Index:
    """Group the exports by range, preserving suffix order within each, and set ``addresses`` to their partition keys."""
    positions = index.exports >> 1
    is_window = index.exports & 1 == 1
    keys = hash_byte_windows(
        index.shard.data, positions, window - _max_anchor_offset(window)
    )
    keys[is_window] = hash_byte_windows(index.shard.data, positions[is_window], window)
    range_midpoints = ((2 * equal_ranges(n_ranges)(keys) + 1) << 31) // n_ranges << 32
    range_order = np.argsort(range_midpoints, kind="stable")
    return index._replace(
        exports=index.exports[range_order], addresses=range_midpoints[range_order]
    )


def _build_sorted_runs(window: int, index: _Index) -> list[np.ndarray]:
    """Return each export's partition key, context bytes, document ID, and left and right in-chunk context lengths."""
    shard = index.shard
    positions = index.exports >> 1
    max_offset = _max_anchor_offset(window)
    chunk_ids, offsets = shard.locate(positions)
    contexts = sliding_window_view(
        np.pad(shard.data, (max_offset, window)), max_offset + window
    )[positions]
    context_lengths = np.minimum(offsets, max_offset), np.minimum(
        shard.column("length")[chunk_ids] - offsets, window
    )
    return [
        index.addresses,
        as_strings(contexts),
        shard.column("doc_id")[chunk_ids],
        *context_lengths,
    ]


def _compute_duplicate_bitmasks(
    window: int, rows: np.ndarray, lcp: np.ndarray, *about: np.ndarray
) -> np.ndarray:
    """Compute the :func:`_merge_range` bitmasks for sorted suffixes, given each one's LCP with its predecessor."""
    (doc_ids, left_lengths, right_lengths), max_offset, (prefix_ids, bitmasks) = (
        about,
        _max_anchor_offset(window),
        np.zeros((2, len(rows)), np.int64),
    )
    for offset in range(max_offset + 1):
        if offset:
            prefix_ids = pd.factorize(prefix_ids << 8 | rows[:, max_offset - offset])[0]
        valid = np.flatnonzero(
            (left_lengths >= offset) & (right_lengths >= window - offset)
        )
        window_ids = pd.factorize(
            (np.cumsum(lcp < window - offset) * len(rows) + prefix_ids)[valid]
        )[0]
        bitmasks[
            valid[least(window_ids, doc_ids[valid])[window_ids] < doc_ids[valid]]
        ] |= (1 << offset)
    return bitmasks


def _merge_range(
    window: int, _range: np.ndarray, surroundings: np.ndarray, *about: np.ndarray
) -> list[np.ndarray]:
    """Merge a range's sorted runs and return one duplicate bitmask per suffix.

    Bit ``k`` is set if the window starting ``k`` bytes before the suffix also occurs in an earlier document.

    Fast path: inside a duplicated passage, all suffixes of an anchor have the same context, so a single comparison
    resolves all of its windows.
    """
    max_offset, rows = _max_anchor_offset(window), surroundings.view(np.uint8).reshape(
        len(surroundings), -1
    )
    order = merge_runs(as_strings(rows[:, max_offset:]))
    rows, doc_ids, left_lengths, right_lengths = (
        values.take(order, axis=0) for values in (rows, *about)
    )
    lcp = common_prefix_lengths(rows[:, max_offset:])
    is_group_start = lcp < window - max_offset
    anchor_ids = np.cumsum(is_group_start)
    bitmasks = np.zeros(len(order), np.int64)
    valid_bits = (2 << left_lengths) - (1 << window - right_lengths)
    bitmasks[order] = valid_bits * (least(anchor_ids, doc_ids)[anchor_ids] < doc_ids)
    context_differs = (
        is_run_start(as_strings(rows)) | is_run_start(valid_bits)
    ) & ~is_group_start
    unresolved = np.flatnonzero(np.bincount(anchor_ids, context_differs)[anchor_ids])
    bitmasks[order[unresolved]] = _compute_duplicate_bitmasks(
        window,
        *(
            values[unresolved]
            for values in (rows, lcp, doc_ids, left_lengths, right_lengths)
        ),
    )
    return [bitmasks]


def _find_shard_duplicate_spans(
    window: int, index: _Index, found: np.ndarray
) -> pa.Table:
    shard = index.shard
    is_duplicate = np.zeros(len(shard.data), bool)
    for offset in range(_max_anchor_offset(window) + 1):
        is_duplicate[(index.exports[found >> offset & 1 == 1] >> 1) - offset] = True
    distances = expand(index.distances, len(shard.data))
    repeat_positions = np.flatnonzero(distances)
    first_positions = repeat_positions - distances[repeat_positions]
    is_duplicate[repeat_positions] = is_duplicate[first_positions] | (
        shard.holders(first_positions) < shard.holders(repeat_positions)
    )
    starts, lengths = merge_windows(np.flatnonzero(is_duplicate), window)
    chunk_ids, chunk_offsets = shard.locate(starts)
    starts = shard.column("start")[chunk_ids] + chunk_offsets
    return pa.table(
        {
            **{name: shard.column(name)[chunk_ids] for name in _ROW_KEY},
            "start": starts,
            "end": starts + lengths,
        }
    )


@frees_scratch
def _build_indexes(rows: DataFrame, window: int, sharding: ShardingConfig) -> DataFrame:
    eligible_df = rows.where(F.isnotnull("doc_id") & (F.length("content") >= window))
    shards = materialize_blocks(
        eligible_df.mapInArrow(
            partial(_split_into_shards, window, sharding.shard_bytes), _SHARD_SCHEMA
        )
    )
    n_count_shards = compute_num_shards(
        shards, "n_bytes", SHARD_KEYS * (_max_anchor_offset(window) + 2) / 2
    )
    anchor_counts = run_corpus_lookup(
        shards,
        partial(_count_anchors, window),
        n_shards=n_count_shards,
        read=_Shard.read,
    )
    build_index = partial(_build_shard_index, window, sharding.range_suffixes // 4)
    return materialize_blocks(
        map_blocks_with_lookups(
            shards, [anchor_counts], build_index, _INDEX_SCHEMA, _Shard.read
        )
    )


@frees_scratch
def _find_duplicate_spans(
    rows: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return one row per text that has duplicates, with its maximal duplicate byte spans in ``removed``."""
    indexes = _build_indexes(rows, window, sharding)
    n_ranges = compute_num_shards(indexes, "n_exports", sharding.range_suffixes)

    def read_partitioned_index(row: pa.Table | pa.RecordBatch) -> _Index:
        return _partition_exports_by_range(window, n_ranges, _Index.read(row))

    bitmasks = run_corpus_lookup(
        indexes,
        partial(_build_sorted_runs, window),
        partial(_merge_range, window),
        n_ranges,
        read=read_partitioned_index,
    )
    schema = "doc_id long, text_key long, start long, end long"
    spans_df = map_blocks_with_lookups(
        indexes,
        [bitmasks],
        partial(_find_shard_duplicate_spans, window),
        schema,
        read_partitioned_index,
    )
    grouped_df = spans_df.groupBy(_ROW_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("parts")
    )
    starts_expr = "filter(parts, (part, at) -> (part.start <= get(parts, at - 1).end) IS NOT TRUE).start"
    ends_expr = "filter(parts, (part, at) -> (part.end >= get(parts, at + 1).start) IS NOT TRUE).end"
    merged_spans_expr = f"zip_with({starts_expr}, {ends_expr}, (first, last) -> struct(first AS start, last AS end)) AS removed"
    return store(grouped_df.selectExpr(*_ROW_KEY, merged_spans_expr))


@frees_scratch
def remove_repeated_bytes(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that also occurs in a document with a smaller integer ID.

    Windows may overlap, never cross document boundaries, and are matched against the original input rather than the
    deduplicated text. Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (maximal
    byte ranges, end exclusive), ``kept`` (the remaining bytes) and ``text`` (``kept`` decoded, with U+FFFD replacing
    any character split by a removal).

    Null or empty text yields empty text, and empty input yields no rows. A text longer than a shard is split across
    shards. Duplicates within a document are kept, and rows with the same ID, including duplicate rows, are never
    deduplicated against each other. Rows with a null ID are left intact and cause no removals from other rows.
    """
    if (
        not 1 <= window <= sharding.shard_bytes // 2
        or sharding.shard_bytes > MAX_SHARD_BYTES
    ):
        raise ValueError(
            f"window must be from 1 to half a shard, and a shard {MAX_SHARD_BYTES} bytes at most"
        )
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed_df = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_key"),
        content.alias("content"),
    )
    joined_df = sparse_left_join(
        keyed_df, _find_duplicate_spans(keyed_df, window, sharding), _ROW_KEY
    )
    kept_segments_expr = """zip_with(
        array_prepend(removed.end, 0L),
        array_append(removed.start, bigint(length(content))),
        (first, last) -> string(substring(content, int(first) + 1, int(last - first)))
    )"""
    deduplicated_df = joined_df.selectExpr(
        "doc_id",
        "bigint(length(content)) AS n_bytes",
        "coalesce(aggregate(removed, 0L, (total, span) -> total + span.end - span.start), 0) AS n_removed",
        "coalesce(removed, array()) AS removed",
        f"if(removed IS NULL, content, binary(array_join({kept_segments_expr}, ''))) AS kept",
    )
    return deduplicated_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )
