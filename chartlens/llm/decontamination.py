"""Detect benchmark items in documents with greedy string tiling (Wise, 1993), even if their parts were reordered.

Documents and items are joined on *seeds*, short word n-grams that occur in both. For each pair whose seeds could cover
enough of the item, the longest common run of unmarked words is repeatedly marked as a tile. A document is contaminated
if its tiles cover enough of any item. Matching ignores case and ASCII punctuation.

Document text is never shuffled. Each task uses a size-bounded Bloom filter to reduce its documents to excerpts of the
words that may belong to a seed. A benchmark that saturates the filter only makes those excerpts longer.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from chartlens.core.frames import union_all
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.core.skew import skew_join
from chartlens.llm.arrays import (
    merge_windows,
    lengths_to_segment_ids,
    concat_ranges,
    window_hashes,
    window_starts,
)
from chartlens.llm.words import iter_batch_slices, encode_texts, translate, split_buffer

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_MAX_FILTER_CELLS = 1 << 22
# Each of these 6-bit fields of a seed's hash sets one bit in a 64-bit cell; the higher bits select the cell.
_BLOOM_BIT_SHIFTS = (0, 6, 12)
_BLOOM_CELL_SHIFT = 18
_TILES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["item_start", "doc_start", "length"], pa.int32()))
)


@dataclass(frozen=True)
class TilingConfig:
    """Minimum tile length, and the minimum fraction and number of an item's words that tiles must cover.

    An item with fewer than ``min_words`` words must be fully covered.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_words: int = 8

    def is_enough(self, covered_words: Column) -> Column:
        """Return whether ``covered_words`` meets the contamination threshold for an item of ``item_words`` words."""
        item_words = F.col("item_words")
        return (covered_words / item_words >= self.min_coverage) & (
            covered_words >= F.least(item_words, F.lit(self.min_words))
        )


def _rolling_hashes(words: list[int | None], length: int) -> Iterator[tuple[int, int]]:
    """Yield the Karp-Rabin hash and start position of every window of ``length`` unmarked words."""
    base, prime = 1_000_003, (1 << 61) - 1
    base_power = pow(base, length, prime)
    hash_value = 0
    run_length = 0
    for pos, word in enumerate(words):
        if word is None:
            hash_value = run_length = 0
            continue
        run_length += 1
        hash_value = (
            hash_value * base
            + word
            - (words[pos - length] * base_power if run_length > length else 0)
        ) % prime
        if run_length >= length:
            yield hash_value, pos - length + 1


def _maximal_matches(
    item: list[int | None], text: list[int | None], length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-size, item_pos, text_pos)`` for every maximal unmarked match of at least ``length`` words."""
    text_index = defaultdict(lambda: defaultdict(list))
    for hash_value, text_pos in _rolling_hashes(text, length):
        text_index[hash_value][text[text_pos - 1] if text_pos else None].append(
            text_pos
        )
    for hash_value, item_pos in _rolling_hashes(item, length):
        for prev_word, text_positions in text_index.get(hash_value, {}).items():
            if prev_word is None or not item_pos or prev_word != item[item_pos - 1]:
                for text_pos in text_positions:
                    size = length
                    max_size = min(len(item) - item_pos, len(text) - text_pos)
                    while (
                        size < max_size
                        and item[item_pos + size] is not None
                        and item[item_pos + size] == text[text_pos + size]
                    ):
                        size += 1
                    if (
                        item[item_pos : item_pos + length]
                        == text[text_pos : text_pos + length]
                    ):
                        yield -size, item_pos, text_pos


def greedy_tiles(
    item: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as ``(item_pos, text_pos, length)``, longest first, then leftmost. None marks a gap in ``text``.

    Each scan halves the search length and finds all matches at least that long, so the number of scans is logarithmic.
    """
    item, text, tiles = list(item), list(text), []
    search_length = 2 * min(len(item), len(text))
    while search_length > min_match:
        search_length = max(search_length // 2, min_match)
        match_heap = sorted(_maximal_matches(item, text, search_length))
        while match_heap:
            neg_size, item_pos, text_pos = heappop(match_heap)
            word_pairs = zip(
                item[item_pos : item_pos - neg_size],
                text[text_pos : text_pos - neg_size],
            )
            unmarked = bytes(None not in pair for pair in word_pairs)
            if all(unmarked):
                item[item_pos : item_pos - neg_size] = text[
                    text_pos : text_pos - neg_size
                ] = [None] * -neg_size
                tiles.append((item_pos, text_pos, -neg_size))
                continue
            for run in re.finditer(b"\x01{%d,}" % search_length, unmarked):
                heappush(
                    match_heap,
                    (-len(run[0]), item_pos + run.start(), text_pos + run.start()),
                )
    return tiles


def _filter_to_seed_words(
    min_match: int, item: np.ndarray, words: np.ndarray, places: np.ndarray
) -> tuple[tuple, np.ndarray]:
    """Return the excerpt words that belong to one of the item's seeds, with None at each gap, and their positions."""
    excerpt_seeds, item_seeds = (
        window_hashes(hashes.view(np.uint64), min_match) for hashes in (words, item)
    )
    indices = concat_ranges(
        *merge_windows(np.flatnonzero(np.isin(excerpt_seeds, item_seeds)), min_match)
    )
    gaps = np.flatnonzero(np.diff(places[indices]) > 1) + 1
    return tuple(np.insert(words[indices].astype(object), gaps, None)), np.insert(
        places[indices], gaps, -1
    )


def _compute_tiles(min_match: int, item: str, words: str, places: str) -> Column:
    """Compute an item's tiles in an excerpt. Repeated quotations are cached regardless of their document position."""

    def tile_batch(
        items: pa.Array, excerpts: pa.Array, excerpt_positions: pa.Array
    ) -> pa.Array:
        cached_greedy_tiles = lru_cache(greedy_tiles)
        results = []
        for row in zip(items, excerpts, excerpt_positions):
            item_hashes, *excerpt = (scalar.values.to_numpy() for scalar in row)
            text, doc_positions = _filter_to_seed_words(
                min_match, item_hashes, *excerpt
            )
            tiles = cached_greedy_tiles(tuple(item_hashes.tolist()), text, min_match)
            results.append(
                [
                    (item_pos, doc_positions[text_pos], length)
                    for item_pos, text_pos, length in tiles
                ]
            )
        return pa.array(results, _TILES_TYPE)

    return F.arrow_udf(tile_batch, from_arrow_type(_TILES_TYPE))(item, words, places)


def _extract_excerpt_batches(
    min_match: int, cells: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    ):
        data, offsets = encode_texts(pc.utf8_lower(chunk["text"]))
        words = split_buffer(translate(data, _PUNCTUATION_TO_SPACE), offsets)
        hashes = words.hashes()
        starts = window_starts(words.counts, min_match)
        seeds = window_hashes(hashes, min_match)[starts]
        if cells is not None:
            cell = cells[(seeds >> _BLOOM_CELL_SHIFT) % len(cells)]
            passes_filter = np.all(
                [cell >> (seeds >> shift & 63) & 1 for shift in _BLOOM_BIT_SHIFTS],
                axis=0,
            )
            starts, seeds = starts[passes_filter], seeds[passes_filter]
        indices = concat_ranges(*merge_windows(starts, min_match))
        seed_offsets = np.searchsorted(starts, words.bounds)
        word_offsets = np.searchsorted(indices, words.bounds)
        list_columns = {
            "seeds": pa.ListArray.from_arrays(seed_offsets, seeds.view(np.int64)),
            "words": pa.ListArray.from_arrays(
                word_offsets, hashes[indices].view(np.int64)
            ),
            "places": pa.ListArray.from_arrays(
                word_offsets,
                indices - words.bounds[lengths_to_segment_ids(words.counts)[indices]],
            ),
        }
        passthrough_columns = {
            name: chunk[name] for name in chunk.schema.names if name != "text"
        }
        yield pa.record_batch({**passthrough_columns, **list_columns}).filter(
            np.diff(seed_offsets) > 0
        )


def _extract_excerpts(
    df: DataFrame, number: str, min_match: int, cells: np.ndarray | None = None
) -> DataFrame:
    """Replace ``text`` with the ``seeds`` that pass the optional Bloom filter, and their ``words`` and ``places``.

    Rows with no such seeds are dropped. ``number`` names the generated row ID column.
    """
    list_fields = [
        StructField(name, ArrayType(LongType()))
        for name in ("seeds", "words", "places")
    ]
    excerpts = df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        partial(_extract_excerpt_batches, min_match, cells),
        StructType([*df.drop("text").schema, *list_fields]),
    )
    return materialize(excerpts.withColumn(number, F.monotonically_increasing_id()))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the seeds as an array of 64-bit cells, capped at 32 MB."""
    cells = np.zeros(min(4 * seeds.count() + 1, _MAX_FILTER_CELLS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    cell_index = F.shiftrightunsigned("seed", _BLOOM_CELL_SHIFT) % len(cells)
    cell_masks = seeds.groupBy(cell_index).agg(F.bit_or(F.expr(bitmask_sql))).toArrow()
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells.view(np.uint64)


def _covered_positions(tiling: TilingConfig) -> Column:
    """Aggregate a group's seeds into the distinct item word positions they cover."""
    spans = F.transform(
        F.collect_set("place"),
        lambda start: F.sequence(start, start + tiling.min_match - 1),
    )
    return F.array_distinct(F.flatten(spans))


def _factor_out_templates(
    items: DataFrame, seeds: DataFrame, tiling: TilingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the items and templates to search for, and their join seeds with a ``credit`` of words assumed covered.

    Joining on a seed common to several items would pair each of them with every document that contains it, so common
    seeds are excluded from the join and their words are credited in full. If those words alone meet the contamination
    threshold, items with the same length and common words share a *template*, which is searched for once for the whole
    group. The template is the group's first item with its other words masked.
    """
    seed_flags = seeds.groupBy("seed").agg(
        (F.min("item") < F.max("item")).alias("is_common")
    )
    flagged_seeds = materialize(skew_join(seeds, seed_flags, "seed"))
    common_positions = (
        flagged_seeds.where("is_common")
        .groupBy("item", "item_words")
        .agg(_covered_positions(tiling).alias("common"))
    )
    signature_sql = "transform(common, (place, at) -> struct(words[place], place - get(common, at - 1) <=> 1))"
    common_items = common_positions.withColumn("common", F.sort_array("common")).join(
        items, "item"
    )
    template_key = F.when(
        tiling.is_enough(F.size("common")),
        F.xxhash64("item_words", F.expr(signature_sql)),
    )
    keyed_items = materialize(
        common_items.select(
            "item", "item_id", "words", "common", template_key.alias("template")
        )
    )
    first_item = F.min(F.struct("item_id", "item", "words", "common")).alias("first")
    template_groups = (
        keyed_items.dropna(subset="template")
        .groupBy("template")
        .agg(first_item, F.count("*").alias("n_items"))
    )
    templates = template_groups.select("template", "n_items", "first.*")

    # An item that is the only member of its template gets no credit and is joined on all its seeds.
    credited_items = keyed_items.join(
        templates.where("n_items = 1"), "item", "left_anti"
    )
    credits = credited_items.selectExpr("item", "template", "size(common) AS credit")
    item_seeds = flagged_seeds.join(credits, "item", "left").where(
        "credit IS NULL OR NOT is_common"
    )
    item_targets = items.join(credits, "item", "left").selectExpr(
        "item", "item_id", "template", "1L AS n_items", "words"
    )
    shared_templates = templates.where("n_items > 1")
    surrogate_key = {"item": -1 - F.col("item")}
    masked_words = F.expr(
        "transform(words, (word, place) -> if(array_contains(common, place), word, 0))"
    )
    template_seeds = (
        flagged_seeds.where("is_common")
        .join(shared_templates, "item", "left_semi")
        .withColumns(surrogate_key)
    )
    return (
        item_targets.unionByName(
            shared_templates.withColumns({**surrogate_key, "words": masked_words}).drop(
                "common"
            )
        ),
        union_all([item_seeds, template_seeds]).fillna({"credit": 0}),
    )


def _find_candidate_pairs(
    excerpts: DataFrame, seeds: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Return the (``doc``, ``item``) pairs whose shared seeds plus the item's credit meet the coverage threshold."""
    seed_matches = skew_join(
        excerpts.select("doc", F.explode(F.array_distinct("seeds")).alias("seed")),
        seeds,
        "seed",
    )
    pairs = seed_matches.groupBy("doc", "item", "item_words", "credit").agg(
        F.size(_covered_positions(tiling)).alias("covered")
    )
    return pairs.where(tiling.is_enough(F.col("covered") + F.col("credit"))).select(
        "doc", "item", "item_words"
    )


@frees_scratch
def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return every match between a document and an item of ``benchmark`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``text_key`` (a hash that distinguishes rows with the same ID), ``item_id``,
    ``item_words``, ``tiles`` (in word positions) and ``coverage`` of the item. Items of equal length may share a
    ``template`` of common words that meets the threshold on its own. A template match is reported as one row, with the
    items' minimum ID and their count as ``n_items``. An item also gets its own row only if the document matches more of
    it than the template.

    Texts with fewer than ``min_match`` words, including empty and null texts, never match. Long texts are not
    truncated. Items are deduplicated by text, keeping the minimum ID. Duplicate documents are reported once per
    occurrence, and null IDs pass through. If either input is empty, the result is empty.
    """
    unique_texts = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = _extract_excerpts(unique_texts, "item", tiling.min_match)
    seeds = items.selectExpr(
        "item", "size(words) AS item_words", "posexplode(seeds) AS (place, seed)"
    )
    keyed_docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    excerpts = _extract_excerpts(
        keyed_docs, "doc", tiling.min_match, _build_bloom_filter(seeds)
    )

    targets, join_seeds = _factor_out_templates(items, seeds, tiling)
    pairs = skew_join(
        _find_candidate_pairs(excerpts, join_seeds, tiling),
        targets.withColumnRenamed("words", "wanted"),
        "item",
    )
    tiles = _compute_tiles(tiling.min_match, "wanted", "words", "places").alias("tiles")
    columns = ("doc_id", "text_key", "item_id", "item_words", "template", "n_items")
    tiled_pairs = materialize(skew_join(pairs, excerpts, "doc").select(*columns, tiles))
    covered_words = F.aggregate(
        "tiles.length", F.lit(0), lambda acc, length: acc + length
    )
    return tiled_pairs.where(tiling.is_enough(covered_words)).withColumn(
        "coverage", covered_words / F.col("item_words")
    )


def _join_contamination_summary(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Pack each document into a ``row`` struct and left-join a summary of its benchmark matches."""
    join_keys = ["id_text", "text_key"]
    id_text = F.concat_ws("", F.col("doc_id").cast("string")).alias("id_text")
    best_match_aggs = F.expr(
        "min_by(item_id, struct(-coverage, item_id)) AS item_id"
    ), F.max("coverage").alias("coverage")
    # A template row already counts all its items, including those with their own rows, so avoid double counting.
    n_items = F.greatest(F.count_distinct("item_id"), F.max("n_items")).alias("n_items")
    matches = benchmark_matches(docs, benchmark, tiling)
    by_template = matches.groupBy(id_text, "text_key", "template").agg(
        n_items, *best_match_aggs
    )
    summary = by_template.groupBy(join_keys).agg(
        F.sum("n_items").alias("n_items"), *best_match_aggs
    )
    keyed_docs = docs.select(
        id_text, F.xxhash64("text").alias("text_key"), F.struct("*").alias("row")
    )
    return skew_join(keyed_docs, materialize(summary), join_keys, "left")


@frees_scratch
def contamination(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each input row's ``contaminated`` flag, matched item count, and best-covered item with its coverage.

    Ties in coverage are broken by the smallest item ID.
    """
    return _join_contamination_summary(
        docs.select("doc_id", "text"), benchmark, tiling
    ).selectExpr(
        "row.doc_id AS doc_id",
        "coverage IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(coverage, 0) AS coverage",
        "item_id",
    )


@frees_scratch
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all input columns."""
    return (
        _join_contamination_summary(docs, benchmark, tiling)
        .where("coverage IS NULL")
        .select("row.*")
    )
