"""Mine collocations with dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is hash-partitioned into a few *shards*, which are scanned cyclically, each by all tasks in parallel. Words
are counted from the first scan. A longer phrase becomes *active* in the scan after both of its subphrases (without the
first word and without the last) have reached the threshold, and stays active until it has been counted once in every
shard. Each scan therefore counts phrases of all lengths, and common phrases finish much sooner than they would with one
pass per length.

The counters are stored in a Spark table with one row of compressed arrays per key range, and each scan's counts are
shuffled into it. Scans only need to know when a phrase reached the threshold, which is broadcast as a hash table of
bounded size. Hash collisions in that table only cause redundant counting.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from chartlens.core.frames import top_n_per_group
from chartlens.core.scratch import (
    frees_scratch,
    release_materialized,
    create_scratch_dir,
)
from chartlens.core.skew import skew_join
from chartlens.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    distinct,
    least,
    concat_ranges,
    sum_by_index,
)
from chartlens.llm.blocks import store
from chartlens.llm.packets import (
    PACKET_SCHEMA,
    Entries,
    Partitioner,
    equal_ranges,
    repartition_and_group,
    plan_range_counts,
    decode_packets,
    relayed,
    encode_packets,
)
from chartlens.llm.sieve import PAGE_BITS, build_bitmap_pages, split_by_bloom_filter
from chartlens.llm.words import (
    Words,
    batch_by_size,
    iter_batch_slices,
    encode_texts,
    translate,
    split_buffer,
)

_PHRASE_DELIMITERS = ".,;:!?\x0b\x0c\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + _PHRASE_DELIMITERS).encode(),
    (ascii_lowercase + "\n" * len(_PHRASE_DELIMITERS)).encode(),
)
_NEVER_REACHED = 255
_AGGREGATION_BATCH_SIZE = 2_000_000
_BYTES_PER_SLOT = 64
_BYTES_PER_COUNTING_TASK = 32 << 20
_RANGES_PER_TASK = 4
_NUM_RANKING_TASKS = 256
_COUNTER_SCHEMA = f"{PACKET_SCHEMA}, frequent array<struct<key long, length long, row long, count long>>"
_PHRASE_KEY = ["group_key", "phrase"]


@dataclass(frozen=True)
class ScanConfig:
    """The shard count and the maximum number of one-byte slots to broadcast. Neither affects the results."""

    shards: int = 4
    max_slots: int = 1 << 25


class _Occurrences(NamedTuple):
    """Phrase occurrences as parallel arrays: key, length, activation scan, and position of the first word."""

    keys: np.ndarray
    lengths: np.ndarray
    since: np.ndarray
    places: np.ndarray


def _find_active_occurrences(
    rows: pa.RecordBatch, reached: np.ndarray, max_words: int
) -> tuple[Words, _Occurrences]:
    """Tokenize the rows and return their words and every occurrence of a phrase activated so far.

    For each hash slot, ``reached`` holds the first scan after a phrase in that slot reached the threshold. The empty
    phrase occurs once before every word, so a group's total word count is computed along with the other counts.
    """
    data, offsets = encode_texts(rows["text"])
    words = split_buffer(translate(data, _NORMALIZATION_TABLE), offsets)
    hashes = words.hashes()
    is_segment_start = np.zeros(len(words.starts) + 1, bool)
    is_segment_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    positions = np.arange(len(hashes))
    active_since = np.zeros(len(hashes), np.uint8)
    keys = np.repeat(rows["group_key"].to_numpy().view(np.uint64), words.counts)
    occurrences = []
    for length in range(max_words + 1):
        if length > 1:
            frequent_since = np.maximum(
                reached.take(keys.view(np.int64) & len(reached) - 1), active_since
            )
            active_since = np.maximum(frequent_since[:-1], frequent_since[1:])
            extendable = np.flatnonzero(
                (active_since != _NEVER_REACHED)
                & (np.diff(positions) == 1)
                & ~is_segment_start.take(positions[1:])
            )
            positions = positions.take(extendable)
            keys = keys.take(extendable)
            active_since = active_since.take(extendable)
        if length:
            keys = combine_hashes(keys, hashes[length - 1 :].take(positions))
        occurrences.append(
            (keys, np.full(len(keys), length, np.uint8), active_since, positions)
        )
    return words, _Occurrences(*map(np.concatenate, zip(*occurrences)))


def _aggregate_counters(
    keys: np.ndarray, *attributes: np.ndarray, counts: np.ndarray | None = None
) -> Entries:
    """Aggregate to one counter per distinct key: the minimum of each of ``attributes``, followed by the total count."""
    keys, inverse = distinct(keys)
    return Entries(
        keys,
        [
            *(least(inverse, values) for values in attributes),
            sum_by_index(inverse, counts),
        ],
    )


def _count_active_phrases(
    reached: Broadcast,
    max_words: int,
    oldest: int,
    ranges_of: Partitioner,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield packets of counters for the phrases activated in scan ``oldest`` or later.

    A counter holds the phrase's length, its activation scan, the ID of a row that contains it, and its count.
    """

    def extract_active(rows: pa.RecordBatch) -> list[np.ndarray]:
        words, occurrences = _find_active_occurrences(rows, reached.value, max_words)
        active_idx = np.flatnonzero(occurrences.since >= oldest)
        *columns, positions = (values.take(active_idx) for values in occurrences)
        return [
            *columns,
            np.repeat(rows["row"].to_numpy(), words.counts).take(positions),
        ]

    parts = (
        extract_active(batch[part])
        for batch in batches
        for part in iter_batch_slices(batch["text"])
    )
    for chunk in batch_by_size(
        parts, lambda columns: len(columns[0]), _AGGREGATION_BATCH_SIZE
    ):
        keys, lengths, active_since, row_ids = map(np.concatenate, zip(*chunk))
        chunk.clear()
        if len(keys):
            yield from encode_packets(
                row_ids[0],
                _aggregate_counters(keys, lengths, active_since, row_ids),
                ranges_of,
            ).to_batches()


def _merge_counter_packets(
    packets: GroupedData, min_count: int, oldest: int, ranges_of: Partitioner
) -> DataFrame:
    """Merge a scan's counters into one row per key range, pruning phrases that ended their cycle below the threshold."""

    def merge_range(range_packets: pa.Table) -> pa.Table:
        keys, (*attributes, counts), _ = decode_packets(range_packets)
        keys, (lengths, active_since, row_ids, counts), _ = _aggregate_counters(
            keys, *attributes, counts=counts
        )
        is_frequent = counts >= min_count
        retained_idx = np.flatnonzero(is_frequent | (active_since > oldest))
        counters = Entries(
            keys[retained_idx],
            [
                values[retained_idx]
                for values in (lengths, active_since, row_ids, counts)
            ],
        )
        row = encode_packets(range_packets["target"][0].as_py(), counters, ranges_of)
        columns = {
            "key": keys.view(np.int64),
            "length": lengths,
            "row": row_ids,
            "count": counts,
        }
        frequent = pa.record_batch(columns).filter(is_frequent).to_struct_array()
        return row.append_column(
            "frequent",
            pa.ListArray.from_arrays([0, len(frequent)], frequent)[: len(row)],
        )

    return packets.applyInArrow(merge_range, _COUNTER_SCHEMA)


def _materialize_shards(docs: DataFrame, group: Column, n_shards: int) -> DataFrame:
    """Write the texts to a scratch table partitioned by shard, which keeps each ``row`` ID and its shard stable."""
    rows = docs.select(group.cast("string").alias("group"), "text").selectExpr(
        "*",
        "xxhash64(`group`) AS group_key",
        "octet_length(text) AS n_bytes",
        "monotonically_increasing_id() AS row",
    )
    sharded = rows.withColumn("shard", F.pmod(F.hash("row"), n_shards))
    scratch_dir = create_scratch_dir(docs.sparkSession)
    sharded.write.mode("append").partitionBy("shard").parquet(scratch_dir.path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(scratch_dir.path)


def _mark_frequent_slots(
    reached: np.ndarray, frequent: DataFrame, next_scan: int
) -> bool:
    """Mark the frequent phrases' slots in ``reached`` in place, and return whether any slot was newly set."""
    n_empty_before = np.count_nonzero(reached == _NEVER_REACHED)
    for page, bitmap in build_bitmap_pages(
        frequent, F.col("key"), len(reached)
    ).collect():
        slots = page * PAGE_BITS + np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        )
        reached[slots] = np.minimum(reached[slots], next_scan)
    return np.count_nonzero(reached == _NEVER_REACHED) < n_empty_before


@frees_scratch
def _find_frequent_keys(
    texts: DataFrame, min_count: int, max_words: int, scanning: ScanConfig
) -> DataFrame:
    """Return the ``key`` and ``count`` of every frequent phrase, with the ID of a ``row`` that contains it."""
    sc = texts.sparkSession.sparkContext
    n_shards = scanning.shards
    n_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 0
    n_slots = min(max(2 * n_bytes // _BYTES_PER_SLOT, PAGE_BITS), scanning.max_slots)
    n_tasks = max(sc.defaultParallelism, n_bytes // _BYTES_PER_COUNTING_TASK)
    reached = np.full(1 << n_slots.bit_length() - 1, _NEVER_REACHED, np.uint8)
    is_frequent = F.col("count") >= min_count
    range_counts = plan_range_counts(texts.sparkSession, n_tasks * _RANGES_PER_TASK)
    partitioners = list(map(equal_ranges, range_counts))
    counters, scan, last_scan = None, 0, n_shards - 1
    while scan <= last_scan:
        reached_broadcast = sc.broadcast(reached)
        oldest = scan - n_shards + 1
        shard = texts.where(F.col("shard") == scan % n_shards).select(
            "group_key", "row", "text"
        )
        counts = shard.mapInArrow(
            partial(
                _count_active_phrases,
                reached_broadcast,
                max_words,
                max(oldest, 0),
                partitioners[0],
            ),
            PACKET_SCHEMA,
        )
        new_packets = relayed(
            counts, range_counts[-1], range_counts[0], partitioners[1:]
        )
        packets = (
            new_packets
            if counters is None
            else new_packets.union(counters.drop("frequent"))
        )
        totals = _merge_counter_packets(
            repartition_and_group(packets, n_tasks, "target"),
            min_count,
            oldest,
            partitioners[-1],
        )
        counters, previous_counters = store(totals), counters
        reached_broadcast.destroy()
        if previous_counters is not None:
            release_materialized(previous_counters)
        frequent = counters.selectExpr("inline(frequent)")
        scan = scan + 1
        if _mark_frequent_slots(
            reached, frequent.where(F.col("length").between(1, max_words - 1)), scan
        ):
            # A frequent phrase needs at most one cycle per word. Any later activity is due to a hash collision.
            last_scan = min(scan + n_shards, max_words * n_shards) - 1
    return frequent


def _decode_phrase_keys(
    max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resolve each row's ``wanted`` keys to phrase strings by locating them in the row's text."""
    for rows in (
        batch[part] for batch in batches for part in iter_batch_slices(batch["text"])
    ):
        words, occurrences = _find_active_occurrences(
            rows, np.zeros(1, np.uint8), max_words
        )
        requested, row_idx = rows["wanted"].flatten(), pc.list_parent_indices(
            rows["wanted"]
        )
        codes, keys = pd.factorize(requested.field("key").to_numpy())
        key_idx = pd.Index(keys).get_indexer(occurrences.keys.view(np.int64))
        occurrence_idx = np.empty(len(keys), np.int64)
        occurrence_idx[key_idx[key_idx >= 0]] = np.flatnonzero(key_idx >= 0)
        positions = occurrences.places[occurrence_idx[codes]]
        lengths = occurrences.lengths[occurrence_idx[codes]].astype(np.int32)
        phrase_words = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths),
            words.to_arrow().take(concat_ranges(positions, lengths)),
        )
        phrases = pc.binary_join(phrase_words.cast(pa.list_(pa.binary())), b" ").view(
            pa.string()
        )
        group_columns = {
            name: rows[name].take(row_idx) for name in ("group", "group_key")
        }
        yield pa.record_batch(
            {
                **group_columns,
                "phrase": phrases,
                "length": lengths,
                "count": requested.field("count"),
            }
        )


@frees_scratch
def frequent_phrases(
    docs: DataFrame,
    group: Column | None = None,
    min_count: int = 30,
    max_words: int = 4,
    scanning: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Find phrases of up to ``max_words`` words that occur at least ``min_count`` times in a group, such as a language.

    ASCII letters are lowercased. Texts are split into segments at ``.,;:!?`` and U+000A to U+000D, and segments into
    words at spaces and tabs. A phrase never spans segments, and its occurrences may overlap. The output columns are
    ``group`` as a string, its hash ``group_key``, the ``phrase`` joined by single spaces, its ``length`` in words and
    its ``count``. The count of the empty phrase is the group's total word count.

    Empty and null texts are ignored, and empty input yields no phrases. Duplicate rows are all counted, and document
    IDs are not used. Null is treated as a regular group. Each text, however long, is processed by a single task.
    Phrases are keyed by 64-bit hashes: with 10^13 distinct phrases, a given count has a 1 in 2 million chance of being
    inflated by a collision.
    """
    if (
        min(min_count, max_words, scanning.shards, scanning.max_slots) < 1
        or max_words * scanning.shards >= _NEVER_REACHED
    ):
        raise ValueError(
            f"all numbers must be at least 1, and max_words times shards less than {_NEVER_REACHED}"
        )
    texts = _materialize_shards(
        docs, F.lit("") if group is None else group, scanning.shards
    )
    frequent = _find_frequent_keys(texts, min_count, max_words, scanning)
    keys_by_row = store(
        frequent.groupBy("row").agg(
            F.collect_list(F.struct("key", "count")).alias("wanted")
        )
    )
    source_rows = split_by_bloom_filter(texts, keys_by_row, ["row"])[0].join(
        keys_by_row.hint("merge"), "row"
    )
    schema = "group string, group_key long, phrase string, length int, count long"
    return store(
        source_rows.select("group", "group_key", "text", "wanted").mapInArrow(
            partial(_decode_phrase_keys, max_words), schema
        )
    )


def _as_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(20, 0)")


def _score_phrases(phrases: DataFrame) -> DataFrame:
    """Return each multi-word phrase with its minimum Dice ``score`` over all splits, and that split's two counts."""
    splits = phrases.where("length > 1").selectExpr(
        "*", "explode(sequence(1, length - 1)) AS cut"
    )
    for side, word_count_expr in (("left", "cut"), ("right", "cut - length")):
        counts = phrases.selectExpr(
            "group_key", "phrase AS part", f"count AS {side}_count"
        )
        parts = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {word_count_expr})")
        )
        splits = skew_join(parts, counts, ["group_key", "part"])
    dice = F.call_function(
        "div",
        _as_decimal("count") * 2_000_000,
        _as_decimal("left_count") + _as_decimal("right_count"),
    )
    weakest_split = F.min(
        F.struct(dice.alias("score"), "cut", "left_count", "right_count")
    ).alias("weakest")
    return (
        splits.groupBy(phrases.columns)
        .agg(weakest_split)
        .select(*phrases.columns, "weakest.*")
    )


def _compute_max_enclosing_counts(phrases: DataFrame) -> DataFrame:
    """For each multi-word phrase contained in longer phrases, return the highest count among those as ``most``."""
    with_sizes = phrases.where("length > 2").selectExpr(
        "*", "explode(sequence(2, length - 1)) AS size"
    )
    subphrases = with_sizes.selectExpr(
        "*", "explode(sequence(size, length)) AS last"
    ).withColumn(
        "phrase",
        F.expr("substring_index(substring_index(phrase, ' ', last), ' ', -size)"),
    )
    return subphrases.groupBy(_PHRASE_KEY).agg(F.max("count").alias("most"))


def select_top_collocations(
    phrases: DataFrame, limit: int = 2000, max_enclosed_share: float = 0.8
) -> DataFrame:
    """Return each group's top ``limit`` multi-word :func:`frequent_phrases`, ranked by Dice coefficient.

    Splitting a phrase in two gives a ``left_count`` and a ``right_count``. Its ``score`` is twice its count divided by
    their sum, in integer millionths, at the first ``cut`` that minimizes it. A phrase is dropped if a longer frequent
    phrase containing it accounts for at least ``max_enclosed_share`` of its occurrences. ``rank`` orders by score,
    count and then the phrase's bytes, so there are no ties. ``group_words`` is the group's total word count. All
    arithmetic is exact.
    """
    numerator, denominator = (
        Fraction(max_enclosed_share).limit_denominator(1_000_000).as_integer_ratio()
    )
    scored = _score_phrases(phrases).join(
        _compute_max_enclosing_counts(phrases), _PHRASE_KEY, "left"
    )
    standalone = scored.where(
        F.isnull("most")
        | (_as_decimal("most") * denominator < _as_decimal("count") * numerator)
    )
    # One group may hold most of the phrases, so take the top N per salt bucket before the final ranking to avoid skew.
    order = [F.desc("score"), F.desc("count"), "phrase"]
    salted = standalone.withColumn("heat", F.pmod(F.hash("phrase"), _NUM_RANKING_TASKS))
    top_per_bucket = top_n_per_group(
        salted, ["group_key", "heat"], order, limit, "rank"
    )
    ranked = top_n_per_group(top_per_bucket, ["group_key"], order, limit, "rank")
    group_sizes = phrases.where("length = 0").selectExpr(
        "group_key", "count AS group_words"
    )
    return ranked.join(group_sizes, "group_key").selectExpr(
        "`group`",
        "bigint(rank) AS rank",
        "phrase",
        "count",
        "cut",
        "left_count",
        "right_count",
        "group_words",
        "score",
    )
