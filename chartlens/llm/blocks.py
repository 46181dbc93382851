"""Look up corpus-wide n-gram statistics without materializing a row per n-gram.

A corpus has about as many distinct n-grams as words, so the n-gram table is too large to broadcast, and a join with one
row per occurrence would shuffle many times the size of the text. Instead, the corpus is stored as *blocks* of hashed
words. Each block pre-aggregates its duplicate keys and sends them, as compressed arrays, to *shards* that each own a
range of the key space. A shard receives the requests for its keys from all blocks, and its responses are shuffled back
to the requesting blocks.

Blocks and shards are both bounded in size. Keys are hashes, so shards are balanced, and even the hottest key adds
only one entry per block.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlens.core.frames import union_all
from chartlens.core.scratch import materialize
from chartlens.llm.arrays import distinct, sum_by_index
from chartlens.llm.packets import (
    PACKET_SCHEMA,
    Entries,
    compress,
    equal_ranges,
    expand,
    repartition_and_group,
    plan_range_counts,
    decode_packets,
    relayed,
    encode_packets,
)
from chartlens.llm.words import iter_batch_slices, split_words
from chartlens.session import session_setting

SHARD_KEYS = 2_000_000

_BLOCK_WORDS = 1_000_000
# Multiplying by an odd constant spreads block IDs evenly over the key space, and its modular inverse recovers them.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 64)
# Rows can be several megabytes, so Parquet must check the row group size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Block(NamedTuple):
    """A batch of whole documents: their non-text columns, their word counts, and the hashes of all their words."""

    docs: pa.StructArray
    lengths: np.ndarray
    hashes: np.ndarray

    def column(self, name: str) -> np.ndarray:
        """Return the named column as an array with one value per document."""
        return self.docs.field(name).to_numpy(zero_copy_only=False)

    def to_row(self) -> pa.Table:
        """Serialize the block to a single row, dictionary-encoding the word hashes."""
        codes, vocabulary = pd.factorize(self.hashes)
        offsets = [0, len(self.docs)]
        return pa.table(
            {
                "docs": pa.ListArray.from_arrays(offsets, self.docs),
                "lengths": pa.ListArray.from_arrays(
                    offsets, pa.array(self.lengths, pa.int64())
                ),
                "n_words": [len(codes)],
                "n_different": [len(vocabulary)],
                "slots": [compress(codes)],
                "vocabulary": [compress(vocabulary)],
            }
        )


def read_block(row: pa.Table | pa.RecordBatch) -> Block:
    """Deserialize a block from a row produced by ``Block.to_row``."""
    # Arrow's pool retains memory freed by earlier batches. Release it for numpy, which is about to hit its peak usage.
    pa.default_memory_pool().release_unused()
    vocabulary = expand(
        row["vocabulary"][0].as_py(), row["n_different"][0].as_py()
    ).view(np.uint64)
    codes = expand(row["slots"][0].as_py(), row["n_words"][0].as_py())
    return Block(
        row["docs"][0].values, row["lengths"][0].values.to_numpy(), vocabulary[codes]
    )


def store(df: DataFrame) -> DataFrame:
    """Write a scratch table and delete its shuffle files immediately instead of waiting for garbage collection."""
    with session_setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df, _LARGE_ROW_PARQUET_OPTIONS)


def block_schema(doc_schema: StructType) -> str:
    """Return the DDL schema of ``Block.to_row`` for documents with the given schema."""
    return (
        f"docs array<{doc_schema.simpleString()}>, lengths array<long>, n_words long, n_different long, "
        "slots array<binary>, vocabulary array<binary>"
    )


def materialize_blocks(block_rows: DataFrame) -> DataFrame:
    """Assign IDs to rows from ``Block.to_row`` and materialize them, so blocks are stable across task retries."""
    return store(block_rows.withColumn("block", F.monotonically_increasing_id()))


def build_word_blocks(docs: DataFrame, lower: bool = False) -> DataFrame:
    """Group the documents into materialized blocks of about a million words. Longer documents are never split."""
    block_words = _BLOCK_WORDS

    def merge_blocks(parts: list[Block]) -> list[pa.RecordBatch]:
        columns, lengths, hashes = zip(*parts)
        return (
            Block(
                pa.concat_arrays(columns),
                np.concatenate(lengths),
                np.concatenate(hashes),
            )
            .to_row()
            .to_batches()
        )

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[Block] = []
        for rows in (
            batch[part]
            for batch in batches
            for part in iter_batch_slices(batch["text"])
        ):
            words = split_words(rows["text"], lower)
            pending.append(
                Block(
                    rows.drop_columns("text").to_struct_array(),
                    words.counts,
                    words.hashes(),
                )
            )
            if (
                sum(len(part.hashes) + len(part.docs) for part in pending)
                >= block_words
            ):
                yield from merge_blocks(pending)
                pending = []
        if pending:
            yield from merge_blocks(pending)

    return materialize_blocks(
        docs.mapInArrow(generate_blocks, block_schema(docs.drop("text").schema))
    )


def add_up(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Return the total count for each entry's key, aligned with the input."""
    inverse = distinct(keys)[1]
    return [sum_by_index(inverse, counts)[inverse]]


def compute_num_shards(blocks: DataFrame, column: str, per_shard: float) -> int:
    """Return the column's total divided by ``per_shard``, with a minimum of one shard per core."""
    total = blocks.agg(F.sum(column)).first()[0] or 0
    return max(
        blocks.sparkSession.sparkContext.defaultParallelism, int(total / per_shard)
    )


def run_corpus_lookup(
    blocks: DataFrame,
    request_fn: Callable[[Any], Sequence[np.ndarray]],
    response_fn: Callable[..., Sequence[np.ndarray]] = add_up,
    n_shards: int | None = None,
    tally: Callable[..., int] | None = None,
    read: Callable[[pa.Table | pa.RecordBatch], Any] = read_block,
) -> DataFrame:
    """Run every block's lookup requests against the shards and return the materialized responses.

    ``request_fn(block)`` returns sorted 64-bit keys, followed by parallel arrays of integers or byte strings.
    ``response_fn(keys, *arrays)`` receives all requests sent to one shard and returns arrays aligned with them.
    ``tally`` takes the same arguments and returns one number per shard; the ``tally`` column sums to the total of those
    numbers. By default, shards are sized for one key per word. For blocks that hold something other than words, pass
    ``read`` and ``n_shards``.
    """
    n_blocks, n_shards = blocks.count(), n_shards or compute_num_shards(
        blocks, "n_words", SHARD_KEYS
    )
    request_range_counts, response_range_counts = (
        plan_range_counts(blocks.sparkSession, n_targets)
        for n_targets in (n_shards, n_blocks)
    )
    shard_partitioners = list(map(equal_ranges, request_range_counts))
    block_partitioners = [
        *map(equal_ranges, response_range_counts[:-1]),
        lambda hashed_ids: hashed_ids * np.uint64(_HASH_MULTIPLIER_INVERSE),
    ]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            keys, *values = request_fn(read(row))
            yield from encode_packets(
                row["block"][0].as_py(), Entries(keys, values), shard_partitioners[0]
            ).to_batches()

    def build_responses(packets: pa.Table) -> pa.Table:
        keys, values, block_ids = decode_packets(packets)
        shard_tally = tally(keys, *values) if tally else 0
        values = response_fn(keys, *values)
        keys = block_ids.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        entries = Entries(keys, values).sorted_by(keys)
        del keys, values, block_ids
        return encode_packets(
            packets["target"][0].as_py(), entries, block_partitioners[0], shard_tally
        )

    requests = relayed(
        blocks.mapInArrow(build_requests, PACKET_SCHEMA),
        n_blocks,
        request_range_counts[0],
        shard_partitioners[1:],
    )
    responses = repartition_and_group(
        requests, request_range_counts[-1], "target"
    ).applyInArrow(build_responses, PACKET_SCHEMA)
    return store(
        relayed(
            responses,
            request_range_counts[-1],
            response_range_counts[0],
            block_partitioners[1:],
        )
    )


def map_blocks_with_lookups(
    blocks: DataFrame,
    lookups: Sequence[DataFrame],
    map_fn: Callable[..., pa.Table],
    schema: str,
    read: Callable[[pa.Table], Any] = read_block,
) -> DataFrame:
    """Apply ``map_fn(block, *arrays)`` to every block and return the resulting rows.

    The arrays hold the responses in the order of the block's keys, concatenated across the tables in ``lookups``.
    A block that made no requests receives a single empty array.
    """

    def process_block(row: pa.Table, packets: pa.Table) -> pa.Table:
        lookup_ids = sorted(packets["question"].unique().to_pylist())
        responses = (
            decode_packets(packets.filter(pc.field("question") == lookup_id))
            for lookup_id in lookup_ids
        )
        arrays = list(
            map(
                np.concatenate,
                zip(
                    *(
                        entries.sorted_by(entries.origins).values
                        for entries in responses
                    )
                ),
            )
        )
        return map_fn(read(row), *(arrays or [np.zeros(0, np.int64)]))

    tagged_lookups = union_all(
        df.withColumn("question", F.lit(lookup_id))
        for lookup_id, df in enumerate(lookups)
    )
    n_blocks = blocks.count()
    return (
        repartition_and_group(blocks, n_blocks, "block")
        .cogroup(repartition_and_group(tagged_lookups, n_blocks, "target"))
        .applyInArrow(process_block, schema)
    )
