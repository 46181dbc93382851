"""Tests for the word splitting, fingerprinting and corpus-wide lookups shared by several operators."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chartlens.llm import blocks, packets, words
from chartlens.llm.arrays import distinct
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, split_words


def test_split_words_matches_reference_and_fingerprints_are_one_to_one():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices("ab\x00é \n\x0c\x1c", k=rng.randrange(30)))
            for _ in range(500)
        ),
    ]
    texts.append(
        " ".join(
            "x" * prefix_len + "y" + "x" * suffix_len
            for prefix_len in range(75)
            for suffix_len in (0, 1, 8, 70)
        )
    )
    texts.append("aha1taab v\u4af0-\u06d8")
    tokenized = words.split_words(pa.array(["skipped", *texts])[1:])
    decoded = tokenized.spell(np.arange(len(tokenized.starts)))
    assert decoded == [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(decoded))
        == len(set(tokenized.hashes()))
        == len(set(zip(decoded, tokenized.hashes())))
    )


def test_distinct_is_exact_when_only_low_bits_differ():
    values = np.random.default_rng(1).integers(50, size=1000).astype(
        np.uint64
    ) + np.uint64(1 << 63)
    assert all(
        map(np.array_equal, distinct(values), np.unique(values, return_inverse=True))
    )


@pytest.mark.parametrize("fan_out", [4096, 3], ids=["direct", "relayed twice"])
def test_corpus_lookup_returns_global_word_counts_across_blocks_and_shards(
    spark, many_tasks, settings, monkeypatch, fan_out
):
    settings({packets.FAN_OUT_CONF_KEY: fan_out})
    monkeypatch.setattr(words, "_SLICE_BYTES", 500)
    monkeypatch.setattr(blocks, "_BLOCK_WORDS", 200)
    monkeypatch.setattr(blocks, "SHARD_KEYS", 100)
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" hot ".join(generate_words(rng, 20)) for _ in range(100)),
        " ".join(generate_words(rng, 900)),
    ]

    def count_block_words(block):
        return np.unique(block.hashes, return_counts=True)

    def attach_counts(block, counts):
        word_counts = counts[np.unique(block.hashes, return_inverse=True)[1]]
        return pa.table(
            {
                "doc_id": block.column("doc_id"),
                "counts": np.split(word_counts, np.cumsum(block.lengths)[:-1]),
            }
        )

    blocks_df = blocks.build_word_blocks(
        documents(spark, enumerate(texts)).select("doc_id", "text")
    )
    lookup_df = blocks.run_corpus_lookup(
        blocks_df, count_block_words, tally=lambda keys, _: len(set(keys))
    )
    result_df = blocks.map_blocks_with_lookups(
        blocks_df, [lookup_df], attach_counts, "doc_id long, counts array<long>"
    )
    counts = Counter(word for text in texts for word in split_words(text))
    assert blocks_df.count() > 10 and lookup_df.selectExpr("sum(tally)").first()[
        0
    ] == len(counts)
    assert dict(result_df.collect()) == {
        doc_id: [counts[word] for word in split_words(text)]
        for doc_id, text in enumerate(texts)
    }
