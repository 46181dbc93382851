"""Check that dynamic counting returns the same phrases and counts as exhaustive counting."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartlens.llm import collocations, packets
from chartlens.llm.collocations import (
    ScanConfig,
    select_top_collocations,
    frequent_phrases,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_same_rows

_PHRASE_SCHEMA = "group string, group_key long, phrase string, length int, count long"


def make_corpus_with_phrases():
    """Return ``(group, text)`` rows with recurring phrases. Groups are integers stored in the ``doc_id`` column."""
    rng = random.Random(1)
    phrases = [
        "New York",
        "new york\tstock  exchange",
        "ad hoc",
        "ÉTÉ indien",
        "la la la la la",
        "one, two; three",
    ]
    phrases += [" ".join(generate_words(rng, length)) for length in (2, 3, 4, 6)]

    def generate_text():
        parts = [
            rng.choice([rng.choice(phrases), " ".join(generate_words(rng, 4))])
            for _ in range(6)
        ]
        return "".join(
            part + rng.choice([" ", " ", ". ", "\n", "!", "\r"]) for part in parts
        )

    rows = [(rng.choice([1, 1, 2, None]), generate_text()) for _ in range(150)]
    rows += (
        [(1, "only just frequent enough")] * 5
        + [(1, "one short of it")] * 4
        + [(3, "tiny group")]
    )
    return [
        *rows,
        *((1, text) for text in EDGE_CASE_TEXTS * 5),
        (2, " ".join(generate_words(rng, 5000))),
    ]


@pytest.mark.parametrize(
    ("scanning", "fan_out"),
    [
        (ScanConfig(), 4096),
        (ScanConfig(shards=2, max_slots=512), 6),
        (ScanConfig(shards=1, max_slots=1), 4096),
    ],
)
def test_phrases_and_ranking_match_brute_force(spark, settings, scanning, fan_out):
    settings({packets.FAN_OUT_CONF_KEY: fan_out})
    rows = make_corpus_with_phrases()
    phrases_df = frequent_phrases(
        documents(spark, rows), F.col("doc_id"), 5, 4, scanning
    )
    string_keyed_rows = [(group and str(group), text) for group, text in rows]
    counts = brute_force.count_phrases(string_keyed_rows, 4)
    assert_same_rows(
        phrases_df.drop("group_key").collect(),
        [
            (group, " ".join(words), len(words), count)
            for (group, words), count in counts.items()
            if count >= 5
        ],
    )
    assert_same_rows(
        select_top_collocations(phrases_df, limit=12).collect(),
        brute_force.find_collocations(string_keyed_rows, 5, 4, 12),
    )


def test_phrase_activates_on_scan_after_both_subphrases_reach_threshold():
    batch = pa.record_batch({"group_key": [7], "text": ["a b c d, a b"]})
    frequent_since = np.full(1 << 20, 255, np.uint8)

    def get_active_phrases():
        words, occurrences = collocations._find_active_occurrences(
            batch, frequent_since, 4
        )
        phrases = [
            " ".join(words.spell(np.arange(start, start + size)))
            for start, size in zip(occurrences.places, occurrences.lengths)
        ]
        return {
            phrase: (key % len(frequent_since), since)
            for phrase, key, since in zip(phrases, occurrences.keys, occurrences.since)
        }

    for phrase, scan in [("a", 1), ("b", 1), ("c", 3), ("a b", 2), ("b c", 6)]:
        frequent_since[get_active_phrases()[phrase][0]] = scan
    assert {
        phrase: since for phrase, (_, since) in get_active_phrases().items() if since
    } == {"a b": 1, "b c": 3, "a b c": 6}


def test_interleaving_lengths_counts_frequent_phrases_in_under_two_cycles(
    spark, written_plans
):
    phrases_df = frequent_phrases(
        documents(spark, [(1, "to be or not")] * 400), scanning=ScanConfig(shards=4)
    )
    assert {row["count"] for row in phrases_df.filter("length > 0").collect()} == {400}
    assert (
        sum("add_up(" in plan and "MapInArrow" in plan for plan in written_plans) == 7
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 4 * 10**18
    counts = {
        "": 2 * large_count,
        "a": 2 * large_count,
        "b": 2 * large_count,
        "c": 2 * large_count,
        "a b": large_count,
        "b c": large_count,
        "a b c": large_count * 4 // 5 - 1,
    }
    phrases_df = spark.createDataFrame(
        [("", 0, phrase, len(phrase.split()), n) for phrase, n in counts.items()],
        _PHRASE_SCHEMA,
    )
    assert_same_rows(
        select_top_collocations(phrases_df)
        .select("rank", "phrase", "cut", "score")
        .collect(),
        [(1, "a b c", 1, 533_333), (2, "a b", 1, 500_000), (3, "b c", 1, 500_000)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " . ")]])
def test_corpus_without_words_returns_no_collocations(spark, rows):
    assert (
        select_top_collocations(
            frequent_phrases(documents(spark, rows), scanning=ScanConfig(shards=2))
        ).collect()
        == []
    )
