"""Recompression finds the same duplicate windows as a brute-force search."""

import random

import numpy as np
import pytest

from chartlens.llm import repeats
from chartlens.llm.arrays import combine_hashes
from chartlens.llm.repeats import find_interior_symbols, remove_repeats
from tests.llm.brute_force import remove_repeated_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.support import assert_same_rows


def make_corpus_with_repeats(window):
    rng = random.Random(window)
    passages = [
        generate_words(rng, length)
        for length in (window - 1, window, window + 1, 3 * window)
    ]
    passages += [
        ["la"] * (2 * window),
        ["tick", "tock"] * window,
        rng.choices("ab", k=4 * window),
    ]
    texts = []
    for _ in range(120):
        passage = apply_random_edits(
            rng, rng.choice(passages), rng.choice([0, 0, 1, 2])
        )[rng.choice([0, 0, 3]) :]
        words = (
            generate_words(rng, rng.choice([0, 1, 40]))
            + passage
            + generate_words(rng, rng.choice([0, 1, 40]))
        )
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    long_doc = generate_words(rng, 30_000)
    texts += [
        " ".join(long_doc),
        " ".join(apply_random_edits(rng, long_doc, 200)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], rows[2][1]),
        (None, texts[3]),
        (2**62, texts[4]),
    ]


@pytest.mark.parametrize(
    ("window", "words_per_shard"),
    [(1, 20_000), (7, 5_000_000), (50, 5_000_000), (50, 10_000)],
)
def test_removal_matches_brute_force(
    spark, many_tasks, monkeypatch, window, words_per_shard
):
    monkeypatch.setattr(repeats, "_EXTENDED_WORDS_PER_SHARD", words_per_shard)
    rows = make_corpus_with_repeats(window)
    actual = remove_repeats(documents(spark, rows), window).collect()
    assert_same_rows(
        [(r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in actual],
        remove_repeated_words(rows, window),
    )


def test_keeps_first_document_intact_and_preserves_whitespace_in_later_documents(spark):
    rows = [(2, "intro\na b c\noutro"), (1, "a b c a b c"), (3, "A b c")]
    actual = {
        r.doc_id: (r.text, list(map(tuple, r.removed)))
        for r in remove_repeats(documents(spark, rows), 3).collect()
    }
    assert actual == {
        1: ("a b c a b c", []),
        2: ("intro\n\noutro", [(1, 4)]),
        3: ("A b c", []),
    }


@pytest.mark.parametrize("alphabet", [2, 3, 1000])
def test_interior_symbols_are_independent_of_surrounding_context(alphabet):
    rng = np.random.default_rng(alphabet)

    def sample_hashes(count):
        return combine_hashes(rng.integers(1, alphabet + 1, count).astype(np.uint64), 0)

    def get_interior(passage, n_before, n_after):
        symbols = find_interior_symbols(
            np.concatenate([sample_hashes(n_before), passage, sample_hashes(n_after)]),
            len(passage),
        )
        in_passage = (symbols.context_starts >= n_before) & (
            symbols.context_ends <= n_before + len(passage)
        )
        return sorted(
            zip(
                symbols.context_starts[in_passage] - n_before, symbols.names[in_passage]
            )
        )

    passages = [sample_hashes(50) for _ in range(100)]
    assert any(get_interior(passage, 0, 0) for passage in passages)
    for passage in passages:
        assert (
            get_interior(passage, 0, 0)
            == get_interior(passage, 31, 5)
            == get_interior(passage, 2, 60)
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert [tuple(row) for row in remove_repeats(documents(spark, rows)).collect()] == [
        (1, "", 0, 0, [])
    ][: len(rows)]
