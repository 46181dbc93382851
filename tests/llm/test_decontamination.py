"""Check seeded Karp-Rabin tiling against textbook greedy string tiling for every document-item pair."""

import random
import re

import pytest

from chartlens.llm import decontamination
from chartlens.llm.decontamination import (
    TilingConfig,
    benchmark_matches,
    contamination,
    drop_contaminated,
    greedy_tiles,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
)
from tests.support import assert_same_rows, rows_to_dict


def reference_greedy_tiling(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def get_match_length(item_start, text_start):
        pairs = zip(item[item_start:], text[text_start : text_start + len(item)])
        return next(
            (
                n
                for n, (left, right) in enumerate([*pairs, (None, None)])
                if left is None or left != right
            )
        )

    while True:
        matches = [
            (-get_match_length(i, j), i, j)
            for i, left in enumerate(item)
            for j, right in enumerate(text)
            if left == right
        ]
        neg_length, item_start, text_start = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        item[item_start : item_start - neg_length] = text[
            text_start : text_start - neg_length
        ] = [None] * -neg_length
        tiles.append((item_start, text_start, -neg_length))


def tokenize_words(text):
    return re.findall("[a-z0-9\x80-\U0010ffff]+", (text or "").lower())


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_tiles_match_reference_on_repetitive_strings():
    rng = random.Random(2)
    for _ in range(500):
        item, text = (
            rng.choices(range(rng.randint(1, 3)), k=rng.randrange(25)) for _ in range(2)
        )
        min_match = rng.randint(1, 4)
        assert greedy_tiles(item, text, min_match) == reference_greedy_tiling(
            item, text, min_match
        )


@pytest.mark.parametrize("filter_cells", [1 << 22, 1])
def test_matches_equal_all_pairs_tiling_even_with_saturated_filter(
    spark, many_tasks, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(3)
    template = generate_words(rng, 9)
    items = [generate_words(rng, size) for size in (3, 5, 9, 20, 40)] + [
        template + generate_words(rng, size) for size in (2, 12, 30)
    ]
    texts = [" ".join(generate_words(rng, 20_000) + items[3])]
    for _ in range(80):
        words = apply_random_edits(rng, rng.choice(items), rng.choice([0, 1, 4]))
        parts = [
            words[start : start + 7] + generate_words(rng, rng.choice([0, 3]))
            for start in range(0, len(words), 7)
        ]
        texts.append(
            " ".join(
                sum(
                    rng.sample(parts, rng.randint(len(parts) // 2, len(parts))),
                    generate_words(rng, 5),
                )
            )
        )
    docs = list(enumerate(texts + EDGE_CASE_TEXTS))
    items = list(enumerate([*map(" ".join, items), *EDGE_CASE_TEXTS]))

    expected = []
    for doc_id, text in docs:
        for item_id, item in items:
            size, tiles = len(tokenize_words(item)), reference_greedy_tiling(
                tokenize_words(item), tokenize_words(text), 4
            )
            if tiles and sum(length for _, _, length in tiles) >= max(
                size / 2, min(size, 8)
            ):
                expected.append((doc_id, item_id, tiles))
    actual = benchmark_matches(
        documents(spark, docs), benchmark(spark, items + items)
    ).collect()
    assert 30 < len(expected) < 150
    assert_same_rows(
        [(row.doc_id, row.item_id, list(map(tuple, row.tiles))) for row in actual],
        expected,
    )


def test_flags_reordered_and_reformatted_item_but_not_short_quotation(spark):
    items_df = benchmark(
        spark,
        [
            (
                7,
                "One two three four five. Six seven eight nine ten, élan twelve thirteen fourteen?",
            )
        ],
    )
    reordered = "ÉLAN twelve thirteen fourteen and then: six, seven, eight, nine, ten\none two three four!"
    docs_df = documents(
        spark, [(1, reordered), (2, "one two three four five six"), (3, None)]
    )
    assert rows_to_dict(
        contamination(docs_df, items_df),
        "doc_id",
        "contaminated",
        "n_items",
        "coverage",
        "item_id",
    ) == {
        1: (True, 1, 13 / 14, 7),
        2: (False, 0, 0, None),
        3: (False, 0, 0, None),
    }
    assert (
        not contamination(docs_df, items_df, TilingConfig(min_coverage=0.95))
        .filter("contaminated")
        .count()
    )


def test_drop_contaminated_filters_per_row_with_duplicate_or_null_ids(spark):
    leaked_text = "a b c d e f g h"
    docs_df = documents(
        spark,
        [
            (1, leaked_text),
            (1, "clean"),
            (None, leaked_text),
            (None, "clean"),
            (2, "twice"),
            (2, "twice"),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(None, leaked_text)]))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text").collect(),
        [(1, "clean"), (None, "clean"), *[(2, "twice")] * 2],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, "a b c d e f g h")]
    assert contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1


def test_shared_template_above_coverage_threshold_is_tiled_once_for_all_items(spark):
    rng = random.Random(4)
    prefix = generate_words(rng, 9)
    suffix = generate_words(rng, 6)
    items = [
        [*prefix, *(f"q{i}w{j}" for j in range(6 + i % 2)), *suffix] for i in range(200)
    ]
    excerpts = [
        prefix + suffix,
        suffix + generate_words(rng, 3) + prefix,
        prefix,
        items[7],
        items[8] + items[9][5:],
    ] * 60
    docs_df = documents(
        spark, [(i, " ".join(words)) for i, words in enumerate(excerpts)]
    )
    items_df = benchmark(spark, [(i, " ".join(words)) for i, words in enumerate(items)])

    def compute_expected_summary(words):
        coverages = [
            sum(length for _, _, length in reference_greedy_tiling(item, words, 4))
            / len(item)
            for item in items
        ]
        n_leaked_items = sum(coverage >= 0.5 for coverage in coverages)
        return (
            (n_leaked_items, max(coverages), coverages.index(max(coverages)))
            if n_leaked_items
            else (0, 0, None)
        )

    actual = rows_to_dict(
        contamination(docs_df, items_df), "doc_id", "n_items", "coverage", "item_id"
    )
    assert actual == dict(
        enumerate(list(map(compute_expected_summary, excerpts[:5])) * 60)
    )
    assert benchmark_matches(docs_df, items_df).count() <= 3 * len(excerpts)


def test_long_fragmented_item_requires_few_scans(monkeypatch):
    rng = random.Random(5)
    item = list(range(20_000))
    scans = []
    original_scan = decontamination._maximal_matches
    boundaries = [0, *sorted(rng.sample(range(4, len(item), 4), 300)), len(item)]
    text = [
        word
        for part in rng.sample(list(map(slice, boundaries, boundaries[1:])), 301)
        for word in [*item[part], None]
    ]
    monkeypatch.setattr(
        decontamination,
        "_maximal_matches",
        lambda *args: scans.append(args[2]) or original_scan(*args),
    )
    assert (
        sorted(start for start, _, _ in greedy_tiles(item, text, 4)) == boundaries[:-1]
        and len(scans) < 16
    )
