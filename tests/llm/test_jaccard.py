"""Check that the size-aware join returns the same groups as an all-pairs comparison, for any size boundary."""

import random
from itertools import combinations

import pytest

from chartlens.llm import jaccard
from chartlens.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.brute_force import jaccard_groups, shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.support import assert_same_rows, make_df, rows_to_dict


def make_corpus_with_duplicates():
    rng = random.Random(9)
    texts = []
    for length, n_copies in [
        (2, 4),
        (5, 8),
        (12, 14),
        (25, 6),
        (60, 30),
        (140, 40),
        (400, 5),
        (5000, 3),
    ]:
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 2 + length // 25))
            for _ in range(n_copies)
        ]
    chain_words = generate_words(rng, 200)
    texts += [chain_words[start : start + 80] for start in range(0, 120, 5)]
    texts += [rng.choices("abc", k=rng.randint(1, 12)) for _ in range(60)]
    corpus = [
        *(" ".join(words) for words in texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b b c",
        "a b c",
    ]
    return list(zip(rng.sample(range(-999, 999), len(corpus)), corpus))


@pytest.mark.parametrize(
    ("width", "threshold", "options"),
    [
        (4, 0.85, {}),
        (5, 0.8, {"boundary": 0}),
        (4, 0.85, {"boundary": 137}),
        (2, 0.3, {"boundary": 9, "subset_size": 3}),
    ],
)
def test_groups_match_brute_force(spark, width, threshold, options):
    rows = make_corpus_with_duplicates()
    groups_df = near_duplicate_groups(
        documents(spark, [*rows, *rows[:5]]), width, threshold, **options
    )
    assert rows_to_dict(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == jaccard_groups(rows, width, threshold)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_corpus_with_duplicates()
    min_id_by_set = {
        shingles(text, 2): doc_id
        for doc_id, text in sorted(rows, reverse=True)
        if split_words(text)
    }
    expected = [
        (
            *sorted([min_id_by_set[left], min_id_by_set[right]]),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(min_id_by_set, 2)
        if 2 * len(left & right) >= len(left | right)
    ]
    assert_same_rows(
        similar_pairs(documents(spark, rows), 2, 0.5, boundary=59).collect(), expected
    )


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    letters = " ".join("abcdefghijklmnopqrst")
    rows = [
        (5, letters),
        (7, letters[:33]),
        (9, letters[8:]),
        (5, letters),
        (None, letters),
        (1, ""),
        (2, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df, width=1, threshold=0.85)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        2,
        5,
        9,
        None,
    ]


def test_large_near_duplicate_group_requires_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = random.Random(1)
    pair_counts = []
    original_verify = jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_verify(pairs_df, *args),
    )
    original = generate_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, 2)))
        for doc_id in range(1500)
    ]
    assert {
        row.component_id
        for row in near_duplicate_groups(documents(spark, rows)).collect()
    } == {0}
    assert sum(pair_counts) < 10 * len(rows)


def test_size_boundary_depends_on_estimated_cost(spark):
    def compute_boundary(medium_set_candidates):
        set_specs = [
            (1, 10, 3, 5),
            (2, 100, 20, medium_set_candidates),
            (3, 1000, 200, 5),
        ]
        rows = [
            (set_id, size, n_candidates)
            for set_id, size, n_elements, n_candidates in set_specs
            for _ in range(n_elements)
        ]
        return choose_size_boundary(
            make_df(spark, "id bigint, size bigint, rivals bigint", rows), subset_size=2
        )

    assert (compute_boundary(1), compute_boundary(50)) == (11, 101)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
