"""Check the distributed language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chartlens.llm import blocks
from chartlens.llm.language_model import score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, split_words
from tests.support import assert_same_rows, rows_to_dict

START, END = object(), object()


def tokens_with_contexts(text, order):
    """Return a ``(contexts, token)`` pair for each token, with contexts ordered from shortest to longest."""
    tokens = [START] * (order - 1) + split_words(text, lower=True) + [END]
    positions = range(order - 1, len(tokens))
    return [
        ([tuple(tokens[i - size : i]) for size in range(order)], tokens[i])
        for i in positions
    ]


class NgramCounts:
    def __init__(self, texts, order):
        pairs = [
            (c, token)
            for text in texts
            for contexts, token in tokens_with_contexts(text, order)
            for c in contexts
        ]
        self.ngrams = Counter(pairs)
        self.contexts = Counter(context for context, _ in pairs)

    def predict(self, contexts, token, uniform_prob):
        seen = [context for context in contexts if self.contexts[context]]
        bucket = len(seen), self.contexts[seen[-1]].bit_length() if seen else 0
        return bucket, [
            uniform_prob,
            *(self.ngrams[context, token] / self.contexts[context] for context in seen),
        ]


def brute_force_scores(rows, order, iterations):
    train_rows = [
        (doc_id, text) for doc_id, text in rows if doc_id is not None and doc_id % 5
    ]
    full_counts = NgramCounts([text for _, text in train_rows], order)
    retained_counts = NgramCounts(
        [text for doc_id, text in train_rows if doc_id % 5 != 1], order
    )
    total_tokens = full_counts.contexts[()]
    vocab_size = sum(context == () for context, _ in full_counts.ngrams)
    uniform_prob, weights = 1 / (vocab_size + 1), {}

    def get_weighted_probs(counts, event):
        bucket, estimates = counts.predict(*event, uniform_prob)
        return bucket, [
            w * p
            for w, p in zip(
                weights.get(bucket, [1 / len(estimates)] * len(estimates)), estimates
            )
        ]

    held_out_events = [
        event
        for doc_id, text in train_rows
        if doc_id % 5 == 1
        for event in tokens_with_contexts(text, order)
    ]
    for _ in range(iterations):
        posteriors = defaultdict(list)
        for bucket, probs in (
            get_weighted_probs(retained_counts, event) for event in held_out_events
        ):
            posteriors[bucket].append([prob / sum(probs) for prob in probs])
        weights = {
            b: [(sum(c) + 1 / len(p[0])) / (len(p) + 1) for c in zip(*p)]
            for b, p in posteriors.items()
        }
    for doc_id, text in rows:
        counts = [
            full_counts.ngrams[(), token]
            for _, token in tokens_with_contexts(text, order)
        ]
        base_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (vocab_size + 1)))
            for count in counts
        )
        score = sum(
            math.log10(sum(get_weighted_probs(full_counts, event)[1]))
            for event in tokens_with_contexts(text, order)
        )
        yield doc_id, not (doc_id or 0) % 5, len(counts), sum(
            map(bool, counts)
        ), total_tokens, base_score, score


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_brute_force(spark, many_tasks, monkeypatch, order):
    monkeypatch.setattr(blocks, "SHARD_KEYS", 1000)
    monkeypatch.setattr(blocks, "_BLOCK_WORDS", 5000)
    rng = random.Random(order)
    texts = [
        " ".join(generate_words(rng, rng.choice([1, 2, 30, 90]))) for _ in range(80)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "ONE One",
                " ".join(generate_words(rng, 20_000)),
            ]
        )
    )
    rows += [rows[1], rows[2], (None, texts[3])]
    fold = F.col("doc_id") % 5
    options = {
        "deleted": fold == 1,
        "order": order,
        "max_iterations": 3,
        "tolerance": 0,
    }
    scores_df = score_documents(documents(spark, rows), fold != 0, **options)
    assert_same_rows(
        scores_df.drop("perplexity").collect(),
        brute_force_scores(rows, order, iterations=3),
    )


def test_held_out_text_scores_above_shuffled_text_and_unigram_baseline(spark):
    rng = random.Random(2)
    phrases = [generate_words(rng, 4) for _ in range(30)]
    texts = [sum(rng.choices(phrases, k=15), []) for _ in range(200)]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate([rng.sample(texts[0], 60), *texts])
    ]
    scores = rows_to_dict(
        score_documents(documents(spark, rows), F.col("doc_id") > 1),
        "doc_id",
        "base_score",
        "score",
    )
    assert scores[0][0] == pytest.approx(scores[1][0])
    assert scores[1][1] > scores[1][0] / 2 and scores[0][1] < scores[0][0]


def test_handles_empty_training_set(spark):
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []
    (row,) = score_documents(documents(spark, [(1, "a b")]), F.lit(False)).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
