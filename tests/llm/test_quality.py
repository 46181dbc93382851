"""Tests for the quality classifier's held-out accuracy and its agreement with a reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chartlens.llm import quality
from chartlens.llm.quality import (
    TrainingConfig,
    _bag_of_features,
    drop_low_quality,
    train_quality_model,
)
from tests.llm.brute_force import quality_score
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    measure_peak_memory_mb,
    generate_words,
)
from tests.support import make_df, rows_to_dict

# Corrupt synthetic prose to produce low-quality examples.
_JUNK_TRANSFORMS = [
    lambda words: [f"{word}###" for word in words],
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [word for word in words[:5] for _ in range(12)],
]


def make_labelled_texts(count, seed):
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.7) for _ in range(count)]
    return [
        (
            " ".join(
                (list if label else rng.choice(_JUNK_TRANSFORMS))(
                    generate_words(rng, 60)
                )
            ),
            label,
        )
        for label in labels
    ]


def train(spark, rows, labels, partitions=3, **options):
    labels = make_df(spark, "doc_id bigint, label int", labels)
    return train_quality_model(
        documents(spark, rows, partitions),
        labels,
        TrainingConfig(buckets=1 << 14, **options),
    )


def scores(spark, model, texts):
    docs = documents(spark, enumerate(texts))
    scores_by_id = rows_to_dict(
        docs.withColumn("score", model.score("text")), "doc_id", "score"
    )
    return [scores_by_id[doc_id] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_labelled_texts(400, seed=1))
    return train(spark, enumerate(texts), list(enumerate(labels)))


def test_held_out_accuracy(spark, model):
    texts, labels = zip(*make_labelled_texts(300, seed=2))
    assert np.mean((np.array(scores(spark, model, texts)) >= 0.7) == labels) >= 0.98


def test_held_out_accuracy_with_small_training_set(spark):
    texts, labels = zip(*make_labelled_texts(240, seed=3))
    model = train(spark, enumerate(texts), list(enumerate(labels[:40])))
    assert (
        np.mean((np.array(scores(spark, model, texts[40:])) >= 0.7) == labels[40:])
        >= 0.95
    )


def test_batch_scores_match_per_document_scores(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for text, _ in make_labelled_texts(20, seed=4)),
        "la " * 1_000_000 + "end",
    ]
    expected = []
    for text in texts:
        bucket_ids, weights = _bag_of_features(
            pa.array([text], pa.string()), len(model.embeddings)
        )
        assert weights.sum() == pytest.approx(
            1 if (text or "").strip() else 0, abs=1e-4
        )
        exp_logits = np.exp(
            (model.output @ (weights @ model.embeddings[bucket_ids])).astype(float)
        )
        expected.append(exp_logits[1] / exp_logits.sum())
    assert scores(spark, model, texts) == pytest.approx(expected, abs=1e-4)
    assert expected[:3] == [0.5] * 3


def test_training_sample_is_bounded_and_ignores_order_duplicates_and_invalid_labels(
    spark,
):
    texts, label_values = zip(*make_labelled_texts(30, seed=5))
    rows = list(enumerate(texts))
    labels = list(enumerate(label_values))
    invalid_rows = [
        (40, "torn"),
        (41, "unsure"),
        (42, None),
        (43, "seven"),
        (None, "nameless"),
    ]
    invalid_labels = [
        (40, 0),
        (40, 1),
        (41, None),
        (42, 1),
        (43, 7),
        (None, 1),
        (99, 1),
    ]
    baseline = train(spark, rows, labels, max_examples=20)
    noisy = train(
        spark,
        rows[::-1] + rows + invalid_rows,
        labels + labels + invalid_labels,
        partitions=2,
        max_examples=20,
    )
    assert baseline.n_examples == 20 and np.array_equal(
        baseline.embeddings, noisy.embeddings
    )
    assert 0 < train(spark, rows, labels, max_bytes=2000).n_examples < 10


def test_filter_preserves_columns_and_untrained_model_keeps_all_rows(spark, model):
    words = generate_words(random.Random(6), 60)
    docs = documents(
        spark,
        [(1, " ".join(words)), (2, " ".join(_JUNK_TRANSFORMS[0](words))), (3, None)],
    )
    filtered = drop_low_quality(docs, model)
    assert filtered.columns == docs.columns and [
        row.doc_id for row in filtered.collect()
    ] == [1]
    assert drop_low_quality(documents(spark, []), model).collect() == []
    untrained = train(spark, [], [])
    assert (
        scores(spark, untrained, ["any text"]) == [0.5]
        and drop_low_quality(docs, untrained).count() == 3
    )


@pytest.mark.parametrize("bytes_at_once", [1 << 16, 7])
def test_scores_match_brute_force(spark, model, monkeypatch, bytes_at_once):
    monkeypatch.setattr(quality, "_BYTES_AT_ONCE", bytes_at_once)
    texts = [
        *EDGE_CASE_TEXTS,
        "é😀" * 30,
        "so so so",
        *(text for text, _ in make_labelled_texts(6, seed=6)),
    ]
    expected = [quality_score(text, model.embeddings, model.output) for text in texts]
    assert scores(spark, model, texts) == pytest.approx(expected, abs=1e-4)


def test_scoring_very_long_word_uses_bounded_memory(model):
    text = pa.array([random.Random(7).randbytes(2_500_000).hex()])
    logits = model.output @ model.embeddings.T
    assert (
        measure_peak_memory_mb(lambda: quality._predict_probabilities(logits, text))
        < 40
    )


def test_model_trained_on_single_class_predicts_that_class(spark):
    texts = [text for text, _ in make_labelled_texts(20, seed=8)]
    model = train(spark, enumerate(texts), [(doc_id, 1) for doc_id in range(10)])
    assert min(scores(spark, model, texts[10:])) > 0.5
