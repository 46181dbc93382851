"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed into an embedding table. A document is represented by the mean of
its embeddings, which a softmax layer maps to label probabilities. The embeddings and output layer are trained jointly
with stochastic gradient descent on a bounded sample. Scoring is a single pass over the full texts, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.storage import Location
from chartlens.llm.arrays import combine_hashes, lengths_to_segment_ids
from chartlens.llm.model_files import read_arrays, write_arrays
from chartlens.llm.words import Words, iter_batch_slices, split_words

_NGRAM_SIZES = (2, 3, 4)
_MAX_NGRAM_BYTES = 4 * max(_NGRAM_SIZES)
_BYTES_AT_ONCE = 1 << 16
# Each word has three equally weighted parts: its unigram, its bigram with the previous word, and its character n-gram mean.
_PARTS = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    The training sample is capped at ``max_examples`` texts and ``max_bytes`` in total. Small samples are trained for
    extra epochs to reach ``min_steps`` updates, so that their predictions are as confident as those of large samples.
    """

    buckets: int = 1 << 18
    dimensions: int = 8
    epochs: int = 8
    min_steps: int = 8000
    learning_rate: float = 2.0
    max_examples: int = 4000
    max_bytes: int = 16 << 20
    seed: int = 0


class _Features(NamedTuple):
    """Word features for a batch of texts. Context-independent features are computed once per distinct word."""

    counts: np.ndarray
    slots: np.ndarray
    pairs: np.ndarray
    different: np.ndarray
    spellings: pa.Array

    def pieces(
        self, buckets: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield vocabulary indices, bucket IDs and weights for the distinct words and their character n-grams.

        Words are padded with a space on each side. N-grams are generated in bounded byte chunks, regardless of word length.
        """
        yield np.arange(len(self.different)), _bucket(
            combine_hashes(self.different, 0), buckets
        ), np.ones(len(self.different))
        space, empty = (pa.scalar(text, pa.large_binary()) for text in (b" ", b""))
        padded = pc.binary_join_element_wise(space, self.spellings, space, empty)
        offsets = np.frombuffer(padded.buffers()[1], np.int64, len(padded) + 1)
        data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
        lengths = pc.utf8_length(padded.view(pa.large_string())).to_numpy()
        weights = 1 / sum(np.maximum(lengths - size + 1, 0) for size in _NGRAM_SIZES)
        for start in range(0, len(data), _BYTES_AT_ONCE):
            chunk = data[start : start + _BYTES_AT_ONCE + _MAX_NGRAM_BYTES]
            char_offsets = np.append(np.flatnonzero(chunk & 0xC0 != 0x80), len(chunk))
            first, last = np.searchsorted(
                offsets, [start, start + _BYTES_AT_ONCE], side="right"
            )
            word_ends = offsets[first : last + 1] - start
            word_indices = lengths_to_segment_ids(
                np.diff(
                    np.searchsorted(
                        char_offsets, np.minimum(word_ends, _BYTES_AT_ONCE)
                    ),
                    prepend=0,
                )
            )
            for size in _NGRAM_SIZES:
                ngram_ends = char_offsets[size : size + len(word_indices)]
                valid = np.flatnonzero(
                    ngram_ends <= word_ends[word_indices[: len(ngram_ends)]]
                )
                vocab_ids = first - 1 + word_indices[valid]
                ngrams = Words(chunk, char_offsets[valid], ngram_ends[valid], offsets)
                yield vocab_ids, _bucket(ngrams.hashes(), buckets), weights[vocab_ids]


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes % buckets).astype(np.int32)


def _extract_features(texts: pa.Array, buckets: int) -> _Features:
    words = split_words(texts)
    hashes = words.hashes()
    vocab_ids, unique_hashes = pd.factorize(hashes)
    representative_indices = np.empty(len(unique_hashes), np.int64)
    representative_indices[vocab_ids] = np.arange(len(vocab_ids))
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][words.counts > 0]] = 1
    # All bigrams of a repeated word share one embedding, so repetition is learned once rather than per word.
    bigram_hashes = np.where(
        prev_hashes == hashes, 0, combine_hashes(prev_hashes, hashes)
    )
    return _Features(
        words.counts,
        vocab_ids,
        _bucket(bigram_hashes, buckets),
        unique_hashes,
        words.to_arrow().take(representative_indices),
    )


def _sum_weights_by_bucket(
    buckets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_buckets = pd.factorize(buckets)
    return unique_buckets, np.bincount(codes, weights)


def _bag_of_features(text: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a single text's bucket IDs and their weights in its mean embedding."""
    features = _extract_features(text, buckets)
    term_counts, chunks = np.bincount(features.slots), [
        (features.pairs, np.ones(features.counts))
    ]
    for vocab_ids, bucket_ids, weights in features.pieces(buckets):
        chunks.append((bucket_ids, weights * term_counts[vocab_ids]))
        if sum(len(bucket_ids) for bucket_ids, _ in chunks) > 4 * buckets:
            chunks = [_sum_weights_by_bucket(*map(np.concatenate, zip(*chunks)))]
    bucket_ids, weights = _sum_weights_by_bucket(*map(np.concatenate, zip(*chunks)))
    return bucket_ids, (weights / (_PARTS * max(features.counts[0], 1))).astype(
        np.float32
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _predict_probabilities(bucket_logits: np.ndarray, texts: pa.Array) -> np.ndarray:
    features = _extract_features(texts, bucket_logits.shape[1])
    word_logits = np.zeros((len(bucket_logits), len(features.different)))
    doc_indices = lengths_to_segment_ids(features.counts)
    for vocab_ids, bucket_ids, weights in features.pieces(bucket_logits.shape[1]):
        for by_word, by_bucket in zip(word_logits, bucket_logits):
            np.add.at(by_word, vocab_ids, weights * by_bucket[bucket_ids])
    logit_sums = [
        np.bincount(
            doc_indices, by_word[features.slots] + by_bucket[features.pairs], len(texts)
        )
        for by_word, by_bucket in zip(word_logits, bucket_logits)
    ]
    return _softmax(np.array(logit_sums) / (_PARTS * np.maximum(features.counts, 1)))


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket embeddings, per-label softmax weights, and the number of training examples."""

    embeddings: np.ndarray
    output: np.ndarray
    n_examples: int

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, or 0.5 if the text is empty or null or the model is untrained.

        Texts are never truncated. Scoring a text takes about ten times its size in memory.
        """
        # Mean pooling and the output layer are both linear, so tasks only need the per-bucket logits.
        bucket_logits = self.output @ self.embeddings.T

        def quality_score(texts: pa.Array) -> pa.Array:
            scores = [
                _predict_probabilities(bucket_logits, texts[batch_slice])[1]
                for batch_slice in iter_batch_slices(texts)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return F.arrow_udf(quality_score, "double")(text)

    def save(self, folder: Location) -> None:
        """Save the model to a directory that does not already contain one."""
        write_arrays(
            folder, {name: np.asarray(values) for name, values in vars(self).items()}
        )

    @classmethod
    def load(cls, folder: Location) -> "QualityModel":
        """Load a saved model from a directory."""
        arrays = read_arrays(folder)
        return cls(arrays["embeddings"], arrays["output"], int(arrays["n_examples"]))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> pa.Table:
    """Sample labelled texts in pseudo-random order. Selection uses IDs and sizes to avoid shuffling the corpus text."""
    is_binary_label = F.col("label").isin(0, 1)
    consistent_labels = (
        labels.where(is_binary_label)
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where(is_binary_label)
    )
    sample_key = F.xxhash64(F.lit(training.seed), "doc_id", "text").alias("draw")
    doc_sizes = docs.select("doc_id", sample_key, F.octet_length("text").alias("size"))
    eligible = (
        doc_sizes.where(F.col("size").between(1, training.max_bytes))
        .join(consistent_labels, "doc_id")
        .distinct()
    )
    candidates = (
        eligible.orderBy("draw")
        .limit(training.max_examples)
        .select("draw", "label", "size")
        .toArrow()
    )
    selected = docs.sparkSession.createDataFrame(
        candidates.filter(
            np.cumsum(candidates["size"].to_numpy()) <= training.max_bytes
        )
    )
    texts = (
        docs.select(sample_key, "text")
        .join(F.broadcast(selected), "draw")
        .dropDuplicates(["draw"])
    )
    return texts.toArrow().sort_by("draw")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train the classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Null or non-binary labels, IDs with conflicting labels, and empty or null texts are ignored; duplicate rows count once.
    The result depends only on the rows and the seed, not on row order or partitioning. Single-class labels produce a
    model that assigns that class to every text containing a word, and empty inputs produce an untrained model.
    """
    sample = _sample_training_data(docs, labels, training)
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy().astype(int)
    bags = [
        _bag_of_features(texts[index : index + 1], training.buckets)
        for index in range(len(texts))
    ]

    rng = np.random.default_rng(training.seed)
    embeddings = (
        rng.uniform(-1, 1, (training.buckets, training.dimensions))
        / training.dimensions
    ).astype(np.float32)
    output = np.zeros((2, training.dimensions), np.float32)
    epochs = max(training.epochs, training.min_steps // len(bags)) if bags else 0
    order = [index for _ in range(epochs) for index in rng.permutation(len(bags))]
    for step, index in enumerate(order):
        bucket_ids, weights = bags[index]
        vectors = embeddings.take(bucket_ids, axis=0)
        hidden = weights @ vectors
        error = -_softmax(output @ hidden)
        error[targets[index]] += 1
        error *= training.learning_rate * (1 - step / len(order))
        embeddings[bucket_ids] = vectors + np.outer(weights, error @ output)
        output += np.outer(error, hidden)
    return QualityModel(embeddings, output, len(bags))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns. An untrained model keeps every row."""
    return docs.where(model.score("text") >= threshold) if model.n_examples else docs
