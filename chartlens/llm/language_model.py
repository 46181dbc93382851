"""Score documents with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of every order. Weights
are bucketed by the longest context seen in training and the log2 of its count. To fit them, a subset of the training
documents (the deleted split) is excluded from the counts and expectation-maximisation (EM) maximises its likelihood.
Scoring then uses the counts of all training documents. No n-gram is pruned, and only the weights leave the executors.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.scratch import frees_scratch
from chartlens.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    distinct,
    lengths_to_segment_ids,
    sum_by_index,
)
from chartlens.llm.blocks import (
    Block,
    run_corpus_lookup,
    store,
    map_blocks_with_lookups,
    build_word_blocks,
)

# Hash of the end-of-text token.
_END_TOKEN_HASH = np.uint64(0x5DEECE66DA3B9F01)
_NUM_FREQUENCY_BUCKETS = 64


class _CorpusTotals(NamedTuple):
    """Token and document totals of the corpus that a set of n-gram counts was computed from."""

    tokens: int
    documents: int


def _ngram_hashes(block: Block, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token of the block, one array per order from 1 to ``order``."""
    keys = tokens = np.insert(
        block.hashes, lengths_to_offsets(block.lengths)[1:], _END_TOKEN_HASH
    )
    yield keys
    for context_size in range(1, order):
        context = np.roll(keys, 1)
        context[lengths_to_offsets(block.lengths + 1)[:-1]] = context_size
        keys = combine_hashes(context, tokens)
        yield keys


def _counts_by_token(block: Block, order: int, ngram_counts: np.ndarray) -> np.ndarray:
    """Expand the counts of the block's distinct n-grams into a matrix with a row per order and a column per token."""
    rows = []
    for keys, inverse in map(distinct, _ngram_hashes(block, order)):
        rows.append(ngram_counts[inverse])
        ngram_counts = ngram_counts[len(keys) :]
    return np.array(rows)


def _count_in_block(order: int, block: Block) -> list[np.ndarray]:
    *_, ngram_hashes = _ngram_hashes(block, order)
    keys, inverse = distinct(ngram_hashes)
    masks = (
        np.repeat(block.column(name), block.lengths + 1)
        for name in ("training", "deleted")
    )
    return [keys, *(np.bincount(inverse[mask], minlength=len(keys)) for mask in masks)]


def _count_in_corpus(
    keys: np.ndarray, training: np.ndarray, deleted: np.ndarray
) -> list[np.ndarray]:
    """Return training counts with and without the deleted split. Only n-grams in that split need the latter."""
    _, inverse = distinct(keys)
    return [
        sum_by_index(inverse, training)[inverse],
        np.where(deleted > 0, sum_by_index(inverse, training - deleted)[inverse], 0),
    ]


def _count_vocabulary(
    keys: np.ndarray, training: np.ndarray, _deleted: np.ndarray
) -> int:
    return len(distinct(keys[training > 0])[0])


def _compute_ml_estimates(
    counts: np.ndarray, n_tokens: np.ndarray, totals: _CorpusTotals
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its maximum-likelihood estimate for every order (0 for an unseen context).

    Every word is followed by a token, so a context's count equals that of the (n-1)-gram ending at the previous token.
    """
    doc_starts = lengths_to_offsets(n_tokens)[:-1]
    buckets = np.zeros(counts.shape[1], np.int32)
    estimates = np.zeros(counts.shape)
    context_counts = np.full(counts.shape[1], totals.tokens)
    for level, ngram_counts in enumerate(counts):
        seen = context_counts > 0
        np.divide(ngram_counts, context_counts, out=estimates[level], where=seen)
        np.copyto(
            buckets,
            (level + 1) * _NUM_FREQUENCY_BUCKETS + np.frexp(context_counts)[1],
            where=seen,
        )
        context_counts = np.roll(ngram_counts, 1)
        context_counts[doc_starts] = totals.documents
    return buckets, estimates


def _extract_deleted_events(
    order: int,
    retained: _CorpusTotals,
    block: Block,
    _all: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Return the block's distinct deleted-split n-grams, with their frequencies and retained-split estimates."""
    deleted = block.column("deleted")
    n_tokens = block.lengths + 1
    is_event = np.repeat(deleted, n_tokens)
    buckets, estimates = _compute_ml_estimates(
        _counts_by_token(block, order, counts)[:, is_event], n_tokens[deleted], retained
    )
    *_, ngram_hashes = _ngram_hashes(block, order)
    _, first_indices, occurrences = np.unique(
        ngram_hashes[is_event], return_index=True, return_counts=True
    )
    estimate_columns = {
        f"p{level}": values[first_indices]
        for level, values in enumerate(estimates, start=1)
    }
    return pa.table(
        {
            "bucket": buckets[first_indices],
            "occurrences": occurrences,
            **estimate_columns,
        }
    )


def fit_mixture_weights(
    events: DataFrame,
    order: int,
    uniform_prob: float,
    max_iterations: int,
    tolerance: float,
) -> np.ndarray:
    """Fit per-bucket mixture weights for the uniform component and each n-gram order using EM.

    ``events`` has ``bucket``, ``occurrences`` and the estimates ``p1`` to ``p<order>``. Each iteration runs one
    aggregation over all events, and fitting stops once the mean log-likelihood improves by less than ``tolerance``.
    Each bucket gets one pseudo-count, split evenly across its usable components, so no usable order ever gets weight 0
    and a bucket without events keeps equal weights.
    """
    usable_mask = np.repeat(np.tri(order + 1), _NUM_FREQUENCY_BUCKETS, axis=0)
    weights = prior = usable_mask / usable_mask.sum(axis=1, keepdims=True)
    estimates = [
        F.lit(uniform_prob),
        *(F.col(f"p{level}") for level in range(1, order + 1)),
    ]
    log_likelihood = -np.inf
    for _ in range(max_iterations):
        weight_lookups = (
            F.expr(f"array({', '.join(f'{weight!r}D' for weight in column)})")
            for column in weights.T.tolist()
        )
        components = [
            lookup[F.col("bucket")] * estimate
            for lookup, estimate in zip(weight_lookups, estimates)
        ]
        mixture = sum(components[1:], components[0])
        stat_exprs = [
            F.log(mixture),
            *(component / mixture for component in components),
        ]
        rows = (
            events.groupBy("bucket")
            .agg(*(F.sum(F.col("occurrences") * value) for value in stat_exprs))
            .collect()
        )
        if not rows:
            break
        bucket_stats = np.array(rows)
        expected_counts = prior.copy()
        expected_counts[bucket_stats[:, 0].astype(int)] += bucket_stats[:, 2:]
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        prev_log_likelihood = log_likelihood
        log_likelihood = bucket_stats[:, 1].sum() / bucket_stats[:, 2:].sum()
        if log_likelihood - prev_log_likelihood < tolerance:
            break
    return weights


def _score_block(
    weights: np.ndarray,
    totals: _CorpusTotals,
    vocabulary: int,
    added: float,
    block: Block,
    counts: np.ndarray,
    _retained,
) -> pa.Table:
    n_tokens = block.lengths + 1
    counts = _counts_by_token(block, weights.shape[1] - 1, counts)
    buckets, estimates = _compute_ml_estimates(counts, n_tokens, totals)
    mixture = sum(
        column[buckets] * values
        for column, values in zip(weights.T, [1 / (vocabulary + 1), *estimates])
    )
    unigram = (counts[0] + added) / (totals.tokens + added * (vocabulary + 1))
    doc_indices = lengths_to_segment_ids(n_tokens)
    return pa.table(
        {
            "doc_id": block.docs.field("doc_id"),
            "held_out": ~block.column("training"),
            "n_tokens": n_tokens,
            "n_known": sum_by_index(doc_indices, counts[0] > 0),
            "train_tokens": np.full(len(n_tokens), totals.tokens),
            "base_score": np.bincount(doc_indices, np.log10(unigram)),
            "score": np.bincount(doc_indices, np.log10(mixture)),
        }
    )


def _totals(blocks: DataFrame) -> tuple[_CorpusTotals, _CorpusTotals]:
    """Return token and document totals for the full training set and for its retained split."""
    doc_lengths = blocks.select(F.inline(F.arrays_zip("docs", "lengths"))).filter(
        "docs.training"
    )
    tokens, documents, retained_tokens, retained_documents = doc_lengths.selectExpr(
        "sum(lengths + 1)",
        "count(*)",
        "sum(if(docs.deleted, 0, lengths + 1))",
        "count_if(NOT docs.deleted)",
    ).first()
    return _CorpusTotals(tokens or 0, documents), _CorpusTotals(
        retained_tokens or 0, retained_documents
    )


@frees_scratch
def score_documents(
    docs: DataFrame,
    training: Column,
    *,
    deleted: Column | None = None,
    order: int = 3,
    added_count: float = 0.1,
    max_iterations: int = 30,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Train on the documents where ``training`` is true, then score every document.

    Tokens are a text's words, with ASCII letters lowercased, plus one end token. ``deleted`` selects the training
    documents used to fit the mixture weights; the default is a 10% sample by ID hash.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (the text's log10 probability), ``perplexity`` and ``base_score``, the log10
    probability under a unigram baseline with additive smoothing of ``added_count``.

    An empty or null text contains only the end token. Duplicate rows are each counted and scored. A null ID is passed
    through, and a null ``training`` is treated as false. Without training data, every token has probability 1.
    Long texts are not split: each is counted and scored by a single task. Empty input produces no rows.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    deleted = (
        F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0 if deleted is None else deleted
    )
    split_flags = [
        training.eqNullSafe(True).alias("training"),
        (training & deleted).eqNullSafe(True).alias("deleted"),
    ]
    blocks = build_word_blocks(docs.select("doc_id", *split_flags, "text"), lower=True)
    totals, retained = _totals(blocks)

    # Count one order at a time so that only one order's shuffle files are on disk at once.
    counts = [
        run_corpus_lookup(
            blocks,
            partial(_count_in_block, 1),
            _count_in_corpus,
            tally=_count_vocabulary,
        )
    ]
    counts += [
        run_corpus_lookup(blocks, partial(_count_in_block, level), _count_in_corpus)
        for level in range(2, order + 1)
    ]
    vocab_size = counts[0].agg(F.sum("tally")).first()[0] or 0

    event_schema = "bucket int, occurrences long, " + ", ".join(
        f"p{level + 1} double" for level in range(order)
    )
    events = store(
        map_blocks_with_lookups(
            blocks,
            counts,
            partial(_extract_deleted_events, order, retained),
            event_schema,
        )
    )
    weights = fit_mixture_weights(
        events, order, 1 / (vocab_size + 1), max_iterations, tolerance
    )

    score_schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double"
    )
    scores = map_blocks_with_lookups(
        blocks,
        counts,
        partial(_score_block, weights, totals, vocab_size, added_count),
        score_schema,
    )
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
