"""Batched linear-chain conditional random field (Lafferty et al., 2001).

Sequences are concatenated into a flat token array, and ``lengths`` holds their lengths, which must be positive. Each
recurrence step is vectorized across all sequences that are long enough. Tag 0 also serves as the start and end state.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from chartlens.llm.arrays import lengths_to_offsets, concat_ranges

_STRETCH = 256


def _token_indices_by_position(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the flat token indices at each sequence position, starting from the second position."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    return [
        starts[:count] + position
        for position, count in enumerate(active_counts, start=1)
    ]


def _recur(
    rows: np.ndarray,
    derive: Callable[[np.ndarray], np.ndarray],
    given: np.ndarray,
    step: int,
) -> None:
    """Compute each row in place from the row ``step`` before it. ``given`` indexes each sequence's base case.

    Long sequences are split into chunks that are evaluated speculatively in parallel. Each cursor continues into the
    next chunk until the values stop changing, so the result is exact. Best paths quickly become independent of their
    initial state, which keeps the recomputation cheap (Maleki, Musuvathi and Mytkowicz, 2014).
    """
    is_derived = np.ones(len(rows) + 1, bool)
    is_visited = np.zeros(len(rows), bool)
    is_derived[given] = is_derived[-1] = False
    cursors = np.union1d(given + step, np.arange(0, len(rows), _STRETCH))
    while len(cursors := cursors[is_derived[cursors]]):
        new_rows = derive(cursors)
        is_active = ~is_visited[cursors]
        revisited = np.flatnonzero(~is_active)
        is_active[revisited] = (new_rows[revisited] != rows[cursors[revisited]]).any(
            axis=1
        )
        rows[cursors], is_visited[cursors] = new_rows, True
        cursors = cursors[is_active] + step


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)


class Crf(NamedTuple):
    """CRF parameters: emission weights per (feature, tag) and transition weights per pair of consecutive tags."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's score for each tag. ``features`` has one row of feature IDs per feature template."""
        scores = self.weights.take(features[0], axis=0)
        offsets = lengths_to_offsets(lengths)
        for feature_ids in features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        scores[offsets[:-1]] += self.transitions[0]
        scores[offsets[1:] - 1] += self.transitions[:, 0]
        return scores

    def viterbi(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring path through each sequence and return one tag per token."""
        scores = self.scores(features, lengths)
        incoming = np.ascontiguousarray(self.transitions.T)
        trellis = scores.copy()
        offsets = lengths_to_offsets(lengths)

        def forward_step(tokens: np.ndarray) -> np.ndarray:
            previous = np.ascontiguousarray(trellis.take(tokens - 1, axis=0).T)
            previous -= previous.max(axis=0)
            return (
                scores.take(tokens, axis=0)
                + (previous[:, None, :] + self.transitions[:, :, None]).max(axis=0).T
            )

        def backtrack_step(tokens: np.ndarray) -> np.ndarray:
            return (
                trellis.take(tokens, axis=0)
                + incoming.take(tags[tokens + 1, 0], axis=0)
            ).argmax(axis=1, keepdims=True)

        _recur(trellis, forward_step, offsets[:-1], 1)
        tags = trellis.argmax(axis=1, keepdims=True)
        _recur(tags, backtrack_step, offsets[1:] - 1, -1)
        return tags[:, 0]

    def marginals(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return per-token tag probabilities and expected transition counts."""
        scores = self.scores(features, lengths).astype(float)
        positions = _token_indices_by_position(lengths)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        transitions = np.exp(self.transitions.astype(float))
        forward = _normalize_rows(emissions)
        backward = np.ones_like(emissions)
        expected_counts = np.zeros_like(transitions)
        for tokens in positions:
            forward[tokens] = _normalize_rows(
                forward[tokens - 1] @ transitions * emissions[tokens]
            )
        for tokens in reversed(positions):
            weighted_backward = emissions[tokens] * backward[tokens]
            prev_backward = weighted_backward @ transitions.T
            backward[tokens - 1] = _normalize_rows(prev_backward)
            normalizer = (forward[tokens - 1] * prev_backward).sum(
                axis=1, keepdims=True
            )
            expected_counts += transitions * (
                (forward[tokens - 1] / normalizer).T @ weighted_backward
            )
        tag_probs = _normalize_rows(forward * backward)
        offsets = lengths_to_offsets(lengths)
        expected_counts[0] += tag_probs[offsets[:-1]].sum(axis=0)
        expected_counts[:, 0] += tag_probs[offsets[1:] - 1].sum(axis=0)
        return tag_probs, expected_counts


def _compute_gradients(
    crf: Crf, features: np.ndarray, lengths: np.ndarray, tags: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the negative log-likelihood: expected counts minus observed counts."""
    residuals, transition_grad = crf.marginals(features, lengths)
    residuals[np.arange(len(tags)), tags] -= 1
    padded_tags = np.insert(tags, lengths_to_offsets(lengths), 0)
    np.subtract.at(transition_grad, (padded_tags[:-1], padded_tags[1:]), 1)
    tag_grads = [
        np.bincount(features.ravel(), np.tile(column, len(features)), len(crf.weights))
        for column in residuals.T
    ]
    return [np.transpose(tag_grads), transition_grad]


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    tags: np.ndarray,
    shape: tuple[int, int],
    *,
    epochs: int = 12,
    batch_size: int = 128,
    learning_rate: float = 0.5,
    ridge: float = 0.005,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized likelihood with AdaGrad. ``shape`` is ``(n_features, n_tags)``."""
    crf = Crf(np.zeros(shape, np.float32), np.zeros((shape[1], shape[1]), np.float32))
    accumulators = [np.ones_like(param) for param in crf]
    offsets = lengths_to_offsets(lengths)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(lengths))
        for batch in (
            order[start : start + batch_size]
            for start in range(0, len(order), batch_size)
        ):
            tokens = concat_ranges(offsets[batch], lengths[batch])
            gradients = _compute_gradients(
                crf, features[:, tokens], lengths[batch], tags[tokens]
            )
            for param, gradient, accumulator in zip(crf, gradients, accumulators):
                gradient += ridge * param
                accumulator += gradient**2
                param -= learning_rate * gradient / np.sqrt(accumulator)
    return crf
