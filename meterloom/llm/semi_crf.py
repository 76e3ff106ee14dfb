"""A semi-Markov conditional random field, following Sarawagi and Cohen (2004).

The model labels segments rather than individual tokens. Each candidate segment has hashed features
whose weights sum to a score per label. Tokens outside all segments score zero, and adjacent
segments add a transition score. A segmentation's probability is proportional to the exponential
of its total score, so boundaries and labels are predicted jointly.
"""

import heapq
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 19

_LOG_ZERO = -1e9


class Candidates(NamedTuple):
    """Candidate segments, each with a start token, a length and a row of feature indices."""

    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


class Lattice(NamedTuple):
    """A short training sequence: its candidates and their gold labels (-1 for no label)."""

    candidates: Candidates
    truth: np.ndarray


class Segment(NamedTuple):
    """A labelled token span; ``end`` is exclusive."""

    start: int
    end: int
    label: int


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF with ``weights[feature, label]`` and ``transitions[prev_label, next_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        lattices: Sequence[Lattice],
        num_labels: int,
        epochs: int = 2,
        batch_size: int = 32,
        learning_rate: float = 0.5,
    ) -> "SemiCrf":
        """Maximise the likelihood of the gold segmentations using AdaGrad."""
        model = cls(
            np.zeros((1 << FEATURE_BITS, num_labels), np.float32),
            np.zeros((num_labels, num_labels)),
        )
        weight_accum = np.ones_like(model.weights)
        transition_accum = np.ones_like(model.transitions)
        for batch_start in [*range(0, len(lattices), batch_size)] * epochs:
            batch = lattices[batch_start : batch_start + batch_size]
            _, active_ids, weight_grad, transition_grad = model.gradients(batch)
            weight_accum[active_ids] += weight_grad**2
            transition_accum += transition_grad**2
            model.weights[active_ids] -= (
                learning_rate * weight_grad / np.sqrt(weight_accum[active_ids])
            )
            model.transitions[:] -= (
                learning_rate * transition_grad / np.sqrt(transition_accum)
            )
        return model

    @property
    def floor(self) -> float:
        """The pruning threshold: a segment scoring at or below it cannot improve any path."""
        return -2 * float(self.transitions.max(initial=0))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return segment scores, indexed by candidate and label."""
        return self.weights.take(features.T, axis=0).sum(axis=0)

    def decode(self, batches: Iterable[Candidates]) -> list[Segment]:
        """Find the best segmentation of one sequence by dynamic programming over segment ends.

        A segment that scores below zero even with the best transitions on both sides is worse than
        leaving its tokens unlabelled. Pruning these first is exact and leaves very few candidates.
        """
        threshold, candidates = self.floor, []
        for starts, lengths, features in batches:
            scores = self.scores(features)
            rows, labels = np.nonzero(scores > threshold)
            columns = (
                starts[rows],
                (starts + lengths)[rows],
                labels,
                scores[rows, labels],
            )
            candidates += zip(*(column.tolist() for column in columns), strict=True)
        return self._best_path(sorted(candidates))

    def gradients(self, lattices: Sequence[Lattice]) -> tuple:
        """Return negative log-likelihood, active feature ids, and weight/transition gradients."""
        starts, lengths, features = map(
            np.concatenate, zip(*(x.candidates for x in lattices))
        )
        gold_labels = np.concatenate([lattice.truth for lattice in lattices])
        seq_ids = np.repeat(np.arange(len(lattices)), [len(x.truth) for x in lattices])
        scores = self.scores(features)
        num_labels = len(self.transitions)
        ends = starts + lengths

        # Axes: start, length - 1, label, sequence. The last label marks tokens outside any segment.
        shape = ends.max(), lengths.max(), num_labels + 1, len(lattices)
        potentials = np.full(shape, _LOG_ZERO)
        potentials[:, 0, num_labels] = 0
        potentials[starts, lengths - 1, :num_labels, seq_ids] = scores
        log_z, alpha, beta, expected_counts = _forward_backward(
            potentials, np.pad(self.transitions, (0, 1))
        )
        context_scores = (
            alpha[starts, :num_labels, seq_ids] + beta[ends, :num_labels, seq_ids]
        )
        score_grad = np.exp(context_scores + scores - log_z[seq_ids, None])
        transition_grad = expected_counts[:num_labels, :num_labels]

        gold_idx = np.flatnonzero(gold_labels >= 0)
        gold_idx = gold_idx[np.lexsort((starts[gold_idx], seq_ids[gold_idx]))]
        prev_idx, next_idx = gold_idx[:-1], gold_idx[1:]
        is_adjacent = (seq_ids[prev_idx] == seq_ids[next_idx]) & (
            ends[prev_idx] == starts[next_idx]
        )
        gold_pairs = (
            gold_labels[prev_idx[is_adjacent]],
            gold_labels[next_idx[is_adjacent]],
        )
        loss = (
            log_z.sum()
            - scores[gold_idx, gold_labels[gold_idx]].sum()
            - self.transitions[gold_pairs].sum()
        )
        score_grad[gold_idx, gold_labels[gold_idx]] -= 1
        np.subtract.at(transition_grad, gold_pairs, 1)

        is_active = np.abs(score_grad).max(axis=1) > 1e-4
        active_ids, inverse = np.unique(
            features[is_active].ravel(), return_inverse=True
        )
        feature_grads = np.repeat(score_grad[is_active].T, features.shape[1], axis=1)
        return (
            loss,
            active_ids,
            np.column_stack([np.bincount(inverse, g) for g in feature_grads]),
            transition_grad,
        )

    def _best_path(
        self, candidates: list[tuple[int, int, int, float]]
    ) -> list[Segment]:
        """Run Viterbi with backpointers, storing each path as (score, last segment index)."""
        backpointers, path_heap, best = [], [], (0.0, -1)
        for start, group in groupby(candidates, key=lambda segment: segment[0]):
            adjacent = []
            while path_heap and path_heap[0][0] <= start:
                end, path = heapq.heappop(path_heap)
                if end < start:
                    best = max(best, path)
                else:
                    adjacent.append(path)
            for _, end, label, score in group:
                extended = (
                    (t + self.transitions[candidates[i][2], label], i)
                    for t, i in adjacent
                )
                path_score, last_idx = max([best, *extended])
                heapq.heappush(
                    path_heap, (end, (path_score + score, len(backpointers)))
                )
                backpointers.append(last_idx)
            best = max([best, *adjacent])
        segments = []
        last_idx = max([best, *(path for _, path in path_heap)])[1]
        while last_idx >= 0:
            segments.append(Segment(*candidates[last_idx][:3]))
            last_idx = backpointers[last_idx]
        return segments[::-1]


def _forward_backward(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the forward-backward algorithm over all segmentations in log space.

    Returns each sequence's log partition function, the forward scores at segment starts and
    backward scores at segment ends (by position and label), and the expected transition counts.
    """
    num_tokens, max_length, num_labels, num_seqs = potentials.shape
    alpha_end, alpha_start, beta_start, beta_end = np.full(
        (4, num_tokens + 1, num_labels, num_seqs), _LOG_ZERO
    )
    alpha_end[0, -1], beta_end[num_tokens], trans = 0, 0, transitions[:, :, None]
    for pos in range(num_tokens):
        alpha_start[pos] = _logsumexp(alpha_end[pos, :, None] + trans)
        lags = np.arange(min(max_length, pos + 1))
        alpha_end[pos + 1] = _logsumexp(
            alpha_start[pos - lags] + potentials[pos - lags, lags]
        )
    for pos in reversed(range(num_tokens)):
        limit = min(max_length, num_tokens - pos)
        beta_start[pos] = _logsumexp(
            potentials[pos, :limit] + beta_end[pos + 1 : pos + 1 + limit]
        )
        beta_end[pos] = _logsumexp((trans + beta_start[pos]).swapaxes(0, 1))
    log_z = _logsumexp(alpha_end[num_tokens])
    marginals = np.exp(
        np.maximum(alpha_end[:, :, None] + trans + beta_start[:, None] - log_z, -50)
    )
    return log_z, alpha_start, beta_end, marginals.sum(axis=(0, 3))


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(np.maximum(terms - max_term, -50)).sum(axis=0))
