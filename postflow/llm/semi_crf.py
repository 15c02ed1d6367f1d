"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over token sequences.

A labelling segments a sequence into bounded-length entities and single outside tokens (label 0). Its score is the sum
of each entity's span-level feature weights and the transition weights between adjacent labels. Dynamic programming over
segment end positions gives either the best labelling (Viterbi) or, for training, the partition function.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

N_FEATURES = 2**18
_BATCH_SIZE = 16
_LEARNING_RATE = 0.3


class Segments(NamedTuple):
    """Candidate entities, each with a start token index, an exclusive end index and a row of feature indices."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Example(NamedTuple):
    """A labelled sequence. ``labels`` holds each candidate's true label, or 0 if it is not an entity."""

    n_tokens: int
    segments: Segments
    labels: np.ndarray


@dataclass(frozen=True)
class SemiMarkovCrf:
    """A CRF parameterized by ``weights[feature, label - 1]`` and ``transitions[prev_label, next_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, segments: Segments) -> np.ndarray:
        """Return the score of each segment for each entity label."""
        return self.weights[segments.features].sum(axis=1)

    def decode(
        self, n_tokens: int, candidates: Iterable[Segments]
    ) -> list[tuple[int, int, int]]:
        """Run Viterbi decoding and return the (start, end, label) of each entity in the best labelling.

        Transitions between outside tokens score 0. A segment whose score is too low to be offset by its two boundary
        transitions can never beat outside tokens, so it is pruned and only the remaining boundaries are visited.
        """
        prune_threshold = -2 * np.ptp(self.transitions)
        segments_by_end: dict[int, list[tuple[int, int, float]]] = {0: [], n_tokens: []}
        for segments in candidates:
            scores = self.scores(segments)
            for row, column in zip(*np.nonzero(scores > prune_threshold)):
                start = int(segments.starts[row])
                end = int(segments.ends[row])
                segments_by_end.setdefault(start, [])
                segments_by_end.setdefault(end, []).append(
                    (start, int(column) + 1, scores[row, column])
                )
        boundaries = sorted(segments_by_end)
        best_scores = {
            boundary: np.full(len(self.transitions), -np.inf) for boundary in boundaries
        }
        best_scores[0][0] = 0
        backpointers = {}
        for prev_boundary, end in zip(boundaries, boundaries[1:]):
            for start, label, score in [(prev_boundary, 0, 0.0), *segments_by_end[end]]:
                path_scores = best_scores[start] + self.transitions[:, label] + score
                if path_scores.max() > best_scores[end][label]:
                    best_scores[end][label], backpointers[end, label] = (
                        path_scores.max(),
                        (start, int(path_scores.argmax())),
                    )
        entities = []
        end = n_tokens
        label = int(best_scores[n_tokens].argmax())
        while end:
            start, prev_label = backpointers[end, label]
            if label:
                entities.append((start, end, label))
            end, label = start, prev_label
        return entities[::-1]


def fit(
    examples: Sequence[Example], n_labels: int, n_steps: int = 300
) -> SemiMarkovCrf:
    """Fit a CRF by maximizing the conditional likelihood with AdaGrad. ``n_labels`` includes the outside label."""
    model = SemiMarkovCrf(
        np.zeros((N_FEATURES, n_labels - 1), np.float32), np.zeros((n_labels, n_labels))
    )
    weight_sq_grads = np.full_like(model.weights, 0.01)
    transition_sq_grads = np.full_like(model.transitions, 100)
    rng = np.random.default_rng(0)
    for _ in range(n_steps if examples else 0):
        batch = [examples[i] for i in rng.integers(len(examples), size=_BATCH_SIZE)]
        segment_probs, expected_transitions = marginals(model, batch)
        labels = np.concatenate([example.labels for example in batch])
        features = np.concatenate([example.segments.features for example in batch])
        errors = (labels[:, None] == np.arange(1, n_labels)) - segment_probs
        active_features, inverse = np.unique(features.ravel(), return_inverse=True)
        gradient = np.stack(
            [
                np.bincount(inverse, error.repeat(features.shape[1]))
                for error in errors.T
            ],
            axis=1,
        )
        weight_sq_grads[active_features] += gradient**2
        model.weights[active_features] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[active_features])
        )
        gradient = (
            sum(_count_true_transitions(example, n_labels) for example in batch)
            - expected_transitions
        )
        gradient[0, 0] = 0
        transition_sq_grads += gradient**2
        model.transitions[:] += _LEARNING_RATE * gradient / np.sqrt(transition_sq_grads)
    return model


def marginals(
    model: SemiMarkovCrf, batch: Sequence[Example]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-segment entity label probabilities and expected transition counts using forward-backward."""
    segments = Segments(
        *map(np.concatenate, zip(*(example.segments for example in batch)))
    )
    seq_ids = np.repeat(
        np.arange(len(batch)), [len(example.labels) for example in batch]
    )
    seq_lengths = np.array([example.n_tokens for example in batch])
    scores = model.scores(segments)
    segment_lengths = segments.ends - segments.starts
    batch_indices = np.arange(len(batch))
    # The backward pass is a forward pass over the reversed sequences, which may start with any label.
    reversed_starts = seq_lengths[seq_ids] - segments.ends
    initial_scores = np.zeros(len(model.transitions))
    alpha_start, alpha_end = _forward(
        seq_lengths,
        seq_ids,
        segments.starts,
        segment_lengths,
        scores,
        model.transitions,
        model.transitions[0],
    )
    beta_end, beta_start = _forward(
        seq_lengths,
        seq_ids,
        reversed_starts,
        segment_lengths,
        scores,
        model.transitions.T,
        initial_scores,
    )
    log_z = np.logaddexp.reduce(alpha_end[seq_lengths, batch_indices], axis=1)
    context_scores = (
        alpha_start[segments.starts, seq_ids]
        + beta_end[reversed_starts, seq_ids]
        - log_z[seq_ids, None]
    )
    alpha_end[0, :, 0] = 0
    boundaries, sequences = np.nonzero(np.arange(len(alpha_end))[:, None] < seq_lengths)
    suffix_scores = (
        beta_start[seq_lengths[sequences] - boundaries, sequences]
        - log_z[sequences, None]
    )
    transition_probs = np.exp(
        alpha_end[boundaries, sequences][:, :, None]
        + model.transitions
        + suffix_scores[:, None, :]
    )
    return np.exp(context_scores[:, 1:] + scores), transition_probs.sum(axis=0)


def _forward(
    seq_lengths: np.ndarray,
    seq_ids: np.ndarray,
    starts: np.ndarray,
    segment_lengths: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
    initial_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log forward scores for starting and for ending a segment, indexed by boundary, sequence and label."""
    alpha_start = np.full(
        (seq_lengths.max() + 1, len(seq_lengths), len(transitions)), -np.inf
    )
    alpha_end = alpha_start.copy()
    alpha_start[0] = initial_scores
    order = np.argsort(starts + segment_lengths)
    offsets = np.searchsorted(
        (starts + segment_lengths)[order], np.arange(len(alpha_start) + 1)
    )
    for boundary in range(1, len(alpha_start)):
        rows = order[offsets[boundary] : offsets[boundary + 1]]
        alpha_end[boundary, :, 0] = alpha_start[boundary - 1, :, 0]
        np.logaddexp.at(
            alpha_end[boundary, :, 1:],
            seq_ids[rows],
            alpha_start[starts[rows], seq_ids[rows], 1:] + scores[rows],
        )
        alpha_start[boundary] = np.logaddexp.reduce(
            alpha_end[boundary][:, :, None] + transitions, axis=1
        )
    return alpha_start, alpha_end


def _count_true_transitions(example: Example, n_labels: int) -> np.ndarray:
    """Count transitions by previous and next label. Outside-to-outside has no weight, and its count is meaningless."""
    prev_labels, next_labels = np.zeros((2, example.n_tokens + 1), np.int64)
    entities = np.flatnonzero(example.labels)
    prev_labels[example.segments.ends[entities]] = next_labels[
        example.segments.starts[entities]
    ] = example.labels[entities]
    return np.bincount(
        (prev_labels * n_labels + next_labels)[:-1], minlength=n_labels**2
    ).reshape(n_labels, n_labels)
