"""Inference in a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation splits tokens into typed entities of bounded length and single non-entity tokens.
Its score is the sum of its entity scores, plus a transition score between adjacent entities.
Non-entity tokens score 0 without loss of generality, since entities have a length feature.
"""

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np

IMPOSSIBLE_SCORE = -1e4


class Segment(NamedTuple):
    """An entity spanning tokens ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    kind: int
    score: float


def viterbi_decode(segments: list[Segment], transitions: np.ndarray) -> list[Segment]:
    """Return the highest-scoring segmentation, decoding boundaries and types jointly.

    Runs the Viterbi algorithm over only the given segments, which must be sorted by start.
    """
    backpointers = {}
    paths_by_end, end_heap = defaultdict(list), []
    best_non_adjacent = (0.0, -1)
    for index, segment in enumerate(segments):
        while end_heap and end_heap[0][0] < segment.start:
            best_non_adjacent = max(best_non_adjacent, heapq.heappop(end_heap)[1:])
        adjacent_paths = [
            (
                path_score + transitions[segments[prev_index].kind, segment.kind],
                prev_index,
            )
            for path_score, prev_index in paths_by_end[segment.start]
        ]
        path_score, backpointers[index] = max([best_non_adjacent, *adjacent_paths])
        paths_by_end[segment.end].append((path_score + segment.score, index))
        heapq.heappush(end_heap, (segment.end, path_score + segment.score, index))
    _, index = max([best_non_adjacent, *(entry[1:] for entry in end_heap)])
    best_path = []
    while index >= 0:
        best_path.append(segments[index])
        index = backpointers[index]
    return best_path[::-1]


def prune_segments(
    scores: np.ndarray, offset: int, transitions: np.ndarray
) -> list[Segment]:
    """Return the segments in ``scores[start - offset, length - 1, kind]`` that could be optimal.

    A pruned segment cannot beat leaving its tokens untagged, even with the best transition on
    both sides.
    """
    indices = np.nonzero(scores > -2 * max(transitions.max(), 0))
    starts = offset + indices[0]
    columns = starts, starts + indices[1] + 1, indices[2], scores[indices]
    return list(map(Segment, *(column.tolist() for column in columns)))


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals, and expected transition counts summed over all sequences.

    ``scores[start, length - 1, sequence, kind]`` is ``IMPOSSIBLE_SCORE`` past a sequence's end.
    """
    n, max_length, n_sequences, n_kinds = scores.shape
    # Forward pass: log-sum-exp over prefix segmentations, by the label they end with.
    alpha_entity = np.full((n + max_length, n_sequences, n_kinds), IMPOSSIBLE_SCORE)
    alpha_other = np.zeros((n_sequences, 1))
    alpha_entry = np.empty((n, n_sequences, n_kinds))
    for start in range(n):
        via_transition = _logsumexp(
            alpha_entity[start].T[:, :, None] + transitions[:, None]
        )
        alpha_entry[start] = np.logaddexp(alpha_other, via_transition)
        alpha_other = np.logaddexp(
            alpha_other, _logsumexp(alpha_entity[start].T)[:, None]
        )
        lookback = np.arange(min(start + 1, max_length))
        alpha_entity[start + 1] = _logsumexp(
            alpha_entry[start - lookback] + scores[start - lookback, lookback]
        )

    # Backward pass: log-sum-exp over suffix segmentations, by the label they start with.
    beta_exit = np.zeros((n + max_length, n_sequences, n_kinds))
    beta_other = np.zeros((n_sequences, 1))
    beta_entity = np.empty_like(alpha_entry)
    beta_segment = np.empty(scores.shape)
    for start in reversed(range(n)):
        beta_segment[start] = (
            scores[start] + beta_exit[start + 1 : start + 1 + max_length]
        )
        beta_entity[start] = _logsumexp(beta_segment[start])
        via_transition = _logsumexp(
            beta_entity[start].T[:, :, None] + transitions.T[:, None]
        )
        beta_exit[start] = np.logaddexp(beta_other, via_transition)
        beta_other = np.logaddexp(beta_other, _logsumexp(beta_entity[start].T)[:, None])

    transition_log_probs = (
        alpha_entity[:n, :, :, None]
        + transitions
        + (beta_entity - beta_other)[:, :, None]
    )
    return _exp(beta_segment + (alpha_entry - beta_other)[:, None]), _exp(
        transition_log_probs
    ).sum(axis=(0, 1))


def _exp(values: np.ndarray) -> np.ndarray:
    """Compute the exponential, clamping inputs to avoid the slow underflow path."""
    return np.exp(np.maximum(values, -60))


def _logsumexp(values: np.ndarray) -> np.ndarray:
    max_values = values.max(axis=0)
    return max_values + np.log(_exp(values - max_values).sum(axis=0))
