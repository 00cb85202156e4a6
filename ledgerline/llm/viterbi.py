"""Exact Viterbi decoding with a constant label-switch penalty, batched over many texts."""

from __future__ import annotations

import numpy as np

LANE_LENGTH = 128


def decode_best_spans(
    scores: np.ndarray, is_text_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the optimal labelling of a word sequence as (start word, end word, label) rows.

    `scores` has one row of integer scores per word, and `is_text_start` marks where a new path
    begins. Ties prefer keeping the current label, then the lower label.
    """
    is_text_end = np.append(is_text_start[1:], True)[: len(scores)]
    relative_scores = _compute_relative_scores(scores, is_text_start, penalty)
    boundary_masks = [
        (is_text_end | (row < -penalty)).tobytes() for row in relative_scores
    ]
    spans, end = [], len(scores)
    while end:
        label = relative_scores[:, end - 1].argmax()
        start = boundary_masks[label].rfind(1, 0, end - 1) + 1
        spans.append((start, end, label))
        end = start
    return np.array(spans[::-1], np.int64).reshape(-1, 3)


def _compute_relative_scores(
    scores: np.ndarray, is_text_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score for each (label, word), relative to the best score at that word.

    The sequence is split into lanes that are processed in parallel. A lane is recomputed whenever
    its initial scores change. Their influence decays quickly, so few lanes need a third pass.
    """
    n_words, n_labels = scores.shape
    padding = -n_words % LANE_LENGTH
    emissions = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, LANE_LENGTH, n_labels)
        .transpose(1, 2, 0)
    )
    is_continuation = np.pad(~is_text_start, (0, padding)).reshape(-1, LANE_LENGTH).T
    relative_scores = np.zeros(emissions.shape, scores.dtype)
    initial_scores = np.zeros(emissions.shape[1:], scores.dtype)
    active_lanes = np.arange(emissions.shape[2])
    while len(active_lanes):
        prev_scores = initial_scores[:, active_lanes]
        lane_scores = emissions.take(active_lanes, axis=2)
        carry_masks = is_continuation[:, active_lanes]
        for step_scores, carry_mask in zip(lane_scores, carry_masks):
            step_scores += np.maximum(prev_scores, -penalty) * carry_mask
            step_scores -= step_scores.max(axis=0)
            prev_scores = step_scores
        relative_scores[:, :, active_lanes] = lane_scores
        final_scores = relative_scores[-1, :, :-1]
        active_lanes = 1 + np.flatnonzero(
            (final_scores != initial_scores[:, 1:]).any(axis=0)
        )
        initial_scores[:, 1:] = final_scores
    return relative_scores.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
