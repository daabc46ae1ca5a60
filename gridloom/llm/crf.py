"""Exact forward-backward inference for linear-chain conditional random fields.

Sequences are concatenated and split into equal-length chunks that are scanned in parallel, so n
positions take about sqrt(n) vectorised NumPy steps regardless of the longest sequence's length.
"""

from __future__ import annotations

import math

import numpy as np

# Clip label scores to at most this far below the maximum, so products of potentials don't underflow to zero.
_SCORE_RANGE = 60.0


def _compute_incoming_messages(
    potentials: np.ndarray,
    is_first: np.ndarray,
    transition_potentials: np.ndarray,
    initial: np.ndarray,
) -> np.ndarray:
    """Compute the unnormalised message into each position from the preceding positions of its sequence."""
    n_labels, n = potentials.shape
    n_steps = math.isqrt(n // 8) + 1
    n_chunks = -(-n // n_steps)
    padding = n_steps * n_chunks - n
    chunked = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, n_chunks, n_steps
    )
    chunked = np.ascontiguousarray(chunked.transpose(2, 0, 1))
    seq_starts = [
        np.flatnonzero(row)
        for row in np.pad(is_first, (0, padding)).reshape(n_chunks, n_steps).T
    ]

    def propagate(beliefs: np.ndarray, step: int) -> np.ndarray:
        messages = transition_potentials.T @ beliefs
        messages[..., seq_starts[step]] = initial[:, None] * beliefs[
            ..., seq_starts[step]
        ].sum(axis=-2, keepdims=True)
        return messages

    # Reduce each chunk to a transfer matrix, then chain the matrices to get every chunk's initial belief.
    transfers = np.repeat(np.eye(n_labels)[:, :, None], n_chunks, axis=2)
    for step in range(n_steps):
        transfers = propagate(transfers, step) * chunked[step]
        transfers /= transfers.sum(axis=(0, 1))
    beliefs = np.ones((n_labels, n_chunks))
    for chunk in range(n_chunks - 1):
        outgoing = beliefs[:, chunk] @ transfers[:, :, chunk]
        beliefs[:, chunk + 1] = outgoing / outgoing.sum()

    messages = np.empty_like(chunked)
    for step in range(n_steps):
        messages[step] = propagate(beliefs, step)
        beliefs = messages[step] * chunked[step]
        beliefs /= beliefs.sum(axis=0)
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n]


def forward_backward(
    scores: np.ndarray,
    is_first: np.ndarray,
    transitions: np.ndarray,
    initial: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts.

    `scores[label, position]`, `transitions[from_label, to_label]` and `initial[label]` are log potentials.
    `is_first` marks the positions that start a sequence.
    """
    if not scores.size:
        return np.zeros(scores.shape), np.zeros_like(transitions)
    potentials = np.exp(np.maximum(scores - scores.max(axis=0), -_SCORE_RANGE))
    transition_potentials = np.exp(transitions)
    is_last = np.append(is_first[1:], True)
    forward = potentials * _compute_incoming_messages(
        potentials, is_first, transition_potentials, np.exp(initial)
    )
    backward = _compute_incoming_messages(
        potentials[:, ::-1],
        is_last[::-1],
        transition_potentials.T,
        np.ones(len(transition_potentials)),
    )[:, ::-1]
    marginals = forward * backward
    marginals /= marginals.sum(axis=0)

    prev_weights = forward[:, :-1]
    next_weights = (potentials * backward)[:, 1:]
    scale = ~is_first[1:] / (prev_weights * (transition_potentials @ next_weights)).sum(
        axis=0
    )
    return marginals, transition_potentials * ((prev_weights * scale) @ next_weights.T)
