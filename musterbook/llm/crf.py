"""Linear-chain conditional random field (CRF): batched forward-backward inference and gradients."""

import numpy as np

from musterbook.llm.arrays import PackedLayout


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, layout: PackedLayout
) -> np.ndarray:
    """Return each label's marginal probability at each position in ``layout``, given emission ``scores``."""
    _, forward, backward = _forward_backward(scores, transitions, layout)
    return _normalize_rows(forward * backward)


def gradients(
    scores: np.ndarray,
    transitions: np.ndarray,
    layout: PackedLayout,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood of ``labels`` w.r.t. ``scores`` and ``transitions``."""
    emissions, forward, backward = _forward_backward(scores, transitions, layout)
    one_hot = np.eye(len(transitions))[labels]
    exp_transitions = np.exp(transitions)
    curr = np.flatnonzero(layout.step)
    prev = curr - np.bincount(layout.step)[layout.step[curr] - 1]
    messages = emissions[curr] * backward[curr]
    messages /= ((forward[prev] @ exp_transitions) * messages).sum(
        axis=1, keepdims=True
    )
    return (
        _normalize_rows(forward * backward) - one_hot,
        exp_transitions * (forward[prev].T @ messages)
        - one_hot[prev].T @ one_hot[curr],
    )


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, layout: PackedLayout
) -> tuple[np.ndarray, ...]:
    """Return emission factors and forward and backward messages, rescaled at every step to prevent underflow."""
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = _normalize_rows(emissions)
    backward = np.ones_like(emissions)
    step_pairs = [
        (slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in zip(layout.spans, layout.spans[1:])
    ]
    for prev, curr in step_pairs:
        forward[curr] = _normalize_rows(
            (forward[prev] @ exp_transitions) * emissions[curr]
        )
    for prev, curr in reversed(step_pairs):
        backward[prev] = _normalize_rows(
            (emissions[curr] * backward[curr]) @ exp_transitions.T
        )
    return emissions, forward, backward


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1), rows.dtype))
