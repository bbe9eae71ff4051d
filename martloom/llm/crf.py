"""Forward-backward for linear-chain conditional random fields (Lafferty et al., ICML 2001).

Sequences are concatenated into one batch. `scores` has shape (positions, labels),
`transitions[a, b]` scores label b after label a, and `starts` marks the start of each sequence.
"""

import numpy as np

_SEGMENT = 128
_CONVERGENCE_TOLERANCE = 1e-6


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each position, given its full sequence."""
    potentials, forward, backward = _forward_backward(scores, transitions, starts)
    return _normalize_rows(forward * potentials * backward)


def compute_gradients(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients for `scores` and `transitions`, given true `labels`."""
    potentials, forward, backward = _forward_backward(scores, transitions, starts)
    one_hot = np.eye(len(transitions), dtype=scores.dtype)[labels]
    non_starts = np.flatnonzero(~starts)
    left = (forward * potentials)[non_starts - 1]
    right = (potentials * backward)[non_starts]
    exp_trans = np.exp(transitions)
    left /= ((left @ exp_trans) * right).sum(axis=1, keepdims=True)
    observed = one_hot[non_starts - 1].T @ one_hot[non_starts]
    expected = exp_trans * (left.T @ right)
    return (
        one_hot - _normalize_rows(forward * potentials * backward),
        observed - expected,
    )


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    potentials = np.exp(scores - np.asfortranarray(scores).max(axis=1, keepdims=True))
    exp_trans = np.exp(transitions).astype(scores.dtype)
    forward = _compute_messages(potentials, exp_trans, starts)
    backward = _compute_messages(
        potentials[::-1], exp_trans.T, np.roll(starts, -1)[::-1]
    )[::-1]
    return potentials, forward, backward


def _compute_messages(
    potentials: np.ndarray, exp_trans: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position, up to a scale factor.

    Positions are split into segments and vectorized across them, so one long sequence costs no more
    than many short ones. Each segment is recomputed until its incoming message converges.
    """
    n_positions, n_labels = potentials.shape
    padding = -n_positions % _SEGMENT
    padded = np.concatenate(
        [potentials, np.ones((padding, n_labels), potentials.dtype)]
    )
    by_step = padded.reshape(-1, _SEGMENT, n_labels).transpose(1, 2, 0)
    start_mask = (
        np.concatenate([starts, np.ones(padding, bool)]).reshape(-1, _SEGMENT).T
    )
    n_segments = start_mask.shape[1]

    messages = np.empty_like(by_step)
    incoming = np.ones((n_labels, n_segments + 1), potentials.dtype)
    active = np.arange(n_segments)
    while len(active):
        active_potentials = np.ascontiguousarray(by_step[:, :, active])
        resets = start_mask[:, active]
        message = incoming[:, active]
        active_messages = np.empty_like(active_potentials)
        for step in range(_SEGMENT):
            active_messages[step] = np.maximum(message, resets[step])
            message = exp_trans.T @ (active_messages[step] * active_potentials[step])
            message /= message.sum(axis=0)
        messages[:, :, active] = active_messages
        changed = (
            np.abs(incoming[:, active + 1] - message).max(axis=0)
            > _CONVERGENCE_TOLERANCE
        )
        incoming[:, active + 1] = message
        active = active[changed & (active + 1 < n_segments)] + 1
    return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_positions]


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / (weights @ np.ones((weights.shape[1], 1), weights.dtype))
