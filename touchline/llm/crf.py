"""A binary linear-chain conditional random field, vectorised over many sequences."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import positions_within_items

# Scores are clipped to this bound so that products of potentials do not overflow or underflow.
MAX_SCORE = 40.0


class Posterior(NamedTuple):
    """Per-item marginals for label 1, expected transition counts and the log partition function."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


class LinearChainCRF(NamedTuple):
    """`weights` score label 1 against label 0; `transitions[i, j]` scores label j after label i."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each item's clipped emission score for label 1."""
        return np.clip(features @ self.weights, -MAX_SCORE, MAX_SCORE)

    def posterior(self, features: np.ndarray, offsets: np.ndarray) -> Posterior:
        """Run forward-backward over the sequences `features[offsets[i]:offsets[i + 1]]`."""
        emissions = np.exp(self.scores(features)[:, None] * [0, 1])
        transitions = np.exp(np.clip(self.transitions, -MAX_SCORE, MAX_SCORE))
        positions = positions_within_items(offsets)
        reverse_positions = positions_within_items(offsets[-1] - offsets[::-1])
        forward = _forward_filter(emissions, transitions, positions)
        backward = _forward_filter(emissions[::-1], transitions.T, reverse_positions)[
            ::-1
        ]

        non_initial = np.flatnonzero(positions)
        predicted = np.ones_like(emissions)
        predicted[non_initial] = forward[non_initial - 1] @ transitions
        joint = predicted * backward
        total = joint.sum(axis=1, keepdims=True)
        return Posterior(
            marginals=(joint / total)[:, 1],
            transitions=transitions
            * (forward[non_initial - 1].T @ (backward / total)[non_initial]),
            log_partition=np.log((predicted * emissions).sum(axis=1)).sum(),
        )


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximising conditional likelihood, with L2 regularisation on all parameters."""
    non_initial = np.flatnonzero(positions_within_items(offsets))
    pair_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        posterior = model.posterior(features, offsets)
        nll = (
            posterior.log_partition
            - model.scores(features) @ labels
            - params[-4:] @ pair_counts
        )
        grad = np.concatenate(
            (
                (posterior.marginals - labels) @ features,
                posterior.transitions.ravel() - pair_counts,
            )
        )
        return nll + l2_penalty / 2 * params @ params, grad + l2_penalty * params

    return build_model(_minimise_lbfgs(loss_and_grad, np.zeros(features.shape[1] + 4)))


def _forward_filter(
    emissions: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute each item's label distribution given its sequence up to and including that item.

    The step matrices are multiplied in a prefix scan, so a sequence of n items takes log n passes.
    """
    products = np.where(positions > 0, transitions[:, :, None], 1.0) * emissions.T
    stride = 1
    while (indices := np.flatnonzero(positions >= stride)).size:
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return (products[0] / products[0].sum(axis=0)).T


def _minimise_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 60,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    (loss, grad), history = loss_and_grad(params), deque(maxlen=10)
    for _ in range(max_steps):
        direction, alphas = -grad, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        if history:
            s, y = history[-1]
            direction = direction * (s @ y) / (y @ y)
        else:
            direction = direction / (1 + np.linalg.norm(grad))
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction = direction + s * (alpha - y @ direction / (s @ y))

        for step_size in 0.5 ** np.arange(20):
            new_loss, new_grad = loss_and_grad(params + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (grad @ direction):
                break
        if loss - new_loss <= tolerance * abs(loss):
            break
        history.append((step_size * direction, new_grad - grad))
        params = params + step_size * direction
        loss = new_loss
        grad = new_grad
    return params
