"""In-memory logistic regression on bounded data, such as a sample or Spark-aggregated counts."""

import numpy as np

_MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1.0 + np.tanh(0.5 * logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights by Newton's method to ``targets`` in [0, 1], with ``counts`` as sample weights.

    ``l2_penalty`` shrinks the weights towards ``prior``, which defaults to zero and is returned
    unchanged for empty input.
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0.0, logits) - targets * logits)
        return log_loss + 0.5 * l2_penalty * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + l2_penalty * (
            weights - prior
        )
        hessian = (features.T * (counts * probs * (1.0 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
        while np.abs(step).max() > 1e-8 and loss(weights - step) > loss(weights):
            step /= 2.0
        if np.abs(step).max() <= 1e-8:
            break
        weights = weights - step
    return weights
