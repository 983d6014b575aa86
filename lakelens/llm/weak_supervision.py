"""Weak supervision from labeling functions that vote 1, -1 or 0 (abstain), without ground-truth labels.

Both models are fitted on distinct patterns and their counts, which Spark aggregates over the whole corpus. The number
of patterns is bounded by the labeling functions and features, not by the data size.
"""

import numpy as np

# The prior accuracy of a labeling function, and the weight of that prior as a pseudo-count of votes.
PRIOR_ACCURACY = 0.85
PRIOR_VOTE_COUNT = 20
# Assume every labeling function is better than chance, to break the symmetry between the two label-flipped solutions.
ACCURACY_LIMITS = (0.55, 0.99)
MAX_STEPS = 10_000
TOLERANCE = 1e-9


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Convert a probability to log-odds."""
    return np.log(probability) - np.log1p(-probability)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to a probability."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def posterior(votes: np.ndarray, accuracies: np.ndarray, prior: float) -> np.ndarray:
    """Return the probability that the true label is 1 for each row of votes, assuming independent errors."""
    return sigmoid(logit(prior) + votes @ logit(accuracies))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Estimate each labeling function's accuracy, excluding abstentions.

    Uses expectation-maximisation (Dawid and Skene, 1979).
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(MAX_STEPS):
        p_positive = posterior(votes, accuracies, prior)[:, None]
        n_correct = (
            counts @ ((votes > 0) * p_positive + (votes < 0) * (1 - p_positive))
            + PRIOR_VOTE_COUNT * PRIOR_ACCURACY
        )
        previous = accuracies
        accuracies = np.clip(
            n_correct / (counts @ (votes != 0) + PRIOR_VOTE_COUNT), *ACCURACY_LIMITS
        )
        if np.abs(accuracies - previous).max() < TOLERANCE:
            break
    return accuracies


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    intercept: float,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to soft labels with a fixed intercept, and return its weights."""
    # Using an upper bound on the Hessian ensures that no step increases the loss (Böhning and Lindsay, 1988).
    hessian_bound = features.T @ (features * counts[:, None]) / 4 + l2_penalty * np.eye(
        features.shape[1]
    )
    inverse = np.linalg.pinv(hessian_bound, hermitian=True)
    weights = np.zeros(features.shape[1])
    for _ in range(MAX_STEPS):
        residuals = targets - sigmoid(intercept + features @ weights)
        step = inverse @ (features.T @ (counts * residuals) - l2_penalty * weights)
        weights += step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights
