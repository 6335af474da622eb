"""Train a classifier from noisy labeler votes instead of ground truth (Ratner et al., 2016).

The label model and the classifier need only the count of each distinct pattern of votes and
features, so their input stays small regardless of corpus size.
"""

import numpy as np

# Prior on labeler accuracy, as pseudo-counts: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_ACCURACY_RANGE = (0.5, 0.99)
# Default probability for a candidate on which every labeler abstains.
_UNSUPPORTED = 0.1
_L2_PENALTY = 0.05


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, n_iter: int = 100
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    `votes` has one column per labeler with values 1, -1 or 0 (abstain), and `counts` gives each
    row's frequency. Assumes that labelers make independent errors and are no worse than chance
    (Dawid and Skene, 1979).
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(n_iter):
        probs = posteriors(votes, accuracies)
        n_correct = (counts * probs) @ (votes > 0) + (counts * (1 - probs)) @ (
            votes < 0
        )
        n_votes = counts @ (votes != 0)
        accuracies = np.clip(
            (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_VOTES), *_ACCURACY_RANGE
        )
    return accuracies


def posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability of the positive class for each row of votes."""
    log_odds = votes @ np.log(accuracies / (1 - accuracies))
    return np.where(votes.any(axis=1), _sigmoid(log_odds), _UNSUPPORTED)


def fit_soft_labels(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, n_iter: int = 200
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to soft labels and return its weights.

    Every iteration uses the same upper bound on the Hessian (Boehning, 1992), so updates cannot
    overshoot.
    """
    penalty = _L2_PENALTY + counts.sum() * 1e-9
    hessian_bound = (features.T * counts) @ features / 4 + penalty * np.eye(
        features.shape[1]
    )
    inverse_bound = np.linalg.inv(hessian_bound)
    weights = np.zeros(features.shape[1])
    for _ in range(n_iter):
        residuals = counts * (_sigmoid(features @ weights) - targets)
        weights -= inverse_bound @ (residuals @ features + penalty * weights)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
