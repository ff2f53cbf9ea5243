"""Ordinal regression with the cumulative-link model of McCullagh (1980).

P(grade > k) = sigmoid(score - threshold[k]), where the score is a weighted sum of sparse features.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and each threshold k."""
    return np.exp(-np.logaddexp(0, thresholds - scores[:, None]))


def fit_cumulative_link(
    row_idx: np.ndarray,
    feature_idx: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    prior_scales: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return maximum a posteriori estimates of the feature weights and ascending thresholds.

    The first three arguments are a sparse matrix in COO format. ``levels`` holds each row's
    zero-based grade, and every level must occur. Weights have normal priors with standard
    deviations ``prior_scales``.
    """
    n_features = len(prior_scales)
    n_thresholds = levels.max()
    sample_idx = np.arange(len(levels))

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The lowest threshold is unconstrained. Softplus keeps the subsequent gaps positive.
        gaps = np.append(params[n_features], np.logaddexp(0, params[n_features + 1 :]))
        return params[:n_features] * prior_scales, gaps

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = unpack_params(params)
        scores = np.bincount(row_idx, values * weights[feature_idx], len(levels))
        probs = exceedance_probabilities(
            scores, np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        )
        p_at_least = probs[sample_idx, levels]
        p_above = probs[sample_idx, levels + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-15)
        lower_term = p_at_least * (1 - p_at_least) / likelihood
        upper_term = p_above * (1 - p_above) / likelihood
        weight_grad = np.bincount(
            feature_idx, values * (upper_term - lower_term)[row_idx], n_features
        )
        threshold_grad = (
            np.bincount(levels, lower_term)[1:] - np.bincount(levels, upper_term)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, -np.expm1(-gaps[1:])
        )
        standardized_weights = params[:n_features]
        loss = (
            standardized_weights @ standardized_weights / 2 - np.log(likelihood).sum()
        )
        return loss, np.concatenate(
            [weight_grad * prior_scales + standardized_weights, gap_grad]
        )

    weights, gaps = unpack_params(
        _minimize_lbfgs(loss_and_gradient, np.zeros(n_features + n_thresholds))
    )
    return weights, np.cumsum(gaps)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the loss converges."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            step *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
        else:
            step /= max(np.linalg.norm(gradient), 1.0)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta

        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            return params + step
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
