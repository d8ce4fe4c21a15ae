"""Multinomial logistic regression on named features, for a training sample of bounded size."""

from collections import Counter, deque
from collections.abc import Callable

import numpy as np

from tiecast.llm.arrays import lengths_to_offsets

_L2_PENALTY = 0.2
_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 10


def fit_log_odds(
    sample_counts: Counter[tuple[tuple[str, ...], int]], n_classes: int
) -> dict[str, tuple[float, ...]]:
    """Fit each feature's log-odds weights, using the last class as the reference.

    `sample_counts` maps (features, label) pairs to their frequency. Every sample must have at least
    one feature.
    """
    if not sample_counts:
        return {}
    feature_index: dict[str, int] = {}
    names = (name for features, _ in sample_counts for name in features)
    columns = np.fromiter(
        (feature_index.setdefault(name, len(feature_index)) for name in names), int
    )
    lengths = np.array([len(features) for features, _ in sample_counts])
    starts = lengths_to_offsets(lengths)[:-1]
    counts = np.array(list(sample_counts.values()))
    targets = (
        np.array([label for _, label in sample_counts])
        == np.arange(n_classes - 1)[:, None]
    )
    # Precondition with smaller steps for frequent features, so that rare ones converge as quickly.
    scale = 1 / np.sqrt(np.bincount(columns, np.repeat(counts, lengths)) + 100)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params.reshape(-1, len(feature_index)) * scale
        logits = np.array([np.add.reduceat(row[columns], starts) for row in weights])
        log_normalizers = np.logaddexp.reduce(logits, initial=0)
        errors = counts * (np.exp(logits - log_normalizers) - targets)
        grad = np.array(
            [np.bincount(columns, np.repeat(row, lengths)) for row in errors]
        )
        loss = (counts * (log_normalizers - (logits * targets).sum(axis=0))).sum()
        return (
            loss + _L2_PENALTY / 2 * (weights**2).sum(),
            ((grad + _L2_PENALTY * weights) * scale).ravel(),
        )

    solution = _minimize(
        loss_and_gradient, np.zeros((n_classes - 1) * len(feature_index))
    )
    return dict(
        zip(
            feature_index,
            map(tuple, (solution.reshape(-1, len(feature_index)) * scale).T.tolist()),
        )
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )
        while (trial := objective(params + step))[0] > loss:
            step = step / 2
        if step @ (trial[1] - grad) <= 0:
            break
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params
