"""Positive-unlabelled (PU) learning of a linear classifier.

A model is a weight vector with the intercept as its last element.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np

_STEPS = 400
_LEARNING_RATE = 0.3

# Maps (rows, model, label) to the mean loss and its gradient, with all rows labelled +1 or -1.
Risk = Callable[[np.ndarray, np.ndarray, int], tuple[float, np.ndarray]]
# Maps (positive rows, unlabelled rows, model) to the gradient for a descent step.
Direction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _with_intercept(features: np.ndarray, mean: np.ndarray) -> np.ndarray:
    return np.hstack([features - mean, np.ones((len(features), 1), features.dtype)])


def _logistic_risk(
    rows: np.ndarray, model: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    neg_margins = -label * (rows @ model)
    derivatives = 0.5 + 0.5 * np.tanh(0.5 * neg_margins)
    return float(np.logaddexp(0, neg_margins).mean()), -label * (
        derivatives @ rows
    ) / len(rows)


def _sigmoid_risk(
    rows: np.ndarray, model: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    losses = 0.5 - 0.5 * np.tanh(0.5 * label * (rows @ model))
    return float(losses.mean()), -label * ((losses * (1 - losses)) @ rows) / len(rows)


def _descend(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    phases: Sequence[Direction],
    penalty: float,
) -> np.ndarray:
    """Run full-batch Adam on centred features, with learning rate decay and an L2 ``penalty``."""
    mean = positive.mean(axis=0)
    positive = _with_intercept(positive, mean)
    unlabelled = _with_intercept(unlabelled, mean)
    model, first_moment, second_moment = np.zeros((3, len(mean) + 1), positive.dtype)
    for gradient_fn in phases:
        for step in range(1, _STEPS + 1):
            gradient = gradient_fn(positive, unlabelled, model)
            gradient[:-1] += penalty * model[:-1]
            first_moment += max(1 / step, 0.1) * (gradient - first_moment)
            second_moment += max(1 / step, 0.01) * (gradient * gradient - second_moment)
            model -= (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * first_moment
                / np.sqrt(second_moment + 1e-12)
            )
    return np.append(model[:-1], model[-1] - model[:-1] @ mean).astype(np.float64)


def fit_ranker(
    positive: np.ndarray, unlabelled: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a positive-versus-unlabelled classifier. Its scores rank well but are uncalibrated."""

    def compute_gradient(
        positive: np.ndarray, unlabelled: np.ndarray, model: np.ndarray
    ) -> np.ndarray:
        return (
            _logistic_risk(positive, model, +1)[1]
            + _logistic_risk(unlabelled, model, -1)[1]
        )

    return _descend(positive, unlabelled, [compute_gradient], penalty)


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the positive fraction of unlabelled rows from score histograms, highest bin first.

    Above any threshold, the fraction of unlabelled rows is at least the prior times the fraction of
    positives, with equality once no negatives remain. Best-bin estimation (Garg et al., 2021)
    takes the ratio at the threshold that minimises its upper confidence bound.
    """
    n_positive = positive_counts.sum()
    n_unlabelled = unlabelled_counts.sum()
    has_positives = positive_counts.cumsum() > 0
    positive_rate = positive_counts.cumsum()[has_positives] / n_positive
    unlabelled_rate = unlabelled_counts.cumsum()[has_positives] / n_unlabelled
    error_bound = np.sqrt(2 / n_positive) + np.sqrt(2 / n_unlabelled)
    best_bin = np.argmin((unlabelled_rate + error_bound) / positive_rate)
    return min(1.0, float(unlabelled_rate[best_bin] / positive_rate[best_bin]))


def _non_negative_risk_gradient(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    model: np.ndarray,
    prior: float,
    risk: Risk,
) -> np.ndarray:
    unlabelled_loss, unlabelled_gradient = risk(unlabelled, model, -1)
    pos_as_neg_loss, pos_as_neg_gradient = risk(positive, model, -1)
    negative_class_gradient = unlabelled_gradient - prior * pos_as_neg_gradient
    if unlabelled_loss < prior * pos_as_neg_loss:
        return -negative_class_gradient
    return prior * risk(positive, model, +1)[1] + negative_class_gradient


def fit_non_negative(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, penalty: float
) -> np.ndarray:
    """Minimise the non-negative unbiased risk (Kiryo, Niu, du Plessis and Sugiyama, 2017).

    The negative-class risk is estimated as the loss on the unlabelled rows minus the positives'
    contribution. True risk cannot be negative, so an estimate below zero triggers a gradient ascent
    step. The bounded sigmoid loss is robust to small errors in the prior, but from zero weights it
    can collapse to the majority class, so it is warm-started from the logistic loss solution.
    """
    risks = _logistic_risk, _sigmoid_risk
    phases = [
        partial(_non_negative_risk_gradient, prior=prior, risk=risk) for risk in risks
    ]
    return _descend(positive, unlabelled, phases, penalty)
