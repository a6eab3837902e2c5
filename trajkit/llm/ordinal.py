"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector gives each example a latent score. The probability that its grade exceeds ``g`` is
``sigmoid(score - thresholds[g])``, with the thresholds in ascending order. A ``point`` is the parameter vector: the
weights followed by the thresholds.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_PASSES = 300
# Maximum working set size. Each step updates the weights furthest from their optimum, so none is left out for good.
WEIGHTS_PER_STEP = 512

_TOLERANCE = 0.02
_MIN_THRESHOLD_GAP = 1e-3
_LEAST_CURVATURE = 1e-6
_INNER_STEPS = 400

Derivatives = tuple[float, np.ndarray, np.ndarray]


class NotConvergedError(RuntimeError):
    """Raised when the fit does not converge, which makes its weights unreliable."""


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.features], self.shape[0]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.features, self.values * errors[self.rows], self.shape[1]
        )

    def columns(self, features: np.ndarray) -> np.ndarray:
        """Return the given feature columns as a dense matrix. ``features`` must be in ascending order."""
        is_selected = np.zeros(self.shape[1], bool)
        dense = np.zeros((self.shape[0], len(features)))
        is_selected[features] = True
        entries = np.flatnonzero(is_selected[self.features])
        dense[self.rows[entries], np.searchsorted(features, self.features[entries])] = (
            self.values[entries]
        )
        return dense


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return one row per score with P(grade > 0), P(grade > 1) and so on. Each row sums to the expected grade."""
    return _sigmoid(scores[:, None] - thresholds)


def derivatives(
    point: np.ndarray, moving: np.ndarray, examples: SparseMatrix, grades: np.ndarray
) -> Derivatives:
    """Return the negative log-likelihood, its full gradient, and its Hessian for the ``moving`` weights and thresholds.

    All three are sums over the examples, so results from separate batches can be added.
    """
    weights, thresholds = np.split(point, [examples.shape[1]])
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = examples.times(weights)
    lower_logit = edges[grades] - scores
    upper_logit = scores - edges[grades + 1]
    gap = np.diff(edges)[grades]
    loss = (
        np.logaddexp(0, lower_logit)
        + np.logaddexp(0, upper_logit)
        - np.log(-np.expm1(-gap))
    ).sum()
    p_below = _sigmoid(lower_logit)
    p_above = _sigmoid(upper_logit)
    gap_term = np.exp(-gap) / -np.expm1(-gap)
    lower_onehot, upper_onehot = (
        np.eye(len(edges))[edge, 1:-1] for edge in (grades, grades + 1)
    )
    threshold_grad = (p_below + gap_term) @ lower_onehot - (
        p_above + gap_term
    ) @ upper_onehot

    dense, hessian = examples.columns(moving), 0
    for score_coef, threshold_coef, curvature in (
        (-1, lower_onehot, p_below * (1 - p_below)),
        (-1, upper_onehot, p_above * (1 - p_above)),
        (0, upper_onehot - lower_onehot, gap_term * (1 + gap_term)),
    ):
        # Examples far from their thresholds have negligible curvature. They still contribute to the gradient.
        has_curvature = curvature > _LEAST_CURVATURE
        jacobian = np.hstack(
            [score_coef * dense[has_curvature], threshold_coef[has_curvature]]
        ) * np.sqrt(curvature[has_curvature, None])
        hessian = hessian + jacobian.T @ jacobian
    return (
        loss,
        np.concatenate([examples.transposed_times(p_above - p_below), threshold_grad]),
        hessian,
    )


def _soft_threshold(values: np.ndarray, shrinkage: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.maximum(np.abs(values) - shrinkage, 0)


def _enforce_ascending(thresholds: np.ndarray) -> np.ndarray:
    gaps = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    return np.maximum.accumulate(thresholds - gaps) + gaps


def _solve_newton_subproblem(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the L1-penalised quadratic approximation of the loss by accelerated proximal gradient descent."""
    scales = np.diag(hessian) + _LEAST_CURVATURE
    step_sizes = 1 / (
        scales
        * max(1, np.linalg.eigvalsh(hessian / np.sqrt(np.outer(scales, scales)))[-1])
    )
    point = lookahead = start
    for step in range(_INNER_STEPS):
        updated = _soft_threshold(
            lookahead - step_sizes * (gradient + hessian @ (lookahead - start)),
            step_sizes * penalties,
        )
        point, lookahead = updated, updated + step / (step + 3) * (updated - point)
    return point


def _select_working_set(slopes: np.ndarray, is_active: np.ndarray) -> np.ndarray:
    """Select the next weights to update by largest slope, reserving at least a quarter of the set for inactive ones."""

    def top_by_slope(candidates: np.ndarray, count: int) -> np.ndarray:
        return candidates[np.argsort(-slopes[candidates], kind="stable")[:count]]

    active = top_by_slope(np.flatnonzero(is_active), WEIGHTS_PER_STEP * 3 // 4)
    return np.union1d(
        active,
        top_by_slope(
            np.flatnonzero(~is_active & (slopes > 0)), WEIGHTS_PER_STEP - len(active)
        ),
    )


def fit_ordinal(
    evaluate: Callable[[np.ndarray, np.ndarray], Derivatives],
    num_features: int,
    grade_counts: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the log-likelihood minus ``penalty`` times the weights' L1 norm.

    ``evaluate`` returns the ``derivatives`` over all examples, with grades renumbered from 0 to skip those without
    examples. Each pass serves one proximal Newton step, and the fit stops when the penalised subgradient is within
    tolerance. A grade without examples gets an empty interval between its thresholds, which are infinite at either end.
    """
    cum_counts = np.cumsum(grade_counts[grade_counts > 0])[:-1]
    point = trial = np.concatenate(
        [np.zeros(num_features), np.log(cum_counts / (grade_counts.sum() - cum_counts))]
    )
    penalties = np.repeat([penalty, 0], [num_features, len(cum_counts)])
    working_set = np.empty(0, np.intp)
    best_cost = np.inf
    for _ in range(MAX_PASSES):
        loss, gradient, hessian = evaluate(trial, working_set)
        if (cost := loss + penalties @ np.abs(trial)) > best_cost * (1 + 1e-9):
            trial = (point + trial) / 2
            continue
        point, best_cost = trial, cost
        slopes = np.abs(
            np.where(
                point != 0,
                gradient + penalties * np.sign(point),
                _soft_threshold(gradient, penalties),
            )
        )
        if slopes.max(initial=0) <= _TOLERANCE:
            edges = np.concatenate(
                [
                    [-np.inf if grade_counts.any() else np.inf],
                    point[num_features:],
                    [np.inf],
                ]
            )
            return point[:num_features], edges[np.cumsum(grade_counts[:-1] > 0)]
        indices = np.append(working_set, np.arange(num_features, len(point)))
        trial = point.copy()
        trial[indices] = _solve_newton_subproblem(
            point[indices], gradient[indices], hessian, penalties[indices]
        )
        trial[num_features:] = _enforce_ascending(trial[num_features:])
        working_set = _select_working_set(
            slopes[:num_features], trial[:num_features] != 0
        )
    raise NotConvergedError(
        f"The fit had not converged after {MAX_PASSES} passes. A greater penalty may help."
    )
