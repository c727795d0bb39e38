"""Cumulative-link (proportional odds) regression on sparse rows, with an L1 penalty.

All grades share one score ``x . w``, split by ordered thresholds: P(grade > g) = sigmoid(score - threshold[g]).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fleetplace.llm.batches import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    iter_batch_slices,
)

# Maximum columns added to the active set in the first step. Once the set is larger, each step can double it.
_INITIAL_ACTIVE_COLUMNS = 32
_MATMUL_BATCH_ROWS = 1_024
# If the Newton direction has not converged after this many sweeps, use it as is; the next step continues from there.
_MAX_SWEEPS = 20
_MIN_STEP_SIZE = 2**-40
_MIN_PROBABILITY = 1e-300


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: entry counts per row (``sizes``), and ``columns`` and ``values`` in row order."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(
            sizes_to_segment_ids(self.sizes),
            weights[self.columns] * self.values,
            len(self.sizes),
        )

    def transposed_dot(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(
            self.columns, np.repeat(vector, self.sizes) * self.values, n_columns
        )

    def select(self, column_indices: np.ndarray) -> "SparseRows":
        """Select columns and reindex them from zero. ``column_indices`` must be in ascending order."""
        mask = np.isin(self.columns, column_indices)
        sizes = np.bincount(
            sizes_to_segment_ids(self.sizes)[mask], minlength=len(self.sizes)
        )
        return SparseRows(
            sizes,
            np.searchsorted(column_indices, self.columns[mask]),
            self.values[mask],
        )

    def dense_blocks(self, n_columns: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield batches of rows as (row slice, dense matrix) pairs."""
        offsets = sizes_to_offsets(self.sizes)
        for batch in iter_batch_slices(
            np.ones(len(self.sizes), int), _MATMUL_BATCH_ROWS
        ):
            entries = slice(offsets[batch.start], offsets[batch.stop])
            n_rows = batch.stop - batch.start
            flat_indices = (
                sizes_to_segment_ids(self.sizes[batch]) * n_columns
                + self.columns[entries]
            )
            yield batch, np.bincount(
                flat_indices, self.values[entries], n_rows * n_columns
            ).reshape(n_rows, n_columns)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, ``thresholds`` between them, and ``weights`` of the active ``columns``."""

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def probabilities(self, rows: SparseRows, n_columns: int) -> np.ndarray:
        """Return the predicted probability of each grade for each row."""
        scores = rows.dot(np.bincount(self.columns, self.weights, n_columns))
        return -np.diff(
            _sigmoid(scores[:, None] - _pad_thresholds(self.thresholds)), axis=1
        )


def fit_ordinal(
    rows: SparseRows,
    ratings: np.ndarray,
    n_columns: int,
    penalty: float,
    tolerance: float = 1e-3,
) -> OrdinalModel:
    """Minimize the mean negative log-likelihood of the ratings plus ``penalty`` times the L1 norm of the weights.

    Most weights end up zero, so each proximal Newton step works on an active set: the columns with nonzero weights and
    those whose gradient most exceeds the penalty. The active set has no size limit. Iteration stops when no KKT
    violation exceeds ``tolerance`` times the penalty, or when floating-point precision prevents further progress.
    """
    grades, levels, counts = np.unique(ratings, return_inverse=True, return_counts=True)
    cdf = np.cumsum(counts)[:-1] / len(ratings)
    thresholds = np.log(cdf / (1 - cdf))
    weights = np.zeros(n_columns)
    column_norms = np.sqrt(np.bincount(rows.columns, rows.values**2, n_columns))
    while True:
        _, score_grad, threshold_grad = _compute_loss_and_gradients(
            rows.dot(weights), thresholds, levels
        )
        violations = _kkt_violations(
            weights, rows.transposed_dot(score_grad, n_columns), penalty
        )
        if (
            max(violations.max(), np.abs(threshold_grad).max(initial=0))
            <= tolerance * penalty
        ):
            break
        candidates = np.flatnonzero((violations > 0) & (weights == 0))
        active = np.flatnonzero(weights)
        added = candidates[
            np.argsort(
                -violations[candidates] / column_norms[candidates], kind="stable"
            )[: max(_INITIAL_ACTIVE_COLUMNS, len(active))]
        ]
        active = np.union1d(active, added)
        new_params = _newton_step(
            rows.select(active), levels, weights[active], thresholds, penalty
        )
        if new_params is None:
            break
        weights[active], thresholds = np.split(new_params, [len(active)])
    return OrdinalModel(
        grades, thresholds, np.flatnonzero(weights), weights[weights != 0]
    )


def _kkt_violations(
    params: np.ndarray, gradient: np.ndarray, penalties: np.ndarray | float
) -> np.ndarray:
    """Return each coordinate's violation of the KKT optimality conditions under an L1 penalty."""
    return np.where(
        params == 0,
        np.abs(gradient) - penalties,
        np.abs(gradient + penalties * np.sign(params)),
    )


def _newton_step(
    rows: SparseRows,
    levels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    penalty: float,
) -> np.ndarray | None:
    """Return improved weights and thresholds, concatenated, or None. Backtracking keeps the thresholds ordered."""
    n_weights = len(weights)
    params = np.append(weights, thresholds)
    penalties = np.where(np.arange(len(params)) < n_weights, penalty, 0)
    scores = rows.dot(weights)
    loss, score_grad, threshold_grad = _compute_loss_and_gradients(
        scores, thresholds, levels
    )
    gradient = np.append(rows.transposed_dot(score_grad, n_weights), threshold_grad)
    target = _minimize_quadratic(
        _compute_hessian(rows, n_weights, scores, thresholds, levels),
        gradient,
        params,
        penalties,
    )
    expected_decrease = gradient @ (params - target) + penalties @ (
        np.abs(params) - np.abs(target)
    )
    step = 1.0
    while step > _MIN_STEP_SIZE:
        trial = (1 - step) * params + step * target
        if (np.diff(trial[n_weights:]) > 0).all():
            loss_decrease = (
                loss
                - _compute_loss_and_gradients(
                    rows.dot(trial[:n_weights]), trial[n_weights:], levels
                )[0]
            )
            if loss_decrease + penalties @ (np.abs(params) - np.abs(trial)) > max(
                step * expected_decrease / 4, np.spacing(loss)
            ):
                return trial
        step /= 2
    return None


def _compute_hessian(
    rows: SparseRows,
    n_weights: int,
    scores: np.ndarray,
    thresholds: np.ndarray,
    levels: np.ndarray,
) -> np.ndarray:
    """Compute the Hessian of the mean negative log-likelihood with respect to the weights and thresholds."""
    bounds = _pad_thresholds(thresholds)
    bound_jacobian = np.eye(len(thresholds) + 2)[:, 1:-1]
    hessian = np.zeros((n_weights + len(thresholds),) * 2)
    for batch, features in rows.dense_blocks(n_weights):
        for bound_indices in (levels[batch], levels[batch] + 1):
            margins = scores[batch] - bounds[bound_indices]
            inputs = np.hstack([features, -bound_jacobian[bound_indices]])
            hessian += inputs.T @ (
                inputs * (_sigmoid(margins) * _sigmoid(-margins))[:, None]
            )
    gaps = np.diff(bounds)
    gap_jacobian = np.diff(bound_jacobian, axis=0)
    gap_curvature = np.bincount(levels) * np.exp(-gaps) / np.expm1(-gaps) ** 2
    hessian[n_weights:, n_weights:] += gap_jacobian.T @ (
        gap_jacobian * gap_curvature[:, None]
    )
    return hessian / len(scores)


def _minimize_quadratic(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_params: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Approximately minimize the penalized quadratic model around ``initial_params``.

    A sweep of coordinate descent determines the signs. With the signs fixed, the model is smooth, so one linear solve
    updates all nonzero coordinates at once. The step is truncated where the first penalized coordinate reaches zero.
    """
    hessian = hessian + np.diag(1e-9 * hessian.diagonal() + 1e-14)
    params = initial_params.copy()
    tolerance = _kkt_violations(initial_params, gradient, penalties).max() / 100
    for _ in range(_MAX_SWEEPS):
        model_grad = gradient + hessian @ (params - initial_params)
        if (
            violations := _kkt_violations(params, model_grad, penalties)
        ).max() <= tolerance:
            break
        for i in np.flatnonzero(violations > 0):
            unpenalized = params[i] - model_grad[i] / hessian[i, i]
            updated = math.copysign(
                max(abs(unpenalized) - penalties[i] / hessian[i, i], 0), unpenalized
            )
            model_grad += (updated - params[i]) * hessian[i]
            params[i] = updated
        active = np.flatnonzero(params)
        step = -np.linalg.solve(
            hessian[np.ix_(active, active)],
            (model_grad + penalties * np.sign(params))[active],
        )
        params[active] += step / np.max(
            -step / params[active], initial=1, where=penalties[active] > 0
        )
    return params


def _compute_loss_and_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean negative log-likelihood and its gradients with respect to the scores and thresholds."""
    bounds = _pad_thresholds(thresholds)
    p_at_least = _sigmoid(scores - bounds[levels])
    p_above = _sigmoid(scores - bounds[levels + 1])
    # Compute the probability of the observed grade as a product for numerical stability in both tails.
    gap_factor = -np.expm1(-np.maximum(np.diff(bounds), 1e-12))[levels]
    likelihoods = p_at_least * _sigmoid(bounds[levels + 1] - scores) * gap_factor
    lower_grad = np.bincount(levels, 1 / gap_factor - p_at_least, len(bounds))
    upper_grad = np.bincount(levels + 1, 1 - 1 / gap_factor - p_above, len(bounds))
    loss = -np.log(np.maximum(likelihoods, _MIN_PROBABILITY)).mean()
    return (
        loss,
        (p_at_least + p_above - 1) / len(scores),
        (lower_grad + upper_grad)[1:-1] / len(scores),
    )


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -600, 600)))
