"""Raking: scaling tall matrices to match target row and column totals.

Given the column factors, each row can be scaled independently, so only those factors are solved
for, using Newton's method on per-partition sums. No matrix is ever collected, and a few passes
replace the hundreds that iterative proportional fitting can require.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelkit.operators.vectors import accumulate, dense, runs

# After this many halvings, a step is too small to have any effect in double precision.
MAX_STEP_HALVINGS = 60

# Maximum change to a log factor in a single step.
MAX_STEP = 5.0


def fit_column_factors(
    df: DataFrame, weights: np.ndarray, tolerance: float = 1e-9
) -> np.ndarray:
    """Fit factors that make each matrix's column sums proportional to its row of ``weights``.

    Each row of ``df`` has a ``matrix`` index, a ``row_total`` and sparse, positive ``entries``;
    missing entries default to 1. A cell's estimate is its initial value times its column factor,
    rescaled to the row total. Columns with weight 0 get factor 0.

    ``df`` is scanned once per iteration, so sort it by matrix within partitions and checkpoint it.
    """
    has_weight = weights > 0
    targets = weights / weights.sum(axis=1, keepdims=True)
    best_log_factors = np.zeros_like(targets)
    best_cost = np.full(len(targets), np.inf)
    step = np.zeros_like(targets)
    min_total_cost = np.inf
    best_error = np.inf
    stalled_iterations = 0
    while stalled_iterations < MAX_STEP_HALVINGS:
        log_factors = best_log_factors + step
        factors = np.where(has_weight, np.exp(log_factors), 0.0)
        log_scale, shares, hessian = _evaluate_objective(df, factors)
        is_active = has_weight & (shares > 0)
        residuals = np.log(
            np.divide(targets, shares, out=np.ones_like(shares), where=is_active)
        )
        max_error = np.abs(residuals).max(initial=0.0)
        if max_error <= tolerance:
            return factors
        # Minimise this convex cost with backtracking: halve any step that increased it.
        cost = log_scale - (targets * log_factors).sum(axis=1)
        accepted = cost <= best_cost + 1e-12
        best_log_factors[accepted], best_cost[accepted] = (
            log_factors[accepted],
            cost[accepted],
        )
        next_step = _newton_step(hessian, shares, targets, residuals)
        step = np.where(accepted[:, None], next_step, step / 2)
        improved = best_cost.sum() < min_total_cost or max_error < best_error
        stalled_iterations = 0 if improved else stalled_iterations + 1
        min_total_cost = min(min_total_cost, best_cost.sum())
        best_error = min(best_error, max_error)
    raise ArithmeticError(
        f"The column factors stopped improving at a misfit of {best_error:g}"
    )


def _evaluate_objective(
    df: DataFrame, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each matrix's mean log row sum, its gradient (the column shares) and its Hessian."""
    n_matrices, width = factors.shape

    def accumulate_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        matrix_ids = batch["matrix"].to_numpy()
        row_totals = batch["row_total"].to_numpy()
        scaled = dense(batch, width, absent=1.0) * factors[matrix_ids]
        scale = scaled.sum(axis=1)
        row_shares = scaled / scale[:, None]
        for run in runs(batch["matrix"]):
            matrix_sums = sums[matrix_ids[run.start]]
            matrix_sums[0] += row_totals[run] @ np.log(scale[run])
            matrix_sums[1:] += (
                (row_shares[run].T * row_totals[run]) @ row_shares[run]
            ).ravel()

    projected = df.select("matrix", "row_total", "entries")
    sums = accumulate(projected, (n_matrices, 1 + width**2), accumulate_batch)
    sums /= np.maximum(sums[:, 1:].sum(axis=1, keepdims=True), np.finfo(float).tiny)
    products = sums[:, 1:].reshape(n_matrices, width, width)
    shares = products.sum(axis=2)
    return sums[:, 0], shares, shares[:, :, None] * np.eye(width) - products


def _newton_step(
    hessian: np.ndarray, shares: np.ndarray, targets: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Compute a Newton step on the log shares, which are nearly linear in the log factors.

    If that is not a descent direction, fall back to proportional scaling, which always is.
    """
    # Scale to a unit diagonal so the pseudo-inverse does not truncate very small columns.
    scale = np.divide(1.0, np.sqrt(shares), out=np.zeros_like(shares), where=shares > 0)
    scaled_hessian = hessian * scale[:, :, None] * scale[:, None, :]
    centred = residuals - (shares * residuals).sum(axis=1, keepdims=True)
    inverse = np.linalg.pinv(scaled_hessian, rcond=1e-12, hermitian=True)
    step = scale * np.einsum("mij,mj->mi", inverse, scale * shares * centred)
    is_descent = ((targets - shares) * step).sum(axis=1, keepdims=True) > 0
    step = np.where(is_descent, step, residuals)
    step_norm = np.abs(step).max(axis=1, keepdims=True)
    return step * MAX_STEP / np.maximum(step_norm, MAX_STEP)
