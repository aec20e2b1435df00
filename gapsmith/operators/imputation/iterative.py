"""Impute missing values by iteratively regressing each column on the others until convergence."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from gapsmith.functions.columns import with_exprs, quote_identifier
from gapsmith.operators.imputation.chain import (
    ImputationChain,
    PatternMoments,
    RegressionMoments,
)
from gapsmith.operators.imputation.patterns import MAX_COLUMNS
from gapsmith.operators.imputation.wide import WideChain, fit_wide_chain
from gapsmith.operators.relational import count_missing

_GAMMA_PRIOR = 1e-6
_RIDGE_MAX_ITER = 300
_RIDGE_TOLERANCE = 1e-3


def impute_iterative(
    df: DataFrame, columns: Sequence[str], max_rounds: int = 50, tolerance: float = 1e-3
) -> DataFrame:
    """Impute `columns` with chained Bayesian ridge regressions, initialised with the column means.

    Iteration stops once every row's total absolute change is below `tolerance` times the largest observed magnitude.
    Adds `n_filled`, the number of values imputed in each row, and `n_rounds`, the number of iterations. Rows with
    no observed values are imputed too, with roughly the column means, so check `n_filled` before relying on them.

    Narrow tables need a single scan; wide tables need about one scan per round and give the same result.
    """
    chain, n_rounds = settle_chain(df, columns, max_rounds, tolerance)
    imputed_columns = {
        name: coalesce(quote_identifier(name), col("_completed")[i])
        for i, name in enumerate(columns)
    }
    imputed_df = (
        with_exprs(chain.complete(df), n_filled=count_missing(columns))
        .withColumns(imputed_columns)
        .drop("_completed")
    )
    return with_exprs(
        imputed_df,
        n_filled=f"n_filled - {count_missing(columns)}",
        n_rounds=str(n_rounds),
    )


def settle_chain(
    df: DataFrame, columns: Sequence[str], max_rounds: int = 50, tolerance: float = 1e-3
) -> tuple[ImputationChain | WideChain, int]:
    """Fit the imputation chain until convergence or `max_rounds`, and return it with the number of rounds run."""
    if len(columns) > MAX_COLUMNS:
        return fit_wide_chain(df, columns, _fit_bayesian_ridge, max_rounds, tolerance)
    chain = ImputationChain.from_means(PatternMoments.measure(df, columns))
    if not chain.table.visiting_order:
        return chain, 0
    for n_rounds in range(1, max_rounds + 1):
        previous_chain = chain
        for column in chain.table.visiting_order:
            fit = chain.regression(column)
            chain = chain.overwrite(fit, _fit_bayesian_ridge(fit))
        if _has_converged(
            df,
            chain.table,
            chain.maps - previous_chain.maps,
            tolerance * chain.table.largest_magnitude,
        ):
            return chain, n_rounds
    return chain, max_rounds


def _has_converged(
    df: DataFrame, moments: PatternMoments, delta: np.ndarray, threshold: float
) -> bool:
    """Return whether every row's sum of absolute changes is below `threshold`.

    Each pattern's value ranges give an upper bound on the largest change, and its root mean square change gives a
    lower bound. The table is scanned only when the threshold lies between the two.
    """
    intercepts = delta[:, :, 0]
    slopes = delta[:, :, 1:]

    def evaluate_change(point: np.ndarray) -> np.ndarray:
        return intercepts + np.einsum("pij,pj->pi", slopes, point)

    max_deviation = np.einsum(
        "pij,pj->pi", np.abs(slopes), (moments.highs - moments.lows) / 2
    )
    if (
        np.abs(evaluate_change((moments.lows + moments.highs) / 2)) + max_deviation
    ).sum(axis=1).max() < threshold:
        return True
    mean_squares = evaluate_change(moments.means) ** 2 + np.einsum(
        "pij,pjk,pik->pi", slopes, moments.covariances, slopes
    )
    if mean_squares.sum(axis=1).max() >= threshold**2:
        return False
    abs_changes = (
        F.abs(moments.linear_function(delta[:, column], moments.row_terms))
        for column in moments.visiting_order
    )
    (max_change,) = df.agg(F.max(sum(abs_changes, lit(0.0)))).first()
    return max_change < threshold


def _fit_bayesian_ridge(fit: RegressionMoments) -> np.ndarray:
    """Return ridge coefficients, choosing the penalty by evidence maximisation (MacKay 1992)."""
    eigenvalues, eigenvectors = np.linalg.eigh(fit.xx)
    is_nonzero = eigenvalues > eigenvalues.max(initial=0.0) * np.finfo(float).eps
    eigenvalues = eigenvalues[is_nonzero]
    eigenvectors = eigenvectors[:, is_nonzero]
    ols_coefs = eigenvectors.T @ fit.xy / eigenvalues
    ols_sse = max(fit.yy - eigenvalues @ ols_coefs**2, 0.0)

    noise_precision = 1 / (fit.yy / fit.n + np.finfo(float).eps)
    weight_precision = 1.0
    previous_slopes = np.full(len(fit.predictors), np.inf)
    for _ in range(_RIDGE_MAX_ITER):
        shrinkage = eigenvalues / (eigenvalues + weight_precision / noise_precision)
        slopes = eigenvectors @ (shrinkage * ols_coefs)
        sse = ols_sse + eigenvalues @ ((1 - shrinkage) * ols_coefs) ** 2
        weight_precision = (shrinkage.sum() + 2 * _GAMMA_PRIOR) / (
            slopes @ slopes + 2 * _GAMMA_PRIOR
        )
        noise_precision = (fit.n - shrinkage.sum() + 2 * _GAMMA_PRIOR) / (
            sse + 2 * _GAMMA_PRIOR
        )
        if np.abs(slopes - previous_slopes).sum() < _RIDGE_TOLERANCE:
            break
        previous_slopes = slopes
    return eigenvectors @ (
        eigenvalues / (eigenvalues + weight_precision / noise_precision) * ols_coefs
    )
