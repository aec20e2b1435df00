"""Little's (1988) test of whether values are missing completely at random (MCAR)."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, inline, lit

from gapsmith.functions.columns import (
    array_literal,
    with_exprs,
    named_exprs,
    number_literal,
)
from gapsmith.operators.imputation.chain import PatternMoments
from gapsmith.operators.imputation.normal import fit_normal, with_mahalanobis_distance
from gapsmith.operators.imputation.patterns import MAX_COLUMNS
from gapsmith.operators.relational import count_missing
from gapsmith.scaling.workspace import store

_NEGLIGIBLE = 1e-12
_MAX_STEPS = 100_000


def diagnose_missingness(
    df: DataFrame, columns: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Run Little's MCAR test and return one row per missingness pattern, each with the overall test result.

    Rows in which all of `columns` are missing are excluded. A pattern's `contribution` is its `n_rows` times the
    squared Mahalanobis distance between its means and those of the maximum-likelihood normal model. The sum of the
    contributions, `statistic`, follows a chi-square distribution with `dof` degrees of freedom under MCAR.
    A `p_value` below 1e-12 is reported as 0.

    Up to `MAX_COLUMNS` columns, a single scan computes the per-pattern moments, and the result is empty unless the
    complete cases have a full-rank covariance matrix. Wider inputs need one scan per fitting iteration and support
    any number of patterns. They rarely have complete cases, so they only require nonzero variance in every column.
    """
    observed_df = df.filter(f"{count_missing(columns)} < {len(columns)}")
    patterns, statistic, dof = (
        _mcar_test_from_rows if len(columns) > MAX_COLUMNS else _mcar_test_from_moments
    )(observed_df, columns)
    p_value = chi_square_tail(statistic, dof)
    return with_exprs(
        patterns,
        statistic=number_literal(statistic),
        dof=str(dof),
        p_value=number_literal(p_value if p_value >= _NEGLIGIBLE else 0),
        significant=str(p_value < alpha),
    )


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail probability, using the finite series for integer degrees of freedom."""
    if statistic <= 0 or dof <= 0:
        return 1.0
    rate = statistic / 2
    # The terms are Poisson probabilities, which are negligible beyond this distance from their mean.
    cutoff = 10 * math.sqrt(rate) + 50
    orders = np.arange(
        dof % 2 / 2 + max(0, math.floor(rate - cutoff)), min(dof / 2, rate + cutoff)
    )
    series_sum = sum(
        math.exp(order * math.log(rate) - rate - math.lgamma(order + 1))
        for order in orders
    )
    return min(1.0, series_sum + dof % 2 * math.erfc(math.sqrt(rate)))


def _mcar_test_from_moments(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, float, int]:
    """Return the patterns, test statistic and degrees of freedom when the patterns fit on the driver."""
    moments = PatternMoments.measure(df, columns)
    contributions = _compute_contributions(moments)
    rows = [
        {
            "missing_fields": ", ".join(
                name for name, is_observed in zip(columns, observed) if not is_observed
            )
            or "-",
            "n_rows": int(n),
            "contribution": contribution,
        }
        for observed, n, contribution in zip(
            moments.observed, moments.counts, contributions
        )
    ]
    rows_array = array_literal(
        rows, "struct<missing_fields: string, n_rows: bigint, contribution: double>"
    )
    patterns = df.sparkSession.range(0, 1, numPartitions=1).select(inline(rows_array))
    return patterns, sum(contributions), int(moments.observed.sum()) - len(columns)


def _mcar_test_from_rows(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, float, int]:
    """Distributed version of `_mcar_test_from_moments`, for when the pattern count can grow with the row count."""
    model = fit_normal(df, columns)
    values_df = df.filter(lit(bool(model.scales.all()))).select(model.values)
    means_expr = (
        f"array({', '.join(f'avg(_values[{i}])' for i in range(len(columns)))})"
    )
    patterns = values_df.groupBy(
        *named_exprs(_lacks="transform(_values, value -> isnan(value))")
    )
    patterns = with_mahalanobis_distance(
        patterns.agg(*named_exprs(n_rows="count(*)", _values=means_expr)), model
    )
    missing_columns = F.filter(
        array_literal(list(columns), "string"), lambda _, index: get("_lacks", index)
    )
    patterns = store(
        patterns.withColumn("_missing", missing_columns).selectExpr(
            "if(size(_missing) = 0, '-', array_join(_missing, ', ')) AS missing_fields",
            *(
                "n_rows",
                "n_rows * _distance AS contribution",
                f"{len(columns)} - size(_missing) AS _n_observed",
            ),
        )
    )
    statistic, n_observed = patterns.selectExpr(
        "nvl(sum(contribution), 0)", "nvl(sum(_n_observed), 0)"
    ).first()
    return patterns.drop("_n_observed"), statistic, n_observed - len(columns)


def _compute_contributions(moments: PatternMoments) -> list[float]:
    complete_covs = moments.covariances[
        moments.observed.all(axis=1) & (moments.counts > len(moments.columns))
    ]
    if not len(complete_covs) or not complete_covs[0].diagonal().all():
        return []
    scales = np.sqrt(complete_covs[0].diagonal())
    means = moments.means / scales
    covariances = moments.covariances / np.outer(scales, scales)
    if np.linalg.eigvalsh(complete_covs[0] / np.outer(scales, scales))[0] < _NEGLIGIBLE:
        return []
    if len(moments.counts) == 1:
        return [0.0]

    mean, covariance = _fit_normal_em(
        moments.observed, moments.counts / moments.counts.sum(), means, covariances
    )
    return [
        float(
            n
            * mean_diff[mask]
            @ np.linalg.solve(covariance[np.ix_(mask, mask)], mean_diff[mask])
        )
        for mask, n, mean_diff in zip(moments.observed, moments.counts, means - mean)
    ]


def _fit_normal_em(
    observed: np.ndarray,
    weights: np.ndarray,
    means: np.ndarray,
    covariances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the maximum-likelihood mean and covariance by expectation maximisation on per-pattern moments."""
    identity = np.eye(observed.shape[1])
    pair_mask = observed[:, :, None] & observed[:, None, :]
    mean = np.zeros(len(identity))
    covariance = identity
    for _ in range(_MAX_STEPS):
        # For each pattern, regress all columns on the observed columns.
        slopes = covariance @ (
            np.linalg.inv(np.where(pair_mask, covariance, identity)) * pair_mask
        )
        shifts = np.einsum("pij,pj->pi", slopes, means - mean)
        expected_covs = (
            slopes @ covariances @ slopes.transpose(0, 2, 1)
            + covariance
            - slopes @ covariance
        )
        shift = weights @ shifts
        new_cov = np.einsum(
            "p,pij->ij",
            weights,
            expected_covs + np.einsum("pi,pj->pij", shifts - shift, shifts - shift),
        )
        converged = (
            max(np.abs(shift).max(), np.abs(new_cov - covariance).max())
            < _NEGLIGIBLE * np.abs(new_cov).max()
        )
        mean = mean + shift
        covariance = (new_cov + new_cov.T) / 2
        if converged:
            break
    return mean, covariance
