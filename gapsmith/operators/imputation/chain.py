"""Imputation by chained equations (van Buuren and Groothuis-Oudshoorn 2011) from a single aggregation.

Each step regresses one column on the others and replaces its missing values with the predictions. After
any number of steps, an imputed value is therefore still a linear function of its row's observed values,
shared by all rows with the same missingness pattern. The count, means and covariances of each pattern
are sufficient statistics for every regression, so the table is not rescanned at each step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, get, lit

from gapsmith.functions.columns import (
    array_literal,
    named_exprs,
    number_literal,
    quote_identifier,
)
from gapsmith.functions.formulas import stable_mean
from gapsmith.operators.imputation.patterns import missing_pattern_expr


@dataclass(frozen=True)
class PatternMoments:
    """Summary statistics per missingness pattern, with patterns along the first axis of each per-pattern array.

    Values are centred on `column_means`, and missing values are treated as zero after centring.
    """

    columns: Sequence[str]
    patterns: np.ndarray
    observed: np.ndarray
    counts: np.ndarray
    column_means: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    largest_magnitude: float

    @classmethod
    def measure(cls, df: DataFrame, columns: Sequence[str]) -> PatternMoments:
        value_exprs = [
            f"coalesce(double({quote_identifier(name)}), 0D)" for name in columns
        ]
        agg_exprs = {
            "means": [stable_mean(value) for value in value_exprs],
            "lows": [f"min({value})" for value in value_exprs],
            "highs": [f"max({value})" for value in value_exprs],
            "covariances": [
                f"covar_pop({min(a, b)}, {max(a, b)})"
                for a in value_exprs
                for b in value_exprs
            ],
        }
        rows = sorted(
            df.groupBy(*named_exprs(pattern=missing_pattern_expr(columns)))
            .agg(
                *named_exprs(
                    n="count(*)",
                    **{
                        name: f"array({', '.join(exprs)})"
                        for name, exprs in agg_exprs.items()
                    },
                )
            )
            .collect()
        )

        n_columns = len(columns)
        means, mins, maxs = (
            np.array([row[name] for row in rows]).reshape(-1, n_columns)
            for name in ("means", "lows", "highs")
        )
        patterns = np.array([row.pattern for row in rows], int)
        observed = (patterns[:, None] >> np.arange(n_columns) & 1).astype(bool)
        counts = np.array([row.n for row in rows], np.int64)
        has_variance = mins < maxs
        covariances = np.array([row.covariances for row in rows]).reshape(
            -1, n_columns, n_columns
        )
        # Shift by the largest pattern mean before averaging, so that the mean of a constant column is exact.
        shift = np.nan_to_num(
            np.max(means, axis=0, where=observed, initial=-np.inf), neginf=0.0
        )
        column_means = shift + counts @ ((means - shift) * observed) / np.maximum(
            counts @ observed, 1
        )
        return cls(
            columns=columns,
            patterns=patterns,
            observed=observed,
            counts=counts,
            column_means=column_means,
            means=(means - column_means) * observed,
            covariances=covariances
            * has_variance[:, :, None]
            * has_variance[:, None, :],
            lows=(mins - column_means) * observed,
            highs=(maxs - column_means) * observed,
            largest_magnitude=float(np.abs([mins, maxs]).max(initial=0.0)),
        )

    @property
    def gaps(self) -> np.ndarray:
        return self.counts @ ~self.observed

    @property
    def visiting_order(self) -> list[int]:
        """Indices of the columns with at least one observed value, in ascending order of missing count."""
        return sorted(
            np.flatnonzero(self.observed.any(axis=0)).tolist(),
            key=lambda column: self.gaps[column],
        )

    def linear_function(self, weights: np.ndarray, terms: Sequence[str]) -> Column:
        """Build a weighted sum of the SQL expressions `terms`, using the `weights` for each row's missingness pattern."""
        weights_by_pattern = np.zeros((len(terms), 1 << len(self.columns)))
        weights_by_pattern[:, self.patterns] = weights.T
        pattern = expr(missing_pattern_expr(self.columns))
        products = (
            get(array_literal(row.tolist(), "double"), pattern) * expr(term)
            for row, term in zip(weights_by_pattern, terms)
        )
        return sum(products, lit(0.0))

    @property
    def row_terms(self) -> list[str]:
        """SQL expressions for the inputs of an `ImputationChain`: the constant 1, followed by the centred values."""
        names_and_means = zip(self.columns, self.column_means)
        return [
            "1D",
            *(
                f"coalesce({quote_identifier(name)} - {number_literal(mean)}, 0D)"
                for name, mean in names_and_means
            ),
        ]


@dataclass(frozen=True)
class RegressionMoments:
    """Centred sums of products for regressing one column on the others, over the `n` rows where it is observed."""

    column: int
    predictors: list[int]
    n: int
    x_means: np.ndarray
    y_mean: float
    xx: np.ndarray
    xy: np.ndarray
    yy: float


@dataclass(frozen=True)
class ImputationChain:
    """The imputed table, represented as one linear map per pattern from `row_terms` to the centred column values.

    `noise` is the covariance of any random residuals added by the imputation steps.
    """

    table: PatternMoments
    maps: np.ndarray
    noise: np.ndarray

    @classmethod
    def from_means(cls, moments: PatternMoments) -> ImputationChain:
        """Initialise the chain with mean imputation."""
        n_patterns, n_columns = moments.observed.shape
        maps = np.eye(n_columns, n_columns + 1, k=1) * moments.observed[:, :, None]
        return cls(moments, maps, np.zeros((n_patterns, n_columns, n_columns)))

    def regression(self, column: int) -> RegressionMoments:
        intercepts = self.maps[:, :, 0]
        slopes = self.maps[:, :, 1:]
        means = intercepts + np.einsum("pij,pj->pi", slopes, self.table.means)
        covariances = (
            slopes @ self.table.covariances @ slopes.transpose(0, 2, 1) + self.noise
        )

        counts = self.table.counts * self.table.observed[:, column]
        pooled_mean = counts @ means / counts.sum()
        between_covariances = np.einsum(
            "pi,pj->pij", means - pooled_mean, means - pooled_mean
        )
        scatter_matrix = np.einsum(
            "p,pij->ij", counts, covariances + between_covariances
        )
        predictors = sorted(set(self.table.visiting_order) - {column})
        return RegressionMoments(
            column=column,
            predictors=predictors,
            n=int(counts.sum()),
            x_means=pooled_mean[predictors],
            y_mean=pooled_mean[column],
            xx=scatter_matrix[np.ix_(predictors, predictors)],
            xy=scatter_matrix[predictors, column],
            yy=scatter_matrix[column, column],
        )

    def overwrite(
        self,
        fit: RegressionMoments,
        slopes: np.ndarray,
        shift: float = 0.0,
        residual_variance: float = 0.0,
    ) -> ImputationChain:
        """Return a chain that imputes `fit.column` with the regression prediction from `slopes`, plus `shift` and noise."""
        transform = np.eye(len(self.table.columns))
        transform[fit.column] = 0
        transform[fit.column, fit.predictors] = slopes
        is_missing = ~self.table.observed[:, fit.column]

        maps, noise = self.maps.copy(), self.noise.copy()
        maps[is_missing] = transform @ maps[is_missing]
        maps[is_missing, fit.column, 0] += fit.y_mean - slopes @ fit.x_means + shift
        noise[is_missing] = transform @ noise[is_missing] @ transform.T
        noise[is_missing, fit.column, fit.column] += residual_variance
        return replace(self, maps=maps, noise=noise)

    @property
    def means(self) -> list[float | None]:
        """The observed mean of each column, or None if the column is entirely missing."""
        return [
            mean if i in self.table.visiting_order else None
            for i, mean in enumerate(self.table.column_means)
        ]

    def complete(self, df: DataFrame) -> DataFrame:
        """Add the array `_completed` of observed and imputed values, without noise. Entirely missing columns stay null."""
        values = (
            self.table.linear_function(self.maps[:, column], self.table.row_terms)
            + expr(number_literal(mean))
            for column, mean in enumerate(self.means)
        )
        return df.withColumn("_completed", array(*values))
