"""Multiple regression on numeric and categorical predictors, without materializing a one-hot encoding.

A single scan computes the moments for each pair of categories. The categorical fixed effects are partialled out of
the target and every numeric predictor, and the slopes are fitted on the residuals (Frisch and Waugh 1933).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    with_exprs,
    named_exprs,
    number_literal,
    quote_identifier,
    text_literal,
)
from gapsmith.functions.formulas import stable_mean
from gapsmith.operators.regression.effects import fit_two_way_effects
from gapsmith.operators.regression.points import MIN_TRAINING_ROWS
from gapsmith.operators.relational import complete_cases, constant_rows, count_missing
from gapsmith.scaling.skew import lookup
from gapsmith.scaling.workspace import store

_ZERO_VARIANCE_TOLERANCE = 1e-16
"""A predictor is collinear with the categories if its residual-to-total sum of squares ratio is below this."""
_COLLINEARITY_TOLERANCE = 1e-12
_PREDICTION_TOLERANCE = 1e-6


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model of `target`. Means and effect columns (`_0`, `_1`, ...) are ordered `numeric`, then `target`."""

    target: str
    numeric: Sequence[str]
    effects: Mapping[str, DataFrame]
    """Maps each categorical column to its training `_category` values, with their `_component` and effects."""
    n: int
    means: np.ndarray
    squares: np.ndarray
    """Sums of squared deviations from the means."""
    slopes: np.ndarray
    blind_spots: np.ndarray
    """Null space basis: each row is a direction in which the training data does not identify the slopes."""
    squared_error: float

    @property
    def scores(self) -> dict[str, str]:
        """SQL literals for `n_train`, `r2`, `rmse` and `mean_only_rmse`. The last three are null if undefined."""
        total_ss = self.squares[-1]
        has_enough_rows = self.n >= MIN_TRAINING_ROWS
        return {
            "n_train": f"{self.n}L",
            "r2": number_literal(
                1 - self.squared_error / total_ss
                if has_enough_rows and total_ss
                else None
            ),
            "rmse": number_literal(
                math.sqrt(self.squared_error / self.n) if has_enough_rows else None
            ),
            "mean_only_rmse": number_literal(
                math.sqrt(total_ss / self.n) if has_enough_rows else None
            ),
        }

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `outcome` and `predicted` columns. `predicted` is null unless the outcome is "filled".

        The outcome is "no_predictor" if a predictor is missing. It is "undetermined" if there were too few training
        rows, if the row has a category unseen in training, or if its least-squares prediction is not unique.
        """
        effect_cols = [f"_side_{index}" for index in range(len(self.effects))]
        for effect_col, (column, effects) in zip(effect_cols, self.effects.items()):
            lookup_df = effects.selectExpr(
                "_category", f"struct(* EXCEPT (_category)) AS {effect_col}"
            )
            df = lookup(
                with_exprs(df, _category=f"string({quote_identifier(column)})"),
                lookup_df,
                ["_category"],
            )

        def sum_effects(i: int) -> str:
            return f"({' + '.join(f'{effect_col}._{i}' for effect_col in effect_cols)})"

        centred = [
            f"({quote_identifier(name)} - {number_literal(mean)})"
            for name, mean in zip(self.numeric, self.means)
        ]
        residuals = [f"({expr} - {sum_effects(i)})" for i, expr in enumerate(centred)]
        stddevs = np.sqrt(self.squares / max(self.n, 1))
        magnitudes = [
            f"(abs({expr}) + {number_literal(stddev)})"
            for expr, stddev in zip(centred, stddevs)
        ]
        conditions = [
            str(self.n >= MIN_TRAINING_ROWS),
            f"{effect_cols[0]}._component = {effect_cols[-1]}._component",
            *(
                f"abs({_dot(v, residuals)}) <= {_dot(_PREDICTION_TOLERANCE * abs(v), magnitudes)}"
                for v in self.blind_spots
            ),
        ]
        prediction_expr = f"{number_literal(self.means[-1])} + {sum_effects(len(self.numeric))} + {_dot(self.slopes, residuals)}"
        outcome_expr = f"""CASE WHEN {count_missing([*self.numeric, *self.effects])} > 0 THEN 'no_predictor'
            WHEN predicted IS NULL THEN 'undetermined' ELSE 'filled' END"""
        predicted_df = with_exprs(
            df, predicted=f"if({' AND '.join(conditions)}, {prediction_expr}, NULL)"
        )
        return with_exprs(predicted_df, outcome=outcome_expr).drop(
            "_category", *effect_cols
        )

    def coefficients(self) -> DataFrame:
        """Return one least-squares solution as `column_name`, `category` and `coefficient`.

        The intercept row has a null `column_name` and `category`.
        """
        coefficient_expr = _dot(
            [*-self.slopes, 1.0], [f"_{i}" for i in range(len(self.means))]
        )
        category_dfs = [
            effects.select(
                *named_exprs(
                    column_name=text_literal(column),
                    category="_category",
                    coefficient=coefficient_expr,
                )
            )
            for column, effects in self.effects.items()
        ]
        names = ["string(NULL)", *map(text_literal, self.numeric)]
        numeric_rows = [
            {
                "column_name": name,
                "category": "string(NULL)",
                "coefficient": number_literal(value if self.n else None),
            }
            for name, value in zip(
                names, [self.means[-1] - self.slopes @ self.means[:-1], *self.slopes]
            )
        ]
        return reduce(
            DataFrame.union,
            category_dfs,
            constant_rows(category_dfs[0].sparkSession, numeric_rows),
        )


def fit_additive(
    df: DataFrame, target: str, numeric: Sequence[str], categorical: Sequence[str]
) -> AdditiveModel:
    """Fit ordinary least squares on an intercept, `numeric`, and every category of one or two `categorical` columns.

    Only complete cases are used for training. Categories are matched exactly and may have any cardinality.
    """
    if len(categorical) not in (1, 2):
        raise ValueError("give one or two categorical columns")
    columns = {
        f"_{i}": f"double({quote_identifier(name)})"
        for i, name in enumerate([*numeric, target])
    }
    pairs = [sorted((a, b)) for a in columns for b in columns]
    within_exprs = {
        f"_within{a}{b}": f"covar_pop({columns[a]}, {columns[b]}) * count(*)"
        for a, b in pairs
    }
    second_key = (
        f"string({quote_identifier(categorical[1])})" if len(categorical) == 2 else "''"
    )
    cells = complete_cases(df, [target, *numeric, *categorical])
    cells = cells.groupBy(
        *named_exprs(
            _first=f"string({quote_identifier(categorical[0])})", _second=second_key
        )
    )
    cells = store(
        cells.agg(
            *named_exprs(
                _n="count(*)",
                **{a: stable_mean(expr) for a, expr in columns.items()},
                **within_exprs,
            )
        )
    )

    mean_exprs = (
        f"nvl(if(min({a}) = max({a}), min({a}), sum(_n * {a}) / sum(_n)), 0D)"
        for a in columns
    )
    cardinality_check = (
        "approx_count_distinct(_first) <= approx_count_distinct(_second)"
    )
    n, first_is_smaller, *means = cells.selectExpr(
        "nvl(sum(_n), 0)", cardinality_check, *mean_exprs
    ).first()
    factor_cols = (
        ("_a", "_b") if first_is_smaller and len(categorical) == 2 else ("_b", "_a")
    )
    cells = with_exprs(
        cells, **{a: f"{a} - {number_literal(mean)}" for a, mean in zip(columns, means)}
    )
    cells = cells.withColumnsRenamed(dict(zip(("_first", "_second"), factor_cols)))
    effects = dict(zip(("_a", "_b"), fit_two_way_effects(cells, list(columns))))

    for factor, effects_df in effects.items():
        cells = lookup(
            cells,
            effects_df.selectExpr(
                factor, f"struct({', '.join(columns)}) AS _of{factor}"
            ),
            [factor],
            "inner",
        )
    cells = with_exprs(
        cells, **{f"_left{a}": f"{a} - _of_a.{a} - _of_b.{a}" for a in columns}
    )
    total_ss = (f"nvl(sum(_within{a}{a} + _n * {a} * {a}), 0D)" for a in columns)
    cross_products = (
        f"nvl(sum(_within{a}{b} + _n * _left{a} * _left{b}), 0D)" for a, b in pairs
    )
    total_ss, cross_products = map(
        np.array,
        cells.selectExpr(
            f"array({', '.join(total_ss)})", f"array({', '.join(cross_products)})"
        ).first(),
    )

    effects_by_column = {
        name: effects[factor].withColumnRenamed(factor, "_category")
        for name, factor in zip(categorical, factor_cols)
    }
    slope_fit = _fit_slopes(cross_products.reshape(len(columns), -1), total_ss)
    return AdditiveModel(
        target, numeric, effects_by_column, n, np.array(means), total_ss, *slope_fit
    )


def _fit_slopes(
    cross_products: np.ndarray, total_ss: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the slopes, null space basis and squared error from the `cross_products` of the residualized columns."""
    xx = cross_products[:-1, :-1]
    xy = cross_products[:-1, -1]
    yy = cross_products[-1, -1]
    has_variance = xx.diagonal() > _ZERO_VARIANCE_TOLERANCE * total_ss[:-1]
    scales = np.sqrt(
        np.where(
            has_variance, xx.diagonal(), np.where(total_ss[:-1] > 0, total_ss[:-1], 1.0)
        )
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        xx * np.outer(has_variance / scales, has_variance / scales)
    )
    is_identified = eigenvalues > _COLLINEARITY_TOLERANCE
    eigenvectors = eigenvectors.T / scales
    slopes = (
        eigenvectors[is_identified]
        @ xy
        / eigenvalues[is_identified]
        @ eigenvectors[is_identified]
    )
    return slopes, eigenvectors[~is_identified], max(yy - slopes @ xy, 0.0)


def _dot(weights: Sequence[float], terms: Sequence[str]) -> str:
    products = (
        f"{number_literal(weight)} * {term}" for weight, term in zip(weights, terms)
    )
    return f"({' + '.join(['0D', *products])})"
