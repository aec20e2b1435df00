"""Fitted models as value objects. Scoring a batch or streaming DataFrame only requires a projection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    with_exprs,
    named_exprs,
    number_literal,
    quote_identifier,
    quote_identifiers,
)
from gapsmith.functions.formulas import linspace_value
from gapsmith.operators.regression.lines import fit_linear
from gapsmith.operators.regression.points import (
    MIN_TRAINING_ROWS,
    Pair,
    model_keys,
    model_name,
)
from gapsmith.operators.regression.polynomials import fit_polynomial


@dataclass(frozen=True)
class Model:
    """A polynomial fitted on `n` rows, with `coefficients` in ascending powers of (predictor - centre) / scale."""

    target: str
    predictor: str
    degree: int
    n: int = 0
    centre: float = 0.0
    scale: float = 1.0
    coefficients: Sequence[float] = ()

    @property
    def name(self) -> str:
        return model_name(self.degree)

    def formula(self, min_rows: int = 1) -> str:
        """Return the SQL expression for the prediction, which is null if the predictor is null or `n < min_rows`."""
        if self.n < max(min_rows, 1):
            return "double(NULL)"
        scaled_expr = f"(({quote_identifier(self.predictor)} - {number_literal(self.centre)}) / {number_literal(self.scale)})"
        prediction_expr = _horner_expr(
            [number_literal(coefficient) for coefficient in self.coefficients],
            scaled_expr,
        )
        return (
            f"if({quote_identifier(self.predictor)} IS NULL, NULL, {prediction_expr})"
        )


class ModelSet:
    """Ungrouped models loaded from a model table, keyed by target, predictor and degree."""

    def __init__(self, table: DataFrame):
        if sorted(table.columns) != sorted(MODEL_COLUMNS):
            raise ValueError("expected a table made by train_models")
        self._models = {
            (row.target, row.predictor, row.degree): Model(**row.asDict())
            for row in table.collect()
        }

    def get(self, target: str, predictor: str, degree: int) -> Model:
        """Return the fitted model, or an untrained model that predicts null if there were no training rows."""
        return self._models.get(
            (target, predictor, degree), Model(target, predictor, degree)
        )


MODEL_COLUMNS = [field.name for field in fields(Model)]


def train_models(
    df: DataFrame, pairs: Sequence[Pair], degrees: Sequence[int]
) -> DataFrame:
    """Train one model per pair and degree. The returned table can be persisted and loaded with `ModelSet`."""
    if set(degrees) == {1}:
        linear_fits = with_exprs(
            fit_linear(df, pairs),
            degree="1",
            centre="x_mean",
            scale="1D",
            coefficients="array(y_mean, slope)",
        )
        return linear_fits.select(*MODEL_COLUMNS)
    polynomial_fits = fit_polynomial(df, pairs, max(degrees))
    return polynomial_fits.filter(f"degree IN ({', '.join(map(str, degrees))})").select(
        *MODEL_COLUMNS
    )


def predict(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add each model's unrounded prediction as the column `<target>_<model name>`."""
    return with_exprs(
        df, **{f"{model.target}_{model.name}": model.formula() for model in models}
    )


def fit_curves(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = (), points: int = 200
) -> DataFrame:
    """Evaluate the linear, quadratic and mean-only fits on an evenly spaced grid over each predictor's range."""
    keys = quote_identifiers(model_keys(by))
    curve_degrees = {"linear": 1, "quadratic": 2, "mean_only": 0}
    models = (
        fit_polynomial(df, pairs, 2, by)
        .filter(f"n >= {MIN_TRAINING_ROWS}")
        .groupBy(*keys, "centre", "scale", "x_min", "x_max")
        .agg(
            *named_exprs(
                **{
                    name: f"max(if(degree = {degree}, coefficients, NULL))"
                    for name, degree in curve_degrees.items()
                }
            )
        )
    )
    grid = models.selectExpr("*", f"explode(sequence(0, {points - 1})) AS point_no")
    grid = with_exprs(grid, x=linspace_value("point_no", "x_min", "x_max", points))
    curve_exprs = {
        name: _horner_expr(
            [f"{name}[{power}]" for power in range(degree + 1)],
            "((x - centre) / scale)",
        )
        for name, degree in curve_degrees.items()
    }
    return grid.select(*keys, "point_no", "x", *named_exprs(**curve_exprs))


def _horner_expr(coefficients: Sequence[str], x: str) -> str:
    constant, *higher_order = coefficients
    return (
        f"({constant} + {x} * {_horner_expr(higher_order, x)})"
        if higher_order
        else constant
    )
