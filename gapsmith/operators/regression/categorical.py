"""Regression on a single categorical predictor, where the prediction is the category mean."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gapsmith.functions.columns import named_exprs, quote_identifier
from gapsmith.functions.formulas import sum_squared_deviations, stable_mean
from gapsmith.operators.relational import complete_cases
from gapsmith.scaling.skew import with_global_aggregates
from gapsmith.scaling.workspace import materialize

_EXPLAINED_SS_EXPR = "n * pow(predicted - _mean, 2)"


def category_means(df: DataFrame, target: str, category: str) -> DataFrame:
    """Return the count `n`, target mean `predicted` and `squared_error` per category, using complete cases."""
    y = f"double({quote_identifier(target)})"
    grouped = complete_cases(df, [target, category]).groupBy(quote_identifier(category))
    return grouped.agg(
        *named_exprs(
            n="count(*)",
            predicted=stable_mean(y),
            squared_error=sum_squared_deviations(y),
        )
    )


def _means_with_totals(df: DataFrame, target: str, category: str) -> DataFrame:
    return with_global_aggregates(
        materialize(category_means(df, target, category)),
        _baseline=f"min({quote_identifier(category)})",
        intercept=f"min_by(predicted, {quote_identifier(category)})",
        _rows="sum(n)",
        _mean="if(min(predicted) = max(predicted), min(predicted), sum(n * predicted) / sum(n))",
        _within="sum(squared_error)",
    )


def fit_categorical(df: DataFrame, target: str, category: str) -> DataFrame:
    """Fit least squares with an intercept and dummy variables (first category dropped); return one row per category.

    The solution is derived from the category means, so the dummies are never materialized. `intercept`, `r2`,
    `rmse` and `mean_only_rmse` are model-level values repeated in every row.
    """
    means = with_global_aggregates(
        materialize(_means_with_totals(df, target, category)),
        _between=f"sum({_EXPLAINED_SS_EXPR})",
    )
    return means.selectExpr(
        quote_identifier(category),
        "n",
        f"{quote_identifier(category)} = _baseline AS is_baseline",
        "predicted",
        "predicted - intercept AS coefficient",
        "intercept",
        "try_divide(_between, _between + _within) AS r2",
        "sqrt(_within / _rows) AS rmse",
        "sqrt((_between + _within) / _rows) AS mean_only_rmse",
    )


def evaluate_categorical(df: DataFrame, target: str, category: str) -> DataFrame:
    """Return a single row with `n`, the model's `loocv_rmse` and the mean-only `baseline_rmse`.

    Categories with only one row fall back to the mean-only prediction.
    """
    baseline_sse = (
        f"(squared_error + {_EXPLAINED_SS_EXPR}) * pow(try_divide(_rows, _rows - 1), 2)"
    )
    model_sse = f"if(n > 1, squared_error * pow(n / (n - 1), 2), {baseline_sse})"
    return _means_with_totals(df, target, category).agg(
        *named_exprs(
            n="coalesce(sum(n), 0L)",
            loocv_rmse=f"sqrt(sum({model_sse}) / sum(n))",
            baseline_rmse=f"sqrt(sum({baseline_sse}) / sum(n))",
        )
    )
