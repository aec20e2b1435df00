"""Validation on held-out rows. Split by entity to avoid data leakage between records of the same person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    number_literal,
    quote_identifier,
    text_literal,
)
from gapsmith.functions.formulas import less_than_with_tolerance, absolute_percent_error
from gapsmith.operators.imputation.comparison import METHODS, compare_imputers
from gapsmith.operators.imputation.iterative import impute_iterative
from gapsmith.operators.imputation.rules import Rule
from gapsmith.operators.regression.models import ModelSet, train_models
from gapsmith.operators.regression.points import Pair
from gapsmith.operators.relational import aggregate_long, explode_rows
from gapsmith.scaling.workspace import materialize

_DEGREES = (0, 1, 2)
# In order of preference when errors tie.
_ERROR_COLUMN_BY_MODEL = {
    "linear": "linear_error_pct",
    "quadratic": "quadratic_error_pct",
    "mean": "mean_only_error_pct",
}


def holdout_validation(
    train_df: DataFrame,
    holdout_df: DataFrame,
    pairs: Sequence[Pair],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fit mean-only, linear and quadratic models on `train_df` and evaluate them on observed values in `holdout_df`."""
    models = ModelSet(train_models(train_df, pairs, _DEGREES))
    prediction_exprs = [
        {
            "target": text_literal(model.target),
            "predictor": text_literal(model.predictor),
            "model": text_literal(model.name),
            "n_train": f"{model.n}L",
            "actual": f"double({quote_identifier(model.target)})",
            "predicted": model.formula(),
        }
        for model in (
            models.get(*pair, degree) for pair in pairs for degree in _DEGREES
        )
    ]
    predictions = explode_rows(holdout_df, prediction_exprs, [ROW_ID, *keep]).filter(
        "actual IS NOT NULL AND predicted IS NOT NULL"
    )
    return with_exprs(
        predictions,
        signed_error="predicted - actual",
        error_pct=absolute_percent_error("predicted", "actual"),
    )


def holdout_scoreboard(predictions: DataFrame) -> DataFrame:
    """Summarize `holdout_validation` per pair with each model's mean absolute percentage error and the `best_model`."""
    error_exprs = {
        column: f"avg(if(model = '{model}', error_pct, NULL))"
        for model, column in _ERROR_COLUMN_BY_MODEL.items()
    }
    grouped = predictions.filter("error_pct IS NOT NULL").groupBy("target", "predictor")
    scores = grouped.agg(
        *named_exprs(n_tests="count_if(model = 'mean')", **error_exprs)
    )
    # Add an absolute tolerance so that two perfect fits tie despite rounding error.
    min_error = f"least({', '.join(error_exprs)}) + 1e-10"
    when_clauses = " ".join(
        f"WHEN NOT {less_than_with_tolerance(min_error, column)} THEN '{model}'"
        for model, column in _ERROR_COLUMN_BY_MODEL.items()
    )
    return with_exprs(scores, best_model=f"CASE {when_clauses} END")


def benchmark_imputers(
    df: DataFrame,
    mask_column: str,
    target: str,
    columns: Sequence[str],
    rules: Sequence[Rule],
) -> DataFrame:
    """Mask `target` in the rows flagged by `mask_column`, and score each imputation method against the true values."""
    target_expr = quote_identifier(target)
    is_masked = quote_identifier(mask_column)
    masked_df = materialize(
        with_exprs(
            df,
            _truth=f"if({is_masked}, {target_expr}, NULL)",
            **{target: f"if({is_masked}, NULL, {target_expr})"},
        )
    )
    imputations = compare_imputers(
        masked_df, columns, [rule for rule in rules if rule.target == target]
    )
    ground_truth = masked_df.filter("_truth IS NOT NULL").select(ROW_ID, "_truth")
    predictions = imputations.filter(f"field_name = {text_literal(target)}").join(
        ground_truth, ROW_ID
    )
    metric_exprs = [
        {
            "method_name": text_literal(method),
            "n_hidden": "count(*)",
            "n_filled": f"count({method}_value)",
            "bias": f"avg({method}_value - _truth)",
            "mae": f"avg(abs({method}_value - _truth))",
            "rmse": f"sqrt(avg(pow({method}_value - _truth, 2)))",
        }
        for method in METHODS
    ]
    return aggregate_long(predictions, metric_exprs)


def evaluate_masked_cells(
    df: DataFrame, columns: Sequence[str], n_buckets: int = 10
) -> DataFrame:
    """Mask one in `n_buckets` observed values, at most one per row, and score chained-equation and mean imputation."""
    bucket_expr = f"pmod(xxhash64({ROW_ID}), {max(n_buckets, len(columns))})"
    truth_exprs = {
        f"_truth_{i}": f"if({bucket_expr} = {i}, {quote_identifier(name)}, NULL)"
        for i, name in enumerate(columns)
    }
    masked_exprs = {
        name: f"if({bucket_expr} = {i}, NULL, {quote_identifier(name)})"
        for i, name in enumerate(columns)
    }
    masked_df = df.select(*named_exprs(**truth_exprs, **masked_exprs))
    means = masked_df.selectExpr(
        *(f"avg({quote_identifier(name)})" for name in columns)
    ).first()
    metric_exprs = [
        {
            "field_name": text_literal(name),
            "n_hidden": f"count({truth_column})",
            "rmse": f"sqrt(avg(pow({quote_identifier(name)} - {truth_column}, 2)))",
            "mean_only_rmse": f"sqrt(avg(pow({number_literal(mean)} - {truth_column}, 2)))",
        }
        for name, truth_column, mean in zip(columns, truth_exprs, means)
    ]
    return aggregate_long(impute_iterative(masked_df, columns), metric_exprs)
