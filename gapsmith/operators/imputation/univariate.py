"""Imputation by column mean, per-group linear regression, or the best cross-validated single-predictor model."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, Row

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from gapsmith.functions.formulas import (
    RELATIVE_TOLERANCE,
    less_than_with_tolerance,
    round_half_even,
    stable_mean,
)
from gapsmith.operators.imputation.rules import DECIMALS
from gapsmith.operators.joins import fill_missing
from gapsmith.operators.regression.lines import fit_points
from gapsmith.operators.regression.models import (
    MODEL_COLUMNS,
    Model,
    ModelSet,
    train_models,
)
from gapsmith.operators.regression.points import (
    MIN_TRAINING_ROWS,
    Pair,
    fit_keys,
    with_pair_names,
    training_points,
)
from gapsmith.operators.regression.polynomials import evaluate_fit
from gapsmith.operators.relational import filter_rows, explode_rows
from gapsmith.scaling.skew import lookup, with_global_aggregates
from gapsmith.scaling.workspace import materialize


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with the column's observed mean, flagging imputed cells in `<column>_filled`."""
    mean_columns = {name: f"_mean_{i}" for i, name in enumerate(columns)}
    with_means_df = with_global_aggregates(
        df,
        **{
            mean_column: stable_mean(f"double({quote_identifier(name)})")
            for name, mean_column in mean_columns.items()
        },
    )
    return fill_missing(
        with_means_df, mean_columns, {name: f"{name}_filled" for name in columns}
    ).drop(*mean_columns.values())


def impute_by_group(
    df: DataFrame, pairs: Sequence[Pair], group_columns: Sequence[str]
) -> DataFrame:
    """Impute by per-group linear regression, falling back to the global model if a group is too small.

    Returns one row per imputed cell. `own_group` indicates which model was used, and `n_train` is its training row count.
    """
    global_models = ModelSet(train_models(df, pairs, [1]))
    row_exprs = []
    for pair_index, (target, predictor) in enumerate(pairs):
        model = global_models.get(target, predictor, 1)
        row_exprs.append(
            {
                "_pair": str(pair_index),
                "x": f"if({quote_identifier(target)} IS NULL, double({quote_identifier(predictor)}), NULL)",
                "_overall_n": f"{model.n}L",
                "_overall_value": model.formula(MIN_TRAINING_ROWS),
            }
        )
    missing_df = explode_rows(df, row_exprs, [ROW_ID, *group_columns]).filter(
        "x IS NOT NULL AND _overall_value IS NOT NULL"
    )

    keys = fit_keys(group_columns)
    group_models_df = fit_points(
        training_points(filter_rows(df, present=group_columns), pairs, group_columns),
        keys,
    ).filter(f"n >= {MIN_TRAINING_ROWS}")
    group_models_df = materialize(
        group_models_df.select(
            *quote_identifiers(keys), "n", "x_mean", "y_mean", "slope"
        )
    )
    return with_pair_names(lookup(missing_df, group_models_df, keys), pairs).select(
        ROW_ID,
        *named_exprs(
            field_name="target",
            own_group="n IS NOT NULL",
            n_train="coalesce(n, _overall_n)",
            imputed_value=round_half_even(
                "coalesce(y_mean + slope * (x - x_mean), _overall_value)", DECIMALS
            ),
        ),
    )


def impute_best_model(
    df: DataFrame, columns: Sequence[str], degree: int = 2
) -> DataFrame:
    """Return one row per missing cell, imputed by the model with the lowest LOOCV error whose predictor is not null.

    The candidates are polynomials up to `degree` in each other column. Models that do not beat the mean
    baseline are excluded, and a cell with no usable model gets a null `predictor`, `model` and `imputed_value`.
    """
    scores_df = evaluate_fit(
        df, list(permutations(columns, 2)), degree, min_rows=MIN_TRAINING_ROWS
    )
    candidates = scores_df.filter(
        less_than_with_tolerance("loocv_rmse", "baseline_rmse")
    ).collect()

    def prediction_struct_expr(predictor: str, model: str, value: str) -> str:
        return f"named_struct('predictor', {predictor}, 'model', {model}, 'value', {value})"

    row_exprs = []
    for target in columns:
        when_clauses = ""
        for score in _rank_candidates(
            [score for score in candidates if score.target == target]
        ):
            model = Model(**{name: score[name] for name in MODEL_COLUMNS})
            prediction_expr = prediction_struct_expr(
                text_literal(model.predictor), text_literal(model.name), model.formula()
            )
            when_clauses += f" WHEN {quote_identifier(model.predictor)} IS NOT NULL THEN {prediction_expr}"
        no_model_expr = prediction_struct_expr(
            "string(NULL)", "string(NULL)", "double(NULL)"
        )
        row_exprs.append(
            {
                "field_name": text_literal(target),
                "_choice": f"CASE WHEN {quote_identifier(target)} IS NOT NULL THEN NULL{when_clauses} ELSE {no_model_expr} END",
            }
        )
    missing_df = (
        explode_rows(df, row_exprs, [ROW_ID])
        .filter("_choice IS NOT NULL")
        .select(ROW_ID, "field_name", "_choice.*")
    )
    return with_exprs(
        missing_df, imputed_value=round_half_even("value", DECIMALS)
    ).drop("value")


def _rank_candidates(scores: Sequence[Row]) -> list[Row]:
    """Sort one target's candidate models by LOOCV error, breaking ties by degree and then by predictor name."""
    remaining, ranked = list(scores), []
    while remaining:
        min_rmse = min(score.loocv_rmse for score in remaining)
        tied = (
            score
            for score in remaining
            if score.loocv_rmse * (1 - RELATIVE_TOLERANCE) <= min_rmse
        )
        ranked.append(min(tied, key=lambda score: (score.degree, score.predictor)))
        remaining.remove(ranked[-1])
    return ranked
