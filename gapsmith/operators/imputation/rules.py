"""Rule-based imputation, with a flag and an audit ledger entry for every imputed cell.

Rules are fitted on observed values and use only observed values as inputs. An imputed value is never used
by another rule, and nulls that no rule can impute remain null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from gapsmith.functions.formulas import round_half_even
from gapsmith.operators.joins import fill_missing
from gapsmith.operators.regression.categorical import category_means
from gapsmith.operators.regression.models import ModelSet, train_models
from gapsmith.operators.regression.points import MIN_TRAINING_ROWS, model_name
from gapsmith.operators.relational import aggregate_long, explode_rows
from gapsmith.scaling.skew import lookup
from gapsmith.scaling.workspace import materialize

DECIMALS = 2
"""Regression imputations are rounded once, to cents, so that all outputs report the same value."""


@dataclass(frozen=True)
class RegressionRule:
    """Impute `target` by polynomial regression on the numeric column `predictor`, and set the `flag` column."""

    target: str
    predictor: str
    flag: str
    degree: int = 1
    confidence: str = "LOW"

    @property
    def description(self) -> str:
        return f"{self.target} <- {self.predictor} ({model_name(self.degree)})"


@dataclass(frozen=True)
class CategoryRule:
    """Impute `target` with its unrounded mean grouped by the categorical `predictor`, and set the `flag` column."""

    target: str
    predictor: str
    flag: str
    confidence: str = "NONE"

    @property
    def description(self) -> str:
        return f"{self.target} <- {self.predictor} (one-hot)"


Rule = RegressionRule | CategoryRule


@dataclass(frozen=True)
class ImputationResult:
    """The result of `impute_plan`. `filled` and `ledger` use the same fitted models and are always consistent."""

    rules: Sequence[Rule]
    scored: DataFrame
    """The input DataFrame, with an extra column per rule holding the predictions for missing values."""
    predictions: Mapping[str, str]
    """Maps each target to the name of its prediction column."""

    @property
    def filled(self) -> DataFrame:
        """The input DataFrame with nulls imputed where possible and one flag column per rule."""
        return fill_missing(
            self.scored, self.predictions, get_flag_columns(self.rules)
        ).drop(*self.predictions.values())

    def ledger(self, label_columns: Sequence[str] = ()) -> DataFrame:
        """Return one row per imputed cell with its row ID, field name, `label_columns`, value, model and confidence."""
        entry_exprs = [
            {
                "field_name": text_literal(rule.target),
                "imputed_value": self.predictions[rule.target],
                "model": text_literal(rule.description),
                "confidence": text_literal(rule.confidence),
            }
            for rule in self.rules
        ]
        imputed_df = explode_rows(
            self.scored, entry_exprs, [ROW_ID, *label_columns]
        ).filter("imputed_value IS NOT NULL")
        return imputed_df.select(
            ROW_ID,
            "field_name",
            *quote_identifiers(label_columns),
            "imputed_value",
            "model",
            "confidence",
        )


def get_flag_columns(rules: Sequence[Rule]) -> dict[str, str]:
    """Map each rule's target to its flag column."""
    return {rule.target: rule.flag for rule in rules}


def train_rule_models(df: DataFrame, rules: Sequence[RegressionRule]) -> DataFrame:
    """Fit all models required by `rules` together and return the model table."""
    return train_models(
        df,
        [(rule.target, rule.predictor) for rule in rules],
        [rule.degree for rule in rules],
    )


def impute_plan(
    df: DataFrame, rules: Sequence[Rule], models: ModelSet | None = None
) -> ImputationResult:
    """Fit `rules`, at most one per target, on the observed values of `df` and apply them to its missing values.

    If pretrained `models` are given, regression rules use them and `df` may be a streaming DataFrame.
    """
    if len(get_flag_columns(rules)) < len(rules):
        raise ValueError("each target can have only one rule")
    regression_rules = [rule for rule in rules if isinstance(rule, RegressionRule)]
    if regression_rules and models is None:
        models = ModelSet(train_rule_models(df, regression_rules))

    prediction_columns = {
        rule.target: f"_prediction_{i}" for i, rule in enumerate(rules)
    }
    scored_df, prediction_exprs = df, {}
    for rule in rules:
        column = prediction_columns[rule.target]
        if isinstance(rule, RegressionRule):
            model = models.get(rule.target, rule.predictor, rule.degree)
            value_expr = round_half_even(model.formula(MIN_TRAINING_ROWS), DECIMALS)
        else:
            means_df = category_means(df, rule.target, rule.predictor)
            means_df = means_df.selectExpr(
                quote_identifier(rule.predictor), f"predicted AS {column}"
            )
            scored_df = lookup(scored_df, materialize(means_df), [rule.predictor])
            value_expr = column
        prediction_exprs[column] = (
            f"if({quote_identifier(rule.target)} IS NULL, {value_expr}, NULL)"
        )
    return ImputationResult(
        rules, with_exprs(scored_df, **prediction_exprs), prediction_columns
    )


def impute_regression(
    df: DataFrame, target: str, predictor: str, degree: int = 1
) -> DataFrame:
    """Impute `target` from one numeric predictor, flagging imputed cells in `<target>_is_imputed`."""
    return impute_plan(
        df, [RegressionRule(target, predictor, f"{target}_is_imputed", degree)]
    ).filled


def impute_by_category(df: DataFrame, target: str, category: str) -> DataFrame:
    """Impute `target` with its mean per category, flagging imputed cells in `<target>_is_imputed`."""
    return impute_plan(
        df, [CategoryRule(target, category, f"{target}_is_imputed")]
    ).filled


def imputation_impact(
    imputed_df: DataFrame, flag_columns: Mapping[str, str]
) -> DataFrame:
    """Return each imputed column's count, mean and sample standard deviation, without and with the imputed cells."""
    row_exprs = []
    for name, flag in flag_columns.items():
        stats_exprs = {"column_name": text_literal(name)}
        for suffix, value_expr in (
            (
                "observed",
                f"if({quote_identifier(flag)}, NULL, {quote_identifier(name)})",
            ),
            ("all", quote_identifier(name)),
        ):
            stats_exprs |= {
                f"n_{suffix}": f"count({value_expr})",
                f"mean_{suffix}": f"avg({value_expr})",
                f"std_{suffix}": f"stddev_samp({value_expr})",
            }
        row_exprs.append(stats_exprs)
    return aggregate_long(imputed_df, row_exprs)
