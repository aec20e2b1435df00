"""Derive confidence labels for imputation rules from cross-validation instead of assigning them manually."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from gapsmith.functions.columns import with_exprs, named_exprs, text_literal
from gapsmith.functions.formulas import less_than_with_tolerance, percent
from gapsmith.operators.imputation.rules import CategoryRule, RegressionRule, Rule
from gapsmith.operators.regression.categorical import evaluate_categorical
from gapsmith.operators.regression.points import MIN_TRAINING_ROWS
from gapsmith.operators.regression.polynomials import evaluate_fit

_MIN_CLEAR_GAIN_PCT = 10
_SCORE_COLUMNS = ["n", "loocv_rmse", "baseline_rmse"]


def rate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Score each rule's leave-one-out RMSE against the mean baseline, omitting rules with too few training rows.

    `confidence` is "NONE" if the rule does not beat the baseline, "LOW" if it gains less than 10%, and "OK" otherwise.
    """
    score_dfs = [
        evaluate_categorical(df, rule.target, rule.predictor).select(
            *named_exprs(
                target=text_literal(rule.target), predictor=text_literal(rule.predictor)
            ),
            *_SCORE_COLUMNS,
        )
        for rule in rules
        if isinstance(rule, CategoryRule)
    ]
    if regression_rules := [rule for rule in rules if isinstance(rule, RegressionRule)]:
        score_dfs.append(_compute_regression_scores(df, regression_rules))
    scored_df = reduce(DataFrame.unionByName, score_dfs).filter(
        f"n >= {MIN_TRAINING_ROWS}"
    )
    confidence_expr = f"""CASE
        WHEN NOT {less_than_with_tolerance("loocv_rmse", "baseline_rmse")} THEN 'NONE'
        WHEN gain_pct < {_MIN_CLEAR_GAIN_PCT} THEN 'LOW'
        ELSE 'OK'
    END"""
    return with_exprs(
        with_exprs(
            scored_df, gain_pct=percent("baseline_rmse - loocv_rmse", "baseline_rmse")
        ),
        confidence=confidence_expr,
    )


def with_measured_confidence(df: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """Return copies of `rules` with their confidence set by `rate_rules`, for use with `impute_plan`."""
    confidence_by_rule = {
        (row.target, row.predictor): row.confidence
        for row in rate_rules(df, rules).collect()
    }
    return [
        replace(
            rule,
            confidence=confidence_by_rule.get((rule.target, rule.predictor), "NONE"),
        )
        for rule in rules
    ]


def _compute_regression_scores(
    df: DataFrame, rules: Sequence[RegressionRule]
) -> DataFrame:
    fits_df = evaluate_fit(
        df,
        [(rule.target, rule.predictor) for rule in rules],
        max(rule.degree for rule in rules),
    )
    rule_filter = " OR ".join(
        f"(target = {text_literal(rule.target)} AND degree = {rule.degree})"
        for rule in rules
    )
    return fits_df.filter(rule_filter).select("target", "predictor", *_SCORE_COLUMNS)
