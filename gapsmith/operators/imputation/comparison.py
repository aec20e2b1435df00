"""Compare imputation methods side by side. Their disagreement shows how uncertain a single imputed value is."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    ROW_ID,
    named_exprs,
    number_literal,
    quote_identifiers,
    text_literal,
)
from gapsmith.operators.imputation.iterative import settle_chain
from gapsmith.operators.imputation.neighbours import impute_knn
from gapsmith.operators.imputation.patterns import should_impute_exprs
from gapsmith.operators.imputation.rules import Rule, impute_plan
from gapsmith.operators.relational import incomplete_rows, explode_rows
from gapsmith.scaling.workspace import run_concurrently

METHODS = ("rule", "iterative", "knn", "mean")

NEAR_MEAN_TOLERANCE = 0.02
"""An iterative imputation within this relative tolerance of the column mean is considered uninformative."""


def compare_imputers(
    df: DataFrame,
    columns: Sequence[str],
    rules: Sequence[Rule],
    asked: str | None = None,
) -> DataFrame:
    """Return one row per missing value with a `<method>_value` for each method, run independently on the observed data.

    `refused` flags values that no rule can impute, `near_mean` flags those where chained equations return roughly
    the column mean, and `spread` is the range of the imputed values. See `impute_knn` for `asked`.
    """
    return _add_comparison_flags(_impute_with_all_methods(df, columns, rules, asked))


def compare_with_ledger(
    df: DataFrame, columns: Sequence[str], ledger: DataFrame, asked: str | None = None
) -> DataFrame:
    """Like `compare_imputers`, but read precomputed rule imputations from `ledger` (at most one value per cell)."""
    rule_df = ledger.select(
        ROW_ID, "field_name", *named_exprs(rule_value="imputed_value")
    )
    other_methods_df = _impute_with_all_methods(df, columns, (), asked).drop(
        "rule_value"
    )
    return _add_comparison_flags(
        other_methods_df.join(rule_df, [ROW_ID, "field_name"], "left")
    )


def _impute_with_all_methods(
    df: DataFrame, columns: Sequence[str], rules: Sequence[Rule], asked: str | None
) -> DataFrame:
    results = run_concurrently(
        df.sparkSession,
        {
            "rule": partial(impute_plan, df, rules),
            "iterative": partial(settle_chain, df, columns),
            "knn": partial(impute_knn, df, columns, asked=asked),
        },
    )
    rule_result, (chain, _) = results["rule"], results["iterative"]
    required_columns = quote_identifiers(
        [
            ROW_ID,
            *columns,
            *rule_result.predictions.values(),
            *([asked] if asked else []),
        ]
    )
    imputed_df = chain.complete(
        incomplete_rows(rule_result.scored, columns).select(*required_columns)
    )
    field_exprs = [
        {
            "field_name": text_literal(name),
            "_is_gap": should_impute,
            "rule_value": rule_result.predictions.get(name, "double(NULL)"),
            "iterative_value": f"_completed[{i}]",
            "mean_value": number_literal(mean),
        }
        for i, (name, mean, should_impute) in enumerate(
            zip(columns, chain.means, should_impute_exprs(columns, asked))
        )
    ]
    knn_df = results["knn"].select(
        ROW_ID, "field_name", *named_exprs(knn_value="imputed_value")
    )
    return (
        explode_rows(imputed_df, field_exprs, [ROW_ID])
        .filter("_is_gap")
        .join(knn_df, [ROW_ID, "field_name"])
    )


def _add_comparison_flags(imputations_df: DataFrame) -> DataFrame:
    value_columns = ", ".join(f"{method}_value" for method in METHODS)
    return imputations_df.selectExpr(
        ROW_ID,
        "field_name",
        "rule_value",
        "rule_value IS NULL AS refused",
        "iterative_value",
        "knn_value",
        "mean_value",
        f"abs(iterative_value - mean_value) < {NEAR_MEAN_TOLERANCE}D * abs(mean_value) AS near_mean",
        f"greatest({value_columns}) - least({value_columns}) AS spread",
    )
