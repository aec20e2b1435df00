"""Test the imputer comparison and holdout benchmark against brute-force implementations."""

from __future__ import annotations

import numpy as np
import pytest

from gapsmith.operators.imputation.comparison import (
    compare_imputers,
    compare_with_ledger,
)
from gapsmith.operators.imputation.confidence import with_measured_confidence
from gapsmith.operators.imputation.rules import (
    CategoryRule,
    RegressionRule,
    impute_plan,
)
from gapsmith.operators.validation.holdout import benchmark_imputers
from tests import brute_force
from tests.support import assert_same_rows, df_from_array, collect_by_key
from tests.test_chained import COLUMNS, make_correlated_values

RULES = [RegressionRule("net worth", "age", "was filled")]


def test_each_imputer_runs_on_original_data(spark):
    values = make_correlated_values(200, 0.15, seed=6)
    imputations = brute_force.impute_last_column(values)
    expected = []
    for row in np.flatnonzero(np.isnan(values[:, 2])).tolist():
        rule, iterative, knn, mean = estimates = [
            float(column[row]) for column in imputations.values()
        ]
        rule_skipped = bool(np.isnan(rule))
        spread = float(np.nanmax(estimates) - np.nanmin(estimates))
        expected.append(
            (
                row,
                "net worth",
                None if rule_skipped else rule,
                rule_skipped,
                iterative,
                knn,
                mean,
                abs(iterative - mean) < 0.02 * abs(mean),
                spread,
            )
        )
    actual = compare_imputers(
        df_from_array(spark, values, COLUMNS), COLUMNS, RULES
    ).collect()
    assert len(actual) == np.isnan(values).sum()
    assert_same_rows([row for row in actual if row.field_name == "net worth"], expected)


def test_wide_table_comparison_matches_brute_force(spark):
    values = np.hstack([make_correlated_values(300, 0.05, seed) for seed in range(8)])
    columns = [*COLUMNS, *(f"c{i}" for i in range(21))]
    df = df_from_array(spark, values, columns)
    imputations = brute_force.impute_last_column(values)
    expected = [
        (
            row,
            *(
                None if np.isnan(column[row]) else float(column[row])
                for column in imputations.values()
            ),
        )
        for row in np.flatnonzero(np.isnan(values[:, 2])).tolist()
    ]
    actual = compare_imputers(df, columns, RULES).collect()
    assert len(actual) == np.isnan(values).sum()
    assert_same_rows(
        [
            (row[0], row[2], *row[4:7])
            for row in actual
            if row.field_name == "net worth"
        ],
        expected,
    )


def test_comparison_from_ledger_matches_comparison_from_rules(spark):
    df = df_from_array(spark, make_correlated_values(80, 0.15, seed=6), COLUMNS)
    ledger_df = impute_plan(df, RULES).ledger()
    assert_same_rows(
        compare_with_ledger(df, COLUMNS, ledger_df),
        compare_imputers(df, COLUMNS, RULES),
    )


def test_no_method_imputes_all_null_column(spark):
    values = np.array([[1, 2, np.nan], [2, 5, np.nan]])
    comparison_df = compare_imputers(
        df_from_array(spark, values, COLUMNS), COLUMNS, RULES
    )
    assert_same_rows(
        comparison_df,
        [
            (row, "net worth", None, True, None, None, None, None, None)
            for row in (0, 1)
        ],
    )


def test_benchmark_scores_imputers_without_holdout_leakage(spark):
    values = make_correlated_values(300, 0.1, seed=7)
    holdout_mask = (np.arange(300) % 4 == 0) & np.isfinite(values[:, 2])
    df = df_from_array(spark, values, COLUMNS).selectExpr(
        "*", "row_id % 4 = 0 AS withheld"
    )
    scores = collect_by_key(
        benchmark_imputers(df, "withheld", "net worth", COLUMNS, RULES), "method_name"
    )
    assert_same_rows(scores.values(), brute_force.score_imputers(values, holdout_mask))
    assert max(scores.values(), key=lambda score: score.rmse).method_name == "mean"


def test_rejects_multiple_rules_for_same_target(spark):
    with pytest.raises(ValueError, match="only one rule"):
        impute_plan(df_from_array(spark, np.ones((1, 3)), COLUMNS), RULES * 2)


def test_confidence_reflects_measured_gain(spark):
    x = np.repeat([1.0, 2.0, 3.0], 40)
    noise = np.tile([1.0, -1.0], 60)
    columns = ["x", "strong", "weak", "unrelated", "empty"]
    df = df_from_array(
        spark,
        np.column_stack([x, 3 * x + noise, 0.4 * x + noise, noise, x * np.nan]),
        columns,
    )
    rules = [
        CategoryRule("strong", "x", "a"),
        RegressionRule("weak", "x", "b"),
        RegressionRule("unrelated", "x", "c", degree=2),
        RegressionRule("empty", "x", "d"),
    ]
    assert [rule.confidence for rule in with_measured_confidence(df, rules)] == [
        "OK",
        "LOW",
        "NONE",
        "NONE",
    ]
