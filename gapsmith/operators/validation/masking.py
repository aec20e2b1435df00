"""Leave-one-out validation: mask each observed value and predict it from a linear fit on the remaining rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    quote_identifiers,
)
from gapsmith.functions.formulas import absolute_percent_error
from gapsmith.operators.quantiles import summarize_values
from gapsmith.operators.regression.lines import leave_one_out
from gapsmith.operators.regression.points import Pair, model_keys
from gapsmith.operators.statistics import correlation


def masking_validation(
    df: DataFrame,
    pairs: Sequence[Pair],
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return linear and mean-only leave-one-out predictions and errors per pair and row with both values non-null."""
    return leave_one_out(df, pairs, by, [ROW_ID, *keep]).selectExpr(
        *quote_identifiers(dict.fromkeys([*model_keys(by), ROW_ID, *keep])),
        "y AS actual",
        "predicted",
        "mean_only",
        "signed_error",
        f"{absolute_percent_error('predicted', 'y')} AS error_pct",
        f"{absolute_percent_error('mean_only', 'y')} AS mean_only_error_pct",
        "model_wins",
    )


def masking_summary(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each model's prediction count, wins over the baseline, and mean, exact median and max percentage error."""
    keys = model_keys(by)
    count_exprs = {"n_tests": "count(*)", "wins": "count_if(model_wins)"}
    summary = summarize_values(
        with_exprs(predictions, value="error_pct"),
        keys,
        {"median_error_pct": 0.5},
        count_exprs,
    )
    return summary.selectExpr(
        *quote_identifiers(keys),
        *count_exprs,
        "mean AS mean_error_pct",
        "median_error_pct",
        "max_value AS worst_error_pct",
    )


def masking_by_stratum(predictions: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Aggregate each model's errors by stratum to show where it performs poorly. Nulls form their own stratum."""
    return predictions.groupBy(*model_keys(), *quote_identifiers(strata)).agg(
        *named_exprs(
            n_tests="count(*)",
            wins="count_if(model_wins)",
            bias="avg(signed_error)",
            rmse="sqrt(avg(signed_error * signed_error))",
            mean_error_pct="avg(error_pct)",
        )
    )


def error_bias(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Measure systematic prediction bias. A negative `correlation` indicates regression toward the mean."""
    return predictions.groupBy(*quote_identifiers(model_keys(by))).agg(
        *named_exprs(
            n_tests="count(*)",
            n_over="count_if(signed_error > 0)",
            n_under="count_if(signed_error < 0)",
            worst_over="max(signed_error)",
            worst_under="min(signed_error)",
            correlation=correlation("actual", "signed_error"),
        )
    )
