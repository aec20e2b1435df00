"""Training data preparation, key columns and constants shared by the regression operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gapsmith.functions.columns import quote_identifier, quote_identifiers, text_literal
from gapsmith.operators.relational import explode_rows

Pair = tuple[str, str]
"""(target, predictor)."""

MIN_TRAINING_ROWS = 4
"""Models fitted on fewer rows are excluded from model comparison and imputation."""

HIGH_LEVERAGE_THRESHOLD = 0.99
"""Above this leverage, computing residual / (1 - leverage) loses too much precision."""


def model_keys(by: Sequence[str] = ()) -> list[str]:
    """Return the key columns that identify a fit in the output."""
    return [*by, "target", "predictor"]


def fit_keys(by: Sequence[str] = ()) -> list[str]:
    """Return the internal grouping keys for a fit. The pair index is cheaper to hash than the column names."""
    return [*by, "_pair"]


def model_name(degree: int) -> str:
    return {0: "mean", 1: "linear", 2: "quadratic", 3: "cubic"}.get(
        degree, f"degree {degree}"
    )


def training_points(
    df: DataFrame, pairs: Sequence[Pair], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and pair with both values non-null: `keep`, the index `_pair`, `x` and `y`."""
    pair_exprs = [
        {
            "_pair": str(index),
            "x": f"double({quote_identifier(predictor)})",
            "y": f"double({quote_identifier(target)})",
        }
        for index, (target, predictor) in enumerate(pairs)
    ]
    valid_df = df.filter(
        " OR ".join(
            f"({quote_identifier(x)} IS NOT NULL AND {quote_identifier(y)} IS NOT NULL)"
            for y, x in pairs
        )
    )
    return explode_rows(valid_df, pair_exprs, list(dict.fromkeys(keep))).filter(
        "x IS NOT NULL AND y IS NOT NULL"
    )


def with_pair_names(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Replace the `_pair` index with the `target` and `predictor` columns."""
    name_exprs = [
        f"array({', '.join(map(text_literal, columns))})[_pair] AS {alias}"
        for alias, columns in zip(model_keys(), zip(*pairs))
    ]
    position = df.columns.index("_pair")
    columns = quote_identifiers(df.columns)
    return df.selectExpr(*columns[:position], *name_exprs, *columns[position + 1 :])
