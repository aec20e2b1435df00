"""Missing-value analysis: counts, patterns, correlations and imputation feasibility."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    over,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from gapsmith.functions.formulas import percent
from gapsmith.operators.relational import aggregate_long, count_missing, data_columns
from gapsmith.scaling.numbering import top_n_per_group
from gapsmith.scaling.skew import with_global_aggregates
from gapsmith.scaling.workspace import materialize

COMPLETE = "COMPLETE"
ITEM_NON_RESPONSE = "ITEM non-response"
UNIT_NON_RESPONSE = "UNIT non-response"


def missing_profile(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count nulls per group and column, with each group's completeness across `columns`. Null group keys are kept."""
    columns = data_columns(df, columns)
    n_present_expr = " + ".join(f"count({name})" for name in quote_identifiers(columns))
    row_exprs = [
        {
            "column_name": text_literal(name),
            "n_rows": "count(*)",
            "n_present": f"count({quote_identifier(name)})",
            "n_missing": f"count(*) - count({quote_identifier(name)})",
            "missing_pct": percent(
                f"count(*) - count({quote_identifier(name)})", "count(*)"
            ),
            "completeness_pct": percent(n_present_expr, f"{len(columns)} * count(*)"),
        }
        for name in columns
    ]
    return aggregate_long(df, row_exprs, by)


def completeness(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row with the total cell count, missing cell count and completeness percentage."""
    columns = data_columns(df, columns)
    counts_df = df.agg(
        *named_exprs(
            n_cells=f"{len(columns)} * count(*)",
            missing_cells=f"coalesce(sum({count_missing(columns)}), 0L)",
        )
    )
    return with_exprs(
        counts_df, completeness_pct=percent("n_cells - missing_cells", "n_cells")
    )


def missing_by_stage(
    stages: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Count nulls per column, with one `missing_<stage>` column per stage and an extra "total" row."""
    mask_dfs = [
        df.selectExpr(
            f"{position} AS _stage",
            *(f"{name} IS NULL AS {name}" for name in quote_identifiers(columns)),
        )
        for position, df in enumerate(stages.values())
    ]

    def build_row_exprs(label: str, counted: Sequence[str]) -> dict[str, str]:
        count_exprs = {
            f"missing_{stage}": " + ".join(
                f"count_if(_stage = {position} AND {name})"
                for name in quote_identifiers(counted)
            )
            for position, stage in enumerate(stages)
        }
        return {"column_name": text_literal(label), **count_exprs}

    row_exprs = [
        *(build_row_exprs(name, [name]) for name in columns),
        build_row_exprs("total", columns),
    ]
    return aggregate_long(reduce(DataFrame.unionByName, mask_dfs), row_exprs)


def missing_mask(
    df: DataFrame, columns: Sequence[str], counted: Sequence[str] | None = None
) -> DataFrame:
    """Return each row's `<column>_missing` flags and `n_present`, its non-null count over the `counted` columns."""
    counted = columns if counted is None else counted
    flag_exprs = {
        f"{name}_missing": f"{quote_identifier(name)} IS NULL" for name in columns
    }
    return df.select(
        ROW_ID,
        *named_exprs(
            **flag_exprs, n_present=f"{len(counted)} - {count_missing(counted)}"
        ),
    )


def missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each row's response type (`kind`), `missing_fields`, `predictors_left` and `n_present`."""

    def concat_matching_names(predicate: str, default: str) -> str:
        name_exprs = ", ".join(
            f"if({quote_identifier(name)} {predicate}, {text_literal(name)}, NULL)"
            for name in columns
        )
        return f"coalesce(nullif(concat_ws(', ', {name_exprs}), ''), '{default}')"

    n_missing = count_missing(columns)
    return with_exprs(
        df,
        kind=f"CASE {n_missing} WHEN 0 THEN '{COMPLETE}' WHEN {len(columns)} THEN '{UNIT_NON_RESPONSE}' "
        f"ELSE '{ITEM_NON_RESPONSE}' END",
        missing_fields=concat_matching_names("IS NULL", "-"),
        predictors_left=concat_matching_names("IS NOT NULL", "NONE"),
        n_present=f"{len(columns)} - {n_missing}",
    )


def missing_pattern_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows and missing values per missingness pattern.

    `reachable_gaps` counts the missing values in rows where at least one of `columns` is available as a predictor.
    """
    presence_exprs = named_exprs(
        **{
            name: f"if({quote_identifier(name)} IS NULL, NULL, true)"
            for name in columns
        }
    )
    patterns_df = materialize(
        missing_patterns(
            df.groupBy(*presence_exprs).agg(*named_exprs(n_rows="count(*)")), columns
        )
    )
    n_missing_expr = f"n_rows * ({len(columns)} - n_present)"
    return with_global_aggregates(patterns_df, _all_rows="sum(n_rows)").select(
        "missing_fields",
        "kind",
        "n_rows",
        *named_exprs(
            row_pct=percent("n_rows", "_all_rows"),
            kind_rows=f"sum(n_rows) {over(['kind'])}",
            n_gaps=n_missing_expr,
            reachable_gaps=f"if(n_present > 0, {n_missing_expr}, 0)",
        ),
    )


def missing_pattern_examples(
    df: DataFrame, columns: Sequence[str], per_pattern: int
) -> DataFrame:
    """Return the first `per_pattern` rows of each missingness pattern, numbered by `example_no`."""
    return top_n_per_group(
        missing_patterns(df, columns),
        ["missing_fields"],
        ROW_ID,
        per_pattern,
        "example_no",
    )


def missingness_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation (phi coefficient) between the null indicators of each pair of columns."""
    row_exprs = [
        {
            "column_a": text_literal(a),
            "column_b": text_literal(b),
            "missing_a": f"count_if({quote_identifier(a)} IS NULL)",
            "missing_b": f"count_if({quote_identifier(b)} IS NULL)",
            "missing_both": f"count_if({quote_identifier(a)} IS NULL AND {quote_identifier(b)} IS NULL)",
            "_n": "double(count(*))",
        }
        for a, b in combinations(columns, 2)
    ]
    phi = (
        "try_divide(_n * missing_both - double(missing_a) * missing_b, "
        "sqrt(missing_a * (_n - missing_a) * missing_b * (_n - missing_b)))"
    )
    return with_exprs(aggregate_long(df, row_exprs), correlation=phi).drop("_n")


def imputation_feasibility(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """For each (target, predictor) pair, count the null targets and how many of them have a non-null predictor."""
    row_exprs = [
        {
            "target": text_literal(target),
            "predictor": text_literal(predictor),
            "n_missing": f"count_if({quote_identifier(target)} IS NULL)",
            "n_reachable": f"count_if({quote_identifier(target)} IS NULL AND {quote_identifier(predictor)} IS NOT NULL)",
        }
        for target, predictor in pairs
    ]
    return with_exprs(aggregate_long(df, row_exprs, by), usable="n_reachable > 0")
