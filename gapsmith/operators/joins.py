"""Join operators that match tables on `row_id` or a key column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from gapsmith.scaling.skew import lookup
from gapsmith.scaling.workspace import materialize


def align_columns(
    left: DataFrame,
    right: DataFrame,
    how: str = "full",
    flags: tuple[str, str] | None = None,
) -> DataFrame:
    """Join two tables on `row_id`. `flags` names two boolean columns indicating which sides contain the row."""
    if flags is None:
        return left.join(right, ROW_ID, how)
    joined_df = with_exprs(left, **{flags[0]: "true"}).join(
        with_exprs(right, **{flags[1]: "true"}), ROW_ID, how
    )
    return with_exprs(
        joined_df, **{flag: f"{quote_identifier(flag)} IS NOT NULL" for flag in flags}
    )


def lookup_labels(
    derived_df: DataFrame, source_df: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Left join the `labels` columns of `source_df` onto `derived_df` by `row_id` and add a `matched` flag."""
    lookup_df = source_df.selectExpr(
        ROW_ID, *quote_identifiers(labels), "true AS matched"
    )
    return with_exprs(
        lookup(derived_df, lookup_df, [ROW_ID]), matched="matched IS NOT NULL"
    )


def fill_missing(
    df: DataFrame, fill_exprs: Mapping[str, str], flags: Mapping[str, str]
) -> DataFrame:
    """Fill each column's nulls from its SQL expression in `fill_exprs` and flag the filled rows.

    All expressions are evaluated against the original input, so one fill never affects another.
    """
    return with_exprs(
        df,
        **{
            name: f"coalesce({quote_identifier(name)}, {expr})"
            for name, expr in fill_exprs.items()
        },
        **{
            flags[name]: f"{quote_identifier(name)} IS NULL AND ({expr}) IS NOT NULL"
            for name, expr in fill_exprs.items()
        },
    )


def patch_cells(
    df: DataFrame,
    updates_df: DataFrame,
    flags: Mapping[str, str],
    value_column: str,
    latest_by: str | None = None,
) -> DataFrame:
    """Fill nulls in `df` from long-format updates with columns `row_id`, `field_name` and `value_column`.

    `flags` maps each patchable column to its flag column. Observed values are never overwritten.
    Updates to the same cell are deduplicated by the highest `latest_by`, or by the highest value if it is not set.
    """
    patch_columns = {name: f"_patch_{position}" for position, name in enumerate(flags)}
    patch_exprs = {
        patch_column: f"max_by({quote_identifier(value_column)}, if(field_name = {text_literal(name)}, {quote_identifier(latest_by or value_column)}, NULL))"
        for name, patch_column in patch_columns.items()
    }
    valid_updates_df = updates_df.filter(
        f"{ROW_ID} IS NOT NULL AND {quote_identifier(value_column)} IS NOT NULL AND field_name IN ({', '.join(map(text_literal, flags))})"
    )
    patches_df = valid_updates_df.groupBy(ROW_ID).agg(*named_exprs(**patch_exprs))
    return fill_missing(df.join(patches_df, ROW_ID, "left"), patch_columns, flags).drop(
        *patch_columns.values()
    )


def flag_matching_keys(
    df: DataFrame, keys_df: DataFrame, key: str, flag: str
) -> DataFrame:
    """Flag the rows whose `key` appears in `keys_df`. Duplicate and null keys in `keys_df` have no effect."""
    distinct_keys_df = materialize(
        keys_df.select(quote_identifier(key))
        .filter(f"{quote_identifier(key)} IS NOT NULL")
        .distinct()
    )
    flagged_df = lookup(df, with_exprs(distinct_keys_df, **{flag: "true"}), [key])
    return with_exprs(flagged_df, **{flag: f"{quote_identifier(flag)} IS NOT NULL"})


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` appears in `keys_df` and unmatched rows. Null keys are unmatched."""
    flagged_df = flag_matching_keys(df, keys_df, key, "_listed")
    return flagged_df.filter("_listed").drop("_listed"), flagged_df.filter(
        "NOT _listed"
    ).drop("_listed")
