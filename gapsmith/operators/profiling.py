"""Data profiling: column types, missing values, distinct values and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when
from pyspark.sql.types import NumericType

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from gapsmith.functions.formulas import percent
from gapsmith.operators.relational import (
    aggregate_long,
    columns_of_type,
    constant_rows,
    count_missing,
    data_columns,
    melt,
    explode_rows,
)
from gapsmith.scaling.numbering import add_row_number, add_row_number_by_group
from gapsmith.scaling.skew import with_global_aggregates
from gapsmith.scaling.workspace import materialize

MOST_FREQUENT_FIRST = "struct(-n_rows, first_row_id)"
"""Sort key for `value_frequencies` rows: descending frequency, with ties broken by first occurrence."""


def table_info(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's position, data type, and non-null and null counts."""
    row_exprs = [
        {
            "column_name": text_literal(name),
            "position": str(df.columns.index(name)),
            "data_type": text_literal(df.schema[name].dataType.simpleString()),
            "is_numeric": str(isinstance(df.schema[name].dataType, NumericType)),
            "n_rows": "count(*)",
            "n_present": f"count({quote_identifier(name)})",
        }
        for name in data_columns(df, columns)
    ]
    return with_exprs(aggregate_long(df, row_exprs), n_missing="n_rows - n_present")


def numeric_features(df: DataFrame) -> DataFrame:
    """List the numeric columns with their data types and null counts."""
    return table_info(df, columns_of_type(df, NumericType)).select(
        "column_name", "data_type", "n_missing"
    )


def variable_catalog(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return `table_info` for a labelled table, marking each column as a feature or a target."""
    role = (
        when(col("column_name").isin(*targets), "target")
        .otherwise("feature")
        .alias("column_role")
    )
    count_columns = [
        "n_rows",
        "n_present",
        "n_missing",
        *named_exprs(has_missing="n_missing > 0"),
    ]
    return table_info(df).select(
        "column_name", role, "data_type", "is_numeric", *count_columns
    )


def split_features_and_targets(
    df: DataFrame, targets: Sequence[str], number_as: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split a table into features and targets. Both keep `row_id` so they can be joined again.

    If `number_as` is set, both also get a consecutive zero-based index column with that name.
    """
    if number_as is None:
        return df.drop(*targets), df.select(ROW_ID, *quote_identifiers(targets))
    index_exprs = named_exprs(**{number_as: "_position - 1"})
    indexed_df = add_row_number(df, [ROW_ID], "_position").select(
        *index_exprs, *quote_identifiers(df.columns)
    )
    return indexed_df.drop(*targets), indexed_df.select(
        *quote_identifiers([number_as, ROW_ID, *targets])
    )


def value_frequencies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return `n_rows` and `first_row_id` per column and distinct `value`, cast to string and including null."""
    long_df = melt(df, data_columns(df, columns), [ROW_ID], "string")
    return long_df.groupBy("column_name", "value").agg(
        *named_exprs(n_rows="count(*)", first_row_id=f"min({ROW_ID})")
    )


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's null count, exact distinct count and most frequent value as a string.

    Ties are broken by first occurrence, or by the smallest value if the table has no `row_id`.
    """
    columns = data_columns(df, columns)
    if ROW_ID in df.columns:
        frequencies_df = value_frequencies(df, columns)
        sort_key = MOST_FREQUENT_FIRST
    else:
        long_df = melt(df, columns, as_type="string")
        frequencies_df = long_df.groupBy("column_name", "value").agg(
            *named_exprs(n_rows="count(*)")
        )
        sort_key = "struct(-n_rows, value)"
    # Add a zero-count row per column so that every column is reported even when the table is empty.
    zero_counts_df = constant_rows(
        df.sparkSession,
        [{"column_name": text_literal(c), "n_rows": "0L"} for c in columns],
    )
    profile_df = (
        frequencies_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *named_exprs(
                n_rows="sum(n_rows)",
                n_missing="sum(if(value IS NULL, n_rows, 0))",
                n_distinct="count(value)",
                top_value=f"min_by(value, if(value IS NULL, NULL, {sort_key}))",
                top_count="max(if(value IS NULL, NULL, n_rows))",
            )
        )
    )
    profile_df = with_exprs(
        profile_df,
        n_present="n_rows - n_missing",
        missing_pct=percent("n_missing", "n_rows"),
    )
    return profile_df.select(
        "column_name",
        "n_rows",
        "n_present",
        "n_missing",
        "missing_pct",
        "n_distinct",
        "top_value",
        "top_count",
    )


def count_distinct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the exact distinct non-null count per column. Values keep their native type, so 0.0 equals -0.0."""
    column_types = {
        name: df.schema[name].dataType for name in data_columns(df, columns)
    }
    # Unpivot into one slot column per data type. Unused slots hold a null typed from a representative column.
    slots = {
        f"_slot_{position}": name
        for position, name in enumerate(
            {dtype: n for n, dtype in column_types.items()}.values()
        )
    }

    def build_row_exprs(name: str) -> dict[str, str]:
        slot_exprs = {
            slot: (
                quote_identifier(name)
                if column_types[name] == column_types[representative]
                else f"if(false, {quote_identifier(representative)}, NULL)"
            )
            for slot, representative in slots.items()
        }
        return {
            "_column": f"if({quote_identifier(name)} IS NULL, NULL, {text_literal(name)})",
            **slot_exprs,
        }

    distinct_df = (
        explode_rows(df, [build_row_exprs(name) for name in column_types])
        .filter("_column IS NOT NULL")
        .distinct()
    )
    count_exprs = [
        {"column_name": name, "n_distinct": f"count_if(_column = {name})"}
        for name in map(text_literal, column_types)
    ]
    return aggregate_long(distinct_df, count_exprs)


def value_counts(df: DataFrame, column: str, include_null: bool = True) -> DataFrame:
    """Return each value's `n_rows` and `sort_position` by descending frequency, breaking ties by first occurrence."""
    filtered_df = (
        df if include_null else df.filter(f"{quote_identifier(column)} IS NOT NULL")
    )
    counts_df = filtered_df.groupBy(quote_identifier(column)).agg(
        *named_exprs(n_rows="count(*)", _first=f"min({ROW_ID})")
    )
    ranked_df = add_row_number(counts_df, [desc("n_rows"), "_first"], "sort_position")
    return ranked_df.select("sort_position", quote_identifier(column), "n_rows")


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values as strings, including null, numbered by first occurrence."""
    values_df = materialize(value_frequencies(df, columns).drop("n_rows"))
    numbered_df = add_row_number_by_group(
        values_df, ["column_name"], ["first_row_id"], "seen_order"
    )
    return numbered_df.select("column_name", "seen_order", "value", "first_row_id")


def audit_table(df: DataFrame, key: str) -> DataFrame:
    """Return one row with counts of duplicate rows, duplicate and null keys, incomplete rows and missing cells."""
    columns = data_columns(df)
    record_counts_df = df.groupBy(*quote_identifiers(columns)).agg(
        *named_exprs(_copies="count(*)")
    )
    key_counts_df = record_counts_df.groupBy(
        *named_exprs(_key=quote_identifier(key))
    ).agg(
        *named_exprs(
            _rows="sum(_copies)",
            _records="count(*)",
            _copied="sum(if(_copies > 1, _copies, 0))",
            _incomplete=f"sum(if({count_missing(columns)} > 0, _copies, 0))",
            _gaps=f"sum({count_missing(columns)} * _copies)",
        )
    )
    metric_exprs = {
        "n_rows": "_rows",
        "duplicate_rows": "_rows - _records",
        "rows_in_duplicate_groups": "_copied",
        "distinct_ids": "int(_key IS NOT NULL)",
        "rows_without_id": "if(_key IS NULL, _rows, 0)",
        "repeated_ids": "int(_key IS NOT NULL AND _rows > 1)",
        "rows_with_repeated_id": "if(_key IS NOT NULL AND _rows > 1, _rows, 0)",
        "incomplete_rows": "_incomplete",
        "missing_cells": "_gaps",
    }
    return key_counts_df.agg(
        *named_exprs(
            **{
                name: f"coalesce(sum({expr}), 0L)"
                for name, expr in metric_exprs.items()
            }
        )
    )


def class_balance(flagged_df: DataFrame, label: str) -> DataFrame:
    """Count rows and duplicates per class in the output of `mark_duplicates`, and add the number of classes."""
    class_counts_df = flagged_df.groupBy(quote_identifier(label)).agg(
        *named_exprs(
            n_rows="count(*)",
            duplicate_rows="count_if(is_duplicate)",
            first_row_id=f"min({ROW_ID})",
        )
    )
    return with_global_aggregates(
        materialize(class_counts_df), n_classes=f"count({quote_identifier(label)})"
    )
