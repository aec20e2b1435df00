"""Operators for selecting, filtering, sorting and reshaping rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    equal_null,
    isnotnull,
    isnull,
    lit,
)
from pyspark.sql.types import DataType, DoubleType, FloatType

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from gapsmith.functions.formulas import finite_or_null
from gapsmith.scaling.numbering import add_row_number


def data_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Return `columns` if given, otherwise all columns except `row_id`."""
    return (
        [name for name in df.columns if name != ROW_ID]
        if columns is None
        else list(columns)
    )


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the columns whose data type is one of `types`, excluding `row_id`."""
    return [
        name for name in data_columns(df) if isinstance(df.schema[name].dataType, types)
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, the only missing-value marker the operators recognize."""
    float_columns = columns_of_type(df, DoubleType, FloatType)
    return with_exprs(
        df, **{name: finite_or_null(quote_identifier(name)) for name in float_columns}
    )


def project(
    df: DataFrame, columns: Sequence[str | int], **new_columns: Any
) -> DataFrame:
    """Select columns by name or position, and add literal or derived columns."""
    names = [
        df.columns[column] if isinstance(column, int) else column for column in columns
    ]
    return df.select(
        *quote_identifiers(names),
        *(lit(value).alias(name) for name, value in new_columns.items()),
    )


def equals(name: str, value: Any) -> Column:
    """Build a null-safe equality predicate. It never evaluates to null, so it can be safely negated."""
    return equal_null(quote_identifier(name), lit(value))


def filter_rows(
    df: DataFrame,
    *,
    equal: Mapping[str, Any] | None = None,
    unequal: Mapping[str, Any] | None = None,
    missing: Sequence[str] = (),
    present: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that match all conditions. A null is treated as unequal to any non-null value."""
    conditions = [
        *(equals(name, value) for name, value in (equal or {}).items()),
        *(~equals(name, value) for name, value in (unequal or {}).items()),
        *(isnull(quote_identifier(name)) for name in missing),
        *(isnotnull(quote_identifier(name)) for name in present),
    ]
    for condition in conditions:
        df = df.filter(condition)
    return df


def count_missing(columns: Sequence[str]) -> str:
    """Build a SQL expression that counts a row's nulls across `columns`."""
    return (
        "("
        + " + ".join(f"int({name} IS NULL)" for name in quote_identifiers(columns))
        + ")"
    )


def complete_cases(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the rows with no nulls in `columns`."""
    return df.filter(
        " AND ".join(
            f"{name} IS NOT NULL"
            for name in quote_identifiers(data_columns(df, columns))
        )
    )


def incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the rows with a null in any of `columns`, adding the null count as `n_missing`."""
    columns = data_columns(df, columns)
    incomplete_df = df.filter(
        " OR ".join(f"{name} IS NULL" for name in quote_identifiers(columns))
    )
    return with_exprs(incomplete_df, n_missing=count_missing(columns))


def fill_constant(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Fill nulls in each listed column with its constant from `fill_values`."""
    return df.withColumns(
        {
            name: coalesce(quote_identifier(name), lit(value))
            for name, value in fill_values.items()
        }
    )


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `sort_position`, the row number in ascending order with nulls last and ties broken by source order."""
    sort_keys = [asc_nulls_last(name) for name in quote_identifiers([*columns, ROW_ID])]
    return add_row_number(df, sort_keys, "sort_position")


def head(df: DataFrame, n: int) -> DataFrame:
    """Return the first `n` rows in source order."""
    return df.orderBy(ROW_ID).limit(n)


def arg_min(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the minimum per group and column as `lowest`, with the first matching row's `row_id` and `keep` values."""
    long_df = melt(df, columns, [*by, ROW_ID, *keep]).filter("value IS NOT NULL")
    row_fields = ", ".join(quote_identifiers([ROW_ID, *keep]))
    min_rows = long_df.groupBy(*quote_identifiers(by), "column_name").agg(
        *named_exprs(_row=f"min(struct(value AS lowest, {row_fields}))")
    )
    return min_rows.select(*quote_identifiers(by), "column_name", "_row.*")


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value`, retaining the `keep` columns."""
    rows = [
        {
            "column_name": text_literal(name),
            "value": f"CAST({quote_identifier(name)} AS {as_type})",
        }
        for name in columns
    ]
    return explode_rows(df, rows, keep)


def explode_rows(
    df: DataFrame, rows: Sequence[Mapping[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each input row into one row per entry of `rows`. Each entry maps output columns to SQL expressions."""
    if not rows:
        raise ValueError("at least one column is required")
    structs = (
        ", ".join(f"{text_literal(name)}, {expr}" for name, expr in row.items())
        for row in rows
    )
    return df.selectExpr(
        *quote_identifiers(keep),
        f"inline(array({', '.join(f'named_struct({s})' for s in structs)}))",
    )


def constant_rows(spark: SparkSession, rows: Sequence[Mapping[str, str]]) -> DataFrame:
    """Create a small DataFrame from constant expressions, in the format accepted by `explode_rows`."""
    return explode_rows(spark.range(0, 1, numPartitions=1), rows)


def aggregate_long(
    df: DataFrame, rows: Sequence[Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `df` in a single pass, returning one row per group and entry of `rows`.

    `rows` has the same format as in `explode_rows`, but holds aggregate expressions.
    """
    row_aliases = [
        {name: f"_cell_{i}_{j}" for j, name in enumerate(row)}
        for i, row in enumerate(rows)
    ]
    aggregates = {
        aliases[name]: expr
        for aliases, row in zip(row_aliases, rows)
        for name, expr in row.items()
    }
    if not aggregates:
        raise ValueError("at least one column is required")
    return explode_rows(
        df.groupBy(*quote_identifiers(by)).agg(*named_exprs(**aggregates)),
        row_aliases,
        by,
    )


def pivot_wide(
    df: DataFrame,
    index_column: str,
    pivot_column: str,
    value_column: str,
    pivot_values: Sequence[str],
) -> DataFrame:
    """Pivot to one row per non-null `index_column` value, with a column for each of `pivot_values`.

    A field with duplicate entries is set to null and listed in the `repeated_fields` array.
    """
    conditions = [
        f"{quote_identifier(pivot_column)} = {text_literal(name)}"
        for name in pivot_values
    ]
    pivot_exprs = {
        name: f"if(count_if({condition}) = 1, max(if({condition}, {quote_identifier(value_column)}, NULL)), NULL)"
        for name, condition in zip(pivot_values, conditions)
    }
    duplicate_fields = ", ".join(
        f"if(count_if({condition}) > 1, {text_literal(name)}, NULL)"
        for name, condition in zip(pivot_values, conditions)
    )
    return (
        df.filter(
            f"{quote_identifier(index_column)} IS NOT NULL AND ({' OR '.join(conditions)})"
        )
        .groupBy(quote_identifier(index_column))
        .agg(
            *named_exprs(
                **pivot_exprs,
                repeated_fields=f"array_compact(array({duplicate_fields}))",
            )
        )
    )
