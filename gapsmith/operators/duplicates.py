"""Detect duplicate rows and keys, deduplicate rows, and merge records that describe the same entity.

Comparisons are exact and null-safe. "First" always means the lowest `row_id`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, NumericType, StructField

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from gapsmith.operators.relational import data_columns, explode_rows
from gapsmith.scaling.numbering import add_row_number_by_group
from gapsmith.scaling.skew import (
    route_by_group_size,
    totals_by_broadcast,
    totals_by_window,
    with_group_aggregates,
)
from gapsmith.scaling.workspace import materialize

_VALUE_COLUMN_TYPES = {
    "text_value": "string",
    "number_value": "double",
    "date_value": "date",
}


def mark_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add the `first_row_id` of each row's duplicate group, and flag later occurrences with `is_duplicate`."""
    marked = with_group_aggregates(
        df, data_columns(df, columns), first_row_id=f"min({ROW_ID})"
    )
    return with_exprs(marked, is_duplicate=f"{ROW_ID} != first_row_id")


def find_duplicate_groups(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return all duplicated rows, including first occurrences, with `n_copies` and `first_row_id`."""
    with_counts = with_group_aggregates(
        df,
        data_columns(df, columns),
        n_copies="count(*)",
        first_row_id=f"min({ROW_ID})",
    )
    return with_counts.filter("n_copies > 1")


def drop_duplicates(
    df: DataFrame, columns: Sequence[str] | None = None, count_as: str | None = None
) -> DataFrame:
    """Deduplicate on `columns`, keeping the first row. `count_as` names an optional column for the occurrence count."""
    columns = data_columns(df, columns)
    first_value_exprs = {
        name: f"min_by({quote_identifier(name)}, {ROW_ID})"
        for name in data_columns(df)
        if name not in columns
    }
    count_exprs = {count_as: "count(*)"} if count_as else {}
    deduplicated = df.groupBy(*quote_identifiers(columns)).agg(
        *named_exprs(row_id=f"min({ROW_ID})", **first_value_exprs, **count_exprs)
    )
    return deduplicated.select(*quote_identifiers([*df.columns, *count_exprs]))


def find_duplicate_keys(
    df: DataFrame, key: str, include_null: bool = False
) -> DataFrame:
    """Return rows with a non-unique key, adding the count (`n_records`) and row number (`record_no`) per key."""
    candidates = (
        df if include_null else df.filter(f"{quote_identifier(key)} IS NOT NULL")
    )
    return add_row_number_by_group(
        candidates, [key], [ROW_ID], "record_no", size_name="n_records"
    ).filter("n_records > 1")


def find_key_conflicts(
    df: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the conflicting column values among records that share a key.

    Each distinct value gets its own row, which avoids large arrays for keys with millions of values. The value is
    in `text_value`, `number_value` or `date_value`, depending on its type; `kept` flags the one a merge retains.
    """
    columns = [name for name in data_columns(df, columns) if name != key]
    group_keys = [key, "column_name"]
    aggregates = {"n_values": "count(*)", "_earliest": "min(first_row_id)"}

    def get_distinct_values(rows: DataFrame) -> DataFrame:
        cells = explode_rows(
            rows,
            [_typed_value_exprs(df.schema[name]) for name in columns],
            [key, ROW_ID],
        )
        non_null_cells = cells.filter(
            " OR ".join(
                f"{value_column} IS NOT NULL" for value_column in _VALUE_COLUMN_TYPES
            )
        )
        return non_null_cells.groupBy(
            *quote_identifiers(group_keys), *_VALUE_COLUMN_TYPES
        ).agg(*named_exprs(first_row_id=f"min({ROW_ID})"))

    def aggregate_regular_keys(rows: DataFrame) -> DataFrame:
        # All three steps reuse one shuffle by key, and keys with a single record are filtered out first.
        duplicates = totals_by_window(rows, [key], _records="count(*)").filter(
            "_records > 1"
        )
        return totals_by_window(
            get_distinct_values(duplicates), group_keys, **aggregates
        )

    def aggregate_skewed_keys(rows: DataFrame) -> DataFrame:
        return totals_by_broadcast(
            materialize(get_distinct_values(rows)), group_keys, **aggregates
        )

    values = route_by_group_size(
        df.filter(f"{quote_identifier(key)} IS NOT NULL"),
        [key],
        aggregate_regular_keys,
        aggregate_skewed_keys,
    )
    return values.filter("n_values > 1").selectExpr(
        *quote_identifiers(group_keys),
        "first_row_id",
        *_VALUE_COLUMN_TYPES,
        "n_values",
        "first_row_id = _earliest AS kept",
    )


def _typed_value_exprs(field: StructField) -> dict[str, str]:
    if isinstance(field.dataType, NumericType):
        target_column = "number_value"
    elif isinstance(field.dataType, DateType):
        target_column = "date_value"
    else:
        target_column = "text_value"
    value_exprs = {
        column: f"CAST({quote_identifier(field.name) if column == target_column else 'NULL'} AS {sql_type})"
        for column, sql_type in _VALUE_COLUMN_TYPES.items()
    }
    return {"column_name": text_literal(field.name), **value_exprs}


def coalesce_records(
    df: DataFrame,
    key: str,
    *,
    keyless_by: str = ROW_ID,
    conflicts_as: str | None = None,
    on_conflict: str = "first",
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge records by key, taking the first non-null value of each column and the lowest `row_id`.

    Rows with a null key are grouped by the `keyless_by` column, so by default they stay separate and do
    not cause skew. `conflicts_as` names an optional array column listing the columns with conflicting
    non-null values; with `on_conflict="error"`, any conflict fails the job. `totals` specifies additional
    aggregates per key. Supports streaming DataFrames.
    """
    if on_conflict not in ("first", "error"):
        raise ValueError("on_conflict must be 'first' or 'error'")
    totals = totals or {}
    columns = [name for name in data_columns(df) if name not in (key, keyless_by)]
    first_value_exprs = {
        name: f"min_by({quote_identifier(name)}, if({quote_identifier(name)} IS NULL, NULL, {ROW_ID}))"
        for name in columns
    }
    conflict_checks = ", ".join(
        f"if(min({quote_identifier(name)}) != max({quote_identifier(name)}), {text_literal(name)}, NULL)"
        for name in columns
    )
    conflict_exprs = (
        {"_conflicts": f"array_compact(array({conflict_checks}))"}
        if conflicts_as or on_conflict == "error"
        else {}
    )

    fallback_key = named_exprs(
        _keyless=f"if({quote_identifier(key)} IS NULL, {quote_identifier(keyless_by)}, NULL)"
    )
    merged = df.groupBy(quote_identifier(key), *fallback_key).agg(
        *named_exprs(
            row_id=f"min({ROW_ID})", **first_value_exprs, **conflict_exprs, **totals
        )
    )
    if on_conflict == "error":
        message = f"concat('records of ', string({quote_identifier(key)}), ' disagree about ', string(_conflicts))"
        merged = merged.filter(f"assert_true(size(_conflicts) = 0, {message}) IS NULL")
    output_columns = quote_identifiers(
        [*(name for name in df.columns if name in (ROW_ID, key, *columns)), *totals]
    )
    return merged.select(
        *output_columns,
        *(named_exprs(**{conflicts_as: "_conflicts"}) if conflicts_as else []),
    )


def upsert_records(
    existing: DataFrame,
    updates: DataFrame,
    key: str,
    keyless_by: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Upsert `updates` into `existing` without overwriting non-null values. Both must already be merged by key.

    Rows with a null key are matched on `keyless_by`, which keeps the upsert idempotent.
    `outcome` is "inserted", "updated" (an existing null was filled) or "kept".
    """
    fallback_key = f"if({quote_identifier(key)} IS NULL, to_json(struct({', '.join(quote_identifiers(keyless_by))})), '')"

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        row_struct = f"struct({', '.join(quote_identifiers(existing.columns))})"
        return df.select(
            *named_exprs(
                **{
                    alias: row_struct,
                    f"{alias}_key": quote_identifier(key),
                    f"{alias}_keyless": fallback_key,
                }
            )
        )

    join_condition = expr(
        "_stored_key <=> _later_key AND _stored_keyless = _later_keyless"
    )
    joined = prepare_join_side(existing, "_stored").join(
        prepare_join_side(updates, "_later"), join_condition, "full"
    )
    quoted_columns = quote_identifiers(existing.columns)
    update_condition = " OR ".join(
        f"(_stored.{name} IS NULL AND _later.{name} IS NOT NULL)"
        for name in quoted_columns
    )
    return joined.selectExpr(
        *(
            f"coalesce(_stored.{name}, _later.{name}) AS {name}"
            for name in quoted_columns
        ),
        f"CASE WHEN _stored IS NULL THEN 'inserted' WHEN {update_condition} THEN 'updated' ELSE 'kept' END AS outcome",
    )
