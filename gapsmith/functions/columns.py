"""Helpers for quoting column names and building Spark SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, map_from_arrays

ROW_ID = "row_id"
"""Unique, non-null column in every table that records source order; lower values come first."""

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL expressions and API calls, so that dots and spaces are safe."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def text_literal(text: str) -> str:
    """Return `text` as a SQL string literal, also escaped against Spark's `${variable}` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def number_literal(value: float | None) -> str:
    """Return `value` as a full-precision SQL double literal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array as a single expression, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def map_literal(entries: Mapping[str, Any], value_type: str) -> Column:
    """Build a constant map with string keys."""
    return map_from_arrays(
        array_literal(list(entries), "string"),
        array_literal(list(entries.values()), value_type),
    )


def named_exprs(**exprs: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword."""
    return [
        F.expr(f"{expr} AS {quote_identifier(name)}") for name, expr in exprs.items()
    ]


def with_exprs(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace one column of `df` per SQL expression."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def over(keys: Sequence[str], order_by: str | None = None) -> str:
    """Build a SQL window clause partitioned by `keys`. Use only when the partitions are known to be small."""
    order_clause = f" ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(quote_identifiers(keys))}{order_clause})"
