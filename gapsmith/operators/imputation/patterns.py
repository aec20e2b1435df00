"""Missingness patterns encoded as bitmasks: bit i is set when column i is not null."""

from __future__ import annotations

from collections.abc import Sequence

from gapsmith.functions.columns import quote_identifier, text_literal

MAX_COLUMNS = 10
"""Column limit for methods that keep summary statistics per pattern, since p columns can form 2^p patterns."""


def missing_pattern_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression for a row's missingness bitmask."""
    if not 1 <= len(columns) <= MAX_COLUMNS:
        raise ValueError(f"give between 1 and {MAX_COLUMNS} columns")
    return (
        "("
        + " + ".join(
            f"if({quote_identifier(name)} IS NULL, 0, {1 << bit})"
            for bit, name in enumerate(columns)
        )
        + ")"
    )


def should_impute_exprs(columns: Sequence[str], asked: str | None) -> list[str]:
    """Return a SQL predicate per column: true if it is null and, when `asked` is given, listed in that array column."""
    requested_exprs = (
        (
            f"nvl(array_contains({quote_identifier(asked)}, {text_literal(c)}), false)"
            if asked
            else "true"
        )
        for c in columns
    )
    return [
        f"({quote_identifier(name)} IS NULL AND {is_requested})"
        for name, is_requested in zip(columns, requested_exprs)
    ]
