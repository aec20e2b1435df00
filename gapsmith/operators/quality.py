"""Data quality checks to run on a cleaned table before modelling. Failures are reported as rows rather than raised."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    number_literal,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from gapsmith.functions.formulas import percent
from gapsmith.operators.relational import (
    aggregate_long,
    constant_rows,
    count_missing,
    data_columns,
    nullify_non_finite,
    explode_rows,
)


@dataclass(frozen=True)
class RangeRule:
    """Requires values of `column` to lie within inclusive bounds. Missing values are not violations."""

    name: str
    column: str
    at_least: float | None = None
    at_most: float | None = None

    @property
    def broken(self) -> str:
        """SQL predicate that is true when a row violates the rule."""
        bounds = {"<": self.at_least, ">": self.at_most}
        predicates = [
            f"{quote_identifier(self.column)} {operator} {number_literal(bound)}"
            for operator, bound in bounds.items()
            if bound is not None
        ]
        return f"({' OR '.join(predicates) or 'false'})"


def range_violations(
    df: DataFrame, rules: Sequence[RangeRule], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and violated rule, with the `rule_name` and `bad_value`.

    NaN and infinite values are treated as missing. Pass the table as read from storage to allow predicate pushdown.
    """
    row_exprs = [
        {
            "rule_name": text_literal(rule.name),
            "bad_value": f"if({rule.broken}, double({quote_identifier(rule.column)}), NULL)",
        }
        for rule in rules
    ]
    candidates_df = nullify_non_finite(
        df.filter(" OR ".join(rule.broken for rule in rules))
    )
    return explode_rows(candidates_df, row_exprs, [ROW_ID, *keep]).filter(
        "bad_value IS NOT NULL"
    )


def validate_ranges(df: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Return each rule's violation count and `passed` status, including rules with no violations."""
    return _with_check_status(aggregate_long(df, _build_range_checks(rules)))


def count_violations(
    violations_df: DataFrame, rules: Sequence[RangeRule], n_checked: int
) -> DataFrame:
    """Build the `validate_ranges` report from the `range_violations` output for a table of `n_checked` rows."""
    checks = [
        _build_check(
            rule.name,
            f"count_if(rule_name = {text_literal(rule.name)})",
            f"{n_checked}L",
        )
        for rule in rules
    ]
    return _with_check_status(aggregate_long(violations_df, checks))


def validate_table(df: DataFrame, rules: Sequence[RangeRule], key: str) -> DataFrame:
    """Run the `validate_ranges` checks plus "missing_cells", "duplicate_rows" and "duplicate_ids"."""
    columns = data_columns(df)
    missing_check = _build_check(
        "missing_cells", f"sum({count_missing(columns)})", f"{len(columns)} * count(*)"
    )
    cell_checks_df = aggregate_long(df, [*_build_range_checks(rules), missing_check])

    record_counts_df = df.groupBy(*quote_identifiers(columns)).agg(
        *named_exprs(_copies="count(*)")
    )
    key_counts_df = record_counts_df.groupBy(quote_identifier(key)).agg(
        *named_exprs(_rows="sum(_copies)", _records="count(*)")
    )
    duplicate_checks_df = aggregate_long(
        key_counts_df,
        [
            _build_check("duplicate_rows", "sum(_rows - _records)", "sum(_rows)"),
            _build_check(
                "duplicate_ids",
                f"sum(if({quote_identifier(key)} IS NULL, 0, _rows - 1))",
                "sum(_rows)",
            ),
        ],
    )
    return _with_check_status(cell_checks_df.unionByName(duplicate_checks_df))


def check_types(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Validate each column's data type against the expected type, such as "double". Missing columns fail."""
    actual_types = dict(df.dtypes)
    row_exprs = [
        {
            "column_name": text_literal(name),
            "expected_type": text_literal(expected_type),
            "data_type": text_literal(actual_types.get(name, "absent")),
            "passed": str(actual_types.get(name) == expected_type),
        }
        for name, expected_type in expected_types.items()
    ]
    return constant_rows(df.sparkSession, row_exprs)


def _build_check(
    name: str, violations_expr: str, n_checked_expr: str = "count(*)"
) -> dict[str, str]:
    return {
        "check_name": text_literal(name),
        "n_checked": f"coalesce({n_checked_expr}, 0L)",
        "violations": f"coalesce({violations_expr}, 0L)",
    }


def _build_range_checks(rules: Sequence[RangeRule]) -> list[dict[str, str]]:
    return [_build_check(rule.name, f"count_if({rule.broken})") for rule in rules]


def _with_check_status(checks_df: DataFrame) -> DataFrame:
    return with_exprs(
        checks_df,
        ok_pct=percent("n_checked - violations", "n_checked"),
        passed="violations = 0",
    )
