"""Parse manually entered data into typed values. Unparseable values become null instead of failing the job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, unix_date, when

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    over,
    quote_identifier,
    quote_identifiers,
)
from gapsmith.functions.dates import parse_day_month_year
from gapsmith.functions.formulas import percent
from gapsmith.functions.numbers import NUMBER_WORDS, number_from_words, parse_number
from gapsmith.functions.text import replace_alias, normalize_code
from gapsmith.operators.duplicates import coalesce_records
from gapsmith.operators.profiling import MOST_FREQUENT_FIRST, value_frequencies
from gapsmith.operators.relational import data_columns, melt
from gapsmith.scaling.skew import lookup
from gapsmith.scaling.workspace import materialize


@dataclass(frozen=True)
class CleaningSpec:
    """The numeric, date and code columns to clean, with an alias mapping for each code column."""

    numbers: Sequence[str] = ()
    dates: Sequence[str] = ()
    codes: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


def _text(name: str) -> Column:
    return expr(f"string({quote_identifier(name)})")


def parse_number_words(
    df: DataFrame, columns: Sequence[str], vocabulary: Mapping[str, int] = NUMBER_WORDS
) -> DataFrame:
    """Return one row per cell containing a spelled-out number, with its `raw_text` and `parsed` value."""
    cells = melt(df, columns, [ROW_ID], "string").filter(col("value").rlike(r"\p{L}"))
    # Wrap in a generator so the value is evaluated once; a plain column would be re-evaluated in the filter.
    parsed = explode(array(number_from_words(col("value"), vocabulary))).alias("parsed")
    return cells.select(
        ROW_ID, "column_name", *named_exprs(raw_text="value"), parsed
    ).filter("parsed IS NOT NULL")


def clean_numbers(
    df: DataFrame, columns: Sequence[str], vocabulary: Mapping[str, int] = NUMBER_WORDS
) -> DataFrame:
    """Parse `columns` as finite doubles, accepting digits or number words."""
    return df.withColumns(
        {name: parse_number(_text(name), vocabulary) for name in columns}
    )


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse day/month/year strings in `columns` as dates."""
    return df.withColumns({name: parse_day_month_year(_text(name)) for name in columns})


def standardize_codes(
    df: DataFrame, aliases: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Normalize each code column in `aliases`, then apply its alias mapping, which should be small and pre-normalized."""
    normalized = df.withColumns({name: normalize_code(_text(name)) for name in aliases})
    return normalized.withColumns(
        {
            name: replace_alias(quote_identifier(name), mapping)
            for name, mapping in aliases.items()
        }
    )


def standardize_codes_from_table(
    df: DataFrame, column: str, aliases: DataFrame, alias_column: str, code_column: str
) -> DataFrame:
    """Normalize a code column and map it through a manually maintained alias table. `listed` flags matched rows.

    Aliases are not resolved transitively. The table is normalized too, and rows with a null alias or code are
    ignored. If an alias maps to multiple codes, the smallest is used.
    """
    valid_aliases = aliases.select(
        normalize_code(quote_identifier(alias_column)).alias(column),
        normalize_code(quote_identifier(code_column)).alias("_code"),
    )
    valid_aliases = valid_aliases.filter(
        f"{quote_identifier(column)} IS NOT NULL AND _code IS NOT NULL"
    )
    lookup_table = materialize(
        valid_aliases.groupBy(quote_identifier(column)).agg(
            *named_exprs(_code="min(_code)")
        )
    )
    joined = lookup(
        df.withColumn(column, normalize_code(_text(column))), lookup_table, [column]
    )
    return with_exprs(
        joined,
        **{column: f"coalesce(_code, {quote_identifier(column)})"},
        listed="_code IS NOT NULL",
    ).drop("_code")


def clean_cells(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Apply all parsers in `spec` to each row. Supports streaming DataFrames."""
    return standardize_codes(
        parse_dates(clean_numbers(df, spec.numbers), spec.dates), spec.codes
    )


def clean_table(
    df: DataFrame,
    spec: CleaningSpec,
    key: str,
    dedup_columns: Sequence[str] | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Drop exact duplicates on `dedup_columns`, clean the values, and merge records by key.

    Requires a single shuffle: the merge already collapses duplicates that have a key, and rows with a
    null key are grouped by their raw values. The `totals` aggregates include duplicate rows.
    """
    raw_record = f"if({quote_identifier(key)} IS NULL, struct({', '.join(quote_identifiers(data_columns(df, dedup_columns)))}), NULL)"
    return coalesce_records(
        clean_cells(with_exprs(df, _raw=raw_record), spec),
        key,
        keyless_by="_raw",
        totals=totals,
    )


def outcome(raw: str, cleaned: str) -> str:
    """Return a SQL expression that classifies a value as "missing" (null input), "parsed" or "rejected"."""
    return f"CASE WHEN {raw} IS NULL THEN 'missing' WHEN {cleaned} IS NULL THEN 'rejected' ELSE 'parsed' END"


def cleaning_outcomes(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Return the cell count, percentage and most frequent raw value per numeric or date column and parse outcome.

    Raw values are counted first, so each distinct value is parsed only once.
    """
    value = col("value")
    is_date = col("column_name").isin(*spec.dates)
    cleaned = when(is_date, unix_date(parse_day_month_year(value))).otherwise(
        parse_number(value)
    )
    value_counts = value_frequencies(df, [*spec.numbers, *spec.dates]).withColumn(
        "_cleaned", cleaned
    )
    outcomes = value_counts.groupBy(
        "column_name", *named_exprs(outcome=outcome("value", "_cleaned"))
    ).agg(
        *named_exprs(
            n_cells="sum(n_rows)",
            top_text=f"min_by(value, {MOST_FREQUENT_FIRST})",
            top_count="max(if(value IS NULL, NULL, n_rows))",
        )
    )
    cell_pct = named_exprs(
        cell_pct=percent("n_cells", f"sum(n_cells) {over(['column_name'])}")
    )
    return outcomes.select(
        "column_name", "outcome", "n_cells", *cell_pct, "top_text", "top_count"
    )
