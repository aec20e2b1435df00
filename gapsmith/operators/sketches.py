"""Sketch-based profiling for tables that are too expensive to profile exactly. Only small summaries are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gapsmith.functions.columns import (
    with_exprs,
    named_exprs,
    number_literal,
    over,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from gapsmith.operators.quantiles import QUARTILES
from gapsmith.operators.relational import (
    aggregate_long,
    data_columns,
    filter_rows,
    melt,
)

_BUCKETS_PER_FREQUENT_VALUE = 100


def approx_distinct(
    df: DataFrame, columns: Sequence[str] | None = None, precision_bits: int = 15
) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog; 15 bits give an error of about 0.5%."""
    rows = []
    for name in data_columns(df, columns):
        # Hash the values first, because the sketch ignores empty strings and supports only a few types.
        sketch = f"hll_sketch_agg(if({quote_identifier(name)} IS NULL, NULL, xxhash64({quote_identifier(name)})), {precision_bits})"
        rows.append(
            {
                "column_name": text_literal(name),
                "n_present": f"count({quote_identifier(name)})",
                "approx_distinct": f"least(count({quote_identifier(name)}), hll_sketch_estimate({sketch}))",
            }
        )
    return aggregate_long(df, rows)


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), accuracy: int = 4000
) -> DataFrame:
    """Compute approximate quartiles along with the exact count, minimum and maximum.

    Each quartile is an observed value with a rank error of at most n/`accuracy`.
    """
    probabilities = ", ".join(map(number_literal, QUARTILES.values()))
    rows = [
        {
            "column_name": text_literal(name),
            "n": f"count({quote_identifier(name)})",
            "min_value": f"double(min({quote_identifier(name)}))",
            "_quartiles": f"percentile_approx(double({quote_identifier(name)}), array({probabilities}), {accuracy})",
            "max_value": f"double(max({quote_identifier(name)}))",
        }
        for name in columns
    ]
    quartiles = named_exprs(
        **{name: f"_quartiles[{index}]" for index, name in enumerate(QUARTILES)}
    )
    summary = aggregate_long(filter_rows(df, present=by), rows, by).filter("n > 0")
    return summary.select(
        *quote_identifiers(by), "column_name", "n", "min_value", *quartiles, "max_value"
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str] | None = None, share: float = 0.01
) -> DataFrame:
    """Return each column's values with a relative frequency of at least `share`, as strings with their `n_rows`.

    The first pass counts values in a fixed number of hash buckets. A frequent value must fall in a frequent
    bucket, and a column has at most 1/`share` of those, so the second pass counts only about 1%
    of the distinct values. There are no false negatives and the counts are exact.
    """
    if not 1e-4 <= share <= 1:
        raise ValueError("share must lie between 0.0001 and 1")
    long_df = melt(df, data_columns(df, columns), as_type="string")
    bucket_expr = f"if(value IS NULL, NULL, pmod(xxhash64(value), {int(_BUCKETS_PER_FREQUENT_VALUE / share)}))"
    long_df = with_exprs(long_df, _bucket=bucket_expr)

    def is_frequent(count_column: str) -> str:
        return f"{count_column} / _table_rows >= {number_literal(share)}"

    buckets = long_df.groupBy("column_name", "_bucket").agg(
        *named_exprs(_cells="count(*)")
    )
    buckets = with_exprs(
        buckets, _table_rows=f"sum(_cells) {over(['column_name'])}"
    ).filter(is_frequent("_cells"))
    candidates = long_df.join(broadcast(buckets), ["column_name", "_bucket"])
    counts = candidates.groupBy("column_name", "value", "_table_rows").agg(
        *named_exprs(n_rows="count(*)")
    )
    return counts.filter(is_frequent("n_rows")).drop("_table_rows")
