"""Exact quantiles for groups of any size, without sorting or collecting their values.

Spark's exact `percentile` holds all distinct values of a group in one task's memory. Instead, a first
pass builds a log-scale histogram to locate the narrow range that contains each target rank. Later
passes refine only those ranges, until each is small enough to count by distinct value. This takes
two scans for most data and three or four for trillions of rows, and only histograms are ever
shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    with_exprs,
    named_exprs,
    number_literal,
    over,
    quote_identifiers,
)
from gapsmith.functions.formulas import sum_squared_deviations, stable_mean
from gapsmith.scaling.settings import get_max_group_rows
from gapsmith.scaling.skew import lookup, totals_by_window
from gapsmith.scaling.workspace import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Monotonic in the value, with buckets about 0.8% wide. The offset relies on |ln(x)| < 750 for any positive finite double.
_MAGNITUDE_BUCKET_EXPR = (
    "if(value = 0, 0L, bigint(signum(value)) * floor((ln(abs(value)) + 750) * 128))"
)
_SUBDIVISIONS = 4096
_MAX_FILTER_RANGES = 64
_BUCKET_AGGREGATES = {
    "_size": "count(value)",
    "_low": "min(value)",
    "_high": "max(value)",
}


def summarize_values(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    extra_aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute summary statistics of the double column `value`, grouped by `keys`. Values must be finite or null.

    Returns `n`, `mean`, the sample `variance` and `std`, `std_pop`, `min_value`, each of `quantiles`
    and `max_value`. Quantile p is the value at zero-based position p*(n-1), with linear interpolation.
    `extra_aggregates` are additional counts or sums to compute during the first pass.
    """
    if not quantiles or not all(0 <= p <= 1 for p in quantiles.values()):
        raise ValueError("give at least one quantile, each between 0 and 1")
    extra_aggregates = extra_aggregates or {}
    positions = [f"({number_literal(p)} * (n - 1))" for p in quantiles.values()]
    passthrough_columns = [
        *keys,
        "n",
        "mean",
        "_squares",
        "min_value",
        "max_value",
        *extra_aggregates,
    ]

    rank_exprs = ", ".join(f"floor{position}, ceil{position}" for position in positions)
    target_ranks_df = _build_histogram(df, keys, extra_aggregates).selectExpr(
        "*", f"posexplode(array({rank_exprs})) AS (_slot, _rank)"
    )
    ranges_df = _select_rank_buckets(target_ranks_df, passthrough_columns)
    max_rows = get_max_group_rows(df.sparkSession)
    is_last_pass = False
    while not is_last_pass:
        ranges_df = materialize(ranges_df)
        is_last_pass = ranges_df.filter(
            f"_low < _high AND _size > {max_rows}"
        ).isEmpty()
        ranges_df = _narrow(df, ranges_df, keys, passthrough_columns, max_rows)

    quantile_exprs = {}
    for index, (name, position) in enumerate(zip(quantiles, positions)):
        lower, upper = (
            f"max(if(_slot = {slot}, _low, NULL))"
            for slot in (2 * index, 2 * index + 1)
        )
        quantile_exprs[name] = (
            f"{lower} + ({position} - floor{position}) * ({upper} - {lower})"
        )
    summary_df = ranges_df.groupBy(*quote_identifiers(passthrough_columns)).agg(
        *named_exprs(**quantile_exprs)
    )
    dispersion_exprs = named_exprs(
        variance="try_divide(_squares, n - 1)",
        std="sqrt(try_divide(_squares, n - 1))",
        std_pop="sqrt(try_divide(_squares, n))",
    )
    return summary_df.select(
        *quote_identifiers(keys),
        "n",
        "mean",
        *dispersion_exprs,
        *quote_identifiers(["min_value", *quantiles, "max_value", *extra_aggregates]),
    )


def _build_histogram(
    df: DataFrame, keys: Sequence[str], extra_aggregates: Mapping[str, str]
) -> DataFrame:
    """Build a log-scale histogram per group, with the group-level moments attached to every bucket."""
    buckets_df = df.groupBy(
        *quote_identifiers(keys), *named_exprs(_magnitude=_MAGNITUDE_BUCKET_EXPR)
    ).agg(
        *named_exprs(
            **_BUCKET_AGGREGATES,
            _mean=stable_mean("value"),
            _squares=sum_squared_deviations("value"),
            **extra_aggregates,
        )
    )
    buckets_df = totals_by_window(
        buckets_df,
        keys,
        n="sum(_size)",
        _total="sum(_size * _mean)",
        min_value="min(_low)",
        max_value="max(_high)",
        **{
            name: f"sum({quoted})"
            for name, quoted in zip(
                extra_aggregates, quote_identifiers(extra_aggregates)
            )
        },
    )
    buckets_df = with_exprs(
        buckets_df, mean="if(min_value = max_value, min_value, try_divide(_total, n))"
    )
    return with_exprs(
        buckets_df,
        _squares=f"sum(_squares + _size * (_mean - mean) * (_mean - mean)) {over(keys)}",
        _before=f"sum(_size) {over(keys, '_magnitude')} - _size",
    )


def _select_rank_buckets(
    buckets_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Keep the bucket containing each target rank, and make the rank relative to the start of that bucket."""
    matching_df = buckets_df.filter(
        "n = 0 OR (_rank >= _before AND _rank < _before + _size)"
    )
    return matching_df.selectExpr(
        *quote_identifiers(passthrough_columns),
        "_slot",
        "_magnitude",
        "_rank - _before AS _rank",
        *_BUCKET_AGGREGATES,
    )


def _narrow(
    df: DataFrame,
    ranges_df: DataFrame,
    keys: Sequence[str],
    passthrough_columns: Sequence[str],
    max_rows: int,
) -> DataFrame:
    """Narrow each range that still has multiple distinct values. Ranges of at most `max_rows` rows resolve to one value."""
    unresolved_df = ranges_df.filter("_low < _high")
    values_df = _prefilter_by_ranges(df, unresolved_df).select(
        *quote_identifiers(keys),
        "value",
        *named_exprs(_magnitude=_MAGNITUDE_BUCKET_EXPR),
    )
    joined_df = lookup(values_df, unresolved_df, [*keys, "_magnitude"], "inner")
    bucket_expr = f"if(_size <= {max_rows}, value, floor((value - _low) / (_high - _low) * {_SUBDIVISIONS}))"
    buckets_df = (
        joined_df.filter("value BETWEEN _low AND _high")
        .groupBy(
            *quote_identifiers(passthrough_columns),
            "_slot",
            "_magnitude",
            "_rank",
            *named_exprs(_bucket=bucket_expr),
        )
        .agg(*named_exprs(**_BUCKET_AGGREGATES))
    )
    buckets_df = with_exprs(
        buckets_df, _before=f"sum(_size) {over([*keys, '_slot'], '_bucket')} - _size"
    )
    return _select_rank_buckets(buckets_df, passthrough_columns).unionByName(
        ranges_df.filter("_low <=> _high")
    )


def _prefilter_by_ranges(df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Filter on the range bounds when there are few ranges, which drops most rows before the join."""
    bounds = ranges_df.select("_low", "_high").take(_MAX_FILTER_RANGES + 1)
    if len(bounds) > _MAX_FILTER_RANGES:
        return df
    predicates = (
        f"value BETWEEN {number_literal(low)} AND {number_literal(high)}"
        for low, high in sorted(set(bounds))
    )
    return df.filter(" OR ".join(predicates) or "false")
