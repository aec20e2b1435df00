"""Compute the data for box plots, histograms, pair plots and density curves. This module does no rendering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    number_literal,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from gapsmith.functions.formulas import equal_width_bin, linspace_value
from gapsmith.operators.quantiles import QUARTILES
from gapsmith.operators.relational import filter_rows, melt, explode_rows
from gapsmith.operators.statistics import describe_numeric, moments
from gapsmith.scaling.skew import AddAggregates, lookup, compute_per_group
from gapsmith.scaling.workspace import materialize

# Beyond this many bandwidths, the Gaussian kernel underflows to zero in double precision.
_KERNEL_CUTOFF = 39


class BoxPlot(NamedTuple):
    figures: DataFrame
    """Quartiles, whiskers and low/high outlier counts per group and column."""
    outliers: DataFrame
    """The `row_id`, `column_name` and `value` of each cell outside the fences."""


def box_stats(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    iqr_multiplier: float = 1.5,
) -> BoxPlot:
    """Compute box plot statistics and outliers, with fences `iqr_multiplier` * IQR beyond the quartiles."""
    keys = [*by, "column_name"]
    margin = f"{number_literal(iqr_multiplier)} * (q75 - q25)"
    fences = describe_numeric(df, columns, by).select(
        *quote_identifiers(keys),
        "n",
        *QUARTILES,
        *named_exprs(_low_fence=f"q25 - {margin}", _high_fence=f"q75 + {margin}"),
    )
    cells = lookup(
        melt(df, columns, [*by, ROW_ID]).filter("value IS NOT NULL"),
        materialize(fences),
        keys,
        "inner",
    )
    stats = cells.groupBy(*quote_identifiers(keys), "n", *QUARTILES).agg(
        *named_exprs(
            whisker_low="least(q25, min(if(value >= _low_fence, value, NULL)))",
            whisker_high="greatest(q75, max(if(value <= _high_fence, value, NULL)))",
            outliers_low="count_if(value < _low_fence)",
            outliers_high="count_if(value > _high_fence)",
        )
    )
    outliers = cells.filter("value < _low_fence OR value > _high_fence").select(
        ROW_ID, *quote_identifiers(keys), "value"
    )
    return BoxPlot(stats, outliers)


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 40) -> DataFrame:
    """Count each column's values in equal-width bins, including empty bins.

    The last bin includes the maximum. A constant column uses a range of width 1 centered on its value.
    """
    padding = "if(min_value = max_value, 0.5D, 0D)"
    bounds = named_exprs(_low=f"min_value - {padding}", _high=f"max_value + {padding}")
    ranges = materialize(
        moments(df, columns).filter("n > 0").select("column_name", *bounds)
    )
    # Safe to broadcast: `ranges` has one row per column.
    binned = (
        melt(df, columns)
        .filter("value IS NOT NULL")
        .join(broadcast(ranges), "column_name")
    )
    binned = with_exprs(binned, bin_no=equal_width_bin("value", "_low", "_high", bins))
    all_bins = ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
    counts = (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("column_name", "bin_no", "_low", "_high")
        .agg(*named_exprs(n_values="count(value)"))
    )
    edges = named_exprs(
        bin_low=f"_low + bin_no * (_high - _low) / {bins}",
        bin_high=f"_low + (bin_no + 1) * (_high - _low) / {bins}",
    )
    return counts.select("column_name", "bin_no", *edges, "n_values")


def pair_grid(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram for each pair of columns, using the same bin edges for all groups."""
    rows = materialize(
        filter_rows(df, present=by).select(*quote_identifiers([*by, *columns]))
    )
    ranges = (
        moments(rows, columns).select("column_name", "min_value", "max_value").collect()
    )
    bin_exprs = {
        name: equal_width_bin(
            quote_identifier(name), number_literal(low), number_literal(high), bins
        )
        for name, low, high in ranges
    }
    pairs = [
        {
            "feature_x": text_literal(x),
            "feature_y": text_literal(y),
            "bin_x": quote_identifier(x),
            "bin_y": quote_identifier(y),
        }
        for x, y in combinations(columns, 2)
    ]
    return (
        explode_rows(with_exprs(rows, **bin_exprs), pairs, by)
        .filter("bin_x IS NOT NULL AND bin_y IS NOT NULL")
        .groupBy("feature_x", "feature_y", *quote_identifiers(by), "bin_x", "bin_y")
        .agg(*named_exprs(n_rows="count(*)"))
    )


def class_density(
    df: DataFrame, columns: Sequence[str], label: str, points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per column and class, weighted by class proportion.

    The bandwidth follows Scott's rule, and the grid extends three bandwidths beyond the class's min and max.
    Classes with constant values are omitted. The result is exact: values are counted first, and each
    distinct value contributes to every grid point within the kernel cutoff.
    """
    keys = ["column_name", label]
    cells = melt(filter_rows(df, present=[label]), columns, [label]).filter(
        "value IS NOT NULL"
    )
    value_counts = materialize(
        cells.groupBy(*quote_identifiers(keys), "value").agg(
            *named_exprs(_weight="count(*)")
        )
    )

    def with_class_moments(rows: DataFrame, add_aggregates: AddAggregates) -> DataFrame:
        rows = add_aggregates(
            rows,
            keys,
            _n="sum(_weight)",
            _sum="sum(_weight * value)",
            _min="min(value)",
            _max="max(value)",
        )
        return add_aggregates(
            rows, keys, _squares="sum(_weight * pow(value - _sum / _n, 2))"
        )

    kernels = compute_per_group(value_counts, keys, with_class_moments)
    kernels = with_exprs(
        kernels.filter("_min < _max"),
        bandwidth="sqrt(try_divide(_squares, _n - 1)) * pow(_n, -0.2D)",
    )
    kernels = with_exprs(
        kernels, _low="_min - 3 * bandwidth", _high="_max + 3 * bandwidth"
    )

    def grid_position_expr(offset: int) -> str:
        return f"try_divide(value + {offset} * bandwidth - _low, _high - _low) * {points - 1}"

    # Expand the minimum value over the whole grid so that points beyond every kernel's cutoff still appear.
    first_point = f"int(greatest(floor({grid_position_expr(-_KERNEL_CUTOFF)}), 0))"
    last_point = f"if(value = _min, {points - 1}, int(least(ceil({grid_position_expr(_KERNEL_CUTOFF)}), {points - 1})))"
    kernel_points = kernels.selectExpr(
        "*", f"explode(sequence({first_point}, {last_point})) AS point_no"
    )
    kernel_sum = "sum(_weight * exp(-0.5D * pow((x - value) / bandwidth, 2)))"
    curves = (
        with_exprs(kernel_points, x=linspace_value("point_no", "_low", "_high", points))
        .groupBy(*quote_identifiers(keys), "point_no")
        .agg(*named_exprs(x="max(x)", bandwidth="max(bandwidth)", _mass=kernel_sum))
    )
    # Safe to broadcast: `column_sizes` has one row per column.
    column_sizes = value_counts.groupBy("column_name").agg(
        *named_exprs(_column_size="sum(_weight)")
    )
    density = "_mass / (bandwidth * sqrt(2 * pi()) * _column_size)"
    return curves.join(broadcast(column_sizes), "column_name").select(
        *quote_identifiers(keys),
        "point_no",
        "x",
        "bandwidth",
        *named_exprs(density=f"if({density} < 1e-12, 0D, {density})"),
    )
