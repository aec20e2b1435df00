"""Simple linear regression. Fitting takes one aggregation, and row-level evaluation takes one more scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    over,
    quote_identifiers,
)
from gapsmith.functions.formulas import (
    less_than_with_tolerance,
    sum_squared_deviations,
    stable_mean,
)
from gapsmith.operators.regression.points import (
    MIN_TRAINING_ROWS,
    HIGH_LEVERAGE_THRESHOLD,
    Pair,
    fit_keys,
    model_keys,
    with_pair_names,
    training_points,
)
from gapsmith.scaling.numbering import top_n_per_group
from gapsmith.scaling.skew import null_safe_join, lookup
from gapsmith.scaling.workspace import materialize

# Errors that differ by less than this are treated as equal, to allow for floating-point rounding.
_ROUNDING_TOLERANCE_EXPR = "(1e-12 * (abs(y) + abs(y_mean)))"
_PIVOT_REFIT_COLUMNS = {
    "pivot_x": "pivot_x",
    **{f"rest_{name}": name for name in ("x_mean", "y_mean", "sxx", "slope")},
}


def fit_linear(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()
) -> DataFrame:
    """The least-squares line of each pair and group; a constant predictor gives slope 0 and the mean.

    Returns `n`, `intercept`, `slope`, the two means, the range of x, and the sums of squares `sxx`
    and `syy`. Being a single aggregate, it also works on a stream.
    """
    return with_pair_names(
        fit_points(training_points(df, pairs, by), fit_keys(by)), pairs
    )


def score_lines(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()
) -> DataFrame:
    """Return the `fit_linear` result with `r2` and `rmse`, derived from the same aggregation.

    Only near-perfect fits need a second scan to sum their residuals, as the closed-form error loses precision there.
    """
    keys = fit_keys(by)
    points = training_points(df, pairs, by)
    fits = materialize(
        with_exprs(fit_points(points, keys), _error="syy - slope * slope * sxx")
    )
    near_perfect_fits = fits.filter("_error < 1e-6 * syy")
    if not near_perfect_fits.isEmpty():
        grouped_points = lookup(points, near_perfect_fits, keys, "inner").groupBy(
            *quote_identifiers(keys)
        )
        sse_df = grouped_points.agg(
            *named_exprs(_summed="sum(pow(y - y_mean - slope * (x - x_mean), 2))")
        )
        fits = with_exprs(
            null_safe_join(fits, sse_df, keys, "left"),
            _error="coalesce(_summed, _error)",
        )
    scored = with_exprs(fits, r2="1 - try_divide(_error, syy)", rmse="sqrt(_error / n)")
    return with_pair_names(scored.drop("_error", "_summed"), pairs)


def fit_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Regress `y` on `x` within each group of `keys`."""
    fits = points.groupBy(*quote_identifiers(keys)).agg(
        *named_exprs(
            n="count(*)",
            x_mean=stable_mean("x"),
            y_mean=stable_mean("y"),
            x_min="min(x)",
            x_max="max(x)",
            sxx=sum_squared_deviations("x"),
            syy=sum_squared_deviations("y"),
            slope="if(min(x) < max(x) AND min(y) < max(y), coalesce(try_divide(covar_pop(x, y), var_pop(x)), 0D), 0D)",
        )
    )
    return with_exprs(fits, intercept="y_mean - slope * x_mean")


def _leverage_expr(x: str) -> str:
    return f"(1D / n + coalesce(try_divide(({x} - x_mean) * ({x} - x_mean), sxx), 0D))"


def join_points_to_fits(
    points: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Join each point to its fit and add its `leverage`, dropping fits with fewer than `min_rows` rows.

    Each fit has at most one high-leverage point, the one farthest from the mean of x. If it exists, `pivot_x`
    holds its x value and the `rest_` columns describe the line refitted without it.
    """
    fits = materialize(fit_points(points, keys).filter(f"n >= {min_rows}"))
    candidates = with_exprs(
        fits, pivot_x="if(x_max - x_mean > x_mean - x_min, x_max, x_min)"
    )
    high_leverage_fits = candidates.filter(
        f"n > 2 AND {_leverage_expr('pivot_x')} > {HIGH_LEVERAGE_THRESHOLD}"
    )
    if high_leverage_fits.isEmpty():
        fits = with_exprs(fits, **dict.fromkeys(_PIVOT_REFIT_COLUMNS, "double(NULL)"))
    else:
        remaining_points = lookup(
            points,
            high_leverage_fits.select(*quote_identifiers(keys), "pivot_x"),
            keys,
            "inner",
        ).filter("x != pivot_x")
        refits = fit_points(remaining_points, [*keys, "pivot_x"]).select(
            *quote_identifiers(keys), *named_exprs(**_PIVOT_REFIT_COLUMNS)
        )
        fits = materialize(null_safe_join(fits, refits, keys, "left"))
    return with_exprs(lookup(points, fits, keys, "inner"), leverage=_leverage_expr("x"))


def _predict_leave_one_out(
    points: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    fitted = with_exprs(
        join_points_to_fits(points, keys, min_rows),
        residual="y - y_mean - slope * (x - x_mean)",
        mean_only="y_mean - try_divide(y - y_mean, n - 1)",
    )
    prediction_expr = """CASE
        WHEN n <= 2 OR sxx = 0 OR (x = pivot_x AND rest_sxx = 0) THEN mean_only
        WHEN x = pivot_x THEN rest_y_mean + rest_slope * (x - rest_x_mean)
        ELSE y_mean + slope * (x - x_mean) - residual * leverage / (1 - leverage)
    END"""
    return with_exprs(
        with_exprs(fitted, predicted=prediction_expr),
        signed_error=f"if(abs(predicted - y) > {_ROUNDING_TOLERANCE_EXPR}, predicted - y, 0D)",
        model_wins=f"abs(predicted - y) + {_ROUNDING_TOLERANCE_EXPR} < abs(mean_only - y)",
    )


def leave_one_out(
    df: DataFrame,
    pairs: Sequence[Pair],
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the leave-one-out prediction for each training point (`x`, `y`).

    Returns the linear (`predicted`) and mean-only (`mean_only`) predictions, the linear model's `signed_error`,
    and whether its absolute error is strictly smaller than that of the mean (`model_wins`).
    """
    return with_pair_names(
        _predict_leave_one_out(
            training_points(df, pairs, [*by, *keep]), fit_keys(by), min_rows=2
        ),
        pairs,
    )


def evaluate_lines(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = (), min_rows: int = 1
) -> DataFrame:
    """Return each fit with its training metrics, leave-one-out error, and a comparison to the mean-only baseline."""
    points = _predict_leave_one_out(
        training_points(df, pairs, by), fit_keys(by), min_rows
    )
    scores = points.groupBy(*quote_identifiers(fit_keys(by))).agg(
        *named_exprs(
            n="count(*)",
            intercept="max(intercept)",
            slope="max(slope)",
            r2="1 - try_divide(sum(residual * residual), sum((y - y_mean) * (y - y_mean)))",
            rmse="sqrt(avg(residual * residual))",
            loocv_rmse="if(count(*) > 1, sqrt(avg(signed_error * signed_error)), NULL)",
            baseline_rmse="sqrt(avg((mean_only - y) * (mean_only - y)))",
            wins="count_if(model_wins)",
        )
    )
    return with_pair_names(
        with_exprs(
            scores,
            beats_baseline=less_than_with_tolerance("loocv_rmse", "baseline_rmse"),
        ),
        pairs,
    )


def loocv_baseline(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the leave-one-out RMSE of the mean-only baseline in a single pass."""
    baseline_exprs = named_exprs(baseline_rmse="try_divide(sqrt(syy * n), n - 1)")
    return fit_linear(df, pairs, by).select(
        *quote_identifiers(model_keys(by)), "n", *baseline_exprs
    )


def rank_predictors(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()
) -> DataFrame:
    """Rank each target's candidate predictors by the leave-one-out error of their linear fits."""
    scores = evaluate_lines(df, pairs, by, MIN_TRAINING_ROWS).drop(
        "intercept", "slope", "rmse", "wins"
    )
    # Compare errors to ten significant digits so that floating-point noise does not break ties.
    order_by = "double(format_string('%.9e', loocv_rmse)), predictor"
    return with_exprs(
        scores, predictor_rank=f"row_number() {over([*by, 'target'], order_by)}"
    )


def influential_rows(
    df: DataFrame, pairs: Sequence[Pair], top: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `top` rows per fit whose removal would change the slope most, ranked by `influence_rank`."""
    keys = fit_keys(by)
    points = _predict_leave_one_out(
        training_points(df, pairs, [*by, ROW_ID]), keys, MIN_TRAINING_ROWS
    )
    influence_exprs = named_exprs(
        slope_change="try_divide((x_mean - x) * signed_error, sxx)"
    )
    influence_df = points.filter("sxx > 0").select(
        *quote_identifiers(keys), ROW_ID, "x", "y", "leverage", *influence_exprs
    )
    return with_pair_names(
        top_n_per_group(
            influence_df,
            keys,
            f"abs(slope_change) DESC, {ROW_ID}",
            top,
            "influence_rank",
        ),
        pairs,
    )
