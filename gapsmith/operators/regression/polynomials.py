"""Polynomial regression for every degree up to a maximum, with exact leave-one-out errors.

Rows are first aggregated to one weighted row per distinct predictor value, which is sufficient for least
squares and is the only pass over the input. The aggregated rows are then projected, one degree at a time,
onto polynomials that are orthogonal over the data (Forsythe 1957). No normal equations are formed, so the
fit is numerically stable for large predictor values, and the leverage is a cumulative sum. A fit on
k distinct values uses at most degree k-1.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    with_exprs,
    named_exprs,
    over,
    quote_identifiers,
    text_literal,
)
from gapsmith.functions.formulas import (
    less_than_with_tolerance,
    percent,
    sum_squared_deviations,
    stable_mean,
)
from gapsmith.operators.regression.points import (
    MIN_TRAINING_ROWS,
    HIGH_LEVERAGE_THRESHOLD,
    Pair,
    fit_keys,
    model_keys,
    model_name,
    with_pair_names,
    training_points,
)
from gapsmith.operators.relational import explode_rows
from gapsmith.scaling.skew import (
    AddAggregates,
    null_safe_join,
    lookup,
    compute_per_group,
)
from gapsmith.scaling.workspace import materialize

# A sum of squared errors below this fraction of the total is treated as rounding error in a perfect fit.
_PERFECT_FIT_TOLERANCE = 1e-22


def fit_polynomial(
    df: DataFrame, pairs: Sequence[Pair], degree: int = 2, by: Sequence[str] = ()
) -> DataFrame:
    """Fit one model per group, pair and degree from 0 to `degree`.

    Each output row has `n`, `r2`, `adj_r2`, `rmse`, the range of x, and the model's `coefficients`
    in ascending powers of (x - `centre`) / `scale`.
    """
    keys = fit_keys(by)
    return with_pair_names(
        _unpivot_degrees(
            _aggregate_squared_errors(_aggregate_by_x(df, pairs, by), keys, degree),
            keys,
            degree,
        ),
        pairs,
    )


def evaluate_fit(
    df: DataFrame,
    pairs: Sequence[Pair],
    degree: int = 2,
    by: Sequence[str] = (),
    min_rows: int = 1,
) -> DataFrame:
    """Fit as in `fit_polynomial`, adding each model's `loocv_rmse` and the mean-only model's as `baseline_rmse`."""
    keys = fit_keys(by)
    weighted_points = _aggregate_by_x(df, pairs, by)
    scores = materialize(
        _aggregate_squared_errors(weighted_points, keys, degree).filter(
            f"n >= {min_rows}"
        )
    )
    high_leverage_points = scores.selectExpr(
        *quote_identifiers(keys), "explode(_pivots) AS _left_out"
    )
    if not high_leverage_points.isEmpty():
        scores = null_safe_join(
            scores,
            _compute_high_leverage_errors(
                weighted_points, high_leverage_points, keys, degree
            ),
            keys,
            "left",
        )
        scores = with_exprs(
            scores,
            **{
                f"_press{k}": f"_press{k} + coalesce(_pivot_press{k}, 0D)"
                for k in range(degree + 1)
            },
        )
    return with_pair_names(
        _unpivot_degrees(scores, keys, degree, validated=True), pairs
    )


def loocv_rmse(
    df: DataFrame, pairs: Sequence[Pair], degree: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the leave-one-out cross-validation RMSE for a polynomial of the given `degree`."""
    scores = evaluate_fit(df, pairs, degree, by).filter(f"degree = {degree}")
    return scores.select(*quote_identifiers(model_keys(by)), "n", "loocv_rmse")


def compare_models(
    df: DataFrame, pairs: Sequence[Pair], degree: int = 2, by: Sequence[str] = ()
) -> DataFrame:
    """Run `evaluate_fit` and add `gain_pct` over the mean-only baseline, `beats_baseline` and `preferred`.

    The preferred model is the non-baseline model with the lowest leave-one-out error; ties go to the lower degree.
    """
    window = over(model_keys(by))
    models = with_exprs(
        evaluate_fit(df, pairs, degree, by, MIN_TRAINING_ROWS),
        gain_pct=percent("baseline_rmse - loocv_rmse", "baseline_rmse"),
        beats_baseline=less_than_with_tolerance("loocv_rmse", "baseline_rmse"),
        _contender=f"degree > 0 AND NOT {less_than_with_tolerance(f'min(if(degree > 0, loocv_rmse, NULL)) {window}', 'loocv_rmse')}",
    )
    return with_exprs(
        models, preferred=f"degree <=> min(if(_contender, degree, NULL)) {window}"
    ).drop("_contender")


def with_unscaled_coefficients(models: DataFrame, degree: int = 2) -> DataFrame:
    """Add coefficients `b0` to `b<degree>` in the predictor's original units. Use them for reporting, not scoring."""

    def unscaled_coefficient_expr(power: int) -> str:
        terms = (
            f"coalesce(get(coefficients, {k}), 0D) * {comb(k, power)} * pow(-centre / scale, {k - power})"
            for k in range(power, degree + 1)
        )
        return f"({' + '.join(terms)}) * pow(scale, {-power})"

    return with_exprs(
        models,
        **{
            f"b{power}": unscaled_coefficient_expr(power) for power in range(degree + 1)
        },
    )


def _aggregate_by_x(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str]
) -> DataFrame:
    """Compute the row count `_w`, target mean `_y` and sum of squared deviations `_scatter` per fit and distinct x."""
    grouped = training_points(df, pairs, by).groupBy(
        *quote_identifiers(fit_keys(by)), "x"
    )
    return materialize(
        grouped.agg(
            *named_exprs(
                _w="count(*)", _y=stable_mean("y"), _scatter=sum_squared_deviations("y")
            )
        )
    )


def _project_on_orthogonal_basis(
    weighted_points: DataFrame, keys: Sequence[str], degree: int
) -> DataFrame:
    """Add each point's residual `_e<k>` and leverage `_h<k>` for the fit of each degree k.

    `_p<k>` is the k-th orthogonal polynomial in the scaled predictor `_t`, and `_c<k>` is its coefficient.
    The polynomials follow the recurrence p(k+1) = (t - a(k)) p(k) - b(k) p(k-1).
    Zero-weight points are predicted but excluded from the fit.
    """

    def project(df: DataFrame, add_aggregates: AddAggregates) -> DataFrame:
        df = add_aggregates(
            df,
            keys,
            n="sum(_w)",
            _distinct="count(if(_w > 0, x, NULL))",
            _x_sum="sum(_w * x)",
            x_min="min(if(_w > 0, x, NULL))",
            x_max="max(if(_w > 0, x, NULL))",
            _y_origin="min(if(_w > 0, _y, NULL))",
        )
        df = with_exprs(
            df, centre="_x_sum / n", scale="if(x_min < x_max, x_max - x_min, 1D)"
        )
        df = with_exprs(df, _t="(x - centre) / scale", _p0="1D")
        for k in range(degree + 1):
            df = _add_term(df, keys, k, add_aggregates)
        return df

    return compute_per_group(weighted_points, keys, project)


def _add_term(
    df: DataFrame, keys: Sequence[str], k: int, add_aggregates: AddAggregates
) -> DataFrame:
    """Project the previous degree's residuals onto the basis polynomial of degree `k`, and derive the next one."""
    p = f"_p{k}"
    if k == 0:
        residual = "(_y - _y_origin)"
        leverage = "0D"
        prev_p = "0D"
        prev_norm = "0D"
    else:
        residual = f"_e{k - 1}"
        leverage = f"_h{k - 1}"
        prev_p = f"_p{k - 1}"
        prev_norm = f"_norm{k - 1}"
    sum_exprs = {
        f"_norm{k}": f"sum(_w * {p} * {p})",
        f"_dot{k}": f"sum(_w * {p} * {residual})",
        f"_tilt{k}": f"sum(_w * {p} * {p} * _t)",
    }
    inverse_norm = f"if(_distinct > {k} AND _norm{k} > 0, 1D / _norm{k}, 0D)"
    a = f"(_tilt{k} * {inverse_norm})"
    b = f"coalesce(try_divide(_norm{k}, {prev_norm}), 0D)"
    c = f"(_dot{k} * {inverse_norm})"
    new_columns = {
        f"_a{k}": a,
        f"_b{k}": b,
        f"_c{k}": c,
        f"_e{k}": f"{residual} - {c} * {p}",
        f"_h{k}": f"{leverage} + {p} * {p} * {inverse_norm}",
        f"_p{k + 1}": f"(_t - {a}) * {p} - {b} * {prev_p}",
    }
    return with_exprs(add_aggregates(df, keys, **sum_exprs), **new_columns)


def _aggregate_squared_errors(
    weighted_points: DataFrame, keys: Sequence[str], degree: int
) -> DataFrame:
    """Return one row per fit with the sums of squared errors for every degree.

    The leave-one-out sums `_press<k>` exclude the high-leverage points listed in `_pivots`. Leverages sum
    to the number of coefficients, so a fit has at most degree + 1 such points.
    """
    is_high_leverage = f"_h{degree} > {HIGH_LEVERAGE_THRESHOLD}"
    constant_columns = ["n", "centre", "scale", "x_min", "x_max", "_y_origin"]
    sum_exprs = {}
    for k in range(degree + 1):
        constant_columns += [f"_a{k}", f"_b{k}", f"_c{k}"]
        squared_errors = f"(_scatter + _w * _e{k} * _e{k})"
        sum_exprs[f"_sse{k}"] = f"sum({squared_errors})"
        sum_exprs[f"_press{k}"] = (
            f"sum(if({is_high_leverage}, 0D, {squared_errors} / pow(1 - _h{k}, 2)))"
        )
    constant_exprs = {name: f"max({name})" for name in constant_columns}
    high_leverage_values = f"collect_list(if({is_high_leverage} AND n > 1, x, NULL))"
    return (
        _project_on_orthogonal_basis(weighted_points, keys, degree)
        .groupBy(*quote_identifiers(keys))
        .agg(*named_exprs(**constant_exprs, **sum_exprs, _pivots=high_leverage_values))
    )


def _compute_high_leverage_errors(
    weighted_points: DataFrame,
    high_leverage_points: DataFrame,
    keys: Sequence[str],
    degree: int,
) -> DataFrame:
    """Refit with each high-leverage row held out, and sum the squared prediction errors for those rows."""
    refit_points = with_exprs(
        lookup(weighted_points, high_leverage_points, keys, "inner"),
        _w="if(x = _left_out, 0L, _w)",
    )
    held_out_points = _project_on_orthogonal_basis(
        refit_points, [*keys, "_left_out"], degree
    ).filter("x = _left_out")
    return held_out_points.groupBy(*quote_identifiers(keys)).agg(
        *named_exprs(
            **{f"_pivot_press{k}": f"sum(_e{k} * _e{k})" for k in range(degree + 1)}
        )
    )


def _coefficient_formulas(degree: int) -> list[list[str]]:
    """Build SQL expressions for each degree's coefficients, in ascending powers of the scaled predictor."""
    coefficients, basis, prev_basis = ["_y_origin"], ["1D"], []
    coefficients_by_degree = []
    for k in range(degree + 1):
        coefficients = [
            f"{acc} + _c{k} * {term}" for acc, term in zip([*coefficients, "0D"], basis)
        ]
        coefficients_by_degree.append(coefficients)
        terms = zip(["0D", *basis], [*basis, "0D"], [*prev_basis, "0D", "0D"])
        basis, prev_basis = [
            f"({shifted} - _a{k} * {current} - _b{k} * {prev})"
            for shifted, current, prev in terms
        ], basis
    return coefficients_by_degree


def _unpivot_degrees(
    scores: DataFrame, keys: Sequence[str], degree: int, validated: bool = False
) -> DataFrame:
    def rmse_expr(sse: str) -> str:
        return f"if({sse} > {_PERFECT_FIT_TOLERANCE} * _sse0, sqrt({sse} / n), 0D)"

    rows = []
    for k, coefficients in enumerate(_coefficient_formulas(degree)):
        unexplained_fraction = f"try_divide(least(_sse0, {', '.join(f'_sse{j}' for j in range(k + 1))}), _sse0)"
        row = {
            "degree": str(k),
            "model": text_literal(model_name(k)),
            "coefficients": f"array({', '.join(coefficients)})",
            "r2": f"1 - {unexplained_fraction}" if k else "0D",
            "adj_r2": (
                f"if(n > {k + 1}, 1 - {unexplained_fraction} * (n - 1) / (n - {k + 1}), NULL)"
                if k
                else "double(NULL)"
            ),
            "rmse": rmse_expr(f"_sse{k}"),
        }
        if validated:
            row["loocv_rmse"] = f"if(n > 1, {rmse_expr(f'_press{k}')}, NULL)"
            row["baseline_rmse"] = f"if(n > 1, {rmse_expr('_press0')}, NULL)"
        rows.append(row)
    return explode_rows(scores, rows, [*keys, "n", "centre", "scale", "x_min", "x_max"])
