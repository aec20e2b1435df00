"""Test regression fits and leave-one-out errors against brute-force refits."""

from __future__ import annotations

import numpy as np
import pytest

from gapsmith.operators.regression.categorical import fit_categorical
from gapsmith.operators.regression.lines import (
    evaluate_lines,
    fit_linear,
    influential_rows,
    leave_one_out,
    loocv_baseline,
    score_lines,
)
from gapsmith.operators.regression.models import ModelSet, predict, train_models
from gapsmith.operators.regression.polynomials import (
    compare_models,
    evaluate_fit,
    fit_polynomial,
    loocv_rmse,
    with_unscaled_coefficients,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    df_from_array,
    collect_by_key,
    table_with_row_ids,
)

PAIR = [("out come", "in.put")]
_rng = np.random.default_rng(0)
_PREDICTORS = {
    "spread": _rng.normal(40, 10, 40),
    "tied": _rng.integers(0, 5, 30),
    "one value": [33.3] * 5,
    "two values": [30, 30, 40, 40, 40],
    "lone second value": [30.1, 30.1, 30.1, 60.7],
    "lone middle value": [20, 20, 31, 40, 40],
    "three lone values": [20, 31, 47],
    "far outlier": [30, 31, 32, 30, 150],
    "large outlier": [*_rng.normal(40, 10, 25), -1e5],
    "large offset": 1e9 + _rng.integers(0, 50, 20),
    "two rows": [1, 2],
    None: [1, 2, 4, 8, 9],
}
GROUPS = {
    name: (np.array(x, float), _rng.normal(5e4, 1e4, len(x)))
    for name, x in _PREDICTORS.items()
}


@pytest.fixture
def grouped(spark):
    rows = [
        (name, *point)
        for name, (x, y) in GROUPS.items()
        for point in zip(x.tolist(), y.tolist())
    ]
    rows_with_nulls = [
        ("spread", None, 1.0),
        ("spread", 1.0, None),
        ("no rows", None, None),
    ]
    return table_with_row_ids(
        spark,
        "shape string, `in.put` double, `out come` double",
        rows + rows_with_nulls,
    ).repartition(3)


def make_points_df(spark, x, y):
    return df_from_array(spark, np.column_stack([x, y]).astype(float), ["x", "y"])


def test_polynomial_errors_match_refits(grouped, any_limits):
    expected = [
        (
            name,
            degree,
            float(
                np.sqrt(np.mean((brute_force.polynomial_fit(x, y, degree)(x) - y) ** 2))
            ),
            brute_force.leave_one_out_rmse(x, y, degree),
        )
        for name, (x, y) in GROUPS.items()
        for degree in range(3)
    ]
    assert_same_rows(
        evaluate_fit(grouped, PAIR, 2, ["shape"]).select(
            "shape", "degree", "rmse", "loocv_rmse"
        ),
        expected,
        rel=1e-8,
    )


def test_higher_degrees_match_refits(spark):
    x, y = GROUPS["spread"]
    df = make_points_df(spark, x, y)
    assert loocv_rmse(df, [("y", "x")], 4).first().loocv_rmse == pytest.approx(
        brute_force.leave_one_out_rmse(x, y, 4), rel=1e-9
    )
    cubic_df = (
        with_unscaled_coefficients(fit_polynomial(df, [("y", "x")], 3), 3)
        .filter("degree = 3")
        .select("b0", "b1", "b2", "b3")
    )
    assert list(cubic_df.first()) == pytest.approx(
        brute_force.polynomial_fit(x, y, 3).convert().coef, rel=1e-8
    )


def test_leave_one_out_predictions_match_refits(grouped, any_limits):
    expected = [
        (name, *row)
        for name, (x, y) in GROUPS.items()
        for row in np.column_stack(
            [
                y,
                *(
                    brute_force.leave_one_out_predictions(x, y, degree)
                    for degree in (1, 0)
                ),
            ]
        ).tolist()
    ]
    assert_same_rows(
        leave_one_out(grouped, PAIR, ["shape"]).select(
            "shape", "y", "predicted", "mean_only"
        ),
        expected,
    )


def test_baseline_rmse_matches_refits(grouped):
    expected = [
        (name, brute_force.leave_one_out_rmse(x, y, 0))
        for name, (x, y) in GROUPS.items()
    ]
    assert_same_rows(
        loocv_baseline(grouped, PAIR, ["shape"]).select("shape", "baseline_rmse"),
        expected,
    )


def test_influential_rows_are_ranked_by_slope_change(spark):
    x, y = GROUPS["large outlier"]
    slope_changes = np.array(
        [
            np.polyfit(x, y, 1)[0] - np.polyfit(np.delete(x, i), np.delete(y, i), 1)[0]
            for i in range(len(x))
        ]
    )
    expected = [
        (rank, int(row_id), float(slope_changes[row_id]))
        for rank, row_id in enumerate(np.argsort(-np.abs(slope_changes))[:5], 1)
    ]
    assert_same_rows(
        influential_rows(make_points_df(spark, x, y), [("y", "x")], top=5).select(
            "influence_rank", "row_id", "slope_change"
        ),
        expected,
    )


def test_linear_fit_on_noisy_data_recovers_coefficients_and_beats_baseline(spark):
    x = np.linspace(-5, 20, 60)
    fit = evaluate_lines(
        make_points_df(
            spark, x, 7 - 1.5 * x + np.random.default_rng(4).normal(0, 0.1, 60)
        ),
        [("y", "x")],
    ).first()
    assert (fit.intercept, fit.slope) == pytest.approx((7, -1.5), abs=0.05)
    assert fit.beats_baseline


def test_quadratic_fit_is_exact_for_large_predictor_values(spark):
    steps = np.arange(30.0)
    for x in (1e12 + steps, 1e150 * steps):
        df = make_points_df(spark, x, (steps - 10) ** 2)
        model = ModelSet(train_models(df, [("y", "x")], [2])).get("y", "x", 2)
        assert (
            predict(df, [model]).selectExpr("max(abs(y_quadratic - y))").first()[0]
            < 1e-9
        )


def test_constant_predictor_falls_back_to_mean(spark):
    fit = fit_linear(
        make_points_df(spark, [0.1] * 7, range(7)).repartition(3), [("y", "x")]
    ).first()
    assert (fit.slope, fit.intercept) == (0, 3)


@pytest.mark.parametrize(
    ("target", "preferred", "beats_baseline"),
    [
        (lambda x: 0.1 + 0 * x, "linear", False),
        (lambda x: 0.3 * x + 0.7, "linear", True),
        (lambda x: x * x, "quadratic", True),
    ],
    ids=["constant", "line", "parabola"],
)
def test_compare_models_prefers_simplest_exact_fit(
    spark, target, preferred, beats_baseline
):
    x = np.array([1.1, 2.3, 3.7, 5.9, 8.3, 9.1, 9.1])
    (best,) = (
        compare_models(make_points_df(spark, x, target(x)), [("y", "x")])
        .filter("preferred")
        .collect()
    )
    assert (best.model, best.loocv_rmse, best.beats_baseline) == (
        preferred,
        0,
        beats_baseline,
    )


def test_compare_models_returns_empty_for_too_few_rows(spark):
    assert compare_models(
        make_points_df(spark, [1, 2, 3], [1, 4, 2]), [("y", "x")]
    ).isEmpty()


def test_model_without_training_rows_predicts_null(spark):
    df = make_points_df(spark, [1, 2], [np.nan, np.nan])
    model = ModelSet(train_models(df, [("y", "x")], [1])).get("y", "x", 1)
    assert predict(df, [model]).filter("y_linear IS NOT NULL").isEmpty()


def test_category_means_equal_least_squares_on_indicators(spark):
    category = np.array(list("abacbcaab"))
    y = np.array([3.0, 8, 4, 1, 9, 2, 6, 3, 7])
    design_matrix = np.column_stack([np.ones(9), category == "b", category == "c"])
    (intercept, *coefficients), (squared_error,), *_ = np.linalg.lstsq(
        design_matrix, y, rcond=None
    )

    rows = [*zip(category.tolist(), y.tolist()), (None, 5.0), ("d", None)]
    model = collect_by_key(
        fit_categorical(
            table_with_row_ids(spark, "kind string, y double", rows), "y", "kind"
        ),
        "kind",
    )
    assert [model[kind].coefficient for kind in sorted(model)] == pytest.approx(
        [0, *coefficients]
    )
    assert (model["c"].intercept, model["c"].r2) == pytest.approx(
        (intercept, 1 - squared_error / (9 * y.var()))
    )


def test_rmse_is_numerically_stable_for_near_perfect_fit(spark):
    x = np.arange(100.0)
    y = 1e4 * x + 1e-4 * (-1) ** x
    metrics = score_lines(
        df_from_array(spark, np.column_stack([x, y]), ["x", "y"]), [("y", "x")]
    ).first()
    assert (metrics.rmse, metrics.r2) == pytest.approx((1e-4, 1), rel=1e-3)
