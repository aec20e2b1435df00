"""Test regression on numeric and categorical features against least squares on the full one-hot design matrix."""

from __future__ import annotations

import numpy as np
import pytest

from gapsmith.functions.columns import with_exprs
from gapsmith.operators.regression import effects
from gapsmith.operators.regression.additive import fit_additive
from tests import brute_force
from tests.support import assert_same_rows, table_with_row_ids


def assert_matches_brute_force(spark, y, numeric, *categories) -> set[str]:
    """Check each row's outcome and prediction against brute force, and return the distinct outcomes."""
    y, numeric = np.array(y, float), np.array(numeric, float).reshape(-1, len(y)).T
    num_cols = [f"x {i}" for i in range(numeric.shape[1])]
    cat_cols = [f"kind.{i}" for i in range(len(categories))]
    schema = ", ".join(
        [
            *(f"`{name}` double" for name in ["y", *num_cols]),
            *(f"`{name}` string" for name in cat_cols),
        ]
    )
    values = np.column_stack([y, numeric])
    df = table_with_row_ids(
        spark, schema, zip(*np.where(np.isnan(values), None, values).T, *categories)
    )

    model = fit_additive(df, "y", num_cols, cat_cols)
    result_df = with_exprs(model.predict(df), **model.scores).select(
        "row_id", "outcome", "predicted", "n_train", "r2"
    )
    outcomes, *fit_stats = brute_force.fit_one_hot_regression(
        y, numeric, list(categories)
    )
    assert_same_rows(
        result_df,
        [(i, *outcome, *fit_stats) for i, outcome in enumerate(outcomes)],
        absolute=1e-6,
    )
    return {outcome for outcome, _ in outcomes}


def make_disconnected_categories(n_rows: int = 300):
    """Build two category groups sharing no training row, with rare levels, nulls and rows to impute that span both."""
    rng = np.random.default_rng(1)
    component = rng.integers(0, 2, n_rows)
    x = rng.normal([40, 1e4], [10, 5e3], (n_rows, 2))
    a = 3 * component + rng.integers(0, 3, n_rows)
    b = 100 * component + rng.geometric(0.15, n_rows)
    y = x @ [900, 0.3] + 4000 * a + 5000 * np.sin(b) + rng.normal(0, 3000, n_rows)
    y[:60], b[:20], x[50:70, 0] = np.nan, b[20:40], np.nan
    return (
        y,
        x.T,
        [None if i % 41 == 0 else f"a{level}" for i, level in enumerate(a)],
        list(map(str, b)),
    )


@pytest.fixture(params=["directly", "by steps"])
def any_solver(request, monkeypatch):
    if request.param == "by steps":
        monkeypatch.setattr(effects, "_BYTES_PER_LINK", 2**40)


def test_rows_spanning_disconnected_categories_are_undetermined(spark, any_solver):
    assert assert_matches_brute_force(spark, *make_disconnected_categories()) == {
        "filled",
        "undetermined",
        "no_predictor",
    }


def test_numeric_feature_collinear_with_categories_is_not_extrapolated(
    spark, any_solver
):
    y, _, a, b = make_disconnected_categories()
    x = np.array(
        [
            int((level_a or "a0")[1:]) * 0.1 + np.sqrt(int(level_b))
            for level_a, level_b in zip(a, b)
        ]
    )
    x[20:40] += 0.01
    assert_matches_brute_force(spark, y, x, b, a)


def test_collinear_numeric_features_with_one_categorical_column(spark):
    y, (x, _), a, _ = make_disconnected_categories()
    collinear_x = 2 * x + 3
    collinear_x[:10] += 1
    assert "undetermined" in assert_matches_brute_force(spark, y, [x, collinear_x], a)


def test_long_category_chain_without_numeric_features(spark):
    indices = np.arange(400)
    y = np.append(np.cos(indices), np.nan)
    a = [*map(str, indices // 4), "0"]
    b = [*map(str, (indices + 2) // 4), "100"]
    assert assert_matches_brute_force(spark, y, [], a, b) == {"filled"}


@pytest.mark.parametrize(
    ("y", "x"),
    [
        ([np.nan] * 6, [1, 2, 3, 4, 5, 6]),
        ([1, 2, 4, np.nan, np.nan, np.nan], [1, 2, 3, 4, 5, 6]),
        ([0.1, 0.1, 0.1, 0.1, 0.1, np.nan], [1, 2, 3, 5, 8, 13]),
        ([1, 2, 4, 8, np.nan, np.nan], [0.1, 0.1, 0.1, 0.1, 0.1, 0.2]),
    ],
    ids=["no rows", "too few rows", "constant target", "constant number"],
)
def test_degenerate_fits(spark, y, x):
    assert_matches_brute_force(spark, y, x, list("ababab"), [""] * 6)


def test_rejects_three_categorical_columns(spark):
    with pytest.raises(ValueError, match="one or two"):
        fit_additive(spark.range(1), "id", [], ["a", "b", "c"])
