"""Check multiple imputation and Little's MCAR test on wide tables against direct computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gapsmith.operators import randomness
from gapsmith.operators.imputation.multiple import draw_imputations, pool_means
from gapsmith.operators.imputation.normal import (
    NormalModels,
    draw_missing_values,
    fit_normal,
)
from gapsmith.operators.randomness import chi_square_tail, diagnose_missingness
from tests import brute_force
from tests.support import assert_same_rows, df_from_array, collect_by_key
from tests.test_chained import COLUMNS, make_correlated_values

COLUMN_NAMES = [f"c.{i}" for i in range(24)]


def make_wide_values(n_rows: int, missing_rate: float, seed: int) -> np.ndarray:
    """Generate 24 columns on very different scales from three latent factors, missing completely at random (MCAR)."""
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(n_rows, 3)) @ rng.normal(size=(3, 24)) + rng.normal(
        5, 0.5, (n_rows, 24)
    )
    values[rng.random(values.shape) < missing_rate] = np.nan
    return values * 10.0 ** (np.arange(24) % 4)


def test_fit_normal_matches_reference_expectation_maximisation(spark):
    values = make_wide_values(400, 0.1, seed=0)
    values[np.arange(400), np.arange(400) % 24] = np.nan
    mean, covariance = brute_force.fit_normal_em(values)
    fitted = fit_normal(
        df_from_array(spark, np.vstack([values, values[:5] * np.nan]), COLUMN_NAMES),
        COLUMN_NAMES,
    )
    assert fitted.means[0] == pytest.approx(
        (mean - fitted.centres) / fitted.scales, abs=2e-4
    )
    assert fitted.covariances[0] == pytest.approx(
        covariance / np.outer(fitted.scales, fitted.scales), abs=2e-4
    )


def test_draws_follow_conditional_distribution(spark):
    covariance = np.array([[1, 0.6, -0.3], [0.6, 1, 0.4], [-0.3, 0.4, 1]])
    models = NormalModels(
        COLUMNS,
        np.array([0, 10, 20]),
        np.array([1, 2, 3]),
        np.full((1, 3), 0.5),
        covariance[None],
    )
    draws_df = draw_missing_values(
        df_from_array(spark, np.tile([2.5, np.nan, np.nan], (8000, 1)), COLUMNS),
        models,
        seed=0,
    )
    draws_pdf = draws_df.toPandas().pivot(
        index="row_id", columns="field_name", values="drawn_value"
    )[COLUMNS[1:]]
    standardised = (draws_pdf.to_numpy() - [10, 20]) / [2, 3]
    slopes = covariance[0, 1:]
    assert standardised.mean(axis=0) == pytest.approx(0.5 + 2 * slopes, abs=0.04)
    assert np.cov(standardised.T) == pytest.approx(
        covariance[1:, 1:] - np.outer(slopes, slopes), abs=0.04
    )


def test_pooled_means_correct_bias_when_missing_at_random(spark):
    values = make_wide_values(1000, 0, seed=1)
    values[:, 0] += 2 * values[:, 4]
    values[values[:, 4] > np.quantile(values[:, 4], 0.7), 0] = np.nan
    values[np.arange(1000), 5 + np.arange(1000) % 19] = np.nan
    (mean, covariance), df = brute_force.fit_normal_em(values), df_from_array(
        spark, values, COLUMN_NAMES
    )
    draws_df = draw_imputations(df, COLUMN_NAMES, completions=10)
    assert (
        draws_df.select("completion", "row_id", "field_name").distinct().count()
        == 10 * np.isnan(values).sum()
    )

    estimates = collect_by_key(pool_means(df, draws_df, COLUMN_NAMES), "column_name")
    for i, name in enumerate(COLUMN_NAMES):
        assert abs(estimates[name].pooled_mean - mean[i]) < 0.5 * math.sqrt(
            estimates[name].total_var
        )
        assert estimates[name].within_var == pytest.approx(
            covariance[i, i] / 1000, rel=0.03
        )
        assert (estimates[name].between_var > 0) == np.isnan(values[:, i]).any()
    assert abs(np.nanmean(values[:, 0]) - mean[0]) > 5 * math.sqrt(
        estimates[COLUMN_NAMES[0]].total_var
    )


def test_draws_preserve_constant_and_collinear_columns_regardless_of_partitioning(
    spark,
):
    values = make_wide_values(200, 0, seed=2)[:, :12]
    values[:, 1], values[:, 2] = 0.1, 3 * values[:, 0]
    masked_values = np.where(
        np.random.default_rng(0).random(values.shape) < 0.03, np.nan, values
    )
    masked_values[:, 0] = values[:, 0]
    df = df_from_array(spark, masked_values, COLUMN_NAMES[:12])
    columns = COLUMN_NAMES[:12]
    draws = draw_imputations(df.coalesce(1), columns, completions=2).collect()
    assert {row.drawn_value for row in draws if row.field_name == columns[1]} == {0.1}
    errors = [
        row.drawn_value - values[row.row_id, 2]
        for row in draws
        if row.field_name == columns[2]
    ]
    assert errors and np.abs(errors).max() < 0.05 * values[:, 2].std()
    assert_same_rows(
        draw_imputations(df.repartition(5), columns, completions=2),
        draws,
        rel=1e-5,
        absolute=1e-5,
    )


def test_column_with_too_few_values_gives_no_estimates_or_mcar_result(spark):
    values = make_wide_values(40, 0.1, seed=3)
    values[1:, 7] = np.nan
    for df in (
        df_from_array(spark, values, COLUMN_NAMES),
        df_from_array(spark, values[:0], COLUMN_NAMES),
    ):
        draws_df = draw_imputations(df, COLUMN_NAMES)
        assert draws_df.isEmpty() and diagnose_missingness(df, COLUMN_NAMES).isEmpty()
        assert {
            row.pooled_mean for row in pool_means(df, draws_df, COLUMN_NAMES).collect()
        } == {None}


def test_missingness_pattern_contributions_match_brute_force(spark):
    values = make_wide_values(600, 0.04, seed=4)
    expected = brute_force.missing_pattern_contributions(values, COLUMN_NAMES)
    actual = diagnose_missingness(
        df_from_array(spark, values, COLUMN_NAMES), COLUMN_NAMES
    ).collect()
    assert_same_rows([row[:3] for row in actual], expected, rel=1e-3)
    dof = (
        sum(24 - (fields != "-") - fields.count(",") for fields, _, _ in expected) - 24
    )
    assert {(row.dof, row.significant) for row in actual} == {(dof, False)}
    assert actual[0].statistic == pytest.approx(
        sum(row[2] for row in expected), rel=1e-4
    )


def test_row_based_and_moment_based_mcar_results_match_on_narrow_table(
    spark, monkeypatch
):
    df = df_from_array(spark, make_correlated_values(600, 0.1, seed=5), COLUMNS)
    expected = diagnose_missingness(df, COLUMNS).collect()
    assert expected[0].significant
    monkeypatch.setattr(randomness, "MAX_COLUMNS", 2)
    assert_same_rows(diagnose_missingness(df, COLUMNS), expected, rel=1e-3)


def test_chi_square_tail_is_accurate_for_large_degrees_of_freedom():
    assert (
        chi_square_tail(3.841459, 1)
        == pytest.approx(0.05)
        == chi_square_tail(18.307038, 10)
    )
    dof = 2 * 10**7
    p_values = [
        chi_square_tail(dof + z_score * math.sqrt(2 * dof), dof)
        for z_score in (-100, 0, 1.96, 100)
    ]
    assert p_values == pytest.approx([1, 0.5, 0.025, 0], abs=1e-3)
