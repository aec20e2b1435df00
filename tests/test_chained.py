"""Test chained equations and multiple imputation against row-level reference implementations."""

from __future__ import annotations

import numpy as np
import pytest

from gapsmith.operators.imputation import wide
from gapsmith.operators.imputation.iterative import impute_iterative
from gapsmith.operators.imputation.multiple import draw_imputations, pool_means
from tests import brute_force
from tests.support import assert_same_rows, df_from_array, collect_by_key

COLUMNS = ["age", "pay.day", "net worth"]


def make_correlated_values(
    n_rows: int, missing_rate: float, seed: int, noise: float = 1.0
) -> np.ndarray:
    """Generate correlated columns on very different scales. The last column is missing more often at higher ages."""
    rng = np.random.default_rng(seed)
    age = rng.integers(18, 80, n_rows).astype(float)
    values = np.column_stack(
        [
            age,
            3e4 + 900 * age + noise * rng.normal(0, 9e3, n_rows),
            50 * age**2 + noise * rng.normal(0, 4e4, n_rows),
        ]
    )
    values[(age > 55) & (rng.random(n_rows) < 0.4), 2] = np.nan
    values[rng.random(values.shape) < missing_rate] = np.nan
    return values


@pytest.mark.parametrize(
    ("rows", "missing", "noise", "tolerance"),
    [
        (12, 0.1, 1, 1e-3),
        (300, 0.15, 1, 1e-3),
        (300, 0.4, 0.1, 1e-3),
        (300, 0.3, 1, 1e-6),
        (60, 0.3, 1, 0),
    ],
)
def test_iterative_imputation_matches_brute_force(
    spark, rows, missing, noise, tolerance
):
    values = make_correlated_values(rows, missing, seed=rows, noise=noise)
    imputed, n_iter = brute_force.impute_chained_equations(values, tolerance)
    expected = [
        (i, *imputed[i].tolist(), int(np.isnan(values[i]).sum()), n_iter)
        for i in range(rows)
    ]
    assert_same_rows(
        impute_iterative(
            df_from_array(spark, values, COLUMNS).repartition(3),
            COLUMNS,
            tolerance=tolerance,
        ),
        expected,
    )


def test_skips_all_null_column_and_preserves_constant_column(spark):
    values = np.array(
        [[1, 0.1, np.nan], [np.nan, 0.1, np.nan], [5, np.nan, np.nan], [3, 0.1, np.nan]]
    )
    expected = [
        (0, 1.0, 0.1, None, 0, 1),
        (1, 3.0, 0.1, None, 1, 1),
        (2, 5.0, 0.1, None, 1, 1),
        (3, 3.0, 0.1, None, 0, 1),
    ]
    assert_same_rows(
        impute_iterative(df_from_array(spark, values, COLUMNS), COLUMNS),
        expected,
        rel=1e-15,
        absolute=0,
    )


def test_wide_table_imputation_matches_brute_force(spark):
    values = np.hstack([make_correlated_values(400, 0.15, seed) for seed in range(4)])
    imputed, n_iter = brute_force.impute_chained_equations(values, 0.01)
    columns = [f"c.{i}" for i in range(13)]
    df = df_from_array(
        spark, np.column_stack([values, np.full(400, np.nan)]), columns
    ).coalesce(2)
    expected = [
        (i, *imputed[i].tolist(), None, int(np.isnan(values[i]).sum()), n_iter)
        for i in range(400)
    ]
    assert n_iter > 1
    assert_same_rows(impute_iterative(df, columns, tolerance=0.01), expected)


@pytest.mark.parametrize(("n_rows", "width", "sweeps"), [(500, 24, 2), (900, 45, 5)])
def test_wide_table_uses_one_full_scan_per_iteration(
    spark, monkeypatch, n_rows, width, sweeps
):
    values = np.hstack(
        [make_correlated_values(n_rows, 0.02, seed) for seed in range(width // 3)]
    )
    values[:, 4] = np.where(np.isnan(values[:, 4]), np.nan, 0.25)
    scan_row_counts = []
    original_measure = wide._measure

    def measure_spy(df, *args):
        scan_row_counts.append(df.count())
        return original_measure(df, *args)

    monkeypatch.setattr(wide, "_measure", measure_spy)
    columns, (imputed, n_iter) = [
        f"c{i}" for i in range(width)
    ], brute_force.impute_chained_equations(values, 0.01)
    expected = [
        (i, *imputed[i].tolist(), int(np.isnan(values[i]).sum()), n_iter)
        for i in range(n_rows)
    ]
    assert_same_rows(
        impute_iterative(
            df_from_array(spark, values, columns), columns, tolerance=0.01
        ),
        expected,
        rel=1e-6,
    )
    assert (scan_row_counts.count(n_rows), len(scan_row_counts)) == (
        n_iter + 1,
        sweeps * n_iter + 1,
    )


def test_wide_table_replays_only_recent_steps_in_later_iterations(spark, monkeypatch):
    values = np.hstack([make_correlated_values(300, 0.3, seed) for seed in range(4)])
    columns = [f"c{i}" for i in range(12)]
    values[:40] = np.where(
        np.isnan(values[:40]), np.nanmean(values, axis=0), values[:40]
    )
    step_counts, original_measure = [], wide._measure

    def measure_spy(df, sweep, steps, n_recent):
        step_counts.append(len(steps))
        return original_measure(df, sweep, steps, n_recent)

    monkeypatch.setattr(wide, "_measure", measure_spy)
    imputed, n_iter = brute_force.impute_chained_equations(values, 1e-6)
    expected = [
        (i, *imputed[i].tolist(), int(np.isnan(values[i]).sum()), n_iter)
        for i in range(300)
    ]
    assert_same_rows(
        impute_iterative(
            df_from_array(spark, values, columns), columns, tolerance=1e-6
        ),
        expected,
        rel=1e-6,
    )
    assert n_iter > 2 * wide._ROUNDS_REPLAYED and max(
        step_counts
    ) == wide._ROUNDS_REPLAYED * len(columns)


def test_wide_tables_with_no_nulls_or_all_nulls(spark):
    columns = [f"c{i}" for i in range(30)]
    values = np.arange(60.0).reshape(2, 30)
    assert_same_rows(
        impute_iterative(df_from_array(spark, values, columns), columns),
        [(i, *values[i], 0, 1) for i in (0, 1)],
    )
    assert impute_iterative(
        df_from_array(spark, values * np.nan, columns), columns
    ).first()[1:] == (*[None] * 30, 0, 0)


def pooled(df, **options) -> dict:
    return collect_by_key(
        pool_means(df, draw_imputations(df, COLUMNS, **options), COLUMNS), "column_name"
    )


def test_pooled_means_match_maximum_likelihood_estimates(spark):
    values = make_correlated_values(2000, 0.2, seed=1)
    mean, covariance = brute_force.fit_normal_em(values)
    estimates = pooled(df_from_array(spark, values, COLUMNS))
    for i, name in enumerate(COLUMNS):
        assert abs(estimates[name].pooled_mean - mean[i]) < np.sqrt(
            estimates[name].total_var
        )
        assert estimates[name].within_var == pytest.approx(
            covariance[i, i] / 2000, rel=0.03
        )
        assert estimates[name].between_var > 0
    assert abs(np.nanmean(values[:, 2]) - mean[2]) > 3 * np.sqrt(
        estimates["net worth"].total_var
    )


def test_pooling_matches_statistics_computed_from_imputed_tables(spark):
    values = make_correlated_values(80, 0.2, seed=2)
    df = df_from_array(spark, values, COLUMNS)
    draws_df = draw_imputations(df, COLUMNS, completions=5)
    imputed = np.tile(values, (5, 1, 1))
    for completion, row_id, field, value in collect_by_key(
        draws_df, "completion", "row_id", "field_name"
    ).values():
        assert np.isnan(values[row_id, COLUMNS.index(field)])
        imputed[completion - 1, row_id, COLUMNS.index(field)] = value

    within_var = imputed.var(axis=1, ddof=1).mean(axis=0) / 80
    between_var = imputed.mean(axis=1).var(axis=0, ddof=1)
    stats = np.column_stack(
        [
            imputed.mean(axis=(0, 1)),
            within_var,
            between_var,
            within_var + 1.2 * between_var,
        ]
    ).tolist()
    expected = [
        (name, 80, int(np.isnan(values[:, i]).sum()), *stats[i])
        for i, name in enumerate(COLUMNS)
    ]
    assert_same_rows(pool_means(df, draws_df, COLUMNS), expected)


def test_draws_depend_on_seed_but_not_on_partitioning(spark):
    df = df_from_array(spark, make_correlated_values(60, 0.2, seed=3), COLUMNS)
    draws_df = draw_imputations(df.coalesce(1), COLUMNS, completions=2)
    assert_same_rows(
        draw_imputations(df.repartition(7), COLUMNS, completions=2), draws_df
    )
    assert (
        draw_imputations(df, COLUMNS, completions=2, seed=1)
        .intersect(draws_df)
        .isEmpty()
    )


def test_fully_observed_column_has_zero_between_imputation_variance(spark):
    values = make_correlated_values(50, 0, seed=4)
    age_stats = pooled(df_from_array(spark, values, COLUMNS), completions=3)["age"]
    assert (
        age_stats.pooled_mean,
        age_stats.between_var,
        age_stats.total_var,
    ) == pytest.approx((values[:, 0].mean(), 0, values[:, 0].var(ddof=1) / 50))


def test_too_few_complete_rows_give_no_estimates(spark):
    values = np.array([[1, 2, 3], [2, 1, 5], [4, 4, 4], [1, np.nan, 2], [np.nan, 3, 2]])
    assert pooled(df_from_array(spark, values, COLUMNS))["age"] == (
        "age",
        5,
        1,
        None,
        None,
        None,
        None,
    )
