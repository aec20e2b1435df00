"""Test null histograms against NumPy, and false discovery rate control against a reference and synthetic data."""

from __future__ import annotations

import numpy as np
import pytest

from gapsmith.operators.validation.permutation import permutation_test
from gapsmith.operators.validation.significance import (
    control_false_discoveries,
    null_histogram,
)
from tests import brute_force
from tests.support import assert_same_rows, df_from_array, table_with_row_ids

TEST_RESULTS_SCHEMA = "p_value double, n_shuffles int"


def test_null_histogram_matches_numpy(spark):
    gains = [
        np.random.default_rng(0).gamma(1, 50, 500).tolist(),
        [0.0] * 9,
        [-1.0, 6.0],
        [3.0],
    ]
    expected = []
    for test_id, test_gains in enumerate(gains):
        counts, edges = (array.tolist() for array in np.histogram(test_gains, 7))
        expected += [
            (test_id, i, edges[i], edges[i + 1], count)
            for i, count in enumerate(counts)
        ]
    assert_same_rows(
        null_histogram(
            table_with_row_ids(spark, "null_gains array<double>", zip(gains)), bins=7
        ),
        expected,
    )


@pytest.mark.parametrize(
    "p_values",
    [[], [0.0], [1.0, 1.0], (np.random.default_rng(0).random(400) ** 4).round(2)],
)
def test_q_values_match_brute_force(spark, p_values):
    results_df = control_false_discoveries(
        table_with_row_ids(spark, TEST_RESULTS_SCHEMA, [(p, 100) for p in p_values]),
        rate=0.1,
    )
    expected = [
        (test_id, q, q <= 0.1)
        for test_id, q in enumerate(brute_force.q_values(p_values, 100))
    ]
    assert_same_rows(results_df.drop("p_value", "n_shuffles"), expected)


def test_fdr_control_keeps_true_effects_and_limits_false_positives(spark):
    rng, n_true_effects = np.random.default_rng(0), 30
    group = np.arange(18_000) // 30
    x = rng.normal(size=18_000)
    df = df_from_array(
        spark,
        np.column_stack(
            [group, x, 3 * x * (group < n_true_effects) + rng.normal(size=18_000)]
        ),
        "gxy",
    )
    results = control_false_discoveries(
        permutation_test(df, [("y", "x")], ["g"], shuffles=1000)
    ).collect()
    no_effect_results = [row for row in results if row.g >= n_true_effects]
    assert (
        sum(row.is_discovery for row in results if row.g < n_true_effects)
        == n_true_effects
    )
    assert (
        sum(row.is_discovery for row in no_effect_results)
        <= 5
        < 15
        <= sum(row.significant for row in no_effect_results)
    )


def test_fdr_control_rejects_mismatched_shuffle_counts(spark):
    with pytest.raises(ValueError, match="same number of shuffles"):
        control_false_discoveries(
            table_with_row_ids(spark, TEST_RESULTS_SCHEMA, [(0.5, 10), (0.5, 20)])
        )
