"""Test nearest-neighbour imputation against a brute-force pairwise search."""

from __future__ import annotations

import numpy as np
import pytest

from gapsmith.operators.imputation import block_search, donor_tree
from tests import brute_force

COLUMNS = ["a", "b b", "c.c", "d"]


def make_skewed_values(rows: int, n_cols: int = 3, seed: int = 0) -> np.ndarray:
    """Generate data with many ties, a third of the rows at one point, extreme outliers and 25% missing values."""
    rng = np.random.default_rng(seed)
    values = np.column_stack(
        [
            rng.integers(0, 12, rows),
            rng.standard_cauchy(rows).round(1),
            rng.normal(0, 5, rows),
            rng.integers(0, 2, rows),
        ]
    )
    values[rng.random(rows) < 0.33, :2] = 3, 0.5
    values[rng.random(values.shape) < 0.25] = np.nan
    return values[:, :n_cols]


def expected_fills(values: np.ndarray, k: int, row_ids=None) -> list[tuple]:
    fills = brute_force.knn_impute(values, k)
    return [
        (row if row_ids is None else int(row_ids[row]), COLUMNS[column], *fill)
        for (row, column), fill in fills.items()
    ]


WIDE_COLUMNS = [f"c {i}" for i in range(24)]


def make_wide_values(kind: str, rows: int = 700) -> np.ndarray:
    rng = np.random.default_rng(len(kind))
    values = {
        "mixed scales": rng.standard_cauchy((rows, 24))
        * 10.0 ** rng.integers(-3, 7, 24),
        "ties": rng.integers(0, 2, (rows, 24)) * (rng.random((rows, 1)) < 0.67) * 1.0,
        "far from zero": 1e12 * rng.integers(0, 2, (rows, 1))
        + rng.integers(0, 9, (rows, 24)),
        "trend": np.arange(rows)[:, None] + rng.normal(0, 1, (rows, 24)),
    }[kind]
    values[rng.random(values.shape) < rng.choice([0.1, 0.1, 0.5, 0.97], (rows, 1))] = (
        np.nan
    )
    values[2:, 0], values[rng.random(rows) < 0.9, 1], values[:, 2] = (
        np.nan,
        np.nan,
        np.nan,
    )
    return values


def expected_wide_fills(values: np.ndarray, k: int, row_ids) -> list[tuple]:
    fills = brute_force.knn_impute(values, k)
    return [
        (int(row_ids[row]), WIDE_COLUMNS[column], *fill)
        for (row, column), fill in fills.items()
    ]


def test_wide_block_search_computes_few_exact_distances(monkeypatch):
    pair_counts = []
    original_within = block_search._DonorPool._within

    def within_spy(*args):
        pairs = original_within(*args)
        pair_counts.append(len(pairs[0]))
        return pairs

    monkeypatch.setattr(block_search._DonorPool, "_within", within_spy)
    donors = make_wide_values("trend", rows=20_000)
    assert list(
        block_search.find_nearest_in_block(
            donors[-500:], np.isnan(donors[-500:]), donors, k=3
        )
    )
    assert sum(pair_counts) < 0.02 * 500 * len(donors)


def test_large_block_search_prunes_most_pairs(monkeypatch):
    pair_counts = []
    original_within = block_search._DonorPool._within
    rng = np.random.default_rng(0)

    def within_spy(pool, terms, receivers, leaf_terms, leaf):
        pair_counts.append(len(receivers) * len(leaf))
        return original_within(pool, terms, receivers, leaf_terms, leaf)

    monkeypatch.setattr(block_search._DonorPool, "_within", within_spy)
    donors = rng.lognormal(0, 1, (100_000, 24)) * np.tile([1, 2e4, 1e5], 8)
    donors[rng.random(donors.shape) < 0.15] = np.nan
    assert list(
        block_search.find_nearest_in_block(
            donors[:300], np.isnan(donors[:300]), donors, k=3
        )
    )
    assert 0 < sum(pair_counts) < 0.35 * 300 * len(donors)


@pytest.mark.parametrize("scale", [1e-100, 1e-21, 1, 1e14, 1e130])
@pytest.mark.parametrize("kind", ["mixed scales", "ties", "far from zero", "trend"])
def test_deep_tree_finds_exact_neighbours_across_scales(monkeypatch, kind, scale):
    monkeypatch.setattr(donor_tree, "_LEAF_ROWS", 8)
    donors = make_wide_values(kind, rows=1500) * scale
    receivers, expected = donors[::25], []
    for receiver, values in enumerate(receivers):
        n_shared = (~np.isnan(squared_diffs := (values - donors) ** 2)).sum(axis=1)
        order = np.argsort(
            24 / np.maximum(n_shared, 1) * np.nansum(squared_diffs, axis=1),
            kind="stable",
        )
        for field in np.flatnonzero(np.isnan(values)):
            is_eligible = (n_shared > 0) & ~np.isnan(donors[:, field])
            expected += [
                (receiver, field, donor) for donor in order[is_eligible[order]][:3]
            ]

    batches = block_search.find_nearest_in_block(
        receivers, np.isnan(receivers), donors, k=3
    )
    receiver, field, _, donor = map(np.concatenate, zip(*batches))
    assert sorted(zip(receiver, field, donor)) == sorted(expected)
