"""Check the permutation test against exhaustive permutations of small groups and random permutations of larger ones."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest

from gapsmith.operators.validation import permutation
from gapsmith.operators.validation import shuffles as task_steps
from gapsmith.operators.validation.orders import (
    KEYS_PER_PERMUTATION,
    Block,
    deal,
    permute_indices,
    meet,
)
from gapsmith.operators.validation.permutation import (
    compute_p_values,
    permutation_test,
    shuffled_gains,
)
from tests import brute_force
from tests.support import df_from_array, collect_by_key, table_with_row_ids

PAIR = [("y", "x")]
SMALL_GROUPS = {
    "ordinary": ([21, 25, 32, 38, 44, 51], [40.1, 38.2, 52.9, 47.3, 66.0, 58.4]),
    "symmetric": ([0.1, 0.2, 0.3, 0.4], [1.1, 2.3, 3.2, 4.9]),
    "perfect line": ([0.1, 0.2, 0.3, 0.4], [0.3, 0.6, 0.9, 1.2]),
    "tied": ([30, 30, 40, 40, 40], [0.1, 0.1, 0.7, 0.3, 0.7]),
    "lone second value": ([30.1, 30.1, 30.1, 30.1, 60.7], [5.5, 1.2, 4.1, 2.7, 9.3]),
    "far outlier": ([30, 31, 30, 32, 9000], [5.5, 1.2, 4.1, 2.7, 3.3]),
    "all shuffles tie": ([0.1, 0.1, 0.7, 0.7], [0.3, 0.3, 0.3, 1.9]),
    "constant predictor": ([0.1] * 5, [5.5, 1.2, 4.1, 2.7, 9.3]),
    "constant target": ([21, 25, 32, 38], [0.1] * 4),
}


def test_small_groups_match_all_permutations(spark, any_limits):
    rows = [
        (name, float(x), y)
        for name, group in SMALL_GROUPS.items()
        for x, y in zip(*group)
    ]
    df = table_with_row_ids(
        spark,
        "shape string, x double, y double",
        [*rows, ("too small", 1.0, 2.0), ("ordinary", None, 3.0)],
    )
    results = collect_by_key(
        permutation_test(df, PAIR, ["shape"], shuffles=20_000), "shape"
    )
    assert results.keys() == SMALL_GROUPS.keys()

    for name, (x, y) in SMALL_GROUPS.items():
        gains = brute_force.leave_one_out_gains(
            np.array(x, float), np.array(list(permutations(y)))
        )
        assert results[name].real_gain == pytest.approx(gains[0], abs=1e-9), name
        assert results[name].p_value == pytest.approx(
            np.mean(gains >= gains[0] - 1e-9), abs=0.012
        ), name
        assert results[name].null_mean_gain == pytest.approx(
            gains.mean(), abs=4 * gains.std() / np.sqrt(20_000) + 1e-9
        ), name
    assert (
        results["constant target"].real_gain,
        results["constant predictor"].p_value,
    ) == (0, 1)


def make_weak_signal(rows: int = 400, slope: float = 0.06) -> np.ndarray:
    rng = np.random.default_rng(5)
    x = np.sort(rng.exponential(1, rows))
    return np.column_stack([x, slope * x + rng.normal(0, 1, rows)])


@pytest.mark.parametrize("block_rows", [1000, 110], ids=["one block", "four blocks"])
def test_blockwise_null_distribution_matches_full_permutations(spark, block_rows):
    x, y = make_weak_signal().T
    observed_gain, *null_gains = brute_force.leave_one_out_gains(
        x,
        np.vstack(
            [y, np.random.default_rng(0).permuted(np.tile(y, (20_000, 1)), axis=1)]
        ),
    )

    gains_df = shuffled_gains(
        df_from_array(spark, make_weak_signal(), ["x", "y"]),
        PAIR,
        block_rows=block_rows,
    )
    result = compute_p_values(gains_df).first()
    assert (result.n, result.n_shuffles, result.real_gain) == (
        400,
        2000,
        pytest.approx(observed_gain),
    )
    assert result.p_value == pytest.approx(
        np.mean(null_gains >= observed_gain), abs=0.04
    )
    assert result.null_mean_gain == pytest.approx(
        np.mean(null_gains), abs=4 * np.std(null_gains) / np.sqrt(2000)
    )
    ranks = np.searchsorted(
        np.sort(null_gains), np.sort(gains_df.first().null_gains)
    ) / len(null_gains)
    assert np.abs(ranks - np.linspace(0, 1, 2000)).max() < 0.05


def test_strong_signal_is_significant_and_does_not_leak_into_null_distribution(spark):
    values = make_weak_signal(rows=3000, slope=5)
    gains_df = shuffled_gains(
        df_from_array(spark, values, ["x", "y"]), PAIR, block_rows=300
    )
    assert compute_p_values(gains_df).select("p_value", "significant").first() == (
        0,
        True,
    )
    assert max(gains_df.first().null_gains) < 0.005 * values[:, 1].std()


@pytest.mark.parametrize("block_rows", [1000, 110], ids=["one block", "four blocks"])
def test_permutations_depend_on_seed_but_not_partitioning(spark, block_rows):
    df = df_from_array(spark, make_weak_signal(), ["x", "y"])

    def compute_null_gains(rows, seed):
        return (
            shuffled_gains(rows, PAIR, shuffles=50, seed=seed, block_rows=block_rows)
            .first()
            .null_gains
        )

    baseline = compute_null_gains(df.coalesce(1), seed=0)
    assert compute_null_gains(df.repartition(5), seed=0) == pytest.approx(
        baseline, abs=1e-12
    )
    assert compute_null_gains(df, seed=1) != pytest.approx(baseline, abs=1e-12)


def reference_gains(x: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute `brute_force.leave_one_out_gains` in closed form using leverages, for groups too large to refit."""
    x = x - x.mean()
    targets = targets - targets.mean(axis=1, keepdims=True)
    errors = (targets - np.outer(targets @ x / (x @ x), x)) / (
        1 - 1 / len(x) - x**2 / (x @ x)
    )
    return targets.std(axis=1) * len(x) / (len(x) - 1) - np.sqrt(
        (errors**2).mean(axis=1)
    )


@pytest.mark.parametrize(
    ("rows", "block_rows", "seed"),
    [(8200, None, 0), (8200, 8192, 0), (900, 200, 1), (900, 70, 2)],
)
def test_target_outlier_is_permuted_across_all_rows(spark, rows, block_rows, seed):
    rng = np.random.default_rng(seed)
    x = rng.integers(20, 70, rows).astype(float)
    y = rng.normal(60_000, 9000, rows)
    x[2080 % rows], y[2080 % rows] = 32, 5e7
    observed_gain = reference_gains(x, y[None])[0]
    null_gains = np.concatenate(
        [
            reference_gains(x, rng.permuted(np.tile(y, (1000, 1)), axis=1))
            for _ in range(6)
        ]
    )

    df = df_from_array(spark, np.column_stack([x, y]), ["x", "y"])
    result = shuffled_gains(df, PAIR, seed=seed, block_rows=block_rows).first()
    assert (
        result.real_gain == pytest.approx(observed_gain)
        and len(set(result.null_gains)) == 2000
    )
    assert np.mean(result.null_gains >= observed_gain) == pytest.approx(
        np.mean(null_gains >= observed_gain), abs=0.04
    )
    assert np.mean(result.null_gains) == pytest.approx(
        null_gains.mean(), abs=4 * null_gains.std() / np.sqrt(1500)
    )


@pytest.mark.parametrize("n_values", [2, 12])
def test_low_cardinality_null_distribution_matches_full_permutations(spark, n_values):
    rng = np.random.default_rng(n_values)
    x = np.sort(rng.geometric(0.4, 3000).clip(max=n_values)).astype(float)
    y = 0.02 * x + rng.lognormal(0, 1, 3000)
    null_gains = np.concatenate(
        [
            reference_gains(x, rng.permuted(np.tile(y, (2000, 1)), axis=1))
            for _ in range(10)
        ]
    )

    result = shuffled_gains(
        df_from_array(spark, np.column_stack([x, y]), ["x", "y"]), PAIR, block_rows=600
    ).first()
    assert (
        result.real_gain == pytest.approx(reference_gains(x, y[None])[0])
        and len(set(result.null_gains)) == 2000
    )
    ranks = np.searchsorted(np.sort(null_gains), np.sort(result.null_gains)) / len(
        null_gains
    )
    assert np.abs(ranks - np.linspace(0, 1, 2000)).max() < 0.05


def test_two_row_blocks_sample_permutations_uniformly(spark):
    x, y = map(np.array, ([21.0, 25, 32, 38, 44], [40.1, 38.2, 52.9, 47.3, 66.0]))
    gains_df = shuffled_gains(
        df_from_array(spark, np.column_stack([x, y]), ["x", "y"]),
        PAIR,
        shuffles=6000,
        block_rows=2,
    )
    possible_gains = brute_force.leave_one_out_gains(x, np.array(list(permutations(y))))
    counts = np.bincount(
        np.abs(np.subtract.outer(gains_df.first().null_gains, possible_gains)).argmin(
            axis=1
        ),
        minlength=120,
    )
    assert ((counts - 50) ** 2 / 50).sum() < 175


@pytest.mark.parametrize(
    ("block_rows", "copies"),
    [(20_000, 3), (1000, 1)],
    ids=["one block", "twelve blocks"],
)
def test_data_movement_is_independent_of_permutation_count(
    spark, monkeypatch, block_rows, copies
):
    row_counts = []
    apply_step = permutation.apply_step

    def apply_step_spy(rows, step, output):
        for name in {"_points", "_targets"} & set(rows.columns):
            row_counts.append(
                rows.selectExpr(
                    f"sum(size({name})) DIV {4 if name == '_points' else 1}"
                ).first()[0]
                or 0
            )
        return apply_step(rows, step, output)

    monkeypatch.setattr(permutation, "apply_step", apply_step_spy)
    df = spark.range(12_000).selectExpr("id AS row_id", "id % 60 AS x", "sin(id) AS y")
    for shuffles in (1, 2000):
        row_counts.clear()
        assert (
            len(
                shuffled_gains(df, PAIR, shuffles=shuffles, block_rows=block_rows)
                .first()
                .null_gains
            )
            == shuffles
        )
        assert sum(row_counts) == copies * 12_000


def random_keys(n_permutations: int) -> np.ndarray:
    return np.random.default_rng(0).integers(
        2**64, size=(n_permutations, KEYS_PER_PERMUTATION), dtype=np.uint64
    )


@pytest.mark.parametrize("size", [1, 2, 255, 257, 1000, 70_001])
def test_keyed_permutation_contains_each_index_once(size):
    permuted = permute_indices(np.tile(np.arange(size), (3, 1)), size, random_keys(3))
    assert (np.sort(permuted, axis=1) == np.arange(size)).all()
    assert (
        permute_indices(np.full((3, 1), size - 1), size, random_keys(3))
        == permuted[:, -1:]
    ).all()


@pytest.mark.parametrize("size", [20, 5000, 10**13])
def test_keyed_permutation_maps_adjacent_indices_independently(size):
    permuted = permute_indices(np.tile([0, 1], (40_000, 1)), size, random_keys(40_000))
    for buckets in (permuted * 10 // size, permuted % 10):
        counts = np.bincount(buckets @ [10, 1], minlength=100)
        expected = 4000 * (size / 10 - np.eye(10).ravel()) / (size - 1)
        assert ((counts - expected) ** 2 / expected).sum() < 150


def make_blocks(sizes: list[int]) -> list[Block]:
    bits = range(max(1, (len(sizes) - 1).bit_length()) - 1, -1, -1)
    return [
        Block(i, [sum(sizes[i >> bit + 1 << bit + 1 :][: 1 << bit]) for bit in bits])
        for i in range(len(sizes))
    ]


@pytest.mark.parametrize("scale", [1, 10**11])
def test_block_pairing_is_consistent_across_independent_tasks(scale):
    left_sizes = np.array([7, 0, 30, 1, 22]) * scale
    right_sizes = np.array([25, 15, 20]) * scale
    overlaps = [
        [meet(a, b, 60 * scale, 4000, [1]) for b in make_blocks(list(right_sizes))]
        for a in make_blocks(list(left_sizes))
    ]
    counts, left_offsets, right_offsets = np.moveaxis(overlaps, 2, 0)
    assert (counts.sum(axis=1).T == left_sizes).all() and (
        counts.sum(axis=0).T == right_sizes
    ).all()
    assert (left_offsets == counts.cumsum(axis=1) - counts).all()
    assert (right_offsets == counts.cumsum(axis=0) - counts).all()

    n = 60.0 * scale
    mean = np.outer(left_sizes / n, right_sizes)
    variance = mean * np.outer(1 - left_sizes / n, n - right_sizes) / (n - 1)
    assert (np.abs(counts.mean(axis=2) - mean) <= 4 * np.sqrt(variance / 4000)).all()
    assert counts.var(axis=2) == pytest.approx(variance, rel=0.1)


@pytest.mark.parametrize("scale", [1, 10**11])
def test_value_allocation_is_consistent_across_independent_tasks(scale):
    sizes = np.array([7, 0, 30, 1, 22]) * scale
    value_counts = np.array([25, 1, 14, 20]) * scale
    n = 60.0 * scale
    allocations = np.array(
        [deal(value_counts, block, 4000, [1]) for block in make_blocks(list(sizes))]
    )
    assert (
        (allocations >= 0).all()
        and (allocations.sum(axis=0) == value_counts).all()
        and (allocations.sum(axis=2).T == sizes).all()
    )

    mean = np.outer(sizes / n, value_counts)
    variance = mean * np.outer(1 - sizes / n, n - value_counts) / (n - 1)
    assert (
        np.abs(allocations.mean(axis=1) - mean) <= 4 * np.sqrt(variance / 4000)
    ).all()
    assert allocations.var(axis=1) == pytest.approx(variance, rel=0.1, abs=0.02)


def test_value_allocation_uses_each_target_and_predictor_once(monkeypatch):
    monkeypatch.setattr(task_steps, "_sums_by_keyed_orders", None)
    monkeypatch.setattr(task_steps, "_COUNTS_AT_ONCE", 21)
    sizes = [300, 450, 250]
    predictors = np.array([[-2.0, 1, 1, 600], [3, 1, 1, 399], [50, 1, 1, 1]])

    def sum_over_blocks(targets: np.ndarray) -> np.ndarray:
        y_blocks = zip(np.split(targets, np.cumsum(sizes)), make_blocks(sizes))
        x_block = make_blocks([1000])[0]._asdict()
        sums = (
            task_steps.sums_of_blocks(
                predictors, x_block, y_values, y_block._asdict(), 1000, 30, 0
            )
            for y_values, y_block in y_blocks
        )
        return sum(sums).reshape(30, 4)

    assert (sum_over_blocks(np.ones(1000)) == [47, 47, 1000, 1000]).all()
    sums = sum_over_blocks(targets := np.arange(1000.0) ** 1.5)
    assert len(set(sums[:, 0])) == 30 and np.allclose(
        sums[:, 2:], [targets.sum(), targets @ targets], rtol=1e-12
    )


def test_permutations_from_same_draw_are_uncorrelated_on_sorted_input(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(20, 70, 20_000).astype(float)
    y = np.sort(rng.lognormal(0, 1, 20_000))
    null_gains = np.concatenate(
        [
            reference_gains(x, rng.permuted(np.tile(y, (100, 1)), axis=1))
            for _ in range(40)
        ]
    )

    result = shuffled_gains(
        df_from_array(spark, np.column_stack([x, y]), ["x", "y"]),
        PAIR,
        block_rows=10_000,
    ).first()
    ranks = np.searchsorted(np.sort(null_gains), result.null_gains) / len(null_gains)
    assert (
        len(set(result.null_gains)) == 2000
        and np.abs(np.sort(ranks) - np.linspace(0, 1, 2000)).max() < 0.05
    )
    assert abs(np.corrcoef(ranks[::2], ranks[1::2])[0, 1]) < 0.12


def sums_over_large_blocks(
    x: np.ndarray, y: np.ndarray, n_x_blocks: int, shuffles: int
) -> np.ndarray:
    """Return the sums of x*y, x*y, y and y*y for each permutation, with the targets split into two blocks."""
    values, value_counts = np.unique(x, return_counts=True)
    predictors = np.array_split(
        np.column_stack([values, values**0, values**0, value_counts]), n_x_blocks
    )
    return sum(
        task_steps.sums_of_blocks(
            x_values,
            x_block._asdict(),
            y_values,
            y_block._asdict(),
            len(y),
            shuffles,
            0,
        )
        for x_values, x_block in zip(
            predictors, make_blocks([int(chunk[:, 3].sum()) for chunk in predictors])
        )
        for y_values, y_block in zip(np.split(y, 2), make_blocks([len(y) // 2] * 2))
    ).reshape(shuffles, 4)


@pytest.mark.parametrize(
    ("n_values", "n_x_blocks"), [(50, 1), (30_000, 1), (30_000, 3)]
)
def test_large_blocks_reuse_each_draw_for_many_unbiased_permutations(
    monkeypatch, n_values, n_x_blocks
):
    draw_counts = []
    monkeypatch.setattr(
        task_steps, "deal", lambda *args: draw_counts.append(args[2]) or deal(*args)
    )
    monkeypatch.setattr(
        task_steps, "meet", lambda *args: draw_counts.append(args[3]) or meet(*args)
    )
    rng = np.random.default_rng(0)
    x = rng.integers(n_values, size=90_000).astype(float)
    y = rng.lognormal(0, 1, 90_000)
    sums = sums_over_large_blocks(x - x.mean(), y, n_x_blocks, shuffles=1990)
    assert set(draw_counts) == {50}
    assert len(set(sums[:, 0])) == 1990 and np.allclose(
        sums[:, 2:], [y.sum(), y @ y], rtol=1e-12
    )

    z_scores = sums[:, 0] / (x.std() * y.std() * len(y) / np.sqrt(len(y) - 1))
    assert abs(z_scores.mean()) < 0.09 and z_scores.std() == pytest.approx(1, abs=0.06)
    assert np.mean(abs(z_scores) > 1.96) == pytest.approx(0.05, abs=0.02)
    assert all(
        abs(np.corrcoef(z_scores[:-lag], z_scores[lag:])[0, 1]) < 0.09
        for lag in (1, 2, 40, 41)
    )
