"""Task-level NumPy kernels for permutation tests, each operating on a bounded number of rows.

A pairing of predictors with targets is summarised by four sufficient statistics: the sums of
x*y, weight*x*y, pivot_coef*y and weight*y*y.
"""

from __future__ import annotations

import inspect
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gapsmith.operators.validation.orders import (
    KEYS_PER_PERMUTATION,
    Block,
    deal,
    permute_indices,
    meet,
)
from gapsmith.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_ROWS_PER_BATCH = 128
_PAIRS_AT_ONCE = 2**15
_GUIDE_BITS = 18
_COUNTS_AT_ONCE = 2**18
_PAIRS_PER_DRAW = 5
"""Approximate cost of splitting one predictor value at one bisection level, in keyed-permutation pair lookups."""
_TARGETS_AT_ONCE = 2**16
_MOST_ARRANGEMENTS = 40
_ROWS_PER_ARRANGEMENT = 1024
_ARRANGED_PER_PAIR = 8
"""One keyed-permutation pair lookup costs about as much as permuting this many targets."""
_MEETING, _PREDICTOR_ORDER, _TARGET_ORDER, _ARRANGEMENT = range(4)


def apply_step(
    rows: DataFrame, step: Callable[..., np.ndarray], output: str
) -> DataFrame:
    """Apply `step` to each row, replacing its `_<parameter>` input columns with the `output` array column.

    Rows are processed in small batches because the result arrays are large.
    """
    input_cols = [f"_{name}" for name in inspect.signature(step).parameters]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                results = [
                    step(*row)
                    for row in zip(
                        *(
                            chunk[name].to_numpy(zero_copy_only=False)
                            for name in input_cols
                        )
                    )
                ]
                yield chunk.drop_columns(input_cols).append_column(
                    output, pa.array(results, pa.list_(pa.float64()))
                )

    output_schema = StructType.fromDDL(f"{output} array<double>")
    return rows.mapInArrow(
        process_batches, StructType([*rows.drop(*input_cols).schema, *output_schema])
    )


def gains_of_group(
    points: np.ndarray, sxx: float, syy: float, shuffles: int, stream: int
) -> np.ndarray:
    """Return the observed gain of a group, followed by the gain of each permutation.

    `points` holds the whole group as a flat array of (x, y, weight, pivot_coef).
    """
    x, y, weight, pivot_coef = points.reshape(-1, 4).T.copy()
    factors = np.column_stack([x, weight * x, pivot_coef])
    rng = np.random.default_rng(stream)

    def compute_sums(targets: np.ndarray) -> np.ndarray:
        return np.column_stack([targets @ factors, np.square(targets) @ weight])

    batch_size = max(1, _PAIRS_AT_ONCE // len(y))
    batches = (
        np.tile(y, (min(batch_size, shuffles - start), 1))
        for start in range(0, shuffles, batch_size)
    )
    sums = [
        compute_sums(y[None]),
        *(
            compute_sums(rng.permuted(targets, axis=1, out=targets))
            for targets in batches
        ),
    ]
    return gains_from_sums(np.concatenate(sums), len(y), sxx, syy, weight @ x**2)


def sums_of_blocks(
    predictors: np.ndarray,
    x_place: dict,
    targets: np.ndarray,
    y_place: dict,
    size: int,
    shuffles: int,
    stream: int,
) -> np.ndarray:
    """Compute each permutation's four partial sums over the pairs between a predictor block and a target block.

    `predictors` is a flat array of (x, weight, pivot_coef, row count), and `size` is the whole group's row count.

    Sampling a pairing costs far more than computing its sums, so a large block precomputes several random orderings
    of its targets and each draw yields one permutation per ordering. Each is a uniform permutation of the whole
    group. Permutations from different draws are independent; those from the same draw share only the set of
    predictors assigned to each block. Rows must therefore be hash-partitioned into blocks: the correlation between
    sums is then about 1 / (rows per block), which adds at most about 0.1% to the variance of a mean over permutations.
    """
    values = predictors.reshape(-1, 4)
    x_block = Block(**x_place)
    y_block = Block(**y_place)
    x, weight, pivot_coef, repeats = values.T
    factors = np.column_stack([x, weight * x, pivot_coef, weight])
    repeats = repeats.astype(np.int64)

    # These choices depend only on group-level values, so they are consistent across all blocks of a group.
    split_depth = len(y_block.lower_halves)
    optimal_orderings = math.isqrt(
        _ARRANGED_PER_PAIR * int(shuffles) >> len(x_block.lower_halves)
    )
    n_orderings = max(
        1,
        min(
            _MOST_ARRANGEMENTS,
            optimal_orderings,
            (size >> split_depth) // _ROWS_PER_ARRANGEMENT,
        ),
    )
    rng = np.random.default_rng([stream, _ARRANGEMENT, y_block.number])
    n_draws = -(-shuffles // n_orderings)
    permuted_targets = np.array(
        [targets, *(rng.permutation(targets) for _ in range(n_orderings - 1))]
    ).T.copy()

    if (
        repeats.sum() == size
        and _PAIRS_PER_DRAW * len(values) * split_depth <= size >> split_depth
    ):
        sums = _sample_low_cardinality_sums(
            factors, repeats, permuted_targets, y_block, n_draws, stream
        )
    else:
        sums = _sums_by_keyed_orders(
            factors, repeats, x_block, permuted_targets, y_block, size, n_draws, stream
        )
    return sums.ravel()[: 4 * shuffles]


def _sample_low_cardinality_sums(
    factors: np.ndarray,
    repeats: np.ndarray,
    permuted_targets: np.ndarray,
    block: Block,
    n_draws: int,
    stream: int,
) -> np.ndarray:
    """Compute the partial sums for a low-cardinality predictor.

    Samples the block's count of each predictor value, then assigns the values to its rows at random.
    """
    rows = np.arange(len(permuted_targets))
    value_idx = np.empty(len(permuted_targets), np.min_scalar_type(len(factors)))
    sums = np.zeros((n_draws, permuted_targets.shape[1], 4))
    chunk_size = _TARGETS_AT_ONCE // permuted_targets.shape[1]
    rng = np.random.default_rng([stream, _TARGET_ORDER, block.number])
    batch_size = max(1, _COUNTS_AT_ONCE // len(factors))
    for first_draw in range(0, n_draws, batch_size):
        sampled_counts = deal(
            repeats,
            block,
            min(batch_size, n_draws - first_draw),
            [stream, _MEETING, first_draw],
        )
        for draw, counts in enumerate(sampled_counts, first_draw):
            rng.shuffle(rows)
            value_idx[rows] = np.repeat(
                np.arange(len(factors), dtype=value_idx.dtype), counts
            )
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(rows), chunk_size)
            ):
                sums[draw] += _compute_pair_sums(
                    factors.take(value_idx[chunk], axis=0), permuted_targets[chunk]
                )
    return sums


def _sums_by_keyed_orders(
    factors: np.ndarray,
    repeats: np.ndarray,
    x_block: Block,
    permuted_targets: np.ndarray,
    y_block: Block,
    size: int,
    n_draws: int,
    stream: int,
) -> np.ndarray:
    """Compute the partial sums for any predictor by looking up paired rows in a keyed permutation of each block."""
    n_predictors = int(repeats.sum())
    lookup_value_idx = _build_run_lookup(repeats)
    counts, x_starts, y_starts = meet(
        x_block, y_block, size, n_draws, [stream, _MEETING]
    )
    x_keys, y_keys = (
        np.random.default_rng([stream, side, block.number]).integers(
            2**64, size=(n_draws, KEYS_PER_PERMUTATION), dtype="u8"
        )
        for side, block in ((_PREDICTOR_ORDER, x_block), (_TARGET_ORDER, y_block))
    )

    chunk_size = min(_PAIRS_AT_ONCE, _TARGETS_AT_ONCE // permuted_targets.shape[1])
    sums = np.zeros((n_draws, permuted_targets.shape[1], 4))
    batch_size = max(1, chunk_size // max(counts.max(), 1))
    for batch in (
        slice(first_draw, first_draw + batch_size)
        for first_draw in range(0, n_draws, batch_size)
    ):
        for first_pair in range(0, max_pairs := counts[batch].max(), _PAIRS_AT_ONCE):
            offsets = np.arange(first_pair, min(first_pair + _PAIRS_AT_ONCE, max_pairs))
            is_pair = offsets < counts[batch, None]
            value_idx = lookup_value_idx(
                permute_indices(
                    (x_starts[batch, None] + offsets) * is_pair,
                    n_predictors,
                    x_keys[batch],
                )
            )
            target_idx = (y_starts[batch, None] + offsets) * is_pair
            # Target indices need no permutation when all targets pair with the same predictor block.
            target_idx = (
                target_idx
                if n_predictors == size
                else permute_indices(target_idx, len(permuted_targets), y_keys[batch])
            )
            paired_factors = factors.take(value_idx, axis=0)
            paired_factors[~is_pair] = 0.0
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(offsets), chunk_size)
            ):
                sums[batch] += _compute_pair_sums(
                    paired_factors[:, chunk],
                    permuted_targets.take(target_idx[:, chunk], axis=0),
                )
    return sums


def _compute_pair_sums(factors: np.ndarray, permuted_targets: np.ndarray) -> np.ndarray:
    """Compute the four sums for each target ordering, pairing `factors` and `permuted_targets` row by row."""
    y = permuted_targets.swapaxes(-1, -2)
    return np.concatenate(
        [y @ factors[..., :3], np.square(y) @ factors[..., 3:]], axis=-1
    )


def gains_from_sums(
    sums: np.ndarray, size: int, sxx: float, syy: float, weighted_xx: float
) -> np.ndarray:
    """Compute each pairing's gain from its sums over a whole group.

    The gain is the leave-one-out RMSE of the mean baseline minus that of the linear fit.
    """
    xy, weighted_xy, pivot_error, weighted_yy = sums.reshape(-1, 4).T
    if sxx == 0 or syy == 0:
        return np.zeros(len(xy))
    slope = xy / sxx
    press = (
        weighted_yy - 2 * slope * weighted_xy + slope**2 * weighted_xx + pivot_error**2
    )
    press[press < 1e-14 * weighted_yy] = 0.0
    return math.sqrt(syy * size) / (size - 1) - np.sqrt(press / size)


def _build_run_lookup(run_lengths: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps row indices to run indices in a run-length encoding.

    A coarse lookup table resolves most rows; the rest fall back to binary search.
    """
    run_ends = np.cumsum(run_lengths)
    shift = max(
        0,
        int(run_ends[-1]).bit_length()
        - max(_GUIDE_BITS, len(run_ends).bit_length() + 3),
    )
    lookup_table = np.searchsorted(
        run_ends, np.arange(0, run_ends[-1], 1 << shift), "right"
    )

    def find_runs(rows: np.ndarray) -> np.ndarray:
        runs = lookup_table[rows >> shift]
        needs_search = run_ends[runs] <= rows
        runs[needs_search] = np.searchsorted(run_ends, rows[needs_search], "right")
        return runs

    return find_runs
