"""Chained-equation imputation for tables too wide to aggregate by full missingness pattern.

Each step imputes one column as a linear function of the others, so its effect on a cross-product matrix can be
computed without rescanning the rows. Columns are therefore processed in sweeps of about a dozen. A single scan
aggregates the cross-products per missingness pattern within a sweep, which is enough to fit all of its columns.

The first sweep of a round scans every row. Later sweeps scan only the rows they will update and derive the
cross-products of the remaining rows by subtracting from the total. Each scan replays the most recent steps, and
imputed values are materialized only every few rounds, so the cost per round stays bounded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from gapsmith.functions.columns import named_exprs, number_literal, quote_identifiers
from gapsmith.functions.formulas import stable_mean
from gapsmith.operators.imputation.chain import RegressionMoments
from gapsmith.scaling.settings import get_compute_partitions
from gapsmith.scaling.shipping import register_pickle_by_value
from gapsmith.scaling.workspace import materialize

register_pickle_by_value(__name__)

_SWEEP_BYTES = 32 * 2**20
"""Memory budget for all cross-product matrices of one sweep. Determines the number of columns per sweep."""

_ROUNDS_REPLAYED = 6

_TOTALS = "pattern bigint, products binary, change double"

Batches = Iterator[pa.RecordBatch]
FitFunction = Callable[[RegressionMoments], np.ndarray]


class _ImputationStep(NamedTuple):
    """Imputes `column` as the dot product of the mean-centered row and `weights`, whose last entry is the intercept."""

    column: int
    weights: np.ndarray


@dataclass(frozen=True)
class WideChain:
    """A fitted sequence of imputation steps. `means` holds None for all-null columns."""

    columns: Sequence[str]
    means: Sequence[float | None]
    steps: Sequence[_ImputationStep]

    def complete(self, df: DataFrame) -> DataFrame:
        """Add the `_completed` array of observed and imputed values. Columns that were all null at fit time are null."""
        steps, n_columns = self.steps, len(self.columns)

        def impute_batches(batches: Batches) -> Batches:
            for batch in batches:
                values = _apply_steps(*_start(batch), steps)[:, :n_columns].ravel()
                list_array = pa.FixedSizeListArray.from_arrays(values, n_columns).cast(
                    batch["_values"].type
                )
                yield batch.set_column(1, "_values", list_array)

        rows = df.select(
            struct(*quote_identifiers(df.columns)).alias("_row"),
            _build_deviations_column(self.columns, self.means),
        )
        values = (
            f"_values[{i}] + {number_literal(mean)}"
            for i, mean in enumerate(self.means)
        )
        return rows.mapInArrow(impute_batches, rows.schema).select(
            "_row.*", *named_exprs(_completed=f"array({', '.join(values)})")
        )


def fit_wide_chain(
    df: DataFrame,
    columns: Sequence[str],
    fit: FitFunction,
    max_rounds: int,
    tolerance: float,
) -> tuple[WideChain, int]:
    """Fit the imputation chain and return it with the number of rounds run.

    Stops before `max_rounds` once every row changes by less than `tolerance` times the largest absolute observed value.
    """
    stats_exprs = [
        f"array(count({name}), coalesce({stable_mean(f'double({name})')}, 0), coalesce(max(abs(double({name}))), 0))"
        for name in quote_identifiers(columns)
    ]
    counts, means, max_abs_values = np.array(
        df.selectExpr(*stats_exprs).first(), float
    ).T
    means = [mean if count else None for mean, count in zip(means.tolist(), counts)]
    column_order = [
        column
        for column in np.argsort(-counts, kind="stable").tolist()
        if counts[column]
    ]
    if not column_order:
        return WideChain(columns, means, []), 0

    first_sweep, *later_sweeps = batched(
        column_order,
        max(1, (_SWEEP_BYTES // (8 * (len(columns) + 1) ** 2)).bit_length() - 1),
    )
    rows = materialize(df.select(_build_deviations_column(columns, means))).coalesce(
        get_compute_partitions(df.sparkSession)
    )
    materialized_steps: list[_ImputationStep] = []
    steps: list[_ImputationStep] = []
    for n_rounds in range(max_rounds):
        products, change = _measure(rows, first_sweep, steps, len(column_order))
        if n_rounds and change < tolerance * max_abs_values.max():
            return WideChain(columns, means, materialized_steps + steps), n_rounds
        if len(steps) >= _ROUNDS_REPLAYED * len(column_order):
            rows = materialize(_with_imputed_values(rows, steps))
            materialized_steps = materialized_steps + steps
            steps = []
        new_steps, total_products = _run_sweep(products, first_sweep, column_order, fit)
        steps = steps + new_steps
        for sweep in later_sweeps:
            incomplete_df = rows.filter(
                " OR ".join(f"isnan(_values[{column}])" for column in sweep)
            )
            products, _ = _measure(incomplete_df, sweep, steps, 0)
            new_steps, total_products = _run_sweep(
                {0: total_products - sum(products.values()), **products},
                sweep,
                column_order,
                fit,
            )
            steps = steps + new_steps
    return WideChain(columns, means, materialized_steps + steps), max_rounds


def _run_sweep(
    products: dict[int, np.ndarray],
    sweep: Sequence[int],
    usable: Sequence[int],
    fit: FitFunction,
) -> tuple[list[_ImputationStep], np.ndarray]:
    """Fit one step per column in `sweep`. Return the steps and the updated cross-product matrix of the whole table."""
    patterns = np.array(list(products))
    matrices = np.array(list(products.values()))
    steps = []
    for bit, column in enumerate(sweep):
        is_missing = (patterns >> bit & 1).astype(bool)
        predictors = sorted(set(usable) - {column})
        observed_products = matrices[~is_missing].sum(axis=0)
        n = observed_products[-1, -1]
        mean = observed_products[-1] / observed_products[-1, -1]
        centered_products = observed_products - n * np.outer(mean, mean)
        xx = centered_products[np.ix_(predictors, predictors)]
        xy = centered_products[predictors, column]
        yy = centered_products[column, column]

        weights = np.zeros(len(observed_products))
        weights[predictors] = fit(
            RegressionMoments(
                column, predictors, int(n), mean[predictors], mean[column], xx, xy, yy
            )
        )
        weights[-1] = mean[column] - weights @ mean
        matrices[is_missing, column, :] = (weights @ matrices)[is_missing]
        matrices[is_missing, :, column] = (matrices @ weights)[is_missing]
        steps.append(_ImputationStep(column, weights))
    return steps, matrices.sum(axis=0)


def _measure(
    rows: DataFrame,
    sweep: Sequence[int],
    steps: Sequence[_ImputationStep],
    n_recent: int,
) -> tuple[dict[int, np.ndarray], float]:
    """Apply `steps` and aggregate the cross-products per missingness pattern of the `sweep` columns.

    Also returns the largest L1 change in any row over the last `n_recent` steps.
    """
    earlier_steps = steps[: len(steps) - n_recent]
    recent_steps = steps[len(steps) - n_recent :]

    def compute_partial_products(batches: Batches) -> Batches:
        products, change = defaultdict(float), 0.0
        for batch in batches:
            values, missing_mask = _start(batch)
            previous_values = _apply_steps(values, missing_mask, earlier_steps).copy()
            change = max(
                change,
                np.abs(
                    _apply_steps(values, missing_mask, recent_steps) - previous_values
                )
                .sum(axis=1)
                .max(),
            )
            patterns = missing_mask[:, sweep] @ (1 << np.arange(len(sweep)))
            sort_order = np.argsort(patterns)
            patterns, group_starts = np.unique(patterns[sort_order], return_index=True)
            for pattern, group_values in zip(
                patterns.tolist(), np.split(values[sort_order], group_starts[1:])
            ):
                products[pattern] += group_values.T @ group_values
        return _serialize_products(products, change)

    partial_totals = rows.mapInArrow(compute_partial_products, _TOTALS).repartition(
        "pattern"
    )
    totals = partial_totals.mapInArrow(
        lambda batches: _serialize_products(*_sum_partial_products(batches)), _TOTALS
    )
    return _sum_partial_products(totals.toArrow().to_batches())


def _with_imputed_values(
    rows: DataFrame, steps: Sequence[_ImputationStep]
) -> DataFrame:
    """Return `rows` with a `_fills` array holding each row's imputed values after applying `steps`."""

    def impute_batches(batches: Batches) -> Batches:
        for batch in batches:
            values, missing_mask = _start(batch)
            offsets = np.append(0, missing_mask.sum(axis=1).cumsum())
            imputed_values = pa.ListArray.from_arrays(
                offsets, _apply_steps(values, missing_mask, steps)[:, :-1][missing_mask]
            )
            yield batch.select(["_values"]).append_column("_fills", imputed_values)

    return rows.mapInArrow(
        impute_batches,
        rows.select("_values", *named_exprs(_fills="array(double(NULL))")).schema,
    )


def _serialize_products(products: dict[int, np.ndarray], change: float) -> Batches:
    if products:
        matrices = [matrix.tobytes() for matrix in products.values()]
        yield pa.record_batch(
            {
                "pattern": list(products),
                "products": matrices,
                "change": [change] * len(products),
            }
        )


def _sum_partial_products(batches: Batches) -> tuple[dict[int, np.ndarray], float]:
    products, change = defaultdict(float), 0.0
    for batch in batches:
        for pattern, matrix_bytes, partial_change in zip(*batch.to_pydict().values()):
            flat_matrix = np.frombuffer(matrix_bytes)
            products[pattern] += flat_matrix.reshape(round(len(flat_matrix) ** 0.5), -1)
            change = max(change, partial_change)
    return products, change


def _build_deviations_column(
    columns: Sequence[str], means: Sequence[float | None]
) -> Column:
    """Build the `_values` array of each row's deviations from `means`, with NaN for missing values."""
    deviation_exprs = (
        f"nvl({name} - {number_literal(mean)}, double('NaN'))"
        for name, mean in zip(quote_identifiers(columns), means)
    )
    return expr(f"array({', '.join(deviation_exprs)}) AS _values")


def _start(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch as a matrix with a trailing intercept column, along with its missing-value mask.

    Missing values are initialized from `_fills` if present, otherwise to the column mean (zero after centering).
    """
    values = batch["_values"].flatten().to_numpy().reshape(len(batch), -1)
    missing_mask = np.isnan(values)
    values = np.column_stack([values, np.ones(len(batch))])
    values[:, :-1][missing_mask] = (
        batch["_fills"].flatten().to_numpy() if "_fills" in batch.column_names else 0.0
    )
    return values, missing_mask


def _apply_steps(
    values: np.ndarray, missing_mask: np.ndarray, steps: Sequence[_ImputationStep]
) -> np.ndarray:
    for column, weights in steps:
        missing_rows = np.flatnonzero(missing_mask[:, column])
        values[missing_rows, column] = values[missing_rows] @ weights
    return values
