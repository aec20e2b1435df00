"""Multivariate normal model for tables with too many missingness patterns to summarise individually.

The model is fitted by expectation maximisation (Dempster, Laird and Rubin 1977). In each iteration, every task imputes
its rows under the current model and emits one cross-product matrix. Using the precision matrix keeps each row's linear
solve as small as its number of missing values. Multiple models, each with its own row weights, share the same scans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    number_literal,
    quote_identifiers,
)
from gapsmith.functions.formulas import (
    sum_squared_deviations,
    standard_normal,
    standard_uniform,
    stable_mean,
)
from gapsmith.operators.relational import count_missing, incomplete_rows
from gapsmith.scaling.settings import get_compute_partitions
from gapsmith.scaling.shipping import register_pickle_by_value
from gapsmith.scaling.workspace import materialize

register_pickle_by_value(__name__)

_MIN_VARIANCE = 1e-10
"""Keeps the precision matrix finite when a column is constant or perfectly collinear with others."""

_MAX_CELLS_PER_BATCH = 2**20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class NormalModels:
    """Models stacked along the first axis of `means` and `covariances`, standardised by `centres` and `scales`."""

    columns: Sequence[str]
    centres: np.ndarray
    scales: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @property
    def precisions(self) -> np.ndarray:
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariances)
        return (
            eigenvectors
            / np.maximum(eigenvalues, _MIN_VARIANCE)[:, None]
            @ eigenvectors.transpose(0, 2, 1)
        )

    @property
    def values(self) -> Column:
        """The `_values` array column: a row's standardised values, with NaN in place of nulls."""
        standardised_exprs = (
            f"nvl(({name} - {number_literal(centre)}) / {number_literal(scale or 1)}, double('NaN'))"
            for name, centre, scale in zip(
                quote_identifiers(self.columns), self.centres, self.scales
            )
        )
        return expr(f"array({', '.join(standardised_exprs)}) AS _values")


def fit_normal(
    df: DataFrame,
    columns: Sequence[str],
    n_resamples: int = 0,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_iterations: int = 500,
) -> NormalModels:
    """Fit the maximum-likelihood model, or one for each of `n_resamples` Bayesian bootstrap samples (Rubin 1981).

    Fitting stops once every parameter changes by less than `tolerance` times the standard error of a mean.
    Convergence is slower when more data is missing. Complete rows are not required.
    """
    df = df.filter(f"{count_missing(columns)} < {len(columns)}")
    stats_exprs = (
        f"array(nvl({stable_mean(value)}, 0), nvl(sqrt(try_divide({sum_squared_deviations(value)}, count({value}))), 0))"
        for value in (f"double({name})" for name in quote_identifiers(columns))
    )
    n_rows, *column_stats = df.selectExpr("count(*)", *stats_exprs).first()
    centres, scales = np.array(column_stats, float).T
    initial_covariances = np.tile(np.diag(np.sign(scales)), (n_resamples or 1, 1, 1))
    models = NormalModels(
        columns,
        centres,
        scales,
        np.zeros(initial_covariances.shape[:2]),
        initial_covariances,
    )
    if not n_rows:
        return models

    exponential_expr = f"-ln({standard_uniform(f'{seed}L', 'model', ROW_ID)})"
    weights_expr = (
        f"transform(sequence(1, {n_resamples}), model -> {exponential_expr})"
        if n_resamples
        else "array(1D)"
    )
    weighted_df = df.select(models.values, *named_exprs(_weights=weights_expr))
    weighted_df = materialize(
        weighted_df.repartition(get_compute_partitions(df.sparkSession))
    )
    for _ in range(max_iterations):
        moments = _compute_expected_products(
            weighted_df, models.means, models.precisions
        )
        mean_shifts = moments[:, -1, :-1]
        covariances = (
            moments[:, :-1, :-1] - mean_shifts[:, :, None] * mean_shifts[:, None, :]
        )
        max_change = max(
            np.abs(mean_shifts).max(), np.abs(covariances - models.covariances).max()
        )
        models = replace(
            models, means=models.means + mean_shifts, covariances=covariances
        )
        if max_change * math.sqrt(n_rows) < tolerance:
            break
    return models


def draw_missing_values(df: DataFrame, models: NormalModels, seed: int) -> DataFrame:
    """Sample a `drawn_value` per missing cell (`row_id`, `field_name`) and model; `completion` numbers models from 1."""
    field_names = pa.array(models.columns)
    centres = models.centres
    scales = models.scales
    means = models.means
    precisions = models.precisions

    def draw_partition(batches: Batches) -> Batches:
        for batch in batches:
            values = _column_to_matrix(batch, "_values")
            noise = _column_to_matrix(batch, "_noise")
            model_ids = batch[0].to_numpy() - 1
            samples = means[model_ids]
            for model_id in np.unique(model_ids):
                model_rows = np.flatnonzero(model_ids == model_id)
                for (
                    row_idx,
                    missing_idx,
                    cond_means,
                    cov_factors,
                ) in _iter_conditional_distributions(
                    values[model_rows] - means[model_id], precisions[model_id]
                ):
                    samples[model_rows[row_idx], missing_idx] += cond_means + np.einsum(
                        "rij,rj->ri",
                        cov_factors,
                        noise[model_rows[row_idx], missing_idx],
                    )
            missing_rows, missing_cols = np.nonzero(np.isnan(values))
            output_batch = (
                batch.select(["completion", ROW_ID])
                .take(missing_rows)
                .append_column("field_name", field_names.take(missing_cols))
            )
            yield output_batch.append_column(
                "drawn_value",
                pa.array(
                    centres[missing_cols]
                    + scales[missing_cols] * samples[missing_rows, missing_cols]
                ),
            )

    key_exprs = named_exprs(
        completion=f"explode(sequence(1, {len(means)}))", row_id=f"bigint({ROW_ID})"
    )
    noise_expr = standard_normal(f"{seed}L", "completion", ROW_ID, "field")
    incomplete_df = incomplete_rows(df, models.columns).select(
        *key_exprs, models.values
    )
    incomplete_df = with_exprs(
        incomplete_df,
        _noise=f"transform(_values, (value, field) -> if(isnan(value), {noise_expr}, 0D))",
    )
    return incomplete_df.mapInArrow(
        draw_partition,
        f"completion int, {ROW_ID} bigint, field_name string, drawn_value double",
    )


def with_mahalanobis_distance(df: DataFrame, models: NormalModels) -> DataFrame:
    """Add `_distance`: the squared Mahalanobis distance of the observed `_values` from the first model's mean."""
    mean = models.means[0]
    precision = models.precisions[0]

    def compute_distances(batches: Batches) -> Batches:
        for batch in batches:
            deviations = _column_to_matrix(batch, "_values") - mean
            # Missing values set to their conditional means contribute nothing to the distance.
            for row_idx, missing_idx, cond_means, _ in _iter_conditional_distributions(
                deviations.copy(), precision
            ):
                deviations[row_idx, missing_idx] = cond_means
            yield batch.append_column(
                "_distance",
                pa.array(np.einsum("ri,ri->r", deviations @ precision, deviations)),
            )

    return df.mapInArrow(
        compute_distances, with_exprs(df, _distance="double(NULL)").schema
    )


def _compute_expected_products(
    df: DataFrame, means: np.ndarray, precisions: np.ndarray
) -> np.ndarray:
    """Return each model's weighted mean of the expected outer products of row deviations, with a constant 1 appended."""
    n_models, size = len(means), means.shape[1] + 1

    def accumulate_products(batches: Batches) -> Batches:
        products = np.zeros((n_models, size * size))
        for batch in batches:
            values = _column_to_matrix(batch, "_values")
            for total, mean, precision, weights in zip(
                products, means, precisions, _column_to_matrix(batch, "_weights").T
            ):
                completed = np.column_stack([values - mean, np.ones(len(batch))])
                for (
                    row_idx,
                    missing_idx,
                    cond_means,
                    cov_factors,
                ) in _iter_conditional_distributions(values - mean, precision):
                    completed[row_idx, missing_idx] = cond_means
                    weighted_cov = weights[row_idx, None] * (
                        cov_factors @ cov_factors.transpose(0, 2, 1)
                    )
                    flat_idx = missing_idx[:, :, None] * size + missing_idx[:, None, :]
                    total += np.bincount(
                        flat_idx.ravel(), weighted_cov.ravel(), size * size
                    )
                total += (completed.T * weights @ completed).ravel()
        yield pa.record_batch(
            {"cell": np.arange(products.size), "product": products.ravel()}
        )

    totals_df = (
        df.mapInArrow(accumulate_products, "cell bigint, product double")
        .groupBy("cell")
        .agg(*named_exprs(total="sum(product)"))
    )
    products = (
        totals_df.toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
        .reshape(n_models, size, size)
    )
    return products / products[:, -1:, -1:]


def _iter_conditional_distributions(
    deviations: np.ndarray, precision: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the conditional distributions of missing values, in batches of rows with the same missing count.

    Each item holds the row indices, missing column indices, conditional means and conditional covariance factors.
    """
    is_missing = np.isnan(deviations)
    precision_weighted = np.where(is_missing, 0.0, deviations) @ precision
    missing_counts = is_missing.sum(axis=1)
    for n_missing in np.unique(missing_counts[missing_counts > 0]):
        matching_rows = np.flatnonzero(missing_counts == n_missing)
        for row_idx in np.array_split(
            matching_rows[:, None],
            len(matching_rows) * n_missing**2 // _MAX_CELLS_PER_BATCH + 1,
        ):
            missing_idx = np.nonzero(is_missing[row_idx[:, 0]])[1].reshape(
                -1, n_missing
            )
            precision_factors = np.linalg.cholesky(
                precision[missing_idx[:, :, None], missing_idx[:, None, :]]
            ).transpose(0, 2, 1)
            cov_factors = np.linalg.inv(precision_factors)
            yield row_idx, missing_idx, -np.einsum(
                "rij,rj->ri",
                cov_factors,
                np.einsum(
                    "rij,ri->rj", cov_factors, precision_weighted[row_idx, missing_idx]
                ),
            ), cov_factors


def _column_to_matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].flatten().to_numpy().reshape(len(batch), -1)
