"""Multiple imputation: draw several completed datasets and pool them so the variance includes imputation uncertainty."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, inline, lit

from gapsmith.functions.columns import (
    ROW_ID,
    array_literal,
    with_exprs,
    named_exprs,
    number_literal,
    quote_identifier,
    text_literal,
)
from gapsmith.functions.formulas import (
    sum_squared_deviations,
    standard_normal,
    stable_mean,
)
from gapsmith.operators.imputation.chain import ImputationChain, PatternMoments
from gapsmith.operators.imputation.normal import draw_missing_values, fit_normal
from gapsmith.operators.imputation.patterns import MAX_COLUMNS, missing_pattern_expr
from gapsmith.operators.regression.points import MIN_TRAINING_ROWS
from gapsmith.operators.relational import aggregate_long, incomplete_rows, explode_rows

_RESAMPLE_TOLERANCE = 0.02
"""Bootstrap models differ by about one standard error, so a much tighter convergence tolerance is unnecessary."""


def draw_imputations(
    df: DataFrame,
    columns: Sequence[str],
    completions: int = 20,
    n_iterations: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Return a `drawn_value` for every missing cell (`row_id`, `field_name`) in each `completion`, numbered from 1.

    Each completion runs an independent chain of linear regressions with residual noise, whose parameters are
    sampled from their posterior at every step. A row's noise is a hash of the seed, the completion and
    the row ID, so it does not depend on partitioning. The result is empty if there are too few complete rows.

    These chains converge to a multivariate normal model. Above `MAX_COLUMNS` columns, each completion is sampled
    directly from that model, fitted to its own bootstrap sample (Honaker and King 2010), and `n_iterations` is
    ignored. Wide tables rarely have complete rows, so this path only requires a few non-null values per column.
    """
    if len(columns) > MAX_COLUMNS:
        usable_df = df.filter(lit(df.selectExpr(_has_enough_rows(columns)).first()[0]))
        return draw_missing_values(
            usable_df,
            fit_normal(usable_df, columns, completions, seed, _RESAMPLE_TOLERANCE),
            seed,
        )
    moments = PatternMoments.measure(df, columns)
    chains = []
    if moments.counts[moments.observed.all(axis=1)].sum() >= MIN_TRAINING_ROWS:
        chains = [
            _sample_chain(moments, n_iterations, np.random.default_rng([seed, i]))
            for i in range(completions)
        ]
    incomplete_df = with_exprs(
        incomplete_rows(df, columns), _pattern=missing_pattern_expr(columns)
    )
    incomplete_df = incomplete_df.join(
        broadcast(_build_draw_weights(df.sparkSession, chains)), "_pattern"
    )

    noise_exprs = {
        f"_draw_{i}": f"if({quote_identifier(name)} IS NULL, {standard_normal(f'{seed}L', 'completion', ROW_ID, str(i))}, 0D)"
        for i, name in enumerate(columns)
    }
    cell_exprs = []
    for i, name in enumerate(columns):
        deviation_expr = " + ".join(
            f"_weights[{i}][{j}] * {term}"
            for j, term in enumerate([*moments.row_terms, *noise_exprs])
        )
        value_expr = f"if({quote_identifier(name)} IS NULL, {number_literal(moments.column_means[i])} + ({deviation_expr}), NULL)"
        cell_exprs.append({"field_name": text_literal(name), "drawn_value": value_expr})
    return explode_rows(
        with_exprs(incomplete_df, **noise_exprs), cell_exprs, ["completion", ROW_ID]
    ).filter("drawn_value IS NOT NULL")


def _has_enough_rows(columns: Sequence[str]) -> str:
    """Return an aggregate SQL expression that checks whether there are enough rows to fit the models."""
    if len(columns) > MAX_COLUMNS:
        return f"least({', '.join(f'count({quote_identifier(name)})' for name in columns)}) >= {MIN_TRAINING_ROWS}"
    return f"count_if({missing_pattern_expr(columns)} = {(1 << len(columns)) - 1}) >= {MIN_TRAINING_ROWS}"


def _build_draw_weights(
    spark: SparkSession, chains: Sequence[ImputationChain]
) -> DataFrame:
    """Return one row per pattern and completion with each column's weights for the row terms and the normal draws."""
    weight_rows = [
        {
            "_pattern": pattern,
            "completion": completion,
            "_weights": np.hstack(
                [linear_maps, _symmetric_matrix_sqrt(noise_cov)]
            ).tolist(),
        }
        for completion, chain in enumerate(chains, 1)
        for pattern, linear_maps, noise_cov in zip(
            chain.table.patterns.tolist(), chain.maps, chain.noise
        )
    ]
    weights_literal = array_literal(
        weight_rows,
        "struct<_pattern: int, completion: int, _weights: array<array<double>>>",
    )
    return spark.range(0, 1, numPartitions=1).select(inline(weights_literal))


def _sample_chain(
    moments: PatternMoments, n_iterations: int, rng: np.random.Generator
) -> ImputationChain:
    chain = ImputationChain.from_means(moments)
    incomplete_columns = [
        column for column in moments.visiting_order if moments.gaps[column]
    ]
    for column in incomplete_columns * n_iterations:
        fit = chain.regression(column)
        scales = np.sqrt(np.where(fit.xx.diagonal() > 0, fit.xx.diagonal(), 1.0))
        xx_inverse = np.linalg.pinv(
            fit.xx / np.outer(scales, scales), rcond=1e-12, hermitian=True
        )
        slopes = xx_inverse @ (fit.xy / scales) / scales
        rss = fit.yy - slopes @ fit.xy
        variance = (rss if rss > 1e-13 * fit.yy else 0.0) / rng.chisquare(
            max(fit.n - len(slopes) - 1, 1)
        )
        param_noise = rng.standard_normal(len(slopes) + 1) * np.sqrt(variance)
        slopes += _symmetric_matrix_sqrt(xx_inverse) @ param_noise[1:] / scales
        chain = chain.overwrite(
            fit,
            slopes,
            shift=param_noise[0] / np.sqrt(fit.n),
            residual_variance=variance,
        )
    return chain


def _symmetric_matrix_sqrt(covariance: np.ndarray) -> np.ndarray:
    """Return the symmetric matrix square root, which is also defined for singular matrices."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return eigenvectors * np.sqrt(np.maximum(eigenvalues, 0.0)) @ eigenvectors.T


def pool_means(df: DataFrame, draws_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pool each column's mean and its variance over the completions in `draws_df` using Rubin's rules (Rubin 1987).

    `within_var` is the usual sampling variance of the mean, `between_var` is the variance of the per-completion
    means, and `total_var` combines the two. The estimates are null if there are too few rows to draw from.
    """
    observed_stats_df = aggregate_long(
        df,
        [
            {
                "field_name": text_literal(name),
                "n": "count(*)",
                "n_missing": f"count(*) - count({quote_identifier(name)})",
                "_usable": _has_enough_rows(columns),
                "_mean": stable_mean(f"double({quote_identifier(name)})"),
                "_squares": sum_squared_deviations(f"double({quote_identifier(name)})"),
            }
            for name in columns
        ],
    )
    draw_stats_df = draws_df.groupBy("field_name", "completion").agg(
        *named_exprs(
            _drawn_mean=stable_mean("drawn_value"),
            _drawn_squares=sum_squared_deviations("drawn_value"),
        )
    )
    completion_stats_df = with_exprs(
        observed_stats_df.join(draw_stats_df, "field_name", "left"),
        _gap="coalesce(_drawn_mean - _mean, 0D)",
        _share="try_divide(n_missing, n)",
    )
    sum_squares_expr = "_squares + coalesce(_drawn_squares, 0D) + _gap * _gap * _share * (n - n_missing)"
    completion_stats_df = with_exprs(
        completion_stats_df,
        _estimate="_mean + _gap * _share",
        _variance=f"try_divide({sum_squares_expr}, n * (n - 1D))",
    )
    between_var_expr = "coalesce(var_samp(_estimate), 0D)"
    estimate_exprs = {
        "pooled_mean": "avg(_estimate)",
        "within_var": "avg(_variance)",
        "between_var": between_var_expr,
        "total_var": f"avg(_variance) + (1 + 1D / count(*)) * {between_var_expr}",
    }
    grouped = completion_stats_df.groupBy(
        *named_exprs(column_name="field_name"), "n", "n_missing"
    )
    return grouped.agg(
        *named_exprs(
            **{
                name: f"if(every(_usable), {expr}, NULL)"
                for name, expr in estimate_exprs.items()
            }
        )
    )
