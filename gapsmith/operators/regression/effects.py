"""Two-way fixed effects least squares for categorical columns of any cardinality.

The input has one row per *cell*, an observed pair of categories `_a, _b`, with its row count `_n` and its means.
Given the `_a` effects, each `_b` effect is a group mean, so only the normal equations for `_a` need solving. They
form the Laplacian system of a graph in which two `_a` categories are connected through each `_b` they share. Small
graphs are solved directly on the driver, and larger ones with a distributed conjugate gradient solver.

Individual effects are not identifiable: only the sum of an `_a` and a `_b` effect in one connected `_component` is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gapsmith.functions.columns import with_exprs, named_exprs, number_literal
from gapsmith.scaling.components import connected_components
from gapsmith.scaling.settings import get_broadcast_threshold
from gapsmith.scaling.skew import lookup
from gapsmith.scaling.workspace import store

_BYTES_PER_LINK = 32
_GROUPS_AT_ONCE = 1024
_TOLERANCE = 1e-12
_MAX_STEPS = 10_000


def fit_two_way_effects(
    cells: DataFrame, values: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the `_a` and `_b` effect tables: each category with its `_component` and its effect on each of `values`.

    For best performance, `_a` should be the lower-cardinality column.
    """
    demeaned_df = with_exprs(
        _subtract_group_means(cells, values), _share="_n / sqrt(_group_n)"
    )
    sum_exprs = {name: f"sum(_n * {name})" for name in values}
    equations = store(
        demeaned_df.groupBy("_a").agg(*named_exprs(_size="sum(_n)", **sum_exprs))
    )
    if _BYTES_PER_LINK * equations.count() ** 2 <= get_broadcast_threshold(
        cells.sparkSession
    ):
        a_effects = _solve_directly(equations, demeaned_df, values)
    else:
        a_effects = store(
            _solve_conjugate_gradient(equations, cells, values).join(
                _find_connected_components(cells), "_a"
            )
        )

    a_lookup = a_effects.selectExpr(
        "_a", "_component", f"struct({', '.join(values)}) AS _effects"
    )
    residual_means = {
        name: f"sum(_n * ({name} - _effects.{name})) / sum(_n)" for name in values
    }
    b_effects = (
        lookup(cells, a_lookup, ["_a"], "inner")
        .groupBy("_b")
        .agg(*named_exprs(_component="min(_component)", **residual_means))
    )
    return a_effects, store(b_effects)


def _subtract_group_means(cells: DataFrame, values: Sequence[str]) -> DataFrame:
    """Demean `values` within each `_b` group and add the group's row count as `_group_n`."""
    mean_exprs = {f"_mean{name}": f"sum(_n * {name}) / sum(_n)" for name in values}
    group_stats = store(
        cells.groupBy("_b").agg(*named_exprs(_group_n="sum(_n)", **mean_exprs))
    )
    return with_exprs(
        lookup(cells, group_stats, ["_b"], "inner"),
        **{name: f"{name} - _mean{name}" for name in values},
    )


def _solve_directly(
    equations: DataFrame, demeaned_df: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Solve the system on the driver, fixing the effect of the first category in each component at zero."""
    spark = equations.sparkSession
    rhs_table = equations.toArrow().sort_by("_a")
    size = len(rhs_table)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            for chunk in (
                batch["_shares"][i : i + _GROUPS_AT_ONCE]
                for i in range(0, len(batch), _GROUPS_AT_ONCE)
            ):
                indices, weights = (
                    column.to_numpy() for column in chunk.flatten().flatten()
                )
                dense = np.zeros((len(chunk), size))
                dense[
                    np.repeat(np.arange(len(chunk)), chunk.value_lengths()), indices
                ] = weights
                gram += dense.T @ dense
        yield pa.record_batch({"link": np.flatnonzero(gram), "weight": gram[gram != 0]})

    index_df = spark.createDataFrame(
        pa.table({"_a": rhs_table["_a"], "_place": np.arange(size)})
    )
    groups = demeaned_df.join(broadcast(index_df), "_a").groupBy("_b")
    groups = groups.agg(
        *named_exprs(_shares="collect_list(struct(_place, _share))")
    ).filter("size(_shares) > 1")
    edge_weights = (
        groups.mapInArrow(compute_partial_gram, "link bigint, weight double")
        .groupBy("link")
        .sum("weight")
        .toArrow()
    )
    adjacency = np.zeros((size, size))
    adjacency.flat[edge_weights[0].to_numpy()] = edge_weights[1].to_numpy()
    np.fill_diagonal(adjacency, 0.0)

    roots = np.arange(size)
    while (
        roots
        != (
            min_roots := np.minimum(
                roots, np.where(adjacency > 0, roots, size).min(axis=1, initial=size)
            )
        )
    ).any():
        roots = min_roots[min_roots]
    is_free = roots != np.arange(size)
    effects = np.zeros((len(values), size))
    laplacian = (np.diag(adjacency.sum(axis=1)) - adjacency)[np.ix_(is_free, is_free)]
    effects[:, is_free] = np.linalg.solve(
        laplacian, np.column_stack(rhs_table.select(values).columns)[is_free]
    ).T
    solution = {
        "_a": rhs_table["_a"],
        "_component": rhs_table["_a"].take(roots),
        **dict(zip(values, effects)),
    }
    return spark.createDataFrame(pa.table(solution))


def _solve_conjugate_gradient(
    equations: DataFrame, cells: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Solve for all `values` by conjugate gradient, preconditioned by category size (Hestenes and Stiefel 1952)."""

    def collect_sums(df: DataFrame, expr_template: str) -> np.ndarray:
        return np.array(
            df.selectExpr(
                *(f"sum({expr_template.format(name)})" for name in values)
            ).first()
        )

    def update_columns(
        df: DataFrame,
        name_template: str,
        expr_template: str,
        factors: Sequence[float] = (0,) * len(values),
    ) -> DataFrame:
        terms = zip(values, map(number_literal, factors))
        return with_exprs(
            df,
            **{
                name_template.format(name): expr_template.format(name, factor)
                for name, factor in terms
            },
        )

    def divide_unconverged(
        numerator: np.ndarray, denominator: np.ndarray
    ) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros(len(values)), where=error > threshold
        )

    # In `state`, each column in `values` holds the current residual of its system.
    state = update_columns(
        update_columns(equations, "_effect{0}", "0D"), "_way{0}", "{0} / _size"
    )
    error, threshold = collect_sums(
        state, "{0} * {0} / _size"
    ), _TOLERANCE**2 * collect_sums(cells, "_n * {0} * {0}")
    direction_cols = [f"_way{name}" for name in values]
    for _ in range(_MAX_STEPS):
        if (error <= threshold).all():
            return state.select(
                "_a", *named_exprs(**{name: f"_effect{name}" for name in values})
            )
        directions_df = lookup(
            cells.select("_a", "_b", "_n"),
            state.select("_a", *direction_cols),
            ["_a"],
            "inner",
        )
        matvec_exprs = named_exprs(
            **{f"_response{name}": f"sum(_n * _way{name})" for name in values}
        )
        state = store(
            state.join(
                _subtract_group_means(directions_df, direction_cols)
                .groupBy("_a")
                .agg(*matvec_exprs),
                "_a",
            )
        )

        step_sizes = divide_unconverged(
            error, collect_sums(state, "_way{0} * _response{0}")
        )
        state = update_columns(
            state, "_effect{0}", "_effect{0} + {1} * _way{0}", step_sizes
        )
        state = update_columns(
            state, "{0}", "{0} - {1} * _response{0}", step_sizes
        ).drop(*(f"_response{name}" for name in values))
        new_error = collect_sums(state, "{0} * {0} / _size")
        state, error = (
            update_columns(
                state,
                "_way{0}",
                "{0} / _size + {1} * _way{0}",
                divide_unconverged(new_error, error),
            ),
            new_error,
        )
    raise ArithmeticError(f"the effects have not settled in {_MAX_STEPS} steps")


def _find_connected_components(cells: DataFrame) -> DataFrame:
    """Map each `_a` to its `_component`, identified by the first `_a` in that component."""
    node_roots = connected_components(
        cells.selectExpr("concat('a', _a) AS a", "concat('b', _b) AS b")
    )
    a_nodes = node_roots.union(node_roots.select("root", "root").distinct()).filter(
        "startswith(node, 'a')"
    )
    return a_nodes.selectExpr("substr(node, 2) AS _a", "substr(root, 2) AS _component")
