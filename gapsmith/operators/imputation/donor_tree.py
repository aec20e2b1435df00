"""A k-d tree over one task's donors, with a third branch for donors whose split column is missing."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gapsmith.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_LEAF_ROWS = 384
_SAMPLED_ROWS = 128
_ANYWHERE = (-np.inf, np.inf)

Range = tuple[float, float]


class Branch(NamedTuple):
    """A subtree whose observed values of `column` lie within `inner`, a subrange of the inherited bounds `outer`."""

    column: int
    outer: Range
    inner: Range
    below: Tree


Tree = np.ndarray | list[Branch]


def build_tree(values: np.ndarray, rows: np.ndarray, bounds: dict[int, Range]) -> Tree:
    """Split `rows` recursively on the column with the largest weighted spread, until they fit in a leaf."""
    if len(rows) <= _LEAF_ROWS:
        return rows
    sample = np.sort(values[rows[:: max(1, len(rows) // _SAMPLED_ROWS)]], axis=0)
    sample_counts = (~np.isnan(sample)).sum(axis=0)
    q1, q3 = np.take_along_axis(
        sample, np.array([sample_counts // 4, 3 * sample_counts // 4]), axis=0
    )
    column = int(
        np.lexsort((sample_counts, np.fmax(q3 - q1, 0) * sample_counts**2))[-1]
    )

    rows = rows[np.argsort(values[rows, column])]
    split_values = values[rows, column]
    outer = bounds.get(column, _ANYWHERE)
    branches = []
    n_observed = np.count_nonzero(~np.isnan(split_values))
    for start, stop in (
        (0, n_observed // 2),
        (n_observed // 2, n_observed),
        (n_observed, len(rows)),
    ):
        if start < stop:
            inner = (
                (split_values[start], split_values[stop - 1])
                if start < n_observed
                else outer
            )
            branches.append(
                Branch(
                    column,
                    outer,
                    inner,
                    build_tree(values, rows[start:stop], {**bounds, column: inner}),
                )
            )
    return branches


def find_leaves_in_radius(
    tree: Tree, columns: np.ndarray, receivers: np.ndarray, sq_radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (receivers, donors) per leaf, pruning receivers whose minimum squared distance to it exceeds `sq_radii`.

    `columns` holds the transposed values of all receivers, with one row per column.
    """
    if isinstance(tree, np.ndarray):
        yield receivers, tree
        return
    split_values = columns[tree[0].column][receivers]
    outer = tree[0].outer
    restored_radii = (
        sq_radii
        if outer == _ANYWHERE
        else sq_radii + _squared_distance_to_range(split_values, outer)
    )
    for branch in tree:
        remaining_radii = (
            sq_radii
            if branch.inner == outer
            else restored_radii - _squared_distance_to_range(split_values, branch.inner)
        )
        if len(in_range := np.flatnonzero(~(remaining_radii < 0))):
            yield from find_leaves_in_radius(
                branch.below, columns, receivers[in_range], remaining_radii[in_range]
            )


def _squared_distance_to_range(values: np.ndarray, bounds: Range) -> np.ndarray:
    return np.fmax(np.maximum(bounds[0] - values, values - bounds[1]), 0) ** 2
