"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gapsmith.functions.columns import named_exprs
from gapsmith.scaling.skew import with_salted_aggregates
from gapsmith.scaling.workspace import store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges `a, b`, return `node, root` rows mapping each non-root node to its component's smallest node.

    The number of iterations is logarithmic in component size, and no step sends all of a node's edges to one task.
    """
    edges = store(
        input_edges.filter("a != b")
        .select(*named_exprs(node="greatest(a, b)", root="least(a, b)"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours = with_salted_aggregates(
        _symmetrize_edges(edges), ["centre"], "other", lowest="min(other)"
    )
    return neighbours.filter("other > centre").select(
        *named_exprs(node="other", root="least(lowest, centre)")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_salted_aggregates(
        edges, ["node"], "root", lowest="min(root)"
    )
    return smaller_neighbours.select(
        *named_exprs(node="if(root = lowest, node, root)", root="lowest")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(*named_exprs(lowest="min(other)", neighbours="count(*)"))
    )
    return node_stats.filter("lowest < centre AND neighbours > 1").count() == 0
