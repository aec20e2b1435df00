"""Count set overlaps with a per-task inverted index, so dissimilar pairs are never materialized as rows.

Sets in unresolved blocks are partitioned into cells of bounded size, with related sets co-located. Two cells form
a scan group (`meeting`) if some block has an outlier (`is_stray`) in one cell and a candidate match in the other.
Only the sets in those blocks are shuffled to the group. There the candidates are indexed, and each outlier probes
the posting lists of its shingle bundles. A set is therefore shuffled once per cell it must be compared with,
regardless of how many candidates that cell holds or how many blocks they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gapsmith.functions.columns import with_exprs, named_exprs
from gapsmith.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_starts,
)
from gapsmith.llm.jaccard.blocks import candidate_pair_condition
from gapsmith.scaling.settings import get_compute_partitions, get_max_group_rows
from gapsmith.scaling.skew import salted_join, with_salted_aggregates
from gapsmith.scaling.tasks import group_by_bucket
from gapsmith.scaling.workspace import store

_BUNDLES_PER_ROW = 4
"""Multiplier that converts the maximum rows per group into the approximate number of bundles per cell."""

_STEPS_AT_ONCE = 2**19


def scan_similar_pairs(
    block_members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `a, b, similarity` for all similar candidate pairs that include an outlier. May contain duplicates.

    `block_members` holds the members of unresolved blocks with their `root`, the `is_stray` outlier flag, and an
    `anchor` that overlapping blocks tend to share. `sets` holds `doc_id, size, bundles, weights`.
    """

    def find_pairs(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sizes = table["size"].to_numpy()
        a, b, overlap = np.hstack(
            [np.zeros((3, 0), np.int64), *_find_similar_rows(table, threshold)]
        )
        return pa.table(
            {
                "a": ids[a],
                "b": ids[b],
                "similarity": overlap / (sizes[a] + sizes[b] - overlap),
            }
        )

    return (
        _bucket_scan_groups(block_members, sets)
        .applyInArrow(find_pairs, "a bigint, b bigint, similarity double")
        .where("a != b")
    )


def scan_component_links(
    block_members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges `a, b` between roots with the connectivity of `scan_similar_pairs`, using fewer edges than sets."""

    def find_links(table: pa.Table) -> pa.Table:
        root_codes, roots = pd.factorize(table["root"].to_numpy())
        parents = np.arange(len(roots))
        for a, b, _ in _find_similar_rows(table, threshold):
            parents = _union_groups(parents, root_codes[a], root_codes[b])
        return pa.table({"a": roots, "b": roots[parents]}).filter(
            roots != roots[parents]
        )

    return _bucket_scan_groups(block_members, sets).applyInArrow(
        find_links, "a bigint, b bigint"
    )


def _bucket_scan_groups(block_members: DataFrame, sets: DataFrame) -> GroupedData:
    """Bucket sets by scan group (`meeting`), each with its `root` and whether it probes (`scans`) or is indexed."""
    spark = sets.sparkSession
    bundles_per_cell = _BUNDLES_PER_ROW * get_max_group_rows(spark)
    members = store(
        block_members.join(_cells(block_members, sets, bundles_per_cell), "doc_id")
    )
    bounds_expr = "struct(cell, is_stray, min(size) AS size, max(reach) AS reach, any(probes) AS probes)"
    cell_bounds = (
        members.groupBy("block", "cell", "is_stray")
        .agg(*named_exprs(other=bounds_expr))
        .select("block", "other")
    )
    candidates = salted_join(members, cell_bounds, ["block"], "inner").where(
        candidate_pair_condition("other")
    )

    # When both sets are outliers, only the one in the lower cell probes.
    roles_expr = """stack(2,
        true, xxhash64(cell, other.cell), is_stray AND (NOT other.is_stray OR cell <= other.cell),
        false, xxhash64(other.cell, cell), other.is_stray AND (NOT is_stray OR other.cell <= cell)
    ) AS (scans, meeting, is_needed)"""
    assignments = store(
        candidates.selectExpr("doc_id", "root", "load", roles_expr)
        .where("is_needed")
        .distinct()
    )
    n_buckets = max(
        get_compute_partitions(spark),
        (assignments.agg(F.sum("load")).first()[0] or 0) // bundles_per_cell,
    )
    assignments = assignments.select(
        "doc_id",
        "root",
        "scans",
        "meeting",
        *named_exprs(bucket=f"int(pmod(meeting, {n_buckets}))"),
    )
    with_sets = assignments.join(
        sets.select("doc_id", "size", "bundles", "weights").hint("merge"), "doc_id"
    )
    return group_by_bucket(with_sets, "bucket", n_buckets)


def _cells(
    block_members: DataFrame, sets: DataFrame, bundles_per_cell: int
) -> DataFrame:
    """Return each set's bundle count (`load`) and assigned `cell`.

    Outliers get their own cells, so a cluster of similar sets is compared with many of them in one scan group.
    """
    areas = block_members.groupBy("doc_id").agg(
        *named_exprs(area="xxhash64(min(anchor), any(is_stray))")
    )
    loads = areas.join(
        sets.select("doc_id", *named_exprs(load="size(bundles)")), "doc_id"
    )
    loads = with_salted_aggregates(loads, ["area"], "doc_id", area_load="sum(load)")
    cells = with_exprs(
        loads,
        cell=f"xxhash64(area, pmod(xxhash64(doc_id), area_load DIV {bundles_per_cell} + 1))",
    )
    return cells.select("doc_id", "load", "cell")


def _find_similar_rows(table: pa.Table, threshold: Fraction) -> Iterator[np.ndarray]:
    """Yield 3 x N arrays of probe rows, similar indexed rows in the same scan group, and shared shingle counts."""
    is_probe = table["scans"].to_numpy()
    sizes = table["size"].to_numpy()
    bundles = table["bundles"].combine_chunks()
    weights = table["weights"].combine_chunks().flatten().to_numpy()
    group_ids = table["meeting"].to_numpy()
    bundle_rows = offsets_to_row_indices(bundles.offsets.to_numpy())
    posting_keys = (
        pd.factorize(bundles.flatten().to_numpy())[0] * len(table)
        + pd.factorize(group_ids)[0][bundle_rows]
    )

    indexed_rows, group_starts, n_candidates = _build_probe_index(group_ids, is_probe)
    entries, posting_starts, n_postings = _build_probe_index(
        posting_keys, is_probe[bundle_rows]
    )
    index_in_group = np.zeros(len(table), np.int64)
    index_in_group[indexed_rows] = (
        np.arange(len(indexed_rows)) - group_starts[indexed_rows]
    )
    postings = index_in_group[bundle_rows[entries]]

    # Skip posting lists that contain every indexed row in the group: they add the same overlap to all candidates.
    is_full = n_postings == n_candidates[bundle_rows]
    base_overlap = np.bincount(bundle_rows, weights * is_full)
    scan_lengths = np.where(is_full, 0, n_postings)

    numerator, denominator = threshold.as_integer_ratio()
    cumulative_cost = lengths_to_offsets(
        np.bincount(bundle_rows, scan_lengths).astype(np.int64) + n_candidates
    )[:-1]
    for rows in np.split(
        np.arange(len(table)), find_run_starts(cumulative_cost // _STEPS_AT_ONCE)[1:]
    ):
        chunk = slice(*np.searchsorted(bundle_rows, [rows[0], rows[-1] + 1]))
        counter_offsets = lengths_to_offsets(n_candidates[rows])
        scan_offsets = lengths_to_offsets(scan_lengths[chunk])
        counter_ids = postings[
            np.arange(scan_offsets[-1])
            + np.repeat(posting_starts[chunk] - scan_offsets[:-1], scan_lengths[chunk])
        ]
        counter_ids += np.repeat(
            counter_offsets[bundle_rows[chunk] - rows[0]], scan_lengths[chunk]
        )
        counts = np.bincount(
            counter_ids,
            np.repeat(weights[chunk].astype(float), scan_lengths[chunk]),
            counter_offsets[-1],
        )

        min_counts = -(-sizes[rows] * numerator // denominator) - base_overlap[rows]
        hits = np.flatnonzero(counts >= np.repeat(min_counts, n_candidates[rows]))
        probe_indices = np.searchsorted(counter_offsets, hits, "right") - 1
        a = rows[probe_indices]
        b = indexed_rows[group_starts[a] + hits - counter_offsets[probe_indices]]
        overlap = (counts[hits] + base_overlap[a]).astype(np.int64)
        yield np.array([a, b, overlap])[
            :, overlap * (numerator + denominator) >= (sizes[a] + sizes[b]) * numerator
        ]


def _build_probe_index(
    keys: np.ndarray, is_probe: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-probe positions sorted by key, each key's start offset in them, and each probe's match count."""
    indexed = np.flatnonzero(~is_probe)
    indexed = indexed[np.argsort(keys[indexed], kind="stable")]
    starts, stops = (
        np.searchsorted(keys[indexed], keys, side) for side in ("left", "right")
    )
    return indexed, starts, (stops - starts) * is_probe


def _union_groups(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find over the edges `a, b` and return the smallest member of each node's component."""
    while (is_unmerged := parents[a] != parents[b]).any():
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents
