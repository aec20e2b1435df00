"""Size-aware blocking (Deng, Tao and Li, 2018): any two similar sets share at least one block.

The first two shingles that similar sets have in common appear in both of their prefixes. A small set enumerates
the two-element subsets of its prefix and is paired with other small sets that share a subset. A large set would
have too many subsets, so it probes the inverted list of each prefix element, which indexes sets of all sizes.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from gapsmith.functions.columns import with_exprs, named_exprs

_ROW_COST = 128
"""The cost of shuffling one row to its block, measured in inverted list entries scanned."""

_MAX_SCAN_LENGTH = 512
"""Caps the scan cost per list. Longer lists come from near-duplicate clusters or shared passages, which pivots resolve."""


def choose_size_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the maximum size of a small set, chosen to minimize the total cost of subset enumeration and scans."""
    scan_cost = f"{_ROW_COST} + least(first.holders, {_MAX_SCAN_LENGTH})"
    subset_cost = (
        f"if(first.weight > 1, {scan_cost}, {_ROW_COST}L * (size(prefix) - place - 1))"
    )
    savings_by_size = (
        _explode_prefix_bundles(sets, threshold)
        .groupBy(*named_exprs(size_class="bigint(pow(2, ceil(4 * log2(size)) / 4))"))
        .agg(*named_exprs(saving=f"sum({scan_cost} - {subset_cost})"))
    )
    size_classes = [(0, 0), *sorted(savings_by_size.collect())]
    cumulative_savings = list(accumulate(saving for _, saving in size_classes))
    return size_classes[cumulative_savings.index(max(cumulative_savings))][0]


def build_block_members(
    sets: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Assign sets to blocks, returning `block, doc_id, size, skipped, reach, probes`.

    If a block corresponds to the first shingles that two sets have in common, `skipped` counts the shingles each
    set has that the other must lack, and `reach` is the largest set size it can still match. Two members of a block
    are a candidate pair if each one's size is within the other's `reach` and `probes` is true for at least one.
    """
    prefix_bundles = _explode_prefix_bundles(sets, threshold)
    # In a bundle with weight > 1, the first two shingles always co-occur, so that is the only subset needed.
    second_bundles = (
        "if(first.weight > 1, array(first), slice(prefix, place + 2, size(prefix)))"
    )
    subsets = with_exprs(
        prefix_bundles.filter(f"size <= {boundary}"),
        second=f"explode({second_bundles})",
    ).selectExpr(
        *(
            "doc_id",
            "size",
            "xxhash64(first.bundle, second.bundle) AS block",
            "true AS probes",
        ),
        "least(first.rest, second.rest + 1) AS overlap",
    )
    postings = prefix_bundles.selectExpr(
        "doc_id",
        "size",
        "first.bundle AS block",
        f"size > {boundary} AS probes",
        "first.rest AS overlap",
    )
    max_combined_size = f"overlap * {threshold.numerator + threshold.denominator} DIV {threshold.numerator}"
    members = with_exprs(
        subsets.unionByName(postings),
        skipped="size - overlap",
        reach=f"{max_combined_size} - size",
    )
    return members.filter(f"probes OR reach > {boundary}").drop("overlap")


def candidate_pair_condition(other: str) -> str:
    """Return a SQL predicate for whether a block member and the member in struct `other` are a candidate pair."""
    return f"(probes OR {other}.probes) AND size <= {other}.reach AND {other}.size <= reach"


def _explode_prefix_bundles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix bundle that could be the `first` one a set shares with a similar set."""
    bundles = sets.selectExpr(
        "doc_id", "size", "prefix", "posexplode(prefix) AS (place, first)"
    )
    return bundles.filter(
        f"first.rest * {threshold.denominator} >= size * {threshold.numerator}"
    )
