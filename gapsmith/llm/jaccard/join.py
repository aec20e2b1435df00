"""Near-duplicate clustering using a similarity join with size-aware blocking.

Identical sets are collapsed to one representative, the leader, before the join. Within a block, each member is
first compared with the block's pivot, which connects a cluster of near duplicates in linear time. Members outside
the block's largest component then scan the other members' inverted lists, so no link that could change a
component is missed.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gapsmith.functions.columns import with_exprs, named_exprs
from gapsmith.llm.jaccard.blocks import (
    candidate_pair_condition,
    build_block_members,
    choose_size_boundary,
)
from gapsmith.llm.jaccard.bundles import build_shingle_sets
from gapsmith.llm.jaccard.scans import scan_component_links, scan_similar_pairs
from gapsmith.llm.texts import row_struct
from gapsmith.scaling.components import connected_components
from gapsmith.scaling.skew import lookup, salted_join, with_salted_aggregates
from gapsmith.scaling.workspace import store

_PAIRS_PER_MEMBER = 32
"""Above this many unresolved pairs per member, more pivots are tried before scanning the inverted lists."""


class SimilarPairs(NamedTuple):
    links: DataFrame
    """`a, b, similarity` for each pair of similar leaders, with the smaller id first."""
    copies: DataFrame
    """`doc_id, leader` for each document whose set equals that of a smaller id; `leader` is the smallest such id."""


def find_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> DataFrame:
    """Cluster near-duplicate documents (`doc_id, text`), returning `doc_id, n_shingles, component_id`.

    A document's set consists of its distinct shingles of `width` words, with ASCII letters lowercased; a shorter
    text is one shingle. Two documents are linked if their Jaccard similarity is at least `threshold`, which must
    exceed 0.5. `component_id` is the smallest id in the document's connected component. `boundary` overrides the
    cost-based maximum size of a small set and only affects performance.

    Null or blank texts have no shingles and no links. Texts are never truncated. Ids are integers, and rows that
    share an id form one document with the union of their shingles. Rows with a null id cannot be linked and
    produce a single all-null row. Other columns are ignored, and empty input gives empty output.
    """
    join = _SimilarityJoin.of(docs, width, threshold, boundary)
    sets = join.sets
    components = join.components().withColumnRenamed("node", "doc_id")
    ids = docs.select(col("doc_id").cast("bigint")).distinct()
    joined = ids.join(sets.select("doc_id", "size"), "doc_id", "left").join(
        components, "doc_id", "left"
    )
    n_shingles = "if(doc_id IS NULL, NULL, coalesce(size, 0))"
    return joined.select(
        "doc_id",
        *named_exprs(n_shingles=n_shingles, component_id="coalesce(root, doc_id)"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows, with all their columns, that `find_near_duplicates` does not link to a smaller id."""
    duplicate_ids = (
        _SimilarityJoin.of(docs, width, threshold)
        .components()
        .selectExpr("node AS doc_id")
    )
    rows = docs.select(row_struct(docs), col("doc_id").cast("bigint"))
    return lookup(rows, duplicate_ids, ["doc_id"], "anti").select("row.*")


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> SimilarPairs:
    """Return all links behind `find_near_duplicates`, for inspection. n distinct near duplicates give up to n^2/2."""
    join = _SimilarityJoin.of(docs, width, threshold, boundary)
    singletons = with_exprs(join.members.drop("pivot"), root="doc_id")
    pairs = scan_similar_pairs(
        _unresolved_members(singletons, _find_unresolved_blocks(singletons)),
        join.leaders,
        join.threshold,
    )
    links = pairs.select(
        *named_exprs(a="least(a, b)", b="greatest(a, b)"), "similarity"
    ).distinct()
    return SimilarPairs(
        links, join.classes.filter("doc_id != leader").select("doc_id", "leader")
    )


class _SimilarityJoin(NamedTuple):
    """Join state: all shingle `sets`, the equivalence `classes` of matchable sets, and their leaders as block `members`."""

    sets: DataFrame
    classes: DataFrame
    members: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls, docs: DataFrame, width: int, similarity: float, boundary: int | None = None
    ) -> _SimilarityJoin:
        if width < 1 or not 0.5 < similarity <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie above 0.5 and not above 1"
            )
        threshold = Fraction(similarity).limit_denominator(10_000)
        sets = build_shingle_sets(docs, width, threshold)
        classes = _group_identical_sets(sets.filter("size(bundles) > 0"))
        leaders = classes.filter("doc_id = leader")
        boundary = (
            choose_size_boundary(leaders, threshold) if boundary is None else boundary
        )
        return cls(
            sets,
            classes,
            _with_pivots(build_block_members(leaders, threshold, boundary), "skipped"),
            threshold,
        )

    @property
    def leaders(self) -> DataFrame:
        return self.classes.filter("doc_id = leader")

    def components(self) -> DataFrame:
        """Return `node, root` for each document that is connected to a smaller id."""
        members = self.members
        identical_links = self.classes.select(*named_exprs(a="leader", b="doc_id"))
        components = connected_components(
            identical_links.union(self.verified(_pivot_pairs(members)))
        )
        prev_n_pairs = math.inf
        for attempt in count():
            labeled_members = _remaining_members(members).join(
                components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            )
            labeled_members = store(
                with_exprs(labeled_members, root="coalesce(root, doc_id)")
            )
            blocks = _find_unresolved_blocks(labeled_members)
            n_members, n_pairs = blocks.agg(
                F.sum("n_members"), F.sum("n_pairs")
            ).first()
            if not n_pairs:
                return components
            unresolved = _unresolved_members(labeled_members, blocks)
            if not _PAIRS_PER_MEMBER * n_members < n_pairs < prev_n_pairs / 2:
                return _update_components(
                    components,
                    scan_component_links(unresolved, self.leaders, self.threshold),
                )
            members = _with_pivots(unresolved, f"xxhash64({attempt}, doc_id)")
            prev_n_pairs = n_pairs
            components = _update_components(
                components, self.verified(_pivot_pairs(members))
            )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct `pairs` whose full sets meet the threshold. The join key `a` may be heavily skewed."""

        def aliased_sets(side: str) -> DataFrame:
            return self.leaders.selectExpr(
                f"doc_id AS {side}", f"struct(size, bundles, weights) AS set_{side}"
            )

        joined = salted_join(
            store(pairs.distinct()), aliased_sets("a"), ["a"], "inner"
        ).join(aliased_sets("b"), "b")
        weight_maps = "map_from_arrays(set_a.bundles, set_a.weights), map_from_arrays(set_b.bundles, set_b.weights)"
        shared_weights = f"map_values(map_zip_with({weight_maps}, (bundle, x, y) -> if(x = y, x, 0)))"
        overlaps = with_exprs(
            joined,
            common=f"aggregate({shared_weights}, 0L, (x, y) -> x + y)",
            sizes="set_a.size + set_b.size",
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlaps.filter(
            f"common * {numerator + denominator} >= sizes * {numerator}"
        ).select("a", "b")


def _update_components(components: DataFrame, links: DataFrame) -> DataFrame:
    links = store(links)
    return (
        connected_components(links.union(components)) if links.count() else components
    )


def _group_identical_sets(sets: DataFrame) -> DataFrame:
    """Add a `leader` column with the smallest id among documents that have the same set."""
    content_key = "if(aggregate(weights, 0L, (a, b) -> a + b) = size, sha2(string(bundles), 256), string(doc_id))"
    classes = with_salted_aggregates(
        with_exprs(sets, content=content_key),
        ["content"],
        "doc_id",
        leader="min(doc_id)",
    )
    return store(classes.drop("content"))


def _with_pivots(members: DataFrame, rank: str) -> DataFrame:
    """Add each block's `pivot`, the member with the lowest `rank`, and drop members that cannot match in the block."""
    agg_exprs = {
        "pivot": f"min(struct({rank} AS rank, size, doc_id, reach, probes))",
        "n_members": "count(*)",
        "least_size": "min(size)",
        "most_reach": "max(reach)",
    }
    members = with_salted_aggregates(members, ["block"], "doc_id", **agg_exprs)
    members = members.filter(
        "n_members > 1 AND reach >= least_size AND size <= most_reach"
    )
    return store(members.select("block", "doc_id", "size", "reach", "probes", "pivot"))


def _pivot_pairs(members: DataFrame) -> DataFrame:
    candidates = members.filter(
        f"doc_id != pivot.doc_id AND {candidate_pair_condition('pivot')}"
    )
    return candidates.select(*named_exprs(a="pivot.doc_id", b="doc_id"))


def _remaining_members(members: DataFrame) -> DataFrame:
    """Return the non-pivot members, which have not yet been compared with each other."""
    return members.filter("doc_id != pivot.doc_id").drop("pivot")


def _find_unresolved_blocks(labeled_members: DataFrame) -> DataFrame:
    """Return blocks with more than one `root`, with their most common root, smallest root and cross-root pair count."""
    root_counts = labeled_members.groupBy("block", "root").agg(
        *named_exprs(n="count(*)")
    )
    agg_exprs = named_exprs(
        main_root="max_by(root, struct(n, root))",
        anchor="min(root)",
        n_members="sum(n)",
        n_pairs="if(count(*) > 1, (pow(sum(n), 2) - sum(pow(n, 2))) / 2, 0)",
    )
    return store(root_counts.groupBy("block").agg(*agg_exprs).filter("n_pairs > 0"))


def _unresolved_members(
    labeled_members: DataFrame, unresolved_blocks: DataFrame
) -> DataFrame:
    """Return the members of unresolved blocks, with `is_stray` marking those outside the block's largest component.

    Of any two members of a block with different roots, at least one is marked.
    """
    members = salted_join(
        labeled_members,
        unresolved_blocks.select("block", "main_root", "anchor"),
        ["block"],
        "inner",
    )
    return store(with_exprs(members, is_stray="root != main_root").drop("main_root"))
