"""Merkle tree manifests: one root digest for a dataset and a short inclusion proof for each row.

Each source has a tree whose leaves are its rows, and the roots of those trees are the leaves of a top-level tree.
Every level is stored as a Parquet table of digests and positions. Fixed-offset lag and lead columns give each node
the digests of its sibling group (`run`), and the first sibling computes the parent hash. A window partition holds
only the grandchildren of one node, regardless of source size. Proofs are larger than most documents, so they are
neither stored nor shuffled per row: they are propagated down once per partition and assembled in the final stage.

All digests are lowercase hex SHA-256, and a parent is the hash of its children's concatenated hex digests.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, concat, lit, sha2

from gapsmith.functions.columns import with_exprs, named_exprs, over, quote_identifier
from gapsmith.scaling.numbering import add_row_number
from gapsmith.scaling.skew import lookup, with_group_aggregates
from gapsmith.scaling.workspace import make_temp_path, store
from gapsmith.sources.storage import read_text_file, write_note

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the per-source and top-level trees, leaves first. `root` is None for an empty table."""

    root: str | None
    fields: Sequence[str]
    fanout: int
    row_levels: Sequence[DataFrame]
    source_levels: Sequence[DataFrame]

    def proofs(self) -> DataFrame:
        """Return `doc_id, source, leaf, subroot, root` and the inclusion `proof` for each row.

        A proof has one step per level from the leaf up, holding the sibling digests `before` and `after` the node.
        """
        return self._with_proofs(self.row_levels[0])

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify `docs`, returning `proofs()` with each row's recomputed `folded_root` and a `verified` flag.

        Rows are matched null-safely on `doc_id`. If several rows share an ID, an unchanged row is preferred, then
        the changed row with the smallest leaf digest; duplicate counts are not compared. A deleted row has a null
        `folded_root`. A new row in `docs` that replaces no existing row is returned with only its ID. Both fail
        verification.
        """
        expected = self.row_levels[0].select(
            "doc_id", "digest", *named_exprs(is_listed="true")
        )
        actual = docs.select(
            "doc_id", leaf_digest(self.fields), *named_exprs(is_listed="false")
        )
        presence_flags = named_exprs(
            is_listed="any(is_listed)", is_present="any(NOT is_listed)"
        )
        changes = store(
            expected.union(actual)
            .groupBy("doc_id", "digest")
            .agg(*presence_flags)
            .filter("is_listed != is_present")
        )
        per_id_aggs = {
            "now": "min(if(is_present, digest, NULL))",
            "known": "any(is_listed)",
        }
        changes = with_group_aggregates(changes, ["doc_id"], **per_id_aggs)

        replaced = store(
            changes.filter("is_listed").selectExpr(
                "doc_id", "digest", "struct(now) AS change"
            )
        )
        proofs = self._with_proofs(
            lookup(self.row_levels[0], replaced, ["doc_id", "digest"]), "change"
        )
        recomputed = proofs.withColumn(
            "folded_root",
            root_from_proof(F.expr("if(change IS NULL, leaf, change.now)"), "proof"),
        )
        added = changes.filter("NOT known").select("doc_id")
        all_rows = recomputed.drop("change").unionByName(
            added, allowMissingColumns=True
        )
        return with_exprs(all_rows, verified="coalesce(folded_root = root, false)")

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each `doc_id` whose rows differ from those in `previous`, without reading either dataset.

        Includes the `n_lost` and `n_gained` row counts per ID (counting duplicates) and the `change` type: "removed"
        if it only lost rows, "added" if it only gained rows, otherwise "changed". Null is treated as a regular ID,
        and a row that moves to another source counts as changed. Leaves of sources with an unchanged subroot are
        not shuffled.
        """
        if list(self.fields) != list(previous.fields):
            raise ValueError("manifests of different fields cannot be compared")

        def union_with_sign(level: int) -> DataFrame:
            return with_exprs(self.row_levels[level], sign="1").unionByName(
                with_exprs(previous.row_levels[level], sign="-1")
            )

        def find_unmatched(nodes: DataFrame, key: str) -> DataFrame:
            return (
                nodes.groupBy(key, "digest")
                .agg(*named_exprs(surplus="sum(sign)"))
                .filter("surplus != 0")
            )

        changed_trees = store(
            find_unmatched(union_with_sign(-1), "tree").select("tree").distinct()
        )
        leaves = find_unmatched(
            lookup(union_with_sign(0), changed_trees, ["tree"], "left_semi"), "doc_id"
        )
        counts = named_exprs(
            n_lost="sum(greatest(-surplus, 0))", n_gained="sum(greatest(surplus, 0))"
        )
        change_expr = "CASE WHEN n_gained = 0 THEN 'removed' WHEN n_lost = 0 THEN 'added' ELSE 'changed' END"
        return with_exprs(leaves.groupBy("doc_id").agg(*counts), change=change_expr)

    def _with_proofs(self, leaves: DataFrame, *extra_columns: str) -> DataFrame:
        root = with_exprs(self.source_levels[-1], above=_EMPTY_PROOF)
        subroots = _propagate_proofs(
            root, self.source_levels[:-1], self.fanout
        ).selectExpr("struct(source) AS tree", "digest", "concat(step, above) AS above")
        return _propagate_proofs(
            subroots, [leaves, *self.row_levels[1:-1]], self.fanout
        ).select(
            *named_exprs(
                doc_id="doc_id", source="tree.source", leaf="digest", subroot="top"
            ),
            lit(self.root).cast("string").alias("root"),
            *named_exprs(proof="concat(step, above)"),
            *extra_columns,
        )


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    fanout: int = 16,
) -> Manifest:
    """Hash the `fields` of every row and write the trees to a new `folder`, by default in the shared workspace.

    Each source's leaves are sorted by `doc_id`. Every `fanout` consecutive nodes are hashed into a parent until one
    node, the source's subroot, remains; the last group of a level may be smaller, even a single node. The subroots,
    in byte order of `source`, are combined into the root the same way. Texts are read once and never shuffled.

    Null and empty values hash differently in every field, and texts are never truncated. Null sources and IDs sort
    first. Rows with the same ID are ordered by leaf digest, and duplicate rows each get their own leaf. Other
    columns are ignored. Empty input produces no root and no proofs.
    """
    if fanout < 2:
        raise ValueError("a node must have room for at least two children")
    spark = docs.sparkSession
    folder = folder or make_temp_path(spark, "manifest")
    # The struct keeps a null source joinable. A unique row ID lets the sort spread duplicate rows across tasks.
    keys = named_exprs(
        tree="struct(source)", doc_id="doc_id", copy="monotonically_increasing_id()"
    )
    leaves = _assign_positions(
        store(docs.select(*keys, leaf_digest(fields))), "doc_id", "digest", "copy"
    ).drop("copy")
    row_levels = _write_tree_levels(leaves, f"{folder}/rows", fanout)

    subroots = row_levels[-1].selectExpr("tree.source AS source", "0 AS tree", "digest")
    source_levels = _write_tree_levels(
        _assign_positions(subroots, "source"), f"{folder}/sources", fanout
    )
    (root,) = source_levels[-1].agg(F.max("digest")).first()

    heights = {"rows": len(row_levels), "sources": len(source_levels)}
    metadata = {
        "root": root,
        "fields": list(fields),
        "fanout": fanout,
        "heights": heights,
    }
    write_note(spark, f"{folder}/manifest.json", json.dumps(metadata))
    return Manifest(root, fields, fanout, row_levels, source_levels)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load the manifest that `build_manifest` wrote to `folder`."""
    metadata = json.loads(read_text_file(spark, f"{folder}/manifest.json"))
    row_levels, source_levels = (
        [
            spark.read.parquet(f"{folder}/{kind}/level-{level}")
            for level in range(metadata["heights"][kind])
        ]
        for kind in ("rows", "sources")
    )
    return Manifest(
        metadata["root"],
        metadata["fields"],
        metadata["fanout"],
        row_levels,
        source_levels,
    )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return a row's digest. Each field is encoded as `<byte length>:<text>`, or as `-` if it is null."""
    string_exprs = (f"string({quote_identifier(name)})" for name in fields)
    encoded_fields = (
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in string_exprs
    )
    return F.expr(f"sha2(concat({', '.join(encoded_fields)}), 256)").alias("digest")


def root_from_proof(leaf: Column, proof: Column | str) -> Column:
    """Recompute the root digest from `leaf` and its `proof`, so a single row can be verified on its own."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def _assign_positions(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Add each node's zero-based `position` in its `tree` and the tree's node count (`width`), using one range sort."""
    numbered = add_row_number(nodes, ["tree", *order_by], "position")
    tree_stats = store(
        numbered.groupBy("tree").agg(
            *named_exprs(start="min(position)", width="count(*)")
        )
    )
    return with_exprs(
        lookup(numbered, tree_stats, ["tree"], "inner"), position="position - start"
    ).drop("start")


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add each node's sibling group (`run`), its index in it (`slot`), and the digests `before` and `after` it."""
    nodes = with_exprs(
        nodes,
        run=f"position DIV {fanout}",
        slot=f"position % {fanout}",
        block=f"position DIV {fanout**2}",
    )
    window = over(["tree", "block"], "position")
    group_size = f"least({fanout}, width - run * {fanout})"
    lags = (
        f"if(slot >= {offset}, lag(digest, {offset}) {window}, '')"
        for offset in range(fanout - 1, 0, -1)
    )
    leads = (
        f"if(slot + {offset} < {group_size}, lead(digest, {offset}) {window}, '')"
        for offset in range(1, fanout)
    )
    return with_exprs(
        nodes, before=f"concat({', '.join(lags)})", after=f"concat({', '.join(leads)})"
    )


def _write_tree_levels(leaves: DataFrame, folder: str, fanout: int) -> list[DataFrame]:
    """Write the leaves and at least one parent level, until every tree is reduced to its root.

    A tree that is already a single node is promoted to the next level without rehashing.
    """
    levels = []

    def write_level(nodes: DataFrame) -> None:
        path = f"{folder}/level-{len(levels)}"
        nodes.write.parquet(path)
        levels.append(nodes.sparkSession.read.schema(nodes.schema).parquet(path))

    write_level(leaves)
    max_width = max(2, levels[0].agg(F.max("width")).first()[0] or 0)
    parent_columns = named_exprs(
        position="run",
        digest="if(width = 1, digest, sha2(concat(digest, after), 256))",
        width=f"(width + {fanout - 1}) DIV {fanout}",
    )
    while fanout ** (len(levels) - 1) < max_width:
        write_level(
            _with_siblings(levels[-1], fanout)
            .filter("slot = 0")
            .select("tree", *parent_columns)
        )
    return levels


def _propagate_proofs(
    roots: DataFrame, levels: Sequence[DataFrame], fanout: int
) -> DataFrame:
    """Return the lowest level with each node's proof `step` (if any), the steps `above` it, and its root (`top`)."""
    parents = with_exprs(roots, top="digest", run="0L", slot="0L", step=_EMPTY_PROOF)
    for nodes in reversed(levels):
        steps_expr = "sort_array(collect_list(struct(slot, step))).step"
        blocks = parents.groupBy("tree", *named_exprs(block="run")).agg(
            *named_exprs(steps=steps_expr, rest="first(struct(top, above))")
        )
        # The window has already partitioned and sorted the nodes as the sort-merge join requires.
        parents = with_exprs(
            _with_siblings(nodes, fanout).join(blocks.hint("merge"), ["tree", "block"]),
            step=f"if(width = 1, {_EMPTY_PROOF}, array(struct(before, after)))",
            above=f"concat(steps[int(run % {fanout})], rest.above)",
            top="rest.top",
        )
    return parents
