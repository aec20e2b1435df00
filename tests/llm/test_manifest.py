"""Test the Merkle manifest against reference trees built from Python lists. The modified texts are synthetic."""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256
from itertools import batched

import pytest

from gapsmith.llm.manifest import build_manifest, read_manifest
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_by_key, table

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_hash(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def root_from_proof(node: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for leaf, proof in enumerate(proofs):
            group_index, offset = divmod(leaf // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def reference_proofs(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_hash(row))
    )
    source_groups = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    subtrees = [
        reference_merkle_tree([leaf_hash(row) for row in source_rows], fanout)
        for source_rows in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row[0], row[1], leaf_hash(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def collect_proofs(manifest) -> list[tuple]:
    return [
        (*row[:5], [tuple(step) for step in row.proof])
        for row in manifest.proofs().collect()
    ]


def make_rows(source_sizes: dict) -> list[tuple]:
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        ((7 * i) % len(sources) - 3, source, "en", i, f"Text {i}")
        for i, source in enumerate(sources)
    ]


def test_full_partial_and_singleton_sibling_groups(spark):
    rows = make_rows(
        {
            "lone": 1,
            "pair": 2,
            "run": 16,
            "run + 1": 17,
            "square": 256,
            "square + 1": 257,
            None: 530,
        }
    )
    assert_same_rows(
        collect_proofs(build_manifest(table(spark, SCHEMA, rows).repartition(3))),
        reference_proofs(rows),
    )


def test_edge_case_rows_and_many_sources(spark, any_limits):
    rows = make_rows(dict.fromkeys(["", "a", "B", "é", "￿", "😀", *"cdefghijkl"], 2))
    rows += [
        (100 + i, "a", None, None, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, "-", generate_prose(60_000, seed=0)]
        )
    ]
    rows += [
        *[(5, "hot", "en", 1, "x")] * 20,
        (5, "hot", "en", 1, "y"),
        (None, "hot", "", -1, ""),
        (None,) * 5,
    ]
    manifest = build_manifest(
        with_conflicting_columns(table(spark, SCHEMA, rows)), fanout=3
    )
    assert_same_rows(collect_proofs(manifest), reference_proofs(rows, fanout=3))


def test_single_row_root_equals_leaf_hash(spark):
    (row,) = make_rows({"a": 1})
    docs = table(spark, SCHEMA, [row])
    (result,) = build_manifest(docs).verify(docs).collect()
    assert result[2:] == (
        leaf_hash(row),
        leaf_hash(row),
        leaf_hash(row),
        [],
        leaf_hash(row),
        True,
    )


def test_saved_manifest_detects_changed_removed_and_added_rows(
    spark, tmp_path, any_limits
):
    rows = make_rows({"a": 40, None: 3})
    root = build_manifest(table(spark, SCHEMA, rows), f"{tmp_path}/manifest").root
    changed = [
        (*rows[0][:4], "other text"),
        (rows[1][0], "moved", *rows[1][2:]),
        (*rows[2][:4], None),
    ]
    updated_docs = with_conflicting_columns(
        table(spark, SCHEMA, [*changed, *rows[4:], (900, "a", "en", 3, "new")])
    )

    results = collect_by_key(
        read_manifest(spark, f"{tmp_path}/manifest").verify(updated_docs), "doc_id"
    )
    assert {doc_id for doc_id, row in results.items() if row.verified} == {
        row[0] for row in rows[4:]
    }
    assert all(
        root
        != results[row[0]].folded_root
        == root_from_proof(leaf_hash(row), results[row[0]].proof)
        for row in changed
    )
    assert (results[rows[3][0]].folded_root, results[900].leaf, len(results)) == (
        None,
        None,
        44,
    )


def test_rows_with_duplicate_ids_are_verified_individually(spark):
    rows = [(doc_id, "a", "en", 1, text) for doc_id in (1, None) for text in "xxy"]
    updated_rows = [(*row[:4], row[4].replace("y", "z")) for row in rows]
    results = build_manifest(table(spark, SCHEMA, rows)).verify(
        table(spark, SCHEMA, updated_rows)
    )
    assert_same_rows(
        results.select("leaf", "verified"),
        [(leaf_hash(row), row[4] == "x") for row in rows],
    )


def test_diff_reports_changes_between_manifests(spark, tmp_path, any_limits):
    unchanged = make_rows({"still": 30})
    rows = [(100 + i, None, "en", 1, f"t{i}") for i in range(20)]
    null_row = (None,) * 5
    updated_rows = [
        (100, None, "en", 1, "other"),
        (101, "new", "en", 1, "t1"),
        *rows[3:],
        rows[3],
        (900, "new", "de", 0, ""),
    ]
    build_manifest(
        table(spark, SCHEMA, [*unchanged, *rows, null_row, null_row]), f"{tmp_path}/old"
    )
    new_manifest = build_manifest(
        table(spark, SCHEMA, [*unchanged, *updated_rows, null_row])
    )
    expected = [
        (100, 1, 1, "changed"),
        (101, 1, 1, "changed"),
        (102, 1, 0, "removed"),
        (None, 1, 0, "removed"),
    ]
    expected += [(103, 0, 1, "added"), (900, 0, 1, "added")]
    assert_same_rows(
        new_manifest.changes_since(read_manifest(spark, f"{tmp_path}/old")), expected
    )
    assert new_manifest.changes_since(new_manifest).isEmpty()


def test_diff_handles_empty_baseline_and_rejects_mismatched_fields(spark):
    empty_manifest, manifest = (
        build_manifest(table(spark, SCHEMA, rows))
        for rows in ([], [(1, "a", "en", 1, "x")])
    )
    assert manifest.changes_since(empty_manifest).collect() == [(1, 0, 1, "added")]
    with pytest.raises(ValueError, match="different fields"):
        manifest.changes_since(replace(manifest, fields=["doc_id"]))


def test_empty_input_and_invalid_fanout(spark):
    empty_df = table(spark, SCHEMA, [])
    manifest = build_manifest(empty_df)
    assert manifest.root is None and manifest.verify(empty_df).collect() == []
    with pytest.raises(ValueError, match="two children"):
        build_manifest(empty_df, fanout=1)
