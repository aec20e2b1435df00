"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gapsmith.llm.jaccard import join, scans
from gapsmith.llm.jaccard.blocks import choose_size_boundary
from gapsmith.llm.jaccard.join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from gapsmith.llm.jaccard.packets import (
    shuffle_to_buckets,
    plan_shuffle_route,
    unpack_columns,
)
from gapsmith.scaling.components import connected_components
from gapsmith.scaling.settings import GROUP_ROWS, MAX_TASKS
from gapsmith.scaling.workspace import store
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, session_settings, table


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_shingles_and_edges(
    rows, width: int, percent: int
) -> tuple[dict, list[tuple]]:
    sets, shingle_ids = defaultdict(set), {}
    for doc_id, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingles = (
            tuple(words[i : i + width])
            for i in range(max(1, len(words) - width + 1))
            if words
        )
        sets[doc_id] |= {
            shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles
        }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if x and (100 + percent) * len(x & y) >= percent * (len(x) + len(y))
    ]
    return sets, edges


def expected_groups(rows, width: int = 5, percent: int = 80) -> list[tuple]:
    sets, edges = reference_shingles_and_edges(rows, width, percent)
    return [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in reference_components(sets, edges).items()
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate edit chains near the similarity threshold and texts that share a passage, in random order."""
    rng, texts = random.Random(seed), []
    for length in (6, 9, 14, 30, 60, 120, 400):
        variants = [generate_prose(length, seed + length).split()]
        for _ in range(25):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randrange(len(words))])
            words[pos : pos + rng.randint(0, 1 + length // 20)] = generate_prose(
                rng.randint(1, 2), rng.random()
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{generate_prose(80, seed)} {generate_prose(n_extra, n_extra)}"
        for n_extra in range(1, 40)
    ]
    return rng.sample(texts, len(texts))


def test_clusters_and_edge_cases_match_reference(spark, any_limits):
    long = generate_prose(40_000, seed=1)
    numbers = list(map(str, range(104)))
    threshold_texts = [
        " ".join(numbers),
        " ".join(numbers[:84]),
        " ".join(numbers[21:]),
    ]
    short = [
        "ONE",
        "É",
        "é",
        "a b",
        "a  B\n",
        "a b c d e",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *short,
        *threshold_texts,
        long,
        "new " + long,
        *generate_near_duplicates(0),
        *[generate_prose(50, seed=2)] * 100,
    ]
    extra_rows = [
        (3, "one"),
        (9000, "a b c d e f"),
        (9000, "b c d e f g"),
        (-5, "a b c d e f g"),
    ]
    groups = find_near_duplicates(documents(spark, texts, *extra_rows, (None, "one")))
    assert_same_rows(
        groups, [*expected_groups([*enumerate(texts), *extra_rows]), (None, None, None)]
    )


def generate_overlapping_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(1, 14)))
        for _ in range(300)
    ]


def test_clusters_heavily_overlapping_sets(spark):
    expected = expected_groups(
        enumerate(generate_overlapping_texts(9)), width=1, percent=65
    )
    assert 100 < len({root for _, _, root in expected}) < 280
    assert_same_rows(
        find_near_duplicates(
            documents(spark, generate_overlapping_texts(9)),
            width=1,
            threshold=0.65,
            boundary=9,
        ),
        expected,
    )


@pytest.mark.parametrize("boundary", [0, 9, 10**6], ids=["lists", "both", "subsets"])
def test_finds_all_similar_pairs_for_any_size_boundary(spark, boundary):
    sets, edges = reference_shingles_and_edges(
        enumerate(generate_overlapping_texts(boundary)), width=1, percent=65
    )
    canonical_ids = {
        doc_id: min(other for other in sets if sets[other] == shingles)
        for doc_id, shingles in sets.items()
    }
    result = find_similar_pairs(
        documents(spark, generate_overlapping_texts(boundary)),
        width=1,
        threshold=0.65,
        boundary=boundary,
    )
    assert_same_rows(
        result.copies,
        [
            (doc_id, canonical)
            for doc_id, canonical in canonical_ids.items()
            if doc_id != canonical
        ],
    )
    canonical_edges = [
        (a, b) for a, b in edges if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert_same_rows(
        result.links,
        [
            (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in canonical_edges
        ],
    )


def test_finds_pair_whose_only_block_has_dissimilar_pivot(spark):
    common = [f"w{i}" for i in range(16)]
    # Each short set has one of the pair's words as its rarest shared token, but cannot match any other set.
    short_sets = [f"own{i} {word} x y z" for i, word in enumerate(common)]
    texts = [
        " ".join(["a1", "a2", *common]),
        " ".join(["b1", "b2", *common]),
        *short_sets,
    ]
    expected = expected_groups(enumerate(texts), width=1)
    assert expected[1] == (1, 18, 0)
    assert_same_rows(
        find_near_duplicates(documents(spark, texts), width=1, boundary=0), expected
    )


def test_deduplicates_large_cluster_with_few_comparisons(spark, monkeypatch):
    words = generate_prose(150, seed=3).split()
    pair_counts = []
    original_verified = join._SimilarityJoin.verified

    def count_and_verify(self, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_verified(self, pairs)

    monkeypatch.setattr(join._SimilarityJoin, "verified", count_and_verify)
    # The excerpts would be the first pivots of the cluster's blocks, but match none of its documents.
    excerpts = [" ".join(words[:100]), " ".join(words[50:])]
    texts = [
        " ".join([*words[: i % 150], f"edit{i}", *words[i % 150 :]]) for i in range(600)
    ]
    docs = documents(spark, [None, *excerpts, *texts], (None, texts[0]))
    assert_same_rows(
        drop_near_duplicates(docs), docs.filter("doc_id < 4 OR doc_id IS NULL")
    )
    assert sum(pair_counts) < 20 * len(texts)


def generate_templated_texts(count: int) -> list[str]:
    """Generate texts from a 450-word template where every 15th word takes one of four values. Few pairs are similar."""
    rng = random.Random(0)
    template = generate_prose(450, seed=4).split()
    slot_values = [[rng.randrange(4) for _ in range(30)] for _ in range(count)]
    for doc_id in range(20, count, 20):
        slot_values[doc_id] = [
            rng.randrange(4) if rng.random() < 0.35 else value
            for value in slot_values[doc_id - 20]
        ]
    return [
        " ".join(
            f"answer{values[i // 15]}" if i % 15 == 7 else word
            for i, word in enumerate(template)
        )
        for values in slot_values
    ]


def test_does_not_materialize_pairs_when_all_candidates_pass_filters(
    spark, monkeypatch
):
    texts = generate_templated_texts(700)
    row_counts = []

    def store_and_count(df):
        stored = store(df)
        row_counts.append(stored.count())
        return stored

    for module in (join, scans):
        monkeypatch.setattr(module, "store", store_and_count)
    expected = expected_groups(enumerate(texts))
    assert 10 < sum(doc_id != root for doc_id, _, root in expected) < 35
    # A low per-group row limit splits the documents across several cells.
    with session_settings(spark, {GROUP_ROWS: "1500"}):
        assert_same_rows(find_near_duplicates(documents(spark, texts)), expected)
    assert max(row_counts) < 20 * len(texts)


def test_shuffle_to_many_buckets_relays_packets_without_fragmentation(spark):
    def pack_batches(batches):
        for batch in batches:
            values = np.arange(50)[:, None] + 50 * batch["id"].to_numpy()
            yield route.pack(
                values.ravel() * 7 % 800 - 400,
                owner=-values.ravel(),
                value=values.ravel(),
            )

    def unpack_bucket(bucket: pa.Table) -> pa.Table:
        owners, values = unpack_columns(bucket, "owner", "value")
        stats = {"bucket": bucket["bucket"][0].as_py(), "n_packets": len(bucket)}
        return pa.table(
            {
                "owner": owners,
                "value": values,
                **{name: [n] * len(values) for name, n in stats.items()},
            }
        )

    with session_settings(spark, {MAX_TASKS: "4"}):
        route = plan_shuffle_route(spark, 400, "value")
        packets = spark.range(0, 200, numPartitions=10).mapInArrow(
            pack_batches, route.schema
        )
        assert packets.count() <= 10 * 40
        entries = shuffle_to_buckets(packets, route).applyInArrow(
            unpack_bucket, "owner long, value long, bucket long, n_packets long"
        )
        assert_same_rows(
            entries,
            [(-value, value, value * 7 % 800 - 400, 1) for value in range(10_000)],
        )


def test_size_boundary_is_at_subset_cost_crossover(spark):
    def make_high_frequency_set(size: int) -> tuple:
        return (
            size,
            size,
            [
                dict(bundle=i, holders=5000, weight=1, rest=size - i)
                for i in range(size // 5 + 2)
            ],
        )

    schema = "doc_id long, size long, prefix array<struct<bundle:long,holders:long,weight:long,rest:long>>"
    assert (
        20
        <= choose_size_boundary(
            table(spark, schema, map(make_high_frequency_set, [5, 20, 200, 2000])),
            Fraction(4, 5),
        )
        < 200
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 90)),
        (7, 7),
        (200, 200),
    ]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    components = connected_components(table(spark, "a long, b long", edges))
    assert_same_rows(
        components, [(node, root) for node, root in roots.items() if node != root]
    )


def test_empty_input_and_invalid_threshold(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(documents(spark, []), threshold=0.5)
