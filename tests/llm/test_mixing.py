"""Tests for source mixing: hand-computed targets, exact word budgets, and independence from partitioning."""

from __future__ import annotations

from collections import Counter

import pytest

from gapsmith.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, session_settings, table

SCHEMA = "doc_id bigint, text string, source string"
ROWS = [
    *((i, generate_prose(100, seed=i), "hot") for i in range(60)),
    (60, "w\t" * 30_000, "long"),
    *((61 + i, generate_prose(10, seed=i), "small") for i in range(10)),
    *((71 + i, generate_prose(390, seed=i), None) for i in range(9)),
    *[(80, generate_prose(130, seed=0), None)] * 2,
    (None, generate_prose(130, seed=0), None),
    (81, None, "blank"),
    (82, " \n", "hot"),
]
WEIGHTS = [
    ("hot", 1.0),
    ("hot", 1.0),
    ("long", 3.0),
    ("small", 5.0),
    (None, 3.0),
    ("blank", 1.0),
    ("absent", 9.0),
]
# With a 40,000-word budget, "small" and then the null source hit the three-epoch cap. The remainder is split 2:3.
TARGETS = {"small": 300, None: 11_700, "blank": 0, "hot": 11_200, "long": 16_800}


@pytest.fixture
def docs(spark):
    return with_conflicting_columns(table(spark, SCHEMA, ROWS))


@pytest.fixture
def weights(spark):
    return table(spark, "source string, weight double", WEIGHTS)


def test_every_source_meets_its_target_regardless_of_partitioning(spark, docs, weights):
    plan = plan_mix(docs, weights).collect()
    assert len(plan) == len(ROWS)
    for source, target in TARGETS.items():
        source_rows = [row for row in plan if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sum(row.taken for row in source_rows) == target
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert sum(not epoch.is_integer() for epoch in epochs) <= 1
        assert not epochs or max(epochs) <= min(3, min(epochs) + 1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        repartitioned_plan = plan_mix(docs.repartition(4), weights)
    assert_same_rows(repartitioned_plan, plan)


def test_plan_matches_sequential_allocation_in_key_order(docs, weights, any_limits):
    rows, expected = (
        docs.selectExpr(
            "xxhash64(0, doc_id, nvl(text, '')) AS key", "doc_id", "text", "source"
        ),
        [],
    )
    rows = sorted(rows.collect(), key=lambda row: row.key)
    for source, budget in TARGETS.items():
        allocations = [
            [row.doc_id, len((row.text or "").split()), 0]
            for row in rows
            if row.source == source
        ]
        for allocation in allocations * 3:
            n_words = min(allocation[1], budget)
            allocation[2], budget = allocation[2] + n_words, budget - n_words
        expected += allocations
    assert_same_rows(
        plan_mix(docs, weights).select("doc_id", "size", "taken"), expected
    )


def test_mixed_word_counts_match_targets(docs, weights):
    mixed = mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    text_by_id = {row[0]: row[1] for row in ROWS}
    word_counts = Counter()
    for doc_id, text, source, *extra_values in mixed.collect():
        assert (
            text_by_id[doc_id].startswith(text)
            and tuple(extra_values) == CONFLICTING_COLUMNS
        )
        word_counts[source] += len(text.split())
    assert word_counts == Counter(TARGETS)


def test_budget_can_end_within_duplicate_rows_or_at_epoch_boundary(spark, any_limits):
    rows = [
        *[(1, "a b c d", "repeats")] * 30,
        (2, "e f " * 15, "even"),
        (3, "g h " * 30, "even"),
        (4, " ", "even"),
    ]
    weights = table(
        spark, "source string, weight double", [("repeats", 1.0), ("even", 6.0)]
    )
    mixed = mix_sources(table(spark, SCHEMA, rows), weights)
    assert Counter(map(tuple, mixed.collect())) == {
        rows[0]: 7,
        (1, "a b", "repeats"): 1,
        rows[30]: 2,
        rows[31]: 2,
    }


def test_seed_controls_sampling_and_sources_without_positive_weight_are_excluded(
    spark, docs
):
    only_hot = table(
        spark,
        "source string, weight double",
        [("hot", 1.0), ("long", None), ("small", -1.0)],
    )
    first, second = (
        {row.doc_id for row in mix_sources(docs, only_hot, 0.05, seed=seed).collect()}
        for seed in (0, 1)
    )
    assert (
        len(first) == len(second) == 20
        and first != second
        and first | second <= set(range(60))
    )


def test_weights_cycle_in_code_point_order(spark):
    sources = table(
        spark, "source string", [(name,) for name in [None, "😀", "￿", "a", "a", "B"]]
    )
    assert dict(cyclic_weights(sources, (1, 2, 3)).collect()) == {
        "B": 1,
        "a": 2,
        "￿": 3,
        "😀": 1,
        None: 2,
    }


def test_empty_input(spark):
    docs = table(spark, SCHEMA, [])
    assert mix_sources(docs, cyclic_weights(docs, (1, 2))).collect() == []
