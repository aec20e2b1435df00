"""Test exact deduplication against a Python reference that groups by full text."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from gapsmith.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
)
from tests.support import assert_same_rows, table

LONG_TEXT = generate_prose(60_000, seed=0)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        "a b.c d.",
        "ab.cd.",
        "a\tb.\ncd.",
        "c d.a b.",
        "A b.c d.",
        "ab.cd.cd.",
        "a b.cd.",
    ),
    *(
        LONG_TEXT,
        LONG_TEXT.replace(" ", "\r\n"),
        LONG_TEXT + "x",
        "😀" * 40_000,
        "😀" * 40_001,
    ),
    *["a third of all rows"] * 15,
]
EXTRA_ROWS = [(3, "one"), (3, "another text"), (None, "one"), (None, "unnamed")]


def expected_groups() -> list[tuple]:
    distinct_docs = {
        (doc_id, text or "") for doc_id, text in [*enumerate(TEXTS), *EXTRA_ROWS]
    }
    normalized = {
        document: re.sub("[ \t-\r]", "", document[1]) for document in distinct_docs
    }
    rows = []
    for document, text in normalized.items():
        group = [other for other in distinct_docs if normalized[other] == text]
        canonical = min(group, key=lambda doc: (-len(doc[1]), doc[0] is None, doc[0]))
        rows.append(
            (
                document[0],
                canonical[0],
                len(group),
                document == canonical,
                sha256(text.encode()).hexdigest(),
            )
        )
    return rows


def test_duplicate_groups_match_reference(spark):
    assert_same_rows(
        find_exact_duplicates(documents(spark, TEXTS, *EXTRA_ROWS)), expected_groups()
    )


def test_resolves_fingerprint_collisions(spark, any_limits):
    groups = find_exact_duplicates(
        documents(spark, TEXTS, *EXTRA_ROWS), phrases_per_chunk=1, fingerprint_bits=2
    )
    assert_same_rows(groups, expected_groups())


def test_resolves_sparse_fingerprint_collisions(spark):
    texts = [f"text {i % 300}" + " " * (i // 300) for i in range(450)]
    groups = find_exact_duplicates(documents(spark, texts), fingerprint_bits=10).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_same_rows(
        groups,
        [(i, i % 300 + 300, 2) if i % 300 < 150 else (i, i, 1) for i in range(450)],
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs = documents(spark, TEXTS, *EXTRA_ROWS)
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped.drop("text"),
        [(row[0], *CONFLICTING_COLUMNS) for row in expected_groups() if row[3]],
    )


def test_deduplicates_rows_with_same_id_and_text(spark, any_limits):
    rows = [
        (1, "a b", "web"),
        (1, "a b", "books"),
        *[(2, "ab", "web")] * 20,
        *[(None, None, None)] * 20,
        (3, "c", ""),
    ]
    deduped = drop_exact_duplicates(
        table(spark, "doc_id bigint, text string, source string", rows)
    ).collect()
    assert_same_rows([row[:2] for row in deduped], [(1, "a b"), (None, None), (3, "c")])
    assert set(map(tuple, deduped)) <= set(rows)


def test_chunks_cover_text_and_are_stable_after_insertion(spark):
    normalized = re.sub(r"\s", "", LONG_TEXT)
    docs = documents(spark, [normalized, "inserted" + normalized]).orderBy("doc_id")
    (before,), (after,) = docs.select(content_defined_chunks(col("text"), 8)).collect()
    assert "".join(before) == normalized
    assert len(before) > 100 and before[2:] == after[2 - len(before) :]


def test_empty_input_and_invalid_fingerprint_bits(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="fingerprint"):
        find_exact_duplicates(documents(spark, []), fingerprint_bits=0)
