"""Tests comparing quality counts with a pure Python reference and checking each rule on a text that violates it."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from gapsmith.llm.quality import QualityRule, assess_quality, drop_low_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, collect_by_key

GOOD_TEXT = generate_prose(200, seed=1)
WORDS = GOOD_TEXT.split()
FAILING_TEXT_BY_RULE = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS[:40] * 3),
    "word_length": " ".join(word * 3 if len(word) > 4 else word for word in WORDS),
    "symbols": GOOD_TEXT + " " + "#" * 30,
    "few_stop_words": " ".join(word for word in WORDS if len(word) > 4),
    "repeated_lines": GOOD_TEXT
    + ("\n" + " ".join(f"boilerplate{i}" for i in range(20))) * 5,
    "bullet_lines": "\n".join(
        "- " + " ".join(WORDS[start : start + 10]) for start in range(0, 200, 10)
    ),
    "ellipsis_lines": "\n".join(
        " ".join(WORDS[start : start + 10]) + "… " for start in range(0, 200, 10)
    ),
}


def reference_counts(text: str | None) -> tuple:
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aab#é  \n\n\r", k=rng.randrange(400))) for _ in range(200)
    ]
    half_repeated = " ".join(map(str, [*range(25), *range(25), *range(100, 150)]))
    # Use enough trigrams to cause 32-bit hash collisions.
    distinct_words = " ".join(map(str, range(300_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        half_repeated,
        distinct_words,
        "same " * 50_000,
        *random_texts,
    ]
    extra_rows = [(3, "one"), (None, GOOD_TEXT)]
    assessments = assess_quality(documents(spark, texts, *extra_rows))
    assert_same_rows(
        assessments.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        [
            (doc_id, *reference_counts(text))
            for doc_id, text in [*enumerate(texts), *extra_rows]
        ],
    )


def test_each_rule_flags_only_its_own_violation(spark):
    docs = documents(
        spark, [*FAILING_TEXT_BY_RULE.values(), GOOD_TEXT, " ".join(WORDS[:50]), None]
    )
    assessments = collect_by_key(assess_quality(docs), "doc_id")
    assert [assessments[i].failed_rules for i in range(11)] == [
        *([name] for name in FAILING_TEXT_BY_RULE),
        [],
        [],
        ["too_short"],
    ]
    assert_same_rows(drop_low_quality(docs), docs.filter("doc_id IN (8, 9)"))


def test_custom_rules_are_applied_and_validated(spark):
    docs = documents(
        spark,
        [
            GOOD_TEXT,
            FAILING_TEXT_BY_RULE["few_stop_words"],
            FAILING_TEXT_BY_RULE["too_short"],
        ],
    )
    assert [
        row.doc_id
        for row in drop_low_quality(
            docs, [QualityRule("too_long", "n_words", high=199)]
        ).collect()
    ] == [1]
    with pytest.raises(ValueError, match="counts"):
        QualityRule("typo", "n_wrods")


def test_query_plan_is_projection_only(spark, data_root, capsys):
    assess_quality(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    ).explain()
    assert not re.search("Exchange|Python|Arrow|Generate", capsys.readouterr().out)


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).collect() == []
