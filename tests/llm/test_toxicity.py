"""Tests for toxic passage detection on synthetic documents, using nonsense words in place of abusive terms."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gapsmith.llm.segments import find_maximal_segments
from gapsmith.llm.terms import count_contexts
from gapsmith.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, table

TOXIC_WORDS = ["grubnik", "snörf", "zlorp", "fnagg"]
EXAMPLES_SCHEMA = "text string, toxic int"


def max_scoring_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:stop]) <= 0:
        return []
    best = (offset + start, offset + stop, sum(scores[start:stop]))
    return [
        *max_scoring_segments(scores[:start], offset),
        best,
        *max_scoring_segments(scores[stop:], offset + stop),
    ]


@given(st.lists(st.integers(-6, 6), max_size=25))
def test_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == max_scoring_segments(
        scores
    )


def stem(word: str) -> str:
    return word[:5] + "*"


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_prose(100, seed).split()
    for position in rng.sample(range(100), 4):
        words[position] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_toxic_text(seed), 1) for seed in range(40)] + [
        (generate_prose(100, seed), 0) for seed in range(40, 300)
    ]
    rows += [
        (f"{generate_prose(300, seed)} {TOXIC_WORDS[seed % 4]}", 0)
        for seed in range(300, 312)
    ]
    near_duplicates = [
        (f"{generate_toxic_text(0)} a very harmless little word {i}", 1)
        for i in range(150)
    ]
    edge_case_rows = [(None, 0), ("", 1), ("zlorp zlorp", None)]
    return fit_toxicity(
        with_conflicting_columns(
            table(spark, EXAMPLES_SCHEMA, rows + near_duplicates + edge_case_rows)
        )
    )


def test_near_duplicate_toxic_examples_do_not_mark_benign_words_toxic(model):
    term_log_odds = dict(model.telling.collect())
    assert {term for term, log_odds in term_log_odds.items() if log_odds > 4} == {
        *TOXIC_WORDS,
        *map(stem, TOXIC_WORDS),
    }
    assert (
        not {"harmless", stem("harmless")} & set(term_log_odds) and model.background < 0
    )


def test_filler_in_duplicate_toxic_examples_does_not_displace_rarer_toxic_words(
    spark, any_limits
):
    rows = [(generate_toxic_text(seed), 1) for seed in range(20)] + [
        (generate_prose(100, seed), 0) for seed in range(20, 150)
    ]
    duplicates = [(" ".join(f"filler{number}" for number in range(30)), 1)] * 100
    term_log_odds = dict(
        fit_toxicity(table(spark, EXAMPLES_SCHEMA, rows + duplicates)).telling.collect()
    )
    assert set(TOXIC_WORDS) <= set(term_log_odds)
    assert not any(term.startswith("filler") for term in term_log_odds)


def test_context_counts_are_exact_when_small_and_approximate_when_large(spark):
    rows = [(generate_toxic_text(seed % 50), seed % 3 == 0) for seed in range(200)]
    contexts = defaultdict(set)
    for text, toxic in rows:
        words = re.findall(r"\w+", text)
        for i, word in enumerate(words):
            for term in (word, stem(word), None):
                contexts[term, toxic, "before"].add(tuple(words[max(0, i - 3) : i + 1]))
                contexts[term, toxic, "after"].add(tuple(words[i : i + 4]))

    def expected_counts(term: str | None) -> list[int]:
        return [
            min(len(contexts[term, toxic, side]) for side in ("before", "after"))
            for toxic in (False, True)
        ]

    terms = ["snörf", "grubn*", "the", "selba*"]
    actual = count_contexts(
        table(spark, "text string, toxic boolean", rows),
        table(spark, "term string", zip(terms)),
    )
    actual = {term: class_counts for term, *class_counts in actual.collect()}
    assert actual == {
        **{term: expected_counts(term) for term in terms},
        None: pytest.approx(expected_counts(None), rel=0.1),
    }


def test_scores_and_passages_match_reference(spark, model, any_limits):
    term_log_odds = dict(model.telling.collect())
    rng = random.Random(1)
    vocabulary = [*TOXIC_WORDS, "Grubnikish", "zlorps", *["the"] * 40]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(60)]
    texts += [f"zlorp fnagg {'and ' * 700}snörf grubnik"] * 30

    def reference_score_and_spans(text: str) -> tuple:
        words = list(re.finditer(r"\w+", text.lower()))
        scores = [
            term_log_odds.get(
                word[0], term_log_odds.get(stem(word[0]), model.background)
            )
            for word in words
        ]
        length_penalty = math.log(max(model.peak_rate * len(words), 1))
        segments = find_maximal_segments(np.array(scores))
        passages = [
            segment
            for segment in segments
            if 1 - math.exp(-math.exp(length_penalty - segment[2])) <= 0.01
        ]
        evidence_scores = [score for _, _, score in passages] or [
            max((score for _, _, score in segments), default=0)
        ]
        evidence = math.asinh(sum(score - length_penalty for score in evidence_scores))
        spans = [
            (words[start].start(), words[stop - 1].end()) for start, stop, _ in passages
        ]
        return 1 / (1 + math.exp(-model.intercept - model.slope * evidence)), spans

    expected = [
        (doc_id, *reference_score_and_spans(text)) for doc_id, text in enumerate(texts)
    ]
    assert {len(spans) for _, _, spans in expected} == {0, 1, 2}
    scored = score_toxicity(documents(spark, texts), model).collect()
    assert_same_rows(
        [
            (row.doc_id, row.score, [passage[:2] for passage in row.passages])
            for row in scored
        ],
        expected,
    )


def test_large_vocabulary_retains_all_discriminative_terms(spark):
    def make_toxic_example(context: int) -> str:
        return f" c{context} ".join(
            ["", *(f"{number:x}z" for number in range(60_000)), ""]
        )

    rows = [(make_toxic_example(context), 1) for context in range(3)] + [
        (" ".join(f"c{n % 3} {n}" for n in range(900_000)), 0)
    ]
    model = fit_toxicity(table(spark, EXAMPLES_SCHEMA, rows), min_deviance=8.0)
    assert model.telling.filter("term LIKE '%z'").count() == 60_000
    text = " ".join(f"{number:x}z" for number in range(0, 60_000, 7))
    (result,) = score_toxicity(documents(spark, [text]), model).collect()
    assert len(result.passages) == 1 and result.passages[0].score > 60_000 / 7


def test_classifies_held_out_documents(spark, model):
    texts = [
        generate_toxic_text(seed) if seed % 2 else generate_prose(seed, seed)
        for seed in range(1000, 1060)
    ]
    scores = collect_by_key(score_toxicity(documents(spark, texts), model), "doc_id")
    assert [scores[i].score >= 0.7 for i in range(60)] == [
        i % 2 == 1 for i in range(60)
    ]


def test_unseen_word_forms_fall_back_to_stem_scores(spark, model):
    text = f"{generate_prose(60, seed=1)} grubniks and zlorping, fnagged {generate_prose(60, seed=2)}"
    result = score_toxicity(documents(spark, [text]), model).first()
    assert (
        result.score > 0.7
        and "grubniks and zlorping, fnagged" in text[slice(*result.passages[0][:2])]
    )


def test_locates_every_passage_in_very_long_text(spark, model):
    first = "GRUBNIK,zlorp the Snörf fnagg"
    second = "fnagg — zlorp! grubnik zlorp"
    clean = "the of and to with " * 20_000
    texts = [f"😀 İ {clean} {first} {clean} “{second}”", f"{clean} zlorp {clean}"]
    scores = collect_by_key(score_toxicity(documents(spark, texts), model), "doc_id")
    assert [
        texts[0][passage.start : passage.end] for passage in scores[0].passages
    ] == [first, second]
    assert all(passage.p_value < 0.01 for passage in scores[0].passages)
    assert scores[0].score > 0.7 > scores[1].score and scores[1].passages == []


def test_edge_case_rows_are_not_flagged(spark, model):
    scores = score_toxicity(
        documents(spark, EDGE_CASE_TEXTS, (3, "one"), (None, "one")), model
    ).collect()
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2
    assert all(0 <= row.score < 0.7 and row.passages == [] for row in scores)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("examples", "share"), [([], 0.5), ([("fine", 0), ("also fine", 0)], 0.25)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, examples, share):
    model = fit_toxicity(table(spark, EXAMPLES_SCHEMA, examples))
    assert score_toxicity(
        documents(spark, ["zlorp"]), model
    ).first().score == pytest.approx(share)
