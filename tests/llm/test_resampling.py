"""Tests comparing importance resampling with a reference implementation that builds every n-gram as a string."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gapsmith.llm import resampling
from gapsmith.llm.resampling import (
    NgramHashing,
    sample_by_importance,
    fit_importance,
    resample,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows

TARGET_SYLLABLES = "qua zy ox"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def hash_ngrams(text: str | None, hashing: NgramHashing) -> list[int]:
    words = tokenize_words(text)
    lengths = range(1, hashing.longest + 1)
    ngrams = (
        " ".join(words[start : start + n])
        for n in lengths
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(ngram.encode()) % hashing.n_buckets for ngram in ngrams]


def reference_resample(
    rows, target_texts, percent, min_words, seed, hashing=NgramHashing()
) -> list[tuple]:
    raw_counts = Counter(
        bucket for _, text in rows for bucket in hash_ngrams(text, hashing)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text, hashing)
    )
    n_raw = raw_counts.total() + hashing.n_buckets
    n_target = target_counts.total() + hashing.n_buckets
    scored = []
    for doc_id, text in rows:
        ratios = [
            (target_counts[bucket] + 1) * n_raw / ((raw_counts[bucket] + 1) * n_target)
            for bucket in hash_ngrams(text, hashing)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        id_hash = int(
            sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
                :8
            ],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            [
                doc_id,
                len(tokenize_words(text)),
                len(ratios),
                weight,
                weight + gumbel_noise,
                None,
            ]
        )
    eligible = sorted(
        (row for row in scored if row[1] >= min_words),
        key=lambda r: (-r[4], r[0] is None, r[0] or 0),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = rank
    return scored


@given(st.text("aZ9 _\né€😀", max_size=60), st.integers(1, 4), st.integers(0, 12))
def test_ngrams_are_not_lost_or_duplicated_at_piece_boundaries(
    text, max_ngram_length, piece_bytes
):
    hashing = NgramHashing(max_ngram_length, 2**32)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(resampling, "_PIECE_BYTES", piece_bytes)
        n_words, buckets = zip(*hashing.pieces(text.encode()))
    assert sum(n_words) == len(tokenize_words(text))
    assert sorted(bucket for piece in buckets for bucket in piece) == sorted(
        hash_ngrams(text, hashing)
    )


@pytest.mark.parametrize(
    ("percent", "min_words", "hashing"),
    [(25, 20, NgramHashing()), (100, 0, NgramHashing(3, 64))],
)
def test_edge_case_rows_match_reference(spark, any_limits, percent, min_words, hashing):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, seed=n).title() for n in range(15, 70)),
        generate_prose(60_000, seed=0),
    ]
    extra_rows = [
        *[(500, texts[30])] * 30,
        (None, texts[30]),
        (None, texts[31]),
        (-3, texts[30]),
    ]
    target = [
        None,
        "",
        *(generate_prose(80, seed, TARGET_SYLLABLES) for seed in range(5)),
    ]
    docs = documents(spark, texts, *extra_rows)
    ranked = sample_by_importance(
        docs,
        fit_importance(docs, documents(spark, target), hashing),
        percent,
        min_words,
        7,
    )
    assert_same_rows(
        ranked,
        reference_resample(
            [*enumerate(texts), *extra_rows], target, percent, min_words, 7, hashing
        ),
    )


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    docs = documents(spark, ["the same few words"] * 600)
    ranked = (
        sample_by_importance(docs, fit_importance(docs, docs), percent=100, min_words=1)
        .orderBy("rank")
        .collect()
    )
    assert len({row.score for row in ranked}) < 600
    assert ranked == sorted(ranked, key=lambda row: (-row.score, row.doc_id))


def test_sample_favors_target_distribution_and_preserves_columns(spark, any_limits):
    texts = [
        (
            generate_prose(60, seed, TARGET_SYLLABLES)
            if seed % 5 == 0
            else generate_prose(60, seed)
        )
        for seed in range(400)
    ]
    target = documents(
        spark,
        [generate_prose(3000, seed, TARGET_SYLLABLES) for seed in range(1000, 1020)],
    )
    docs = documents(spark, texts)
    sample = resample(docs, target, percent=10).collect()
    assert len(sample) == 40 and set(sample) <= set(docs.collect())
    assert sum(row.doc_id % 5 == 0 for row in sample) > 20


def test_empty_input_or_target(spark):
    empty_docs = documents(spark, [])
    texts = [generate_prose(30, seed) for seed in range(8)]
    assert resample(empty_docs, documents(spark, texts), percent=50).collect() == []
    ranked = sample_by_importance(
        documents(spark, texts),
        fit_importance(documents(spark, texts), empty_docs),
        percent=50,
    )
    assert_same_rows(ranked, reference_resample(list(enumerate(texts)), [], 50, 20, 0))
