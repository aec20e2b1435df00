"""Tests for secret scanning. All credentials are fake and generated from random characters."""

from __future__ import annotations

import random
import re
import string
from itertools import islice, product

import pytest

from gapsmith.llm.automata import infer_automaton
from gapsmith.llm.secret_scan import (
    BackgroundModel,
    fit_formats,
    label_credentials,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import collect_by_key, table

ALPHANUMERIC = string.ascii_letters + string.digits


def make_fake_secret(prefix: str, alphabet: str, length: int, seed: int) -> str:
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def reference_spans(text: str, group: int = 1) -> list[tuple]:
    """Return `(kind, start, end)` for each secret, or for each full regex match if `group` is 0."""
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rules_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "paſſwd",
        "toKen",
        "=",
        ": ",
        '"',
        "AKIA",
        "ABCDEF12",
        "0123abcd" * 2,
        "é😀",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    texts += [
        f"{generate_prose(100_000, seed=0)} secret={'a' * 100_000}",
        "token" + " " * 100_000,
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[7])]
    results = scan_secrets(documents(spark, [], *rows), formats=()).collect()
    assert [
        (row.doc_id, [secret[:3] for secret in row.secrets]) for row in results
    ] == [(doc_id, reference_spans(text or "")) for doc_id, text in rows]
    assert {secret.kind for row in results for secret in row.secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_state_merging_preserves_fixed_prefix_and_loops_over_random_suffix():
    automaton = infer_automaton(
        make_fake_secret("zq_", "01234567", 20, seed) for seed in range(200)
    )
    assert len(automaton.counts) <= 6
    well_formed = make_fake_secret("zq_", "01234567", 20, seed=999)
    for malformed in (
        "qz_" + well_formed[3:],
        well_formed[3:] + "zq_",
        well_formed[:-1] + "x",
    ):
        assert (
            automaton.log_likelihood(well_formed)
            > automaton.log_likelihood(malformed) + 10
        )


@pytest.fixture(scope="module")
def formats(spark):
    texts = [
        f"{generate_prose(20, seed)} api_key: {make_fake_secret('demo_', ALPHANUMERIC, 30, seed)}"
        for seed in range(80)
    ]
    texts += [
        f"Token = '{make_fake_secret('', '0123456789ABCDEF', 40, seed)}'"
        for seed in range(20)
    ]
    return fit_formats(
        label_credentials(documents(spark, [*EDGE_CASE_TEXTS, *texts, *texts[:1] * 60]))
    )


def test_inferred_formats_detect_secrets_missed_by_rules(spark, formats):
    secrets = [
        make_fake_secret("demo_", ALPHANUMERIC, 30, seed) for seed in range(500, 520)
    ]
    secrets += [
        make_fake_secret("", "0123456789ABCDEF", 40, seed) for seed in range(500, 520)
    ]
    texts = [f"é {secret}. token={secret}" for secret in secrets]
    results = collect_by_key(scan_secrets(documents(spark, texts), formats), "doc_id")
    for i, secret in enumerate(secrets):
        assert [
            (span.kind, texts[i][span.start : span.end]) for span in results[i].secrets
        ] == [
            ("inferred", secret),
            ("assign", secret),
        ]


def collect_secrets(spark, texts: list[str], formats) -> list[list[tuple]]:
    results = collect_by_key(scan_secrets(documents(spark, texts), formats), "doc_id")
    return [
        [(span.kind, text[span.start : span.end]) for span in results[i].secrets]
        for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize("length", [8, 15])
def test_detects_short_secrets_outside_assignments(spark, length):
    secrets = [
        make_fake_secret("zq_k", string.digits, length - 4, seed) for seed in range(210)
    ]
    formats = fit_formats(
        label_credentials(
            documents(spark, [f"token={secret}" for secret in secrets[10:]])
        )
    )
    texts = [f"use {secret} from now on" for secret in secrets[:10]]
    assert collect_secrets(spark, texts, formats) == [
        [("inferred", secret)] for secret in secrets[:10]
    ]


def test_detects_secrets_in_urls_and_paths(spark, formats):
    first, second = (
        make_fake_secret("demo_", ALPHANUMERIC, 30, seed) for seed in (500, 501)
    )
    expected = {
        f"https://api.example/v2/{first}/items": [("inferred", first)],
        f"keys/{first}.{second}.json": [("inferred", first), ("inferred", second)],
        f"token=keys/{first}.": [("assign", f"keys/{first}.")],
    }
    assert collect_secrets(spark, list(expected), formats) == list(expected.values())


def test_detects_full_secret_containing_separators_in_path(spark):
    secrets = [
        make_fake_secret("zq.k/", string.digits, 20, seed) for seed in range(200)
    ]
    formats = fit_formats(
        table(
            spark,
            "kind string, secret string",
            [("assign", secret) for secret in secrets[1:]],
        )
    )
    texts = [f"https://files.example/{secrets[0]}/download.zip"]
    assert collect_secrets(spark, texts, formats) == [[("inferred", secrets[0])]]


def test_unrelated_long_strings_are_not_flagged(spark, formats):
    texts = [
        "-".join(make_fake_secret("", string.digits, 7, seed) for seed in range(5)),
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "src/main/java/org/example/Parser2024.java",
        *(make_fake_secret("", ALPHANUMERIC, 35, seed) for seed in range(600, 650)),
    ]
    assert (
        scan_secrets(documents(spark, texts), formats)
        .filter("size(secrets) > 0")
        .collect()
        == []
    )


def fit_secret_formats(spark, secrets: list[str]):
    return fit_formats(
        table(
            spark,
            "kind string, secret string",
            [("assign", secret) for secret in secrets],
        )
    )


@pytest.mark.parametrize(
    ("prefix", "alphabet", "length"),
    [
        ("zqk_", string.ascii_lowercase, 28),
        ("ZQK_", string.ascii_uppercase, 28),
        ("zqk_", ALPHANUMERIC, 36),
    ],
    ids=["small letters", "capitals", "lengthened"],
)
def test_detects_alphabetic_keys_and_keys_of_unseen_length(
    spark, prefix, alphabet, length
):
    formats = fit_secret_formats(
        spark, [make_fake_secret(prefix, alphabet, 28, seed) for seed in range(200)]
    )
    secrets = [
        make_fake_secret(prefix, alphabet, length, seed) for seed in range(500, 520)
    ]
    texts = [f"{generate_prose(300, seed=0)} {secret} and so on" for secret in secrets]
    assert collect_secrets(spark, texts, formats) == [
        [("inferred", secret)] for secret in secrets
    ]


def test_dictionary_word_passwords_do_not_cause_false_positives(spark):
    formats = fit_secret_formats(
        spark, re.findall("[a-z]{8,}", generate_prose(3000, seed=0))
    )
    docs = documents(spark, [generate_prose(5000, seed) for seed in range(1, 20)])
    assert formats and scan_secrets(docs, formats).filter("size(secrets) > 0").isEmpty()


def test_inferred_spans_match_brute_force_scoring(spark, formats):
    specs = [
        ("demo_", ALPHANUMERIC),
        ("dem", ALPHANUMERIC),
        ("", "0123456789ABCDEF"),
        ("", string.ascii_lowercase),
    ]
    texts = [
        " é ".join(make_fake_secret(*spec, length, seed=length) for spec in specs)
        for length in range(2, 260)
    ]
    background = BackgroundModel.fit(documents(spark, texts))
    expected = [
        [
            ("inferred", word)
            for word in text.split(" é ")
            if max(fmt.score(word, background) for fmt in formats) >= 9
        ]
        for text in texts
    ]
    assert 50 < sum(map(len, expected)) < 250
    assert collect_secrets(spark, texts, formats) == expected


def test_upper_bound_equals_max_log_likelihood_for_each_length():
    automaton = infer_automaton(
        make_fake_secret("ab", "bc", 1 + seed % 5, seed) for seed in range(300)
    )
    expected = [
        max(
            automaton.log_likelihood("".join(text))
            for text in product("abcd", repeat=n)
        )
        for n in range(1, 7)
    ]
    assert list(islice(automaton.best_log_likelihoods("abcd"), 6)) == pytest.approx(
        expected
    )


def test_empty_input_and_too_few_examples(spark):
    assert (
        scan_secrets(
            documents(spark, []), fit_formats(label_credentials(documents(spark, [])))
        ).collect()
        == []
    )
    examples = table(
        spark,
        "kind string, secret string",
        [("a", None), (None, "x1"), *[("a", "x1")] * 5],
    )
    assert fit_formats(examples) == ()
