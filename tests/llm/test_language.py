"""Test language identification with gradient checks, a reference forward pass and accuracy on synthetic languages."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from gapsmith.llm import gru
from gapsmith.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    detect_language_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_by_key, table

# The first two languages have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {"ab": "kat mos pil run", "ba": "tak som lip nur", "cy": "да не ко ли му"}
EXAMPLES_SCHEMA = "text string, lang string"


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.GruNetwork(
        *(param.astype(float) for param in gru.init_network(3, 4, rng))
    )
    symbols = rng.integers(0, 3, (9, 5))
    labels = rng.integers(0, 3, 5)
    weights = rng.random((9, 5))

    def loss(perturbed: gru.GruNetwork) -> float:
        return -(
            np.log(gru.predict(perturbed, symbols)[labels, :, np.arange(5)].T) * weights
        ).sum()

    for name, gradient in (
        gru.compute_gradients(network, symbols, labels, weights)._asdict().items()
    ):
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        ), name


@pytest.fixture(scope="module")
def model(spark):
    class_sizes = {"ab": 400, "ba": 30, "cy": 30}
    rows = [
        (generate_prose(80, seed, SYLLABLES[lang]), lang)
        for lang, size in class_sizes.items()
        for seed in range(size)
    ]
    edge_cases = [(None, "xx"), ("123", "xx"), ("unlabelled", None), *[rows[0]] * 200]
    return fit_language_model(
        with_conflicting_columns(table(spark, EXAMPLES_SCHEMA, rows + edge_cases)),
        max_examples=150,
        updates=120,
    )


def test_classifies_held_out_texts(spark, model):
    labels = list(SYLLABLES) * 30
    texts = [
        generate_prose(15, 1000 + i, SYLLABLES[lang]) for i, lang in enumerate(labels)
    ]
    predictions = collect_by_key(
        identify_languages(documents(spark, texts), model), "doc_id"
    )
    assert model.languages == tuple(SYLLABLES)
    assert [predictions[i].lang_pred for i in range(90)] == labels
    assert all(
        sum(row.probabilities.values()) == pytest.approx(1) and row.score > 0.5
        for row in predictions.values()
    )


def reference_probabilities(network: gru.GruNetwork, text: str) -> np.ndarray:
    """Return mean class probabilities from one bidirectional GRU pass over the full text, byte by byte."""

    def softsign(x):
        return x / (1 + abs(x))

    def logits(direction: int, symbols: bytes):
        state = np.zeros(network.recurrent.shape[-1])
        for symbol in symbols:
            input_proj = network.inputs[direction, :, symbol]
            hidden_proj = state @ network.recurrent[direction]
            reset, update = (softsign(input_proj[:2] + hidden_proj[:2]) + 1) / 2
            state = (1 - update) * state + update * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield network.output[direction] @ state

    exp_logits = np.exp(
        np.add([*logits(0, text.encode())], [*logits(1, text.encode()[::-1])][::-1])
        + network.bias.T
    )
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0)


def test_pooled_probabilities_match_reference_forward_pass(spark, model):
    short = [
        "k",
        "takmos да",
        *(generate_prose(20, 7, syllables) for syllables in SYLLABLES.values()),
    ]
    long = [
        generate_prose(500, 8, SYLLABLES["ab"]),
        " ".join(generate_prose(90, 9, syllables) for syllables in SYLLABLES.values()),
    ]
    predictions = collect_by_key(
        identify_languages(documents(spark, short + long), model), "doc_id"
    )
    for doc_id, text in enumerate(short + long):
        pooled = [predictions[doc_id].probabilities[lang] for lang in model.languages]
        assert pooled == pytest.approx(
            reference_probabilities(model.network, text),
            abs=1e-5 if text in short else 0.01,
        )


def test_breaks_ties_by_language_sort_order(spark, model):
    uniform_network = model.network._replace(
        output=0 * model.network.output, bias=0 * model.network.bias
    )
    prediction = identify_languages(
        documents(spark, ["да"]), LanguageModel(model.languages, uniform_network)
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("ab", pytest.approx(1 / 3))


def test_training_covers_all_segments_of_long_text(spark):
    """Each language has a single training text made of four segments with disjoint syllables."""
    segments = {
        "a": ["kat mos", "ΚΑΤ ΜΟΣ", "да не", "PIL RUN"],
        "b": ["zuy qex", "λιπ νυρ", "ЛИ МУ", "ZUY QEX"],
    }
    rows = [
        (
            " ".join(generate_prose(400, 0, syllables) for syllables in segments[lang]),
            lang,
        )
        for lang in segments
    ]
    model = fit_language_model(table(spark, EXAMPLES_SCHEMA, rows), updates=100)
    texts = [
        generate_prose(20, 1, syllables)
        for lang in segments
        for syllables in segments[lang]
    ]
    predictions = sorted(identify_languages(documents(spark, texts), model).collect())
    assert "".join(row.lang_pred for row in predictions) == "aaaabbbb"


def test_network_scales_to_twenty_languages(spark):
    syllables = [
        onset + vowel + coda
        for onset in "bdfgklmnprstvz"
        for vowel in "aeiou"
        for coda in ("", *"nrs")
    ]
    languages = {f"l{i}": " ".join(Random(i).sample(syllables, 40)) for i in range(20)}
    rows = [
        (generate_prose(200, seed, vocab), lang)
        for lang, vocab in languages.items()
        for seed in range(20)
    ]
    labels = list(languages) * 10
    texts = [
        generate_prose(20, 1000 + doc_id, languages[lang])
        for doc_id, lang in enumerate(labels)
    ]
    predictions = identify_languages(
        documents(spark, texts), fit_language_model(table(spark, EXAMPLES_SCHEMA, rows))
    ).collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) >= 0.95


def test_long_text_is_not_truncated(spark, model):
    prefix = generate_prose(10_000, 0, SYLLABLES["ab"])
    suffix = generate_prose(20_000, 0, SYLLABLES["ba"])
    docs = documents(spark, [None, f"{prefix} {suffix}", "kat"])
    prediction = collect_by_key(identify_languages(docs, model), "doc_id")[1]
    assert (prediction.lang_pred, prediction.score) == (
        "ba",
        pytest.approx(2 / 3, abs=0.06),
    )

    spans = sorted(detect_language_spans(docs, model).filter("doc_id = 1").collect())
    assert [span.start for span in spans] + [len(prefix) + len(suffix) + 1] == [0] + [
        span.end for span in spans
    ]
    labels = np.repeat(
        [span.lang for span in spans], [span.end - span.start for span in spans]
    )
    assert (
        np.mean(labels == np.repeat(["ab", "ba"], [len(prefix), len(suffix) + 1]))
        > 0.98
    )


def test_edge_case_rows(spark, model):
    predictions = identify_languages(
        documents(spark, EDGE_CASE_TEXTS, (3, "one"), (None, "one")), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 2
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(0, 0), (1, 0), (2, 0), (6, 0)}
    assert identify_languages(documents(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_examples(spark):
    model = fit_language_model(table(spark, EXAMPLES_SCHEMA, []))
    assert identify_languages(documents(spark, ["words"]), model).collect() == [
        (0, "und", 0.0, None)
    ]
