"""Language identification with a byte-level bidirectional GRU.

The network predicts language probabilities for every byte, which are mean-pooled over each document. Texts are
split into overlapping windows so that even a single long text can be processed as a batch. The overlap gives both
directions context from the neighbouring windows before they label the current one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    when,
)

from gapsmith.functions.columns import array_literal, with_exprs
from gapsmith.llm import gru
from gapsmith.llm.batches import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_starts,
    slice_batches,
    to_utf8_buffers,
)
from gapsmith.llm.sampling import balanced_sample, content_sample_key
from gapsmith.llm.texts import sanitized_text
from gapsmith.scaling.workspace import store

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_TRAINING_WINDOW_BYTES = 64
"""Sequence length for truncated backpropagation through time."""

_WINDOW_BYTES = 256
_OVERLAP_BYTES = 48
_INFERENCE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose labels index into `languages`. `network` is None if there was no training data."""

    languages: tuple[str, ...]
    network: gru.GruNetwork | None


def fit_language_model(
    examples: DataFrame,
    max_examples: int = 8000,
    units: int | None = None,
    updates: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Train a network with `units` hidden units per direction on `text, lang` rows.

    Training windows are sampled at random offsets from at most `max_examples` distinct texts, roughly balanced
    across languages. By default, `units` and `updates` scale with the square root of the number of languages.
    Rows with a null language or no letters are dropped; if none remain, the model has no languages.
    """
    labelled = examples.select(
        col("lang").cast("string"), sanitized_text(), content_sample_key("text", seed)
    )
    labelled = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    sample = balanced_sample(store(labelled.drop("text")), "lang", max_examples)
    if not len(sample):
        return LanguageModel((), None)
    scale = math.sqrt(max(4, len(sample["lang"].unique())))
    units = units or 4 * math.ceil(scale)
    updates = updates or round(150 * scale)

    windows = _sample_training_windows(
        labelled, sample, updates * gru.TRAINING_BATCH_SIZE
    )
    languages = windows["lang"].combine_chunks().dictionary_encode()
    data, offsets = to_utf8_buffers(windows["window"].combine_chunks())
    inputs = _gather_padded_bytes(
        data,
        offsets,
        np.arange(len(windows)),
        np.arange(_TRAINING_WINDOW_BYTES)[:, None],
    )
    network = gru.train(inputs, languages.indices.to_numpy(), units, updates, seed)
    return LanguageModel(tuple(languages.dictionary.to_pylist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its probability `score` and all `probabilities` for each `doc_id, text` row.

    Texts are never truncated. Ties go to the language that sorts first. If the text is null or has no letters,
    or the model has no languages, the prediction is `und` with a score of 0 and null probabilities. Each row is
    classified independently by its text, so null IDs and duplicate rows are preserved.
    Other columns are ignored, and empty input produces empty output.
    """
    n_languages = len(model.languages)

    def mean_pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sums = np.zeros((len(batch), n_languages))
            for rows, probs, is_text in _predict_windows(batch["text"], model.network):
                np.add.at(sums, rows, (probs * is_text).sum(axis=1).T)
            has_prediction = sums.any(axis=1)
            means = sums[has_prediction] / sums[has_prediction].sum(
                axis=1, keepdims=True
            )
            pooled = list_array(
                means.ravel(), lengths_to_offsets(n_languages * has_prediction)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "pooled": pooled})

    texts = _prepare_texts(docs, model)
    pooled = texts.mapInArrow(
        mean_pool, f"{texts.drop('text').schema.toDDL()}, pooled array<double>"
    )
    languages = array_literal(model.languages, "string")
    max_prob = array_max("pooled")
    predicted_lang = get(languages, array_position("pooled", max_prob).cast("int") - 1)
    return pooled.select(
        "doc_id",
        coalesce(predicted_lang, lit(UNDETERMINED)).alias("lang_pred"),
        coalesce(max_prob, lit(0.0)).alias("score"),
        when(max_prob.isNotNull(), map_from_arrays(languages, "pooled")).alias(
            "probabilities"
        ),
    )


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return per-byte predictions as spans `doc_id, start, end, lang`, in UTF-8 byte offsets with `end` exclusive.

    The spans show where a text switches language. Texts that `identify_languages` labels `und` have no spans.
    """

    def predict_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            windows = _predict_windows(batch["text"], model.network)
            labels = np.concatenate(
                [probs.argmax(axis=0).T[is_text.T] for _, probs, is_text in windows]
            )
            offsets = to_utf8_buffers(batch["text"])[1]
            starts = np.union1d(find_run_starts(labels), offsets[:-1])
            rows = np.searchsorted(offsets, starts, "right") - 1
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts - offsets[rows],
                "end": np.append(starts[1:], offsets[-1]) - offsets[rows],
                "lang": pa.array(model.languages).take(labels[starts]),
            }
            yield pa.record_batch(columns)

    texts = _prepare_texts(docs, model).filter("text != ''")
    return texts.mapInArrow(
        predict_spans,
        f"{texts.drop('text').schema.toDDL()}, start bigint, end bigint, lang string",
    )


def _prepare_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Select `doc_id, text`, replacing texts that cannot be classified with an empty string."""
    is_classifiable = sanitized_text().rlike(_LETTER_PATTERN) & lit(
        bool(model.languages)
    )
    return docs.select(
        "doc_id", when(is_classifiable, sanitized_text()).otherwise("").alias("text")
    )


def _sample_training_windows(
    labelled: DataFrame, sample: pa.Table, n_windows: int
) -> pa.Table:
    """Draw about `n_windows` `lang, window` rows, balanced by language, at random offsets in the `sample` texts."""
    lang_codes = sample["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    n_texts = np.bincount(lang_codes)
    sample = sample.append_column(
        "n_windows", pa.array(-(-n_windows // (len(n_texts) * n_texts[lang_codes])))
    )
    texts = labelled.join(
        broadcast(labelled.sparkSession.createDataFrame(sample)), ["lang", "draw"]
    )
    start_expr = f"int(pmod(xxhash64(draw, i), greatest(length(text) - {_TRAINING_WINDOW_BYTES} + 1, 1))) + 1"
    explode_expr = f"posexplode(transform(sequence(1, n_windows), i -> substring(text, {start_expr}, {_TRAINING_WINDOW_BYTES})))"
    windows = (
        with_exprs(texts, text="binary(text)")
        .distinct()
        .selectExpr("lang", "draw", f"{explode_expr} AS (number, window)")
    )
    return windows.toArrow().sort_by(
        [(name, "ascending") for name in ("lang", "draw", "number")]
    )


def _predict_windows(
    texts: pa.Array, network: gru.GruNetwork
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run batched inference, yielding each window's row index, per-byte probabilities and non-padding mask."""
    data, offsets = to_utf8_buffers(texts)
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // _WINDOW_BYTES))
    window_rows = offsets_to_row_indices(window_offsets)
    starts = (np.arange(len(window_rows)) - window_offsets[window_rows]) * _WINDOW_BYTES
    steps = np.arange(-_OVERLAP_BYTES, _WINDOW_BYTES + _OVERLAP_BYTES)[:, None]
    interior = slice(_OVERLAP_BYTES, -_OVERLAP_BYTES)
    for batch_start in range(0, len(window_rows), _INFERENCE_BATCH_SIZE):
        rows = window_rows[batch_start : batch_start + _INFERENCE_BATCH_SIZE]
        inputs = _gather_padded_bytes(
            data,
            offsets,
            rows,
            starts[batch_start : batch_start + _INFERENCE_BATCH_SIZE] + steps,
        )
        yield rows, gru.predict(network, inputs)[:, interior], inputs[
            interior
        ] != gru.PADDING


def _gather_padded_bytes(
    data: np.ndarray, offsets: np.ndarray, rows: np.ndarray, byte_indices: np.ndarray
) -> np.ndarray:
    """Gather the bytes at `byte_indices` from each row's text, padding out-of-bounds positions."""
    positions = offsets[rows] + byte_indices
    return np.where(
        (byte_indices >= 0) & (positions < offsets[rows + 1]),
        data.take(positions, mode="clip"),
        gru.PADDING,
    )
