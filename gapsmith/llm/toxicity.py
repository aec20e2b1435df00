"""Detect toxic passages as the maximal-scoring segments of a text's token log-odds.

Tokens associated with toxic documents are scored by their log-odds. A token too rare to estimate, such as an inflected
form, falls back to its stem if that is a toxic term. All other tokens share a slightly negative background score.

In clean text of n tokens, the number of segments scoring at least S is then approximately Poisson with mean
K * n * exp(-S) (Karlin and Altschul, 1990). This extreme-value distribution gives each passage a p-value adjusted for
document length, so long texts neither dilute toxic passages nor produce false positives by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    asinh,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    log,
    size,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gapsmith.functions.columns import named_exprs
from gapsmith.llm.batches import offsets_to_row_indices, slice_batches
from gapsmith.llm.segments import find_maximal_segments
from gapsmith.llm.terms import (
    STEM_LENGTH,
    count_contexts,
    count_occurrences,
    tokenize,
    attach_term_lookup,
)
from gapsmith.llm.texts import sanitized_text
from gapsmith.scaling.workspace import store

_SEGMENTS_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)
_CLASSES = ("clean", "toxic")
_MIN_LOG_ODDS = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model.

    `telling` is a materialized `term, log_odds` table of toxic terms, and `background` is the score of all other
    terms. `peak_rate` is the Karlin-Altschul constant K. `slope` and `intercept` define the logistic calibration
    from a document's evidence to its score.
    """

    telling: DataFrame
    background: float = -1.0
    peak_rate: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0
    significance: float = 0.01


def fit_toxicity(
    examples: DataFrame,
    prior: float = 1.0,
    min_deviance: float = 12.0,
    significance: float = 0.01,
) -> ToxicityModel:
    """Fit a toxicity model on all `text, toxic` rows, where `toxic` is a document-level label of 1 or 0.

    Each class has a symmetric Dirichlet prior; together they add a pseudocount of `prior` to every term, split in
    proportion to class size. The model includes every word and stem that is overrepresented in toxic documents with
    a G statistic of at least `min_deviance`, with no vocabulary limit. Terms are counted once per distinct context,
    so duplicate documents and passages add no weight. Passages are reported if their p-value is at most `significance`.

    Unlabelled rows are dropped, and null texts are treated as empty. If either class has no tokens, the model
    scores every text as the smoothed fraction of toxic examples, which is 0.5 when there are no examples.
    """
    labelled = store(
        examples.filter("toxic IS NOT NULL").select(
            col("toxic").cast("boolean"), sanitized_text()
        )
    )
    candidate_terms, _ = _select_toxic_terms(
        count_occurrences(labelled), prior, min_deviance
    )
    toxic_terms, n_words = _select_toxic_terms(
        count_contexts(labelled, candidate_terms), prior, min_deviance
    )
    log_odds = toxic_terms.select("term", *named_exprs(log_odds="ln(toxic / clean)"))
    background = _background_log_odds(toxic_terms, prior, n_words)
    model = ToxicityModel(log_odds, background, significance=significance)

    scanned = store(
        _scan_segments(
            labelled.withColumn("copy_of", xxhash64("text")), model
        ).distinct()
    )
    model = replace(
        model, peak_rate=_estimate_peak_rate(scanned.filter("NOT toxic"), background)
    )
    slope, intercept = _fit_logistic_calibration(scanned, model)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each `doc_id, text` row and return its id, its toxicity probability `score` and its significant `passages`.

    Each passage has `start` and `end` offsets in code points (end exclusive), a `score` in nats and a `p_value`.
    Tokens are lowercase runs of letters and digits. Long texts are not truncated. A null or empty text has no
    passages and scores the same as a single non-toxic word. Each row is scored on its text alone, so null ids and
    duplicate rows are preserved. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", -expm1(-exp(-_neg_log_e_value(segment["score"], model)))
        )

    return _scan_segments(docs.select("doc_id", sanitized_text()), model).select(
        "doc_id",
        (1 / (1 + exp(-model.intercept - model.slope * _evidence_score(model)))).alias(
            "score"
        ),
        transform(_significant_segments(model), with_p_value).alias("passages"),
    )


def _scan_segments(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the `text` column with `n_tokens` and all maximal-scoring `segments`."""
    (df, get_entries), background = (
        attach_term_lookup(df, model.telling),
        model.background,
    )

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            (_, offsets, spans, terms, term_idx), entries = tokenize(
                batch["text"]
            ), get_entries(batch)
            log_odds = entries["log_odds"].take(
                pc.index_in(terms, entries["term"].combine_chunks())
            )
            word_scores, stem_scores = log_odds.fill_null(background).to_numpy()[
                term_idx
            ]
            scores = np.where(word_scores > 0, word_scores, stem_scores)
            segments = [[] for _ in range(len(batch))]
            for row in np.unique(offsets_to_row_indices(offsets)[scores > 0]):
                row_slice = slice(offsets[row], offsets[row + 1])
                for start, stop, score in find_maximal_segments(scores[row_slice]):
                    segments[row].append(
                        (
                            spans[row_slice][start, 0],
                            spans[row_slice][stop - 1, 1],
                            score,
                        )
                    )
            batch = batch.drop_columns(["text", "entries"]).append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )
            yield batch.append_column("segments", pa.array(segments, _SEGMENTS_TYPE))

    added_cols_ddl = (
        "n_tokens bigint, segments array<struct<start:bigint,end:bigint,score:double>>"
    )
    return df.mapInArrow(
        scan_batches, f"{df.drop('text', 'entries').schema.toDDL()}, {added_cols_ddl}"
    )


def _neg_log_e_value(score: Column, model: ToxicityModel) -> Column:
    """Return -log(E), where E is the expected number of segments reaching `score` in clean text of the same length."""
    return score - log(model.peak_rate * greatest("n_tokens", lit(1 / model.peak_rate)))


def _significant_segments(model: ToxicityModel) -> Column:
    threshold = -math.log(-math.log1p(-model.significance))
    return F.filter(
        "segments",
        lambda segment: _neg_log_e_value(segment["score"], model) >= threshold,
    )


def _evidence_score(model: ToxicityModel) -> Column:
    """Return the asinh-scaled sum of -log(E) over significant segments, using the best segment if there are none."""
    passages = _significant_segments(model)
    total = aggregate(
        passages,
        lit(0.0),
        lambda acc, segment: acc + _neg_log_e_value(segment["score"], model),
    )
    best = _neg_log_e_value(coalesce(array_max("segments.score"), lit(0.0)), model)
    return asinh(when(size(passages) > 0, total).otherwise(best))


def _select_toxic_terms(
    counts: DataFrame, prior: float, min_deviance: float
) -> tuple[DataFrame, int]:
    """Return a materialized table of toxic terms with their rate in each class, and the total word count."""
    counts = store(counts)
    n_clean, n_toxic = counts.filter("term IS NULL").agg(*map(F.sum, _CLASSES)).first()
    if not n_clean or not n_toxic:
        return counts.limit(0), 0
    class_fractions = {
        "clean": n_clean / (n_clean + n_toxic),
        "toxic": n_toxic / (n_clean + n_toxic),
    }

    def deviance(label: str) -> Column:
        expected = class_fractions[label] * (col("clean") + col("toxic"))
        return when(
            col(label) > 0, 2 * col(label) * log(try_divide(label, expected))
        ).otherwise(0)

    toxic_terms = (
        counts.withColumn("deviance", deviance("clean") + deviance("toxic"))
        .withColumns(
            {
                label: (col(label) / fraction + prior) / (n_clean + n_toxic)
                for label, fraction in class_fractions.items()
            }
        )
        .filter(
            f"term IS NOT NULL AND deviance >= {min_deviance} AND ln(toxic / clean) >= {_MIN_LOG_ODDS}"
        )
    )
    return store(toxic_terms.drop("deviance")), n_clean + n_toxic


def _background_log_odds(toxic_terms: DataFrame, prior: float, n_words: int) -> float:
    """Return the pooled log-odds of all words for which neither the word nor its stem is in `toxic_terms`."""

    def coverage_expr(measure: str) -> str:
        return (
            f"coalesce(max(if(endswith(term, '*'), {measure}, NULL)), sum({measure}))"
        )

    stem_groups = toxic_terms.groupBy(expr(f"left(replace(term, '*'), {STEM_LENGTH})"))
    stem_groups = stem_groups.agg(
        *named_exprs(
            n=coverage_expr("1"),
            clean=coverage_expr("clean"),
            toxic=coverage_expr("toxic"),
        )
    )
    n_terms, clean_rate, toxic_rate = stem_groups.agg(
        F.sum("n"), *map(F.sum, _CLASSES)
    ).first()
    if not n_terms:
        return ToxicityModel.background
    # Large counts are approximate, so clamp each class's remaining probability mass to at least its prior.
    clean_rate, toxic_rate = (
        max(1 + n_terms * prior / n_words - rate, 0) + prior / n_words
        for rate in (clean_rate, toxic_rate)
    )
    return (
        round(math.log(toxic_rate / clean_rate), 12)
        if toxic_rate < clean_rate
        else ToxicityModel.background
    )


def _estimate_peak_rate(clean_docs: DataFrame, background: float) -> float:
    """Estimate K from the clean segments that score at or above their mean.

    With few such segments, the estimate approaches its upper bound.
    """
    segment_scores = clean_docs.select(explode("segments.score").alias("score"))
    threshold = segment_scores.agg(F.round(avg("score"), 6)).first()[0]
    upper_bound = -math.expm1(background)
    if threshold is None:
        return upper_bound
    exposure = clean_docs.agg(F.sum("n_tokens")).first()[0] * math.exp(-threshold)
    return min(
        upper_bound,
        (segment_scores.filter(F.round("score", 6) >= threshold).count() + 1)
        / (exposure + 1 / upper_bound),
    )


def _fit_logistic_calibration(
    scanned: DataFrame, model: ToxicityModel
) -> tuple[float, float]:
    """Fit a logistic regression of the labels on binned evidence by Newton's method. Return `(slope, intercept)`."""
    bins = (
        scanned.groupBy(F.round(_evidence_score(model), 2))
        .agg(count_if("toxic"), count("*"))
        .collect()
    )
    evidence, n_toxic, n_total = np.array(sorted(bins), float).reshape(-1, 3).T
    if model.telling.isEmpty():
        return 0.0, math.log((n_toxic.sum() + 1) / (n_total.sum() - n_toxic.sum() + 1))

    # A small ridge penalty keeps the coefficients finite when the classes are perfectly separable.
    features = np.column_stack([evidence, np.ones(len(bins))])
    ridge = np.diag([0.1, 0.01])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (n_total * probs * (1 - probs)) @ features + ridge
        coefs += np.linalg.solve(
            hessian, features.T @ (n_toxic - n_total * probs) - ridge @ coefs
        )
    return float(coefs[0]), float(coefs[1])
