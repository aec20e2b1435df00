"""Count and look up the terms of texts (words and their stems) without exploding to one row per word.

A stem is a word's prefix followed by an asterisk. Truncation is language-independent and performs about
as well as a stemmer (McNamee, Nicholas and Mayfield, 2009).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, collect_list, lit, pmod, struct, xxhash64

from gapsmith.functions.columns import named_exprs
from gapsmith.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_starts,
    slice_batches,
    split_words,
    window_hashes,
)
from gapsmith.scaling.numbering import top_n_per_group
from gapsmith.scaling.skew import can_broadcast, lookup, salted_join
from gapsmith.scaling.workspace import store

STEM_LENGTH = 5

_CONTEXT_WINDOWS = {"before": range(-3, 1), "after": range(4)}
_N_STRATA = 64
_HASHES_PER_STRATUM = 16
_MAX_BLOOM_WORDS = 2**21
"""Caps the broadcast at 16 MiB. A fuller Bloom filter has more false positives, which the subsequent join drops."""

_SPACE = ord(" ")


class Tokens(NamedTuple):
    words: pa.Array
    offsets: np.ndarray
    """Offset in `words` of each text's first token."""
    spans: np.ndarray
    """Start and end offsets of each token within its text."""
    terms: pa.Array
    """The distinct words, followed by their distinct stems."""
    term_of: np.ndarray
    """Indices into `terms` for each token: row 0 for its word and row 1 for its stem."""


def tokenize(texts: pa.Array) -> Tokens:
    """Split `texts` into lowercase runs of letters and digits."""
    code_points = np.frombuffer(
        " ".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )
    char_map = np.full(code_points.max() + 1, _SPACE, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LMN":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    normalized = char_map[code_points]

    words, _ = split_words(pa.array([normalized.tobytes().decode("utf-32-le")]))
    spans = np.flatnonzero(np.diff(normalized != _SPACE, prepend=False)).reshape(-1, 2)
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    offsets = np.searchsorted(spans[:, 0], text_starts)

    encoded = words.dictionary_encode()
    vocab = encoded.dictionary
    word_idx = encoded.indices.to_numpy().astype(np.int64)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(vocab, 0, STEM_LENGTH), "*", ""
    ).dictionary_encode()
    terms = pa.concat_arrays([vocab, stems.dictionary])
    stem_idx = len(vocab) + stems.indices.to_numpy()[word_idx]
    return Tokens(
        words,
        offsets,
        spans - text_starts[offsets_to_row_indices(offsets), None],
        terms,
        np.array([word_idx, stem_idx]),
    )


def count_occurrences(labelled: DataFrame) -> DataFrame:
    """Count the `clean` and `toxic` occurrences of each `term` in `text, toxic` rows.

    The row with a null `term` holds the total word counts.
    """

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = tokenize(batch["text"])
            is_toxic = batch["toxic"].to_numpy(False)[
                offsets_to_row_indices(tokens.offsets)
            ]
            counts = np.bincount(
                (2 * tokens.term_of + is_toxic).ravel(), minlength=2 * len(tokens.terms)
            )
            counts = np.append(counts, np.bincount(is_toxic, minlength=2))
            yield pa.record_batch(
                {
                    "term": _append_null(tokens.terms),
                    "clean": counts[::2],
                    "toxic": counts[1::2],
                }
            )

    partial_counts = labelled.mapInArrow(
        count_terms, "term string, clean bigint, toxic bigint"
    )
    return partial_counts.groupBy("term").agg(
        *named_exprs(clean="sum(clean)", toxic="sum(toxic)")
    )


def count_contexts(labelled: DataFrame, target_terms: DataFrame) -> DataFrame:
    """Count the distinct four-word contexts of each `term` in `target_terms`, in the schema of `count_occurrences`.

    The smaller of the left and right context counts is used, so a template word is not inflated by a variable slot
    next to it. A term's contexts are hash-partitioned into strata so that no single task receives them all, and
    tasks emit only a bottom-k sketch of each stratum (Bar-Yossef et al., 2002). Counts are exact up to a few
    hundred, and accurate to within a few percent above that.
    """
    bloom_filter = _build_bloom_filter(target_terms)

    def sketch_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = tokenize(batch["text"])
            term_idx, token_idx = _apply_bloom_filter(tokens, bloom_filter.value)
            term_idx = np.append(
                term_idx, np.full(len(tokens.words), len(tokens.terms))
            )
            token_idx = np.append(token_idx, np.arange(len(tokens.words)))
            groups = (
                2 * term_idx
                + batch["toxic"].to_numpy(False)[
                    offsets_to_row_indices(tokens.offsets)[token_idx]
                ]
            )
            for side, window in _CONTEXT_WINDOWS.items():
                contexts = window_hashes(tokens.words, tokens.offsets, window)[
                    token_idx
                ]
                sketch_idx = _bottom_k_indices(
                    groups * _N_STRATA + contexts % _N_STRATA, contexts
                )
                group = groups[sketch_idx]
                context = contexts[sketch_idx]
                keys = {
                    "term": _append_null(tokens.terms).take(group // 2),
                    "label": group % 2 == 1,
                }
                yield pa.record_batch(
                    {**keys, "side": pa.repeat(side, len(group)), "context": context}
                )

    keys = ["term", "label", "side"]
    hashes = labelled.mapInArrow(
        sketch_contexts, "term string, label boolean, side string, context bigint"
    ).distinct()
    hashes = hashes.withColumn("stratum", pmod("context", lit(_N_STRATA)))
    estimate = (
        f"bigint(round({_HASHES_PER_STRATUM - 1} / (max(context) / pow(2, 64) + 0.5)))"
    )
    return (
        top_n_per_group(
            hashes, [*keys, "stratum"], "context", _HASHES_PER_STRATUM, "rank"
        )
        .groupBy(*keys, "stratum")
        .agg(
            *named_exprs(
                n=f"if(count(*) < {_HASHES_PER_STRATUM}, count(*), {estimate})"
            )
        )
        .groupBy(*keys)
        .agg(*named_exprs(n="sum(n)"))
        .groupBy("term")
        .agg(
            *named_exprs(
                clean="nvl(min(if(label, NULL, n)), 0)",
                toxic="nvl(min(if(label, n, NULL)), 0)",
            )
        )
        .join(target_terms.selectExpr("term", "true AS is_wanted"), "term", "left")
        .where("is_wanted OR term IS NULL")
        .drop("is_wanted")
    )


def attach_term_lookup(
    df: DataFrame, term_table: DataFrame
) -> tuple[DataFrame, Callable[[pa.RecordBatch], pa.Table]]:
    """Attach a materialized `term_table`, with one row per `term`, to the texts of `df`.

    Returns `df` with the temporary column `entries`, and a function that maps a batch of that DataFrame to a superset
    of the table rows for the terms in the batch. The table is broadcast if its measured size is small enough.
    Otherwise it is joined to the terms of each distinct text.
    """
    if can_broadcast(term_table):
        broadcast_table = df.sparkSession.sparkContext.broadcast(
            term_table.toArrow().combine_chunks()
        )
        return df.withColumn("entries", lit(True)), lambda batch: broadcast_table.value
    bloom_filter = _build_bloom_filter(term_table)

    def extract_lookup_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = tokenize(batch["text"])
            term_idx, token_idx = _apply_bloom_filter(tokens, bloom_filter.value)
            term_idx, row_idx = np.divmod(
                np.unique(
                    term_idx * len(batch)
                    + offsets_to_row_indices(tokens.offsets)[token_idx]
                ),
                len(batch),
            )
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"].take(row_idx),
                    "term": tokens.terms.take(term_idx),
                }
            )

    keyed = df.withColumn("text_key", xxhash64("text"))
    lookup_keys = store(
        keyed.select("text_key", "text")
        .mapInArrow(extract_lookup_keys, "text_key bigint, term string")
        .distinct()
    )
    matches = salted_join(lookup_keys, term_table, ["term"], "inner").groupBy(
        "text_key"
    )
    matches = store(
        matches.agg(collect_list(struct(*term_table.columns)).alias("entries"))
    )
    joined = lookup(keyed, matches, ["text_key"]).drop("text_key")
    return joined, lambda batch: pa.Table.from_struct_array(batch["entries"].flatten())


def _append_null(terms: pa.Array) -> pa.Array:
    return pa.concat_arrays([terms, pa.nulls(1, terms.type)])


def _bottom_k_indices(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of the `_HASHES_PER_STRATUM` smallest distinct values in each group."""
    order = np.lexsort((values, groups))
    order = order[find_run_starts(groups[order], values[order])]
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
        < _HASHES_PER_STRATUM
    ]


def _build_bloom_filter(term_table: DataFrame) -> Broadcast[np.ndarray]:
    """Build and broadcast a blocked Bloom filter over the `term` column."""
    n_blocks = min(_MAX_BLOOM_WORDS, term_table.count() // 2 + 1)
    masks = term_table.select("term").mapInArrow(
        lambda batches: (
            pa.record_batch(
                list(_bloom_masks(batch["term"], n_blocks)), ["word", "bits"]
            )
            for batch in batches
        ),
        "word bigint, bits bigint",
    )
    merged_masks = masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(n_blocks, np.int64)
    blocks[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
    return term_table.sparkSession.sparkContext.broadcast(blocks)


def _bloom_masks(terms: pa.Array, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each term's 64-bit Bloom filter block, and a mask of its four bits in that block."""
    hashes = pd.util.hash_array(
        terms.cast(pa.binary()).to_numpy(False), categorize=False
    ).view(np.int64)
    return (hashes >> 24) % n_blocks, np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in range(0, 24, 6)]
    )


def _apply_bloom_filter(
    tokens: Tokens, bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term index and token index of every word and stem that passes `bloom_filter`."""
    block_idx, masks = _bloom_masks(tokens.terms, len(bloom_filter))
    term_type, token_idx = np.nonzero(
        (bloom_filter[block_idx] & masks == masks)[tokens.term_of]
    )
    return tokens.term_of[term_type, token_idx], token_idx
