"""Tests comparing bin completion with exhaustive search, and packed sequences with the tokenizer's output."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gapsmith.llm.bin_completion import pack_best_fit, lower_bound, pack
from gapsmith.llm.jobs import TOKENIZER_FILE
from gapsmith.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from gapsmith.llm.tokens import TokenEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def search(n_placed: int, residuals: tuple[int, ...]) -> int:
        if n_placed == len(sizes):
            return len(residuals)
        choices = [
            (*residuals[:i], *residuals[i + 1 :], residual - sizes[n_placed])
            for i, residual in enumerate((*residuals, capacity))
        ]
        return min(
            search(n_placed + 1, tuple(sorted(choice)))
            for choice in choices
            if choice[-1] >= 0
        )

    return search(0, ())


def test_small_instances_are_solved_optimally():
    rng, n_improved = random.Random(0), 0
    for _ in range(2000):
        low, high = rng.choice([(1, 30), (5, 15), (6, 12)])
        sizes = [rng.randint(low, high) for _ in range(rng.randrange(12))]
        bins = pack(sizes, 30, max_fillings=10**6)
        assert sorted(size for items in bins for size in items) == sorted(sizes)
        assert all(sum(items) <= 30 for items in bins)
        assert (
            lower_bound(sizes, 30)
            <= len(bins)
            == optimal_bin_count(sorted(sizes, reverse=True), 30)
        )
        n_improved += len(bins) < len(pack_best_fit(sizes, 30))
    assert n_improved > 10


def test_truncated_search_still_packs_all_items():
    sizes = random.Random(1).choices(range(300, 900), k=2000)
    bins = pack(sizes, 2048, max_fillings=200)
    assert Counter(size for items in bins for size in items) == Counter(sizes)
    assert max(map(sum, bins)) <= 2048 and len(bins) < len(pack_best_fit(sizes, 2048))


@cache
def encoders(name: str) -> tuple[TokenEncoder, Tokenizer]:
    return TokenEncoder(
        Path(tokenizer_path(name)).read_text("utf-8")
    ), Tokenizer.from_file(tokenizer_path(name))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aJSt'.!1 \n\x0b\x1c İΣé̸̌<中", "<|endoftext|>"])
        ).map("".join)
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = encoders(name)
    encoded = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ]
    assert encoded == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_sequences_contain_every_piece_exactly_once(spark, any_limits):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_prose(20_000, seed=0),
        *(generate_prose(seed % 40, seed) for seed in range(400)),
    ]
    rows = [*enumerate(texts), *[(3, "one")] * 30, (None, "unnamed")]
    pieces = with_conflicting_columns(
        tokenize_into_pieces(documents(spark, [], *rows), tokenizer_path(), capacity=64)
    )
    packed = pack_pieces(pieces, capacity=64, pool_size=500)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]

    expected = Counter()
    for doc_id, text in rows:
        ids = [
            *encoders(TOKENIZER_FILE)[1]
            .encode(text or "", add_special_tokens=False)
            .ids,
            0,
        ]
        expected.update(
            (doc_id, tuple(ids[start : start + 64])) for start in range(0, len(ids), 64)
        )
    sequences = assemble_sequences(packed).collect()
    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) <= 64
        piece_tokens = (
            tuple(ids[start:end])
            for start, end in pairwise([*sequence.offsets, len(ids)])
        )
        actual.update(zip(sequence.doc_ids, piece_tokens))
    assert actual == expected
    assert len(sequences) <= 1.01 * lower_bound(
        [len(ids) for _, ids in expected.elements()], 64
    )


@pytest.mark.parametrize(
    ("length", "n_pieces", "pool_size"), [(16, 400, 20), (40, 60, 10)]
)
def test_partially_filled_sequences_are_repacked_across_pools(
    spark, any_limits, length, n_pieces, pool_size
):
    pieces = spark.range(n_pieces).selectExpr(
        "id AS doc_id", "0 AS piece", f"{length} AS length"
    )
    packed = pack_pieces(pieces, capacity=64, pool_size=pool_size).collect()
    assert sorted(row.doc_id for row in packed) == list(range(n_pieces))
    sequence_lengths = Counter()
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 64
    assert len(sequence_lengths) == lower_bound([length] * n_pieces, 64)


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), tokenizer_path())
        ).collect()
        == []
    )
