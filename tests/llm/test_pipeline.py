"""End-to-end pipeline tests on synthetic documents that give each stage rows to remove."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from gapsmith.llm.jobs import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def unpack_sequences(sequences) -> dict[tuple, tuple]:
    """Reassemble the token IDs of each `(doc_id, repeat)` from its packed pieces."""
    pieces = defaultdict(dict)
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4")
        assert row.offsets[0] == 0 and len(ids) <= 2048
        for doc_id, repeat, piece, piece_tokens in zip(
            row.doc_ids, row.repeats, row.pieces, np.split(ids, row.offsets[1:])
        ):
            assert (
                pieces[doc_id, repeat].setdefault(piece, piece_tokens) is piece_tokens
            )
    return {
        key: tuple(
            np.concatenate([doc_pieces[piece] for piece in range(len(doc_pieces))])
        )
        for key, doc_pieces in pieces.items()
    }


def test_each_stage_produces_expected_output(spark, tmp_path, any_limits):
    valid_rows = [
        (i, generate_prose(300, seed=i), None, (None, "a", "b")[i % 3], None)
        for i in range(30)
    ]
    valid_rows.append((30, generate_prose(8000, seed=30), "en", "a", 1))
    low_quality_rows = [
        (100 + i, text, "en", "a", 0)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "spam " * 500])
    ]
    exact_duplicates = [
        valid_rows[0],
        (200, valid_rows[1][1].replace(" ", "\t"), "en", "b", 0),
    ]
    near_duplicate = (300, valid_rows[2][1] + " more", "en", "b", 0)
    null_id_row = (None, generate_prose(300, seed=31), "en", "b", 0)
    docs = with_conflicting_columns(
        table(
            spark,
            SCHEMA,
            [
                *valid_rows,
                *low_quality_rows,
                *exact_duplicates,
                near_duplicate,
                null_id_row,
            ],
        )
    )
    docs.write.parquet(f"{tmp_path}/data/documents.parquet")

    sequences = corpus_pipeline.run(
        spark, f"{tmp_path}/data", f"{tmp_path}/out"
    ).collect()
    stages = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    filtered, exact_deduped, near_deduped, mixed = (stage.collect() for stage in stages)
    clean_ids = [*range(31), None]
    assert Counter(row.doc_id for row in filtered) == Counter([*clean_ids, 0, 200, 300])
    assert Counter(row.doc_id for row in exact_deduped) == Counter([*clean_ids, 300])
    assert Counter(row.doc_id for row in near_deduped) == Counter(clean_ids)

    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(row.text.split())
        assert row.n_chars == len(row.text)
    assert word_counts == {
        source: round(17_300 * weight / 6)
        for source, weight in {"a": 1, "b": 2, None: 3}.items()
    }

    tokenizer = Tokenizer.from_file(tokenizer_file())
    repeats = Counter()
    expected = {}
    for row in sorted(mixed, key=lambda row: -row.n_chars):
        expected[row.doc_id, repeats[row.doc_id]] = (
            *tokenizer.encode(row.text, add_special_tokens=False).ids,
            0,
        )
        repeats[row.doc_id] += 1
    assert max(repeats.values()) == 3 and unpack_sequences(sequences) == expected


def test_empty_input(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
