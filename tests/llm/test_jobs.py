"""Test the corpus jobs on the sample tables against equivalent SQL, labels or a reference computation."""

from __future__ import annotations

import html
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from gapsmith.llm import jobs, jobs_sql
from gapsmith.llm.mixing import cyclic_weights, mix_sources
from gapsmith.sources.tables import read_table
from tests.llm.corpus import documents
from tests.llm.test_resampling import reference_resample
from tests.llm.test_secret_scan import reference_spans
from tests.support import assert_same_rows, collect_by_key, run_sql


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


def column(data_dir: str, table: str, key_col: str, value_col: str) -> dict:
    return dict(
        zip(
            *run_sql(data_dir, f"SELECT {key_col}, {value_col} FROM {table}")
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    "job",
    ["exact_copy_groups", "near_copy_groups", "quality_verdicts", "archived_pages"],
)
def test_job_matches_sql(spark, data_dir, job):
    result = getattr(jobs, job)(spark, data_dir)
    expected = run_sql(data_dir, getattr(jobs_sql, job.upper()))
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def test_formatted_chats(spark, data_dir):
    turn_counts = column(data_dir, "conversations GROUP BY ALL", "conv_id", "count(*)")
    chats = jobs.formatted_chats(spark, data_dir).collect()
    assert {
        row.conv_id: row.formatted.count("<|im_start|>") for row in chats
    } == turn_counts


def test_toxicity_on_held_out_labels(spark, data_dir):
    scores = collect_by_key(jobs.toxicity_scores(spark, data_dir), "doc_id")
    labels = column(data_dir, "labels", "doc_id", "toxic")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    confusion = Counter(
        (toxic, scores[doc_id].predicted)
        for doc_id, toxic in labels.items()
        if scores[doc_id].held_out
    )
    assert confusion[1, 1] > 1.5 * (confusion[1, 0] + confusion[0, 1])


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    languages = column(data_dir, "documents", "doc_id", "lang")
    held_out = jobs.document_languages(spark, data_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) > 0.98


def test_page_texts(spark, data_dir):
    def extract_article(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (page_id, extract_article(page))
        for page_id, page in column(data_dir, "pages", "page_id", "html").items()
    ]
    assert_same_rows(
        jobs.page_texts(spark, data_dir).select("page_id", "text"), expected
    )


def test_source_mix(spark, data_dir):
    sources = sorted(
        jobs.source_mix(spark, data_dir)
        .groupBy("source", "source_size", "target")
        .sum("taken")
        .collect()
    )
    weights = np.resize(jobs.SOURCE_WEIGHTS, len(sources))
    _, sizes, targets, sampled_sizes = zip(*sources)
    assert targets == pytest.approx(sum(sizes) * weights / weights.sum())
    assert sampled_sizes == pytest.approx(targets, abs=0.5)


def test_sampled_word_counts_match_mix_plan(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    word_counts = Counter()
    for doc_id, text in (
        mix_sources(docs, cyclic_weights(docs, jobs.SOURCE_WEIGHTS))
        .select("doc_id", "text")
        .collect()
    ):
        word_counts[doc_id] += len(text.encode().split())
    assert word_counts == Counter(
        dict(jobs.source_mix(spark, data_dir).select("doc_id", "taken").collect())
    )


def test_secret_findings(spark, data_dir):
    findings = collect_by_key(jobs.secret_findings(spark, data_dir), "doc_id")
    for doc_id, text in column(data_dir, "documents", "doc_id", "text").items():
        spans = [":".join(map(str, span)) for span in reference_spans(text, group=0)]
        row = findings[doc_id]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            spans
        ) <= set(row.spans.split(","))


def test_secret_findings_span_full_matches(spark, tmp_path):
    # These are fake credentials for testing.
    hex_token = "0123abcd" * 4
    access_key = "AKIA" + "Z" * 12
    expected = {
        f'é😀 Token = "{hex_token}"': "assign:3:44,hex:12:44",
        f"{access_key} passwd:{access_key}": "access:0:16,assign:17:40,access:24:40",
        f"{hex_token}api_key=12345678": "hex:0:33,assign:32:48",
        "secret=1234567": "",
        None: "",
    }
    documents(spark, list(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    findings = collect_by_key(jobs.secret_findings(spark, str(tmp_path)), "doc_id")
    for doc_id, spans in enumerate(expected.values()):
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        assert findings[doc_id][1:] == (
            *counts,
            sha256(spans.encode()).hexdigest(),
            spans,
        )


def test_packed_pieces(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in column(data_dir, "documents", "doc_id", "text").items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, chunk in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (doc_id, chunk_index, 2048 * chunk_index, len(chunk), zlib.crc32(chunk))
            )
    chunks = jobs.packed_pieces(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in chunks], expected)
    assert (
        len({row.sequence_id for row in chunks})
        <= sum(row.length for row in chunks) / 2048 + 2
    )


def test_benchmark_resampling_matches_reference(spark, data_dir):
    rows = list(column(data_dir, "documents", "doc_id", "text").items())
    expected = reference_resample(
        rows, column(data_dir, "benchmark", "item_id", "text").values(), 25, 20, 7
    )
    assert_same_rows(
        jobs.benchmark_like_draw(spark, data_dir),
        [(row[0], *row[2:]) for row in expected],
    )
