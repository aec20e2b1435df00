"""Predefined jobs over the Parquet tables `documents`, `labels`, `benchmark`, `pages` and `conversations`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from gapsmith.functions.columns import named_exprs
from gapsmith.llm import secret_scan
from gapsmith.llm.chat import format_chats
from gapsmith.llm.exact_dedup import find_exact_duplicates
from gapsmith.llm.html_extraction import extract_main_text
from gapsmith.llm.jaccard.join import find_near_duplicates
from gapsmith.llm.language import fit_language_model, identify_languages
from gapsmith.llm.mixing import cyclic_weights, plan_mix
from gapsmith.llm.packing import tokenize_into_pieces, pack_pieces
from gapsmith.llm.quality import assess_quality
from gapsmith.llm.resampling import sample_by_importance, fit_importance
from gapsmith.llm.toxicity import fit_toxicity, score_toxicity
from gapsmith.llm.warc.archives import read_archives, resolve_revisits, write_archives
from gapsmith.scaling.skew import lookup
from gapsmith.scaling.tasks import repartition_for_parallelism
from gapsmith.scaling.workspace import make_temp_path
from gapsmith.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)
"""Mixing weights, assigned cyclically to the sources in name order."""

TOXIC_FROM = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and repartition a table so that a CPU-bound job uses all cores, even on a single large file."""
    return repartition_for_parallelism(read_table(spark, data_dir, name))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant's turns."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and identify the one to keep in each group."""
    return find_exact_duplicates(read_texts(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(read_texts(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted on the labels of the two-thirds training split."""
    docs = read_texts(spark, data_dir, "documents")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_holdout())
        .select("doc_id", "toxic")
    )
    model = fit_toxicity(
        lookup(
            docs.filter(~_is_holdout()).select("doc_id", "text"),
            labels,
            ["doc_id"],
            "inner",
        )
    )
    prediction_columns = named_exprs(
        predicted=f"int(score >= {TOXIC_FROM})", passages="to_json(passages)"
    )
    return score_toxicity(docs, model).select(
        "doc_id", _is_holdout(), "score", *prediction_columns
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_texts(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "path"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules and list the rules it fails."""
    return assess_quality(read_texts(spark, data_dir, "documents")).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        "array_join(failed_rules, ',') AS failed_rules",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix with source weights cycling through 1, 2 and 3, capped at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the two-thirds training split."""
    docs = read_texts(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~_is_holdout()))
    return identify_languages(docs, model).select(
        "doc_id", _is_holdout(), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets with the built-in rules, infer their formats, and scan for more secrets in those formats.

    A span covers a rule's full match, so the span of an assignment starts at the variable name. Spans are sorted
    by start offset, then by kind.
    """

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        kind_rank = array_position(lit([*rule_kinds, secret_scan.INFERRED_KIND]), kind)
        return struct(
            start,
            kind_rank,
            concat_ws(":", kind, start, secret["match_end"]).alias("label"),
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(
            sort_array(transform(secrets, to_sortable_span))["label"], ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    formats = secret_scan.fit_formats(secret_scan.label_credentials(docs))
    rule_kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.scan_secrets(docs, formats).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    pieces = tokenize_into_pieces(
        read_texts(spark, data_dir, "documents"), tokenizer_file()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the tokenizer used for sequence packing. `folder` defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25% of the documents with at least 20 words, weighted by similarity to the benchmark texts."""
    docs = read_texts(spark, data_dir, "documents")
    model = fit_importance(docs, read_table(spark, data_dir, "benchmark"))
    return sample_by_importance(docs, model, percent=25, min_words=20, seed=7).drop(
        "n_words"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read them back and return the record metadata."""
    folder = output_dir or make_temp_path(spark, "archives")
    write_archives(read_texts(spark, data_dir, "pages"), folder)
    records = resolve_revisits(read_archives(spark, folder, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _is_holdout() -> Column:
    """Flag the third of the documents that is held out from training for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3 == 1).alias("held_out")
