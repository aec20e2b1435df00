"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and sequence packing.

Each stage takes `(spark, docs, sf_dir)`. Its output is written to Parquet and read back as the next stage's
`docs`, so losing an executor recomputes at most part of one stage. All stages but the last return the columns
of `docs`. See the operator docstrings for how nulls, blank texts, ties and duplicate rows are handled. Extra
columns are passed through regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gapsmith.llm.exact_dedup import drop_exact_duplicates
from gapsmith.llm.jaccard.join import drop_near_duplicates
from gapsmith.llm.jobs import SOURCE_WEIGHTS, read_texts, tokenizer_file
from gapsmith.llm.mixing import cyclic_weights, mix_sources
from gapsmith.llm.quality import drop_low_quality
from gapsmith.llm.sequences import build_training_sequences
from gapsmith.scaling.workspace import make_temp_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or blank text."""
    return drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the longest, then the smallest id.

    Among rows with the same id and text, the one with the smallest hash over all columns is kept.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    Upsampled copies keep their id, and rows with no words are dropped.
    """
    mixed_df = mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into training sequences of up to 2,048 token ids, numbering each repeated copy separately."""
    return build_training_sequences(docs, tokenizer_file())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mix_sources", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Each writes to a new subdirectory named after it."""
    base_dir = output_dir or make_temp_path(spark, "corpus_pipeline")
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
