"""Exact deduplication by recipes of content-defined chunks, in built-in functions only.

A text is cut into chunks at points that its own content chooses. Each distinct chunk crosses the network
once, to verify that its fingerprint stands for no other chunk. From then on a document is its recipe, the
ordered list of its chunks' identifiers, and equal recipes prove equal texts. Only a text with an ambiguous
fingerprint is cut a second time, to spell those chunks out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    concat,
    explode,
    expr,
    inline,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from gapsmith.functions.columns import with_exprs, named_exprs
from gapsmith.llm.texts import WHITESPACE_PATTERN, sanitized_text, row_struct
from gapsmith.scaling.numbering import top_n_per_group
from gapsmith.scaling.skew import lookup, with_salted_aggregates
from gapsmith.scaling.workspace import store

_PHRASE_PATTERN = r"(?s)[^.!?。]{0,255}."
_CHUNK_PATTERN = r"[^ ]{1,8192}"


def find_exact_duplicates(
    docs: DataFrame, phrases_per_chunk: int = 32, fingerprint_bits: int = 64
) -> DataFrame:
    """Group the documents `doc_id, text` whose texts are equal once all ASCII white space is deleted.

    Returns `doc_id, keep_id, group_size, kept, text_sha256` for every document. Of equal texts the one
    with the most code points stays, then the one with the smallest id; a null id comes last. The digest
    is that of the text without white space. The two parameters affect speed only.

    A null text is empty, and all blank texts are one group. Texts of any length are compared whole. Rows
    that agree in id and text are one document. Other columns are ignored, and no rows give no rows.
    """
    groups = _group_duplicates(docs, phrases_per_chunk, fingerprint_bits)
    return groups.select(
        "document.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, phrases_per_chunk: int = 32, fingerprint_bits: int = 64
) -> DataFrame:
    """One row, with all its columns, for each document that `exact_duplicates` keeps.

    Of a document's several rows, which may differ in other columns, that with the smallest hash of them all stays.
    Only the documents that go or have several rows are looked up, so while those are few the other rows never move.
    """
    groups = _group_duplicates(docs, phrases_per_chunk, fingerprint_bits)
    exceptions = store(
        groups.filter("NOT kept OR n_rows > 1").select("document", "kept")
    )
    rows = docs.select(row_struct(docs), _document_key())
    single = lookup(rows, exceptions, ["document"], "anti")
    repeated = lookup(rows, exceptions.filter("kept"), ["document"], "semi")
    first = top_n_per_group(repeated, ["document"], "xxhash64(string(row))", 1, "copy")
    return single.select("row.*").union(first.select("row.*"))


def content_defined_chunks(compact: Column, phrases_per_chunk: int) -> Column:
    """Cut a text without spaces after each phrase whose hash says so, and wherever a chunk gets too long."""

    def with_cut(phrase: Column) -> Column:
        return when(
            xxhash64(phrase) % phrases_per_chunk == 0, concat(phrase, lit(" "))
        ).otherwise(phrase)

    phrases = regexp_extract_all(compact, lit(_PHRASE_PATTERN), 0)
    return regexp_extract_all(
        array_join(transform(phrases, with_cut), ""), lit(_CHUNK_PATTERN), 0
    )


def _document_key() -> Column:
    """Tells documents apart, also those that share an id, and sorts the one to keep first."""
    return struct(
        (-length(sanitized_text())).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(sanitized_text()).alias("variant"),
    ).alias("document")


def _group_duplicates(
    docs: DataFrame, phrases_per_chunk: int, fingerprint_bits: int
) -> DataFrame:
    recipes = _build_chunk_signatures(docs, phrases_per_chunk, fingerprint_bits)
    grouped = with_salted_aggregates(
        recipes, ["recipe"], "document", keeper="min(document)", group_size="count(*)"
    )
    return grouped.withColumns(
        {"keep_id": col("keeper.doc_id"), "kept": col("document") == col("keeper")}
    )


def _build_chunk_signatures(
    docs: DataFrame, phrases_per_chunk: int, fingerprint_bits: int
) -> DataFrame:
    """Each document's recipe and `n_rows`. A chunk is known by its fingerprint, plus its text if that is ambiguous."""
    if phrases_per_chunk < 1 or not 1 <= fingerprint_bits <= 64:
        raise ValueError(
            "a chunk needs at least one phrase, and a fingerprint 1 to 64 bits"
        )

    def fingerprint(chunk: Column) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - fingerprint_bits)

    def cut(texts: DataFrame) -> DataFrame:
        compact = texts.select(
            "document", regexp_replace("text", WHITESPACE_PATTERN, "").alias("compact")
        )
        chunks = content_defined_chunks(col("compact"), phrases_per_chunk).alias(
            "chunks"
        )
        return compact.select(
            "document", sha2("compact", 256).alias("text_sha256"), chunks
        )

    # One pass gives a row per document and one per chunk. Equal rows of either kind collapse before the shuffle.
    texts = docs.select(_document_key(), sanitized_text())
    summary = struct(
        "document", "text_sha256", transform("chunks", fingerprint).alias("recipe")
    )
    staggered = arrays_zip(array(summary), expr("array_prepend(chunks, string(NULL))"))
    entries = cut(texts).select(inline(staggered).alias("summary", "chunk"))
    entries = entries.groupBy("summary", "chunk").agg(*named_exprs(n_rows="count(*)"))
    entries = store(
        entries.withColumn("fingerprint", fingerprint(col("chunk"))).drop("chunk")
    )
    recipes = entries.filter("summary IS NOT NULL").select("summary.*", "n_rows")
    ambiguous = store(
        entries.filter("summary IS NULL")
        .groupBy("fingerprint")
        .count()
        .filter("count > 1")
    )
    if ambiguous.isEmpty():
        return recipes

    uses = recipes.select("document", explode("recipe").alias("fingerprint"))
    doubtful = store(
        lookup(uses, ambiguous, ["fingerprint"], "semi").select("document").distinct()
    )
    keys = ["document", "text_sha256"]
    chunks = cut(lookup(texts, doubtful, ["document"], "semi")).select(
        *keys, posexplode_outer("chunks")
    )
    chunks = lookup(
        chunks.withColumn("fingerprint", fingerprint(col("col"))),
        ambiguous,
        ["fingerprint"],
        "semi",
    )
    spelled = chunks.groupBy(*keys).agg(
        *named_exprs(spelled="sort_array(collect_set(struct(pos, col)))")
    )
    return store(
        with_exprs(
            recipes.join(spelled, keys, "left"), recipe="struct(recipe, spelled)"
        ).drop("spelled")
    )
