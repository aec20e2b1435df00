"""Merge the archives of multiple crawls into a single set with deduplicated payloads.

The archives are read twice. The first pass shuffles only headers, to select an original for each duplicate payload
and for each digest declared by a revisit. The second pass rewrites every capture using that mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapsmith.functions.columns import with_exprs, named_exprs
from gapsmith.llm.warc.archives import read_archives, record_id_expr, write_records
from gapsmith.llm.warc.records import copied_record
from gapsmith.scaling.skew import lookup
from gapsmith.scaling.workspace import store

_EARLIEST_RESPONSE = """min(if(record_type = 'response', struct(
    try_to_timestamp(date) IS NULL AS undated, unix_micros(try_to_timestamp(date)) AS moment,
    page_id IS NULL AS unnamed, page_id, url, record_id, date, payload_digest
), NULL))"""


def merge_archives(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_revisit_bytes: int = 100,
    compression_level: int = 4,
) -> None:
    """Copy all responses and revisits under `input_dir` to a new `output_dir`, deduplicating payloads across archives.

    Among responses with identical payloads of at least `min_revisit_bytes`, the earliest is kept and the others become
    revisits. Payloads are compared by their computed SHA-256, regardless of the digest the crawler declared. An
    existing revisit is matched to a response by its declared digest and updated to refer to the record that now holds
    the payload. Unmatched revisits keep their references, which may point to other archives.

    Each capture keeps its date, URL, HTTP header and other fields, while its ID, length and digests are regenerated.
    Requests, metadata and other record types are not copied, and `input_dir` is not modified.

    Missing or unparseable dates sort last, and ties are broken by page ID (nulls last), then URL. Payloads may be
    empty, binary or of any length. Duplicate records within one file produce identical output records, and empty
    input produces no records. Payloads are shuffled (once) only if the table of originals is too large to broadcast.
    """
    id_expr = record_id_expr(
        "archive",
        "record_id",
        "record_type",
        "page_id",
        "url",
        "date",
        "payload_digest",
    )
    headers, records = (
        with_exprs(read_archives(spark, input_dir, payloads), record_id=id_expr)
        for payloads in (False, True)
    )
    records = with_exprs(
        records, digest="if(record_type = 'response', payload_digest, stated_digest)"
    )
    records = lookup(
        records,
        _find_originals(store(headers), min_revisit_bytes),
        ["record_type", "digest"],
    )
    records = with_exprs(
        records, original="if(original.record_id != record_id, original, NULL)"
    )
    write_records(
        with_exprs(records, payload="if(original IS NULL, payload, NULL)"),
        copied_record,
        output_dir,
        compression_level,
    )


def _find_originals(headers: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build a lookup table from `record_type` and `digest` to the `original` response.

    `digest` is the computed digest for responses with duplicate payloads, and the declared digest for revisits.
    """
    by_payload = headers.filter(col("payload_bytes") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    duplicates = store(
        by_payload.agg(*named_exprs(original=_EARLIEST_RESPONSE, n="count(*)"))
        .filter("n > 1")
        .drop("n")
    )

    by_stated_digest = headers.filter("stated_digest IS NOT NULL").groupBy(
        "stated_digest"
    )
    matches = by_stated_digest.agg(
        *named_exprs(
            match=_EARLIEST_RESPONSE, is_revisited="any(record_type = 'revisit')"
        )
    )
    matches = store(
        with_exprs(
            matches.filter("is_revisited AND match IS NOT NULL"),
            payload_digest="match.payload_digest",
        )
    )
    revisit_originals = lookup(matches, duplicates, ["payload_digest"]).selectExpr(
        "'revisit' AS record_type",
        "stated_digest AS digest",
        "coalesce(original, match) AS original",
    )
    return store(
        revisit_originals.union(
            duplicates.selectExpr("'response'", "payload_digest", "original")
        )
    )
