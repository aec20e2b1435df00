"""Write pages to deduplicated WARC archives, read archives, and resolve their revisit records.

Both deduplication and revisit resolution shuffle record headers, keyed by payload digest. I/O goes through Spark's
built-in file writer and reader, so any storage backend works and task retries do not produce duplicate output.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapsmith.functions.columns import with_exprs, named_exprs
from gapsmith.llm.batches import SLICE_BYTES, slice_batches
from gapsmith.llm.warc.records import (
    RECORD_START,
    format_warcinfo_record,
    format_page_record,
    parse_records,
    extract_payload,
)
from gapsmith.scaling.skew import lookup
from gapsmith.scaling.workspace import store
from gapsmith.sources.storage import list_child_names, rename, write_note

_HEADERS_SCHEMA = (
    "archive string, record_id string, record_type string, page_id bigint, url string, date string, "
    "stated_digest string, payload_digest string, payload_bytes bigint"
)
_CONTENTS_SCHEMA = "fields map<string, string>, http_header binary, payload binary"
_PAYLOAD_COLUMNS = ("payload_digest", "payload_bytes", "payload")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> None:
    """Write one record per `page_id, url, html` row to `*.warc.gz` files in a new `output_dir`, one file per task.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least `min_revisit_bytes` are deduplicated: the
    page with the lowest ID is written as a response and the others as revisits that refer to it. Each record gets
    newly generated headers, dated `captured_at` (default: now), and is compressed as a separate gzip member at
    `compression_level`. The `_SUCCESS` marker is written last.

    Null HTML is treated as empty, and HTML is never truncated. Null IDs sort last, and ties are broken by URL.
    Duplicate rows produce identical records. A null or empty URL becomes `about:blank`, and characters that are
    invalid in a header are percent-encoded. Other columns are ignored, and empty input produces no records.

    Payloads are shuffled (once) only if the table of duplicate digests is too large to broadcast.
    """
    date = _format_warc_date(captured_at)
    records = pages.select(
        *named_exprs(
            page_id="bigint(page_id)",
            url="make_valid_utf8(url)",
            payload="binary(coalesce(html, ''))",
        )
    )
    records = with_exprs(
        records, payload_digest="sha2(payload, 256)", payload_bytes="length(payload)"
    )
    records = with_exprs(
        records,
        record_id=record_id_expr("page_id", "url", "payload_digest", f"'{date}'"),
    )

    agg_exprs = named_exprs(
        original="min(struct(page_id IS NULL AS unnamed, page_id, url, record_id))",
        n_pages="count(*)",
    )
    digests = (
        records.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(*agg_exprs)
    )
    records = lookup(
        records, store(digests.where("n_pages > 1").drop("n_pages")), ["payload_digest"]
    )
    records = with_exprs(
        records, original="if(original.record_id != record_id, original, NULL)"
    )
    records = with_exprs(records, payload="if(original IS NULL, payload, NULL)")
    write_records(
        records,
        lambda page: format_page_record(page, date),
        output_dir,
        compression_level,
    )


def record_id_expr(*exprs: str) -> str:
    """Return a SQL expression for a name-based UUIDv8 derived from `exprs`.

    The ID is deterministic, so a revisit can reference its original before either is written.
    """
    digest = f"sha2(to_json(struct({', '.join(exprs)})), 256)"
    return f"regexp_replace({digest}, '^(.{{8}})(.{{4}})(.{{3}})(.{{3}})(.{{12}}).*', '<urn:uuid:$1-$2-8$3-8$4-$5>')"


def write_records(
    df: DataFrame,
    serialize: Callable[[dict], bytes],
    output_dir: str,
    compression_level: int,
) -> None:
    """Serialize each row as a WARC record and write the records to archives in a new `output_dir`.

    The `payload` column is used to estimate the size of each record.
    """
    spark = df.sparkSession
    date = _format_warc_date(None)

    def to_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_warcinfo = [format_warcinfo_record(f"<{uuid.uuid4().urn}>", date)]
        for batch in slice_batches(batches, "payload"):
            records, pending_warcinfo = [
                *pending_warcinfo,
                *map(serialize, batch.to_pylist()),
            ], []
            yield pa.record_batch(
                {
                    "member": [
                        _gzip_without_last_byte(record, compression_level)
                        for record in records
                    ]
                }
            )

    writer = (
        df.mapInArrow(to_gzip_members, "member binary")
        .select(col("member").cast("string"))
        .write
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).text(
        output_dir, "none", lineSep="\0"
    )
    for name in list_child_names(spark, output_dir):
        if name.endswith(".txt"):
            rename(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )
    write_note(spark, f"{output_dir}/_SUCCESS", "")


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from all `*.warc.gz` files (WARC 1.0 or 1.1) under `input_dir`.

    Returns `archive, record_id, record_type, page_id, url, date`, the payload digest declared in the header
    (`stated_digest`), and the actual payload's SHA-256 (`payload_digest`) and size (`payload_bytes`). If `payloads`
    is true, also returns the `payload`, the `http_header` and all WARC header `fields`, keyed by lowercase name.
    `payload_digest`, `payload_bytes` and `payload` are null for revisits. Other record types are skipped, and a
    corrupt record raises an error.

    Each file is streamed by a single task, roughly one record at a time, so there is no limit on file size.
    """
    schema = StructType.fromDDL(
        f"{_HEADERS_SCHEMA}, {_CONTENTS_SCHEMA}" if payloads else _HEADERS_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row, row_bytes in _parse_page_rows(batches):
            rows.append(row)
            if (buffered_bytes := buffered_bytes + row_bytes) >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    chunks = spark.read.text(
        input_dir,
        lineSep=RECORD_START.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    return chunks.selectExpr(
        "_metadata.file_path AS archive", "binary(value) AS chunk"
    ).mapInArrow(parse_batches, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the payload columns of each revisit from `read_archives` by joining it to its original response.

    The original is the response with the same `stated_digest` in any archive, and its page ID is returned as
    `refers_to`. If several match, the lowest page ID (nulls last) is used, then the lowest record ID. Unmatched
    revisits keep their nulls. Responses pass through with a null `refers_to`, and empty input returns no rows.
    """
    records = store(records)
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    payload_columns = [name for name in records.columns if name in _PAYLOAD_COLUMNS]

    revisit_digests = store(revisits.select("stated_digest").dropna().distinct())
    sort_key = "struct(page_id IS NULL, page_id, record_id)"
    original_expr = f"min_by(struct({', '.join(payload_columns)}, page_id AS refers_to), {sort_key})"
    originals = lookup(
        responses, revisit_digests, ["stated_digest"], "left_semi"
    ).groupBy("stated_digest")
    originals = store(
        originals.agg(*named_exprs(original=original_expr)).select(
            "stated_digest", "original.*"
        )
    )
    resolved = lookup(revisits.drop(*payload_columns), originals, ["stated_digest"])
    return responses.unionByName(resolved, allowMissingColumns=True)


def _format_warc_date(timestamp: datetime | None) -> str:
    return f"{(timestamp or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def _gzip_without_last_byte(record: bytes, compression_level: int) -> bytes:
    """Compress a record as a gzip member, omitting the trailing NUL that the text writer adds back as a line separator.

    A member ends with the most significant byte of its uncompressed size. That byte is nonzero for records of
    16 MiB or more, in which case an empty member is appended.
    """
    member = gzip.compress(record, compression_level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_page_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
    """Yield `(row, approximate size)` for each response and revisit. `batches` must contain complete archives."""
    chunks = (
        pair
        for batch in slice_batches(batches, "chunk")
        for pair in zip(*batch.to_pydict().values())
    )
    for archive, archive_chunks in groupby(chunks, itemgetter(0)):
        # Restore the delimiter: the reader splits on every `RECORD_START`, including those inside payloads.
        stream = (
            RECORD_START + chunk if index else chunk
            for index, (_, chunk) in enumerate(archive_chunks)
        )
        for fields, block in parse_records(stream, archive):
            if (record_type := fields.get("warc-type")) not in ("response", "revisit"):
                continue
            row = {
                "archive": archive,
                "record_id": fields.get("warc-record-id"),
                "record_type": record_type,
                "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "stated_digest": fields.get("warc-payload-digest"),
                "fields": fields,
                "http_header": block,
            }
            if record_type == "response":
                row["payload"] = payload = extract_payload(fields, block)
                row["http_header"] = block[: len(block) - len(payload)]
                row |= {
                    "payload_digest": sha256(payload).hexdigest(),
                    "payload_bytes": len(payload),
                }
            yield row, len(block) + sum(map(len, fields.values()))
