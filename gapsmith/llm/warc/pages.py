"""Decode crawled pages to text for HTML extraction.

Archives store raw HTTP responses, which may be chunked, compressed and in any charset. Each response is decoded once,
in the task that reads it. Revisits get the decoded result through a join, because their own headers may not describe
the original's bytes.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from email.parser import BytesHeaderParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gapsmith.functions.columns import with_exprs
from gapsmith.llm.batches import SLICE_BYTES
from gapsmith.llm.warc.archives import read_archives, resolve_revisits

_PASSTHROUGH_COLUMNS = [
    "page_id",
    "url",
    "date",
    "status",
    "record_id",
    "record_type",
    "stated_digest",
]
_DECODED_TYPE = pa.struct({"html": pa.string(), "problem": pa.string()})
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
_META_CHARSET = re.compile(
    rb"""<meta[^>]*?charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE
)

# From the HTML standard: HTML MIME types, the prescan limit for charset declarations, and byte order marks.
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_META_SCAN_BYTES = 1024
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class _UnreadablePayloadError(Exception):
    """Raised when a payload cannot be decoded as HTML. The message is reported in the `problem` column."""


def read_pages(
    spark: SparkSession, input_dir: str, max_inflated_bytes: int = 2**27
) -> DataFrame:
    """Return one `page_id, url, date, status, html, problem` row per response and revisit under `input_dir`.

    Chunked, gzip and deflate encodings are decoded. The charset is the first recognized one from the byte order mark,
    the HTTP header or a `meta` element, falling back to UTF-8. Undecodable bytes are replaced with U+FFFD.

    No capture is dropped. If `html` is null, `problem` gives the reason: "not html", "broken chunks", "unknown
    encoding", "broken compression", "no original", or "too large" if the decompressed size exceeds
    `max_inflated_bytes`, which guards against decompression bombs. Uncompressed payloads have no size limit, and an
    empty payload yields an empty page. `status` is null if there is no HTTP header. Duplicate records are retained,
    ties are broken as in `resolve_revisits`, and empty input returns no rows.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages, buffered_size = [], 0
            for n_processed, (header, payload) in enumerate(
                zip(batch["http_header"], batch["payload"]), 1
            ):
                try:
                    pages.append(
                        (
                            _decode_html(
                                header.as_py(), payload.as_py(), max_inflated_bytes
                            ),
                            None,
                        )
                    )
                    buffered_size += len(pages[-1][0])
                except _UnreadablePayloadError as error:
                    pages.append((None, str(error)))
                if buffered_size >= SLICE_BYTES or n_processed == len(batch):
                    captures = batch[n_processed - len(pages) : n_processed].select(
                        _PASSTHROUGH_COLUMNS
                    )
                    yield captures.append_column(
                        "payload", pa.array(pages, _DECODED_TYPE)
                    )
                    pages, buffered_size = [], 0

    status_expr = "try_cast(regexp_extract(string(http_header), '^HTTP/[0-9.]+ +([0-9]{3})') AS int)"
    records = with_exprs(read_archives(spark, input_dir), status=status_expr).select(
        *_PASSTHROUGH_COLUMNS, "http_header", "payload"
    )
    schema = f"{records.select(_PASSTHROUGH_COLUMNS).schema.toDDL()}, payload struct<html: string, problem: string>"
    return resolve_revisits(records.mapInArrow(decode_batches, schema)).selectExpr(
        *("page_id", "url", "date", "status", "payload.html"),
        "if(payload IS NULL, 'no original', payload.problem) AS problem",
    )


def _decode_html(
    http_header: bytes, body: bytes | None, max_inflated_bytes: int
) -> str:
    headers = BytesHeaderParser().parsebytes(http_header.partition(b"\n")[2])
    if "content-type" in headers and headers.get_content_type() not in _HTML_TYPES:
        raise _UnreadablePayloadError("not html")
    if not body:
        return ""
    encodings = (
        str(value)
        for name in ("content-encoding", "transfer-encoding")
        for value in headers.get_all(name, ())
    )
    for encoding in reversed(re.findall(r"[^,\s]+", ",".join(encodings).lower())):
        if encoding == "chunked":
            body = b"".join(_iter_http_chunks(body))
        elif encoding in ("gzip", "x-gzip", "deflate"):
            body = _decompress(body, max_inflated_bytes)
        elif encoding != "identity":
            raise _UnreadablePayloadError("unknown encoding")
    return _decode_text(body, headers.get_content_charset())


def _iter_http_chunks(body: bytes) -> Iterator[bytes]:
    start = 0
    while size_match := _CHUNK_SIZE.match(body, start):
        stop = size_match.end() + int(size_match[1], 16)
        if stop == size_match.end():
            return
        if body[stop : stop + 2] != b"\r\n":
            break
        yield body[size_match.end() : stop]
        start = stop + 2
    raise _UnreadablePayloadError("broken chunks")


def _decompress(body: bytes, max_bytes: int) -> bytes:
    """Decompress gzip, zlib or raw deflate data. Servers mislabel these, so every format is tried."""
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            inflated, remaining = bytearray(), body
            while remaining:
                decompressor = zlib.decompressobj(wbits)
                inflated += decompressor.decompress(
                    remaining, max_bytes + 1 - len(inflated)
                )
                if len(inflated) > max_bytes:
                    raise _UnreadablePayloadError("too large")
                if not decompressor.eof:
                    break
                remaining = decompressor.unused_data
            else:
                return bytes(inflated)
    raise _UnreadablePayloadError("broken compression")


def _decode_text(body: bytes, header_charset: str | None) -> str:
    bom_charsets = [
        charset for bom, charset in _BOM_ENCODINGS.items() if body.startswith(bom)
    ]
    meta_charsets = [
        charset.decode() for charset in _META_CHARSET.findall(body, 0, _META_SCAN_BYTES)
    ]
    for charset in filter(None, [*bom_charsets, header_charset, *meta_charsets]):
        with suppress(LookupError, ValueError):
            # Pages that declare ASCII or ISO-8859-1 rely on browsers decoding them as Windows-1252.
            text = body.decode(
                (
                    "cp1252"
                    if codecs.lookup(charset).name in ("ascii", "iso8859-1")
                    else charset
                ),
                "replace",
            )
            # Some charsets can decode to lone surrogates, which are invalid in a string column.
            return text.encode(errors="replace").decode()
    return body.decode(errors="replace")
