"""Test page decoding across HTTP encodings and charsets. All responses, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip
import zlib
from hashlib import sha1

from gapsmith.llm.html_extraction import extract_main_text
from gapsmith.llm.warc.archives import write_archives
from gapsmith.llm.warc.pages import read_pages
from gapsmith.llm.warc.records import format_record
from tests.llm.test_warc import PAGES_SCHEMA
from tests.support import assert_same_rows, table

PAGE = "<article><p>Grüße für 5 €</p></article>"
PAGE_BYTES = PAGE.encode()
CYRILLIC_PAGE = (
    "<meta http-equiv=Content-Type content='text/html; charset=koi8-r'><p>привет"
)
GZIP = "Content-Encoding: gzip"
CHUNKED = "Transfer-Encoding: chunked"


def chunked(body: bytes) -> bytes:
    chunks = [body[start : start + 11] for start in range(0, len(body), 11)]
    return (
        b"".join(b"%X;note=1\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\nExpires: 0\r\n\r\n"
    )


RESPONSES = [
    ([], PAGE_BYTES, PAGE, None),
    ([GZIP, CHUNKED], b"", "", None),
    ([CHUNKED], chunked(PAGE_BYTES), PAGE, None),
    ([CHUNKED.upper(), GZIP.lower()], chunked(gzip.compress(PAGE_BYTES)), PAGE, None),
    (
        [GZIP],
        gzip.compress(PAGE_BYTES[:15]) + gzip.compress(PAGE_BYTES[15:]),
        PAGE,
        None,
    ),
    (["Content-Encoding: deflate"], zlib.compress(PAGE_BYTES, wbits=-15), PAGE, None),
    (
        ["Content-Encoding: deflate, identity", GZIP],
        gzip.compress(zlib.compress(PAGE_BYTES)),
        PAGE,
        None,
    ),
    ([GZIP], gzip.compress(PAGE_BYTES * 200_000), PAGE * 200_000, None),
    (
        ['Content-Type: TEXT/HTML; charset="ISO-8859-1"'],
        PAGE.encode("cp1252"),
        PAGE,
        None,
    ),
    (["Content-Type: text/html; charset=koi8-r"], PAGE.encode("utf-16"), PAGE, None),
    (
        ["Content-Type: text/html; charset=hex"],
        CYRILLIC_PAGE.encode("koi8-r"),
        CYRILLIC_PAGE,
        None,
    ),
    (["Content-Type: text/html; charset=utf-7"], b"a+2AA-b", "a?b", None),
    (["Content-Type: text/html; charset=ünknown"], b"a\xffb", "a\ufffdb", None),
    (["Content-Type: image/png"], b"\x89PNG", None, "not html"),
    ([CHUNKED], chunked(PAGE_BYTES)[:30], None, "broken chunks"),
    ([CHUNKED], b"ffffffffffffffff\r\nx", None, "broken chunks"),
    (["Content-Encoding: br"], b"\x0b\x02", None, "unknown encoding"),
    ([GZIP], gzip.compress(PAGE_BYTES)[:-9], None, "broken compression"),
    ([GZIP], gzip.compress(bytes(10**7 + 1)), None, "too large"),
]


def make_capture_record(
    record_type: str, url: str, header: list[str], payload: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{sha1(payload).hexdigest()}",
        "Content-Type": "application/http",
    }
    return format_record(
        fields,
        "\r\n".join([*header, "", ""]).encode()
        + (payload if record_type == "response" else b""),
    )


def test_decodes_responses_and_revisits(spark, tmp_path, any_limits):
    responses = []
    revisits = [
        make_capture_record("revisit", "lost", ["no status line"], b"in no archive")
    ]
    expected = [("lost", None, None, "no original")]
    for index, (header, payload, html, error) in enumerate(RESPONSES):
        responses.append(
            make_capture_record(
                "response", f"first/{index}", ["HTTP/1.1 200 OK", *header], payload
            )
        )
        revisits.append(
            make_capture_record(
                "revisit",
                f"second/{index}",
                ["HTTP/2 404", "Content-Encoding: br"],
                payload,
            )
        )
        expected += [
            (f"first/{index}", 200, html, error),
            (f"second/{index}", 404, html, error),
        ]
    for name, records in (("first", responses), ("second", revisits)):
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(b"".join(records), 1))
    assert_same_rows(
        read_pages(spark, str(tmp_path), max_inflated_bytes=10**7).drop(
            "page_id", "date"
        ),
        expected,
    )


def test_archive_round_trip_preserves_extracted_text(spark, tmp_path):
    rows = [
        (i, f"http://a.example/{i}", html)
        for i, html in enumerate([PAGE * 9, None, PAGE * 9, PAGE, ""])
    ]
    pages_df = table(spark, PAGES_SCHEMA, [*rows, rows[0]])
    write_archives(pages_df, f"{tmp_path}/crawl")
    assert_same_rows(
        extract_main_text(read_pages(spark, f"{tmp_path}/crawl")),
        extract_main_text(pages_df),
    )


def test_empty_crawl_produces_no_pages(spark, tmp_path):
    write_archives(table(spark, PAGES_SCHEMA, []), f"{tmp_path}/crawl")
    assert read_pages(spark, f"{tmp_path}/crawl").collect() == []
