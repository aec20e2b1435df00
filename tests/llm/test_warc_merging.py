"""Test WARC merging against a simple reference deduplication. All crawls are synthetic."""

from __future__ import annotations

import gzip
import random
from hashlib import sha1, sha256
from pathlib import Path

from gapsmith.llm.warc.archives import read_archives, resolve_revisits, write_archives
from gapsmith.llm.warc.merging import merge_archives
from tests.llm.test_warc import ARTICLE, WARC_LIKE_PAYLOAD, PAGES_SCHEMA, members
from tests.support import assert_same_rows, table


def http_header(url: str) -> bytes:
    return f"HTTP/1.0 404 Not Found\r\nContent-Location: {url}\r\n\r\n".encode()


def make_legacy_record(
    record_type: str, url: str, date: str, payload: bytes, extra_headers: str = ""
) -> bytes:
    """Build a WARC/1.0 record with a SHA-1 digest, as written by older crawlers."""
    block = http_header(url) + (payload if record_type == "response" else b"")
    header = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:old:{url}>\r\nWARC-Target-URI: {url}\r\n"
        f"WARC-Date: {date}\r\nWARC-IP-Address: 192.0.2.1\r\nWARC-Concurrent-To: <urn:old:request>\r\n"
        f"WARC-Payload-Digest: sha1:{sha1(payload).hexdigest()}\r\nContent-Type: application/http\r\n"
        f"{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def merged(spark, base_dir: Path, crawls: list[list[bytes]]) -> dict:
    """Merge the crawls and return each capture's header and block by URL, read with an independent parser."""
    for index, records in enumerate(crawls):
        (base_dir / "crawls" / str(index)).mkdir(parents=True)
        (base_dir / "crawls" / str(index) / "crawl.warc.gz").write_bytes(
            gzip.compress(b"".join(records), 1)
        )
    merge_archives(spark, f"{base_dir}/crawls", f"{base_dir}/out")
    records = [
        record
        for path in (base_dir / "out").glob("part-*.warc.gz")
        for record in list(members(path))[1:]
    ]
    by_url = {header["WARC-Target-URI"]: (header, block) for header, block in records}
    assert (
        len(by_url)
        == len(records)
        == len({header["WARC-Record-ID"] for header, _ in records})
    )
    return by_url


def test_deduplicates_payloads_keeping_earliest_capture(spark, tmp_path, any_limits):
    rng = random.Random(0)
    payloads = [
        b"",
        b"x" * 99,
        b"x" * 100,
        WARC_LIKE_PAYLOAD.encode(),
        rng.randbytes(3_000_000),
    ] * 3
    payloads += [ARTICLE.encode()] * 30 + [rng.randbytes(200) for _ in range(10)]
    specs = [("response", payload) for payload in payloads] + [
        ("revisit", payload) for payload in payloads[::2]
    ]
    rng.shuffle(specs)
    captures = [
        (kind, f"u{i}", f"{2100 - i}-01-01T00:00:00Z", payload)
        for i, (kind, payload) in enumerate(specs)
    ]
    records = merged(
        spark,
        tmp_path,
        [
            [make_legacy_record(*capture) for capture in captures[start::3]]
            for start in range(3)
        ],
    )

    earliest_urls = {
        payload: url for kind, url, _, payload in captures if kind == "response"
    }
    for kind, url, date, payload in captures:
        (header, block), (original, _) = records[url], records[earliest_urls[payload]]
        assert (header["WARC-Date"], header["WARC-Concurrent-To"]) == (date, None)
        assert ("WARC-IP-Address", "192.0.2.1") in header.items()
        assert header.get_all("WARC-Payload-Digest") == [
            f"sha256:{sha256(payload).hexdigest()}"
        ]
        if kind == "response" and (len(payload) < 100 or url == earliest_urls[payload]):
            assert (header["WARC-Type"], block) == (
                "response",
                http_header(url) + payload,
            )
        else:
            assert (header["WARC-Type"], block) == ("revisit", http_header(url))
            references = [
                header[f"WARC-Refers-To{suffix}"]
                for suffix in ("", "-Target-URI", "-Date")
            ]
            assert references == [
                original[f"WARC-{suffix}"]
                for suffix in ("Record-ID", "Target-URI", "Date")
            ]
    resolved_df = resolve_revisits(read_archives(spark, f"{tmp_path}/out")).selectExpr(
        "url", "sha1(payload)"
    )
    assert_same_rows(
        resolved_df,
        [(url, sha1(payload).hexdigest()) for _, url, _, payload in captures],
    )


def test_handles_irregular_dates_ties_incorrect_digests_and_orphan_revisits(
    spark, tmp_path
):
    page = ARTICLE.encode()
    noon = "2020-01-01T12:00:00Z"
    dates = {"a": "someday", "b": "2020-01-01T12:00:00.5Z", "d": noon, "c": noon}
    crawl = [
        make_legacy_record("response", url, date, page) for url, date in dates.items()
    ]
    crawl.append(
        make_legacy_record("response", "altered", noon, page).replace(b"</p>", b"</q>")
    )
    crawl.append(
        make_legacy_record(
            "revisit",
            "orphan",
            noon,
            b"elsewhere",
            "WARC-Refers-To: <urn:old:elsewhere>\r\n",
        )
    )
    records = merged(
        spark, tmp_path, [[*crawl, make_legacy_record("request", "asking", noon, b"")]]
    )

    assert records.keys() == {*dates, "altered", "orphan"}
    assert {
        url for url, (header, _) in records.items() if header["WARC-Type"] == "response"
    } == {"c", "altered"}
    assert records["orphan"][0]["WARC-Refers-To"] == "<urn:old:elsewhere>"
    assert (
        records["orphan"][0]["WARC-Payload-Digest"]
        == f"sha1:{sha1(b'elsewhere').hexdigest()}"
    )


def test_duplicate_crawl_delivery_stores_payload_once(spark, tmp_path):
    pages_df = table(spark, PAGES_SCHEMA, [(i, f"u{i}", ARTICLE) for i in range(3)])
    for delivery in ("first", "second"):
        write_archives(pages_df, f"{tmp_path}/crawls/{delivery}")
    merge_archives(spark, f"{tmp_path}/crawls", f"{tmp_path}/out")
    records_df = resolve_revisits(
        read_archives(spark, f"{tmp_path}/out", payloads=False)
    )
    assert_same_rows(
        records_df.select("page_id", "refers_to"),
        [(0, None), (0, 0), *[(1, 0), (2, 0)] * 2],
    )


def test_empty_crawl_produces_no_records(spark, tmp_path):
    assert merged(spark, tmp_path, [[]]) == {}
