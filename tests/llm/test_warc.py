"""WARC round-trip tests using Spark and an independent parser. All pages and corrupt files are synthetic."""

from __future__ import annotations

import gzip
import random
import uuid
import zlib
from datetime import UTC, datetime
from email import message_from_bytes
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from gapsmith.llm.warc.archives import read_archives, resolve_revisits, write_archives
from gapsmith.llm.warc.records import format_record, parse_records
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
ARTICLE = f"<p>{generate_prose(60, seed=0)}</p>"
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1."
    * 2
)


def members(path: Path):
    """Yield the header and content block of each gzip member, asserting that it contains exactly one record."""
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        raw_header, _, body = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        header = message_from_bytes(raw_header.removeprefix(b"WARC/1.1\r\n"))
        remaining = decompressor.unused_data
        assert decompressor.eof and body[int(header["Content-Length"]) :] == b"\r\n\r\n"
        yield header, body[:-4]


def test_round_trip_preserves_every_page(spark, tmp_path, any_limits):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        "\N{ZERO WIDTH NO-BREAK SPACE}" + ARTICLE,
        WARC_LIKE_PAYLOAD,
    ] * 2
    texts += [ARTICLE] * 40 + [generate_prose(40, seed) for seed in range(40)]
    rows = [(200 - i, f"http://example.org/{i}", text) for i, text in enumerate(texts)]
    write_archives(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)).repartition(3),
        f"{tmp_path}/out",
    )

    expected = []
    for page_id, url, text in rows:
        payload = (text or "").encode()
        original_id = min(row[0] for row in rows if row[2] == text)
        type_and_reference = (
            ("revisit", original_id)
            if len(payload) >= 100 and page_id > original_id
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                url,
                *type_and_reference,
                payload,
                len(payload),
                sha256(payload).hexdigest(),
            )
        )
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert_same_rows(
        resolve_revisits(read_archives(spark, f"{tmp_path}/out")).select(*columns),
        expected,
    )


def test_output_files_conform_to_warc_standard(spark, tmp_path):
    rows = [(i, f"http://example.org/{i}", ARTICLE) for i in range(6)]
    write_archives(
        table(spark, PAGES_SCHEMA, rows),
        f"{tmp_path}/out",
        captured_at=datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC),
    )
    files = [list(members(path)) for path in (tmp_path / "out").glob("part-*.warc.gz")]
    assert (tmp_path / "out" / "_SUCCESS").exists() and {
        file[0][0]["WARC-Type"] for file in files
    } == {"warcinfo"}

    records = sorted(
        (record for file in files for record in file[1:]),
        key=lambda record: record[0]["Page-ID"],
    )
    assert (
        len({uuid.UUID(header["WARC-Record-ID"].strip("<>")) for header, _ in records})
        == 6
    )
    for header, block in records:
        assert header["WARC-Date"] == "2024-05-06T07:08:09Z"
        assert header["WARC-Block-Digest"] == f"sha256:{sha256(block).hexdigest()}"
        assert (
            header["WARC-Payload-Digest"]
            == f"sha256:{sha256(ARTICLE.encode()).hexdigest()}"
        )
    (original_header, original_block), *revisits = records
    assert original_header["WARC-Type"] == "response" and original_block.startswith(
        b"HTTP/1.1 200 OK\r\n"
    )
    for header, block in revisits:
        assert (
            header["WARC-Type"] == "revisit"
            and block + ARTICLE.encode() == original_block
        )
        assert header["WARC-Refers-To"] == original_header["WARC-Record-ID"]
        assert header["WARC-Refers-To-Target-URI"] == "http://example.org/0"


def test_handles_null_ids_ties_duplicates_and_invalid_urls(spark, tmp_path):
    rows = [
        (None, "a", ARTICLE),
        (5, "c", ARTICLE),
        (5, "b", ARTICLE),
        (5, "b", ARTICLE),
    ]
    rows += [(6, None, ARTICLE), (7, "é b\r\nWARC-Type: x", None)]
    write_archives(table(spark, PAGES_SCHEMA, rows), f"{tmp_path}/out")
    records = resolve_revisits(read_archives(spark, f"{tmp_path}/out", payloads=False))
    expected = [
        (None, "a", 5),
        (5, "c", 5),
        (5, "b", None),
        (5, "b", None),
        (6, "about:blank", 5),
    ]
    expected.append((7, "%C3%A9%20b%0D%0AWARC-Type:%20x", None))
    assert_same_rows(records.select("page_id", "url", "refers_to"), expected)


def test_round_trip_preserves_page_larger_than_16_mib(spark, tmp_path):
    texts = ["before", "long " * 2**22, "after"]
    write_archives(
        table(
            spark, PAGES_SCHEMA, [(i, "u", text) for i, text in enumerate(texts)]
        ).coalesce(1),
        f"{tmp_path}/out",
    )
    digests = read_archives(spark, f"{tmp_path}/out", payloads=False).select(
        "page_id", "payload_digest"
    )
    assert_same_rows(
        digests,
        [(i, sha256(text.encode()).hexdigest()) for i, text in enumerate(texts)],
    )


def test_reads_third_party_archives(spark, tmp_path):
    def make_record(record_type: str, url: str, digest: str, block: bytes) -> bytes:
        fields = f"warc-type: {record_type}\r\nWARC-Target-URI:\r\n {url}\r\nWARC-Payload-Digest: sha1:{digest}"
        header = f"WARC/1.0\r\n{fields}\r\nContent-Type: application/http\r\ncontent-length: {len(block)}\r\n\r\n"
        return header.encode() + block + b"\r\n\r\n"

    image = random.Random(0).randbytes(200_000)
    original_records = make_record("request", "a", "Q", b"GET /") + make_record(
        "response", "a", "A", b"HTTP/1.0 200 OK\r\n\r\n" + image
    )
    (tmp_path / "1.warc.gz").write_bytes(gzip.compress(original_records))
    revisit_records = make_record("revisit", "b", "A", b"") + make_record(
        "revisit", "c", "LOST", b""
    )
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(revisit_records))
    resolved = resolve_revisits(read_archives(spark, str(tmp_path))).select(
        "url", "payload"
    )
    assert_same_rows(resolved, [("a", image), ("b", image), ("c", None)])


@given(
    st.lists(st.binary(max_size=20) | st.just(WARC_LIKE_PAYLOAD.encode()), max_size=4),
    st.integers(1, 400),
)
def test_parser_handles_arbitrary_chunk_boundaries(blocks, chunk_size):
    stream = b"".join(
        format_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    chunks = [
        stream[start : start + chunk_size]
        for start in range(0, len(stream), chunk_size)
    ]
    assert [block for _, block in parse_records(chunks, "stream")] == blocks


@pytest.mark.parametrize(
    ("intact", "damaged"),
    [
        (b"text\r\n\r\n", b"te"),
        (b"text", b"test"),
        (b"Length: 9", b"Length: 8"),
        (b"WARC/", b""),
    ],
)
def test_corrupt_record_raises_error(spark, tmp_path, intact, damaged):
    record = format_record({"WARC-Type": "response"}, b"some text")
    (tmp_path / "bad.warc.gz").write_bytes(
        gzip.compress(record.replace(intact, damaged))
    )
    with pytest.raises(
        PythonException, match="bad.warc.gz (has a damaged|ends inside a) record"
    ):
        read_archives(spark, str(tmp_path)).collect()


def test_accepts_empty_input_and_rejects_existing_output_path(spark, tmp_path):
    write_archives(table(spark, PAGES_SCHEMA, []), f"{tmp_path}/out")
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/out")).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(table(spark, PAGES_SCHEMA, []), f"{tmp_path}/out")
