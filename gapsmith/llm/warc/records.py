"""The bytes of single WARC records (ISO 28500), for use inside tasks."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha256
from urllib.parse import quote

RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"

# The standard's name for a revisit that leaves its payload out because an earlier record has the same digest.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# The fields that describe a record's own bytes, or name others of its file. None of them holds for a copy.
_EXCLUDED_FIELDS = {
    "content-length",
    "warc-block-digest",
    "warc-concurrent-to",
    "warc-warcinfo-id",
}


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """A record with those `fields` that are not None, and with the length and digest of its `block`."""
    fields = {
        **fields,
        "WARC-Block-Digest": _prefixed_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        (RECORD_START, b"1", header.encode(), _BLANK_LINE, block, _BLANK_LINE)
    )


def format_warcinfo_record(record_id: str, date: str) -> bytes:
    """The record that opens an archive."""
    fields = {
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        {"WARC-Type": "warcinfo", **fields},
        b"software: gapsmith\r\nformat: WARC File Format 1.1\r\n",
    )


def format_page_record(page: Mapping, date: str) -> bytes:
    """The response that holds a page, or only its HTTP header as a revisit if the page has an `original`."""
    original = page["original"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= _revisit_fields(
            original["record_id"], _encode_target_uri(original["url"]), date
        )
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    return format_record(
        fields, http.encode() + _BLANK_LINE + (b"" if original else page["payload"])
    )


def copied_record(capture: Mapping) -> bytes:
    """A response or revisit that was read, under a new `record_id`, and as a revisit if it has an `original`."""
    original, fresh = capture["original"], {
        "WARC-Type": capture["record_type"],
        "WARC-Record-ID": capture["record_id"],
    }
    if digest := (original or capture)["payload_digest"]:
        fresh["WARC-Payload-Digest"] = f"sha256:{digest}"
    if original:
        fresh |= _revisit_fields(
            original["record_id"], original["url"], original["date"]
        )
    replaced = _EXCLUDED_FIELDS | {name.lower() for name in fresh}
    kept = {
        _canonical_field_name(name): value
        for name, value in capture["fields"]
        if name not in replaced
    }
    return format_record(
        fresh | kept, capture["http_header"] + (capture["payload"] or b"")
    )


def parse_records(
    chunks: Iterable[bytes], archive: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields, by lower-case name, and the block of each record in a stream that may be cut anywhere.

    Only its stated length ends a block, so a block may itself look like records. Damage is a `ValueError`.
    """
    chunks, pending = iter(chunks), bytearray()

    def read_on() -> None:
        if (chunk := next(chunks, None)) is None:
            raise ValueError(f"{archive} ends inside a record")
        pending.extend(chunk)

    for chunk in chunks:
        pending.extend(chunk)
        while pending:
            while (header_end := pending.find(_BLANK_LINE)) < 0:
                read_on()
            fields = _parse_fields(pending[:header_end])
            if (
                not pending.startswith(RECORD_START)
                or not fields.get("content-length", "").isdecimal()
            ):
                raise ValueError(f"{archive} has a damaged record header")
            start = header_end + len(_BLANK_LINE)
            stop = start + int(fields["content-length"])
            while len(pending) < stop + len(_BLANK_LINE):
                read_on()
            block = bytes(pending[start:stop])
            stated = fields.get("warc-block-digest", "")
            if not pending.startswith(_BLANK_LINE, stop) or _is_digest_mismatch(
                stated, block
            ):
                raise ValueError(
                    f"{archive} has a damaged record, {fields.get('warc-record-id')}"
                )
            del pending[: stop + len(_BLANK_LINE)]
            yield fields, block


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """A block without its HTTP header, if it has one. Transfer and content encodings are not undone."""
    return (
        block.partition(_BLANK_LINE)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )


def _revisit_fields(
    record_id: str, url: str | None, date: str | None
) -> dict[str, str | None]:
    return {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": url,
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }


def _canonical_field_name(name: str) -> str:
    """A lower-case field name as the standard prints it, for readers that do not ignore case as they should."""
    return "-".join(
        word.upper() if word in ("warc", "id", "ip", "uri") else word.title()
        for word in name.split("-")
    )


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _prefixed_digest(data: bytes) -> str:
    return f"sha256:{sha256(data).hexdigest()}"


def _is_digest_mismatch(stated: str, data: bytes) -> bool:
    """Whether `stated` is a SHA-256 digest in hex, but not that of `data`. Other kinds are not checked."""
    actual = _prefixed_digest(data) if stated.startswith("sha256:") else stated.lower()
    return len(actual) == len(stated) and actual != stated.lower()


def _encode_target_uri(url: str | None) -> str:
    """A URL as a header may hold it: with percent escapes for spaces, line breaks and all that is not ASCII."""
    return quote(url, safe=string.punctuation) if url else "about:blank"
