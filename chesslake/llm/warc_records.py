"""Serialize and parse WARC 1.1 records (ISO 28500), and split a byte stream into records."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

PAGE_URN_PREFIX = "urn:page:"

_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_COPY_BUFFER_BYTES = 1 << 20


def _head(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a page's response record, or a revisit record without payload if ``refers_to`` is set."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _head("HTTP/1.1 200 OK", http_headers)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{PAGE_URN_PREFIX}{date}:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is None:
        block += page["payload"]
    else:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{PAGE_URN_PREFIX}{date}:{page['refers_to']}>"
    return (
        _head("WARC/1.1", fields | {"Content-Length": len(block)}) + block + _BLANK_LINE
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, keyed by lowercase name."""
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in text.split("\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}


def _iter_record_chunks(
    stream: BinaryIO, header: bytes, remaining_bytes: int
) -> Iterator[bytes]:
    yield header
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _COPY_BUFFER_BYTES))):
            raise ValueError("the archive ends inside a record")
        remaining_bytes -= len(chunk)
        yield chunk
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise ValueError("a record does not end where its Content-Length says")
    yield _BLANK_LINE


def split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's header fields and an iterator over its bytes in small chunks.

    The chunks must be consumed before advancing to the next record. Records are delimited by
    Content-Length, so a payload may itself look like a record.
    """
    while line := stream.readline(_COPY_BUFFER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        header_lines = [line]
        while line.strip():
            header_lines.append(line := stream.readline())
        fields = parse_fields(header := b"".join(header_lines))
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no Content-Length")
        yield fields, _iter_record_chunks(stream, header, int(fields["content-length"]))


def parse_record(record: bytes) -> dict:
    """Parse a complete record into its main WARC fields, HTTP headers (if any) and payload."""
    warc_header, _, body = record.partition(_BLANK_LINE)
    fields = parse_fields(warc_header)
    http_headers = {}
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = payload.partition(_BLANK_LINE)
        http_headers = parse_fields(raw_http_headers)
    return {
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "http_headers": http_headers,
        "payload": payload,
    }
