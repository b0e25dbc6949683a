"""Encode and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access by offset."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

PAGE_ID_HEADER = "Tillstar-Page-ID"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 16 << 10
_INVALID_URI_CHARS = re.compile(r"[\s\x00-\x1f\x7f<>]")


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercased."""

    offset: int
    headers: dict[str, str]
    payload: bytes


def record_id(*parts: object) -> str:
    """Return a deterministic record ID (a UUIDv5 URN) derived from `parts`."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def target_uri(url: str | None) -> str:
    """Percent-encode header-unsafe characters. The field is required, so a missing URL becomes `about:blank`."""
    return (
        _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def http_head(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def compress_record(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member with no timestamp. Omits null headers and adds the block digest and length."""
    headers = headers | {
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records starting at the current file position.

    Raises ValueError if a record is truncated, is malformed or fails SHA-256 digest verification.
    """
    for offset, member in _read_gzip_members(file):
        header_bytes, _, body = member.partition(_BLANK_LINE)
        version, *lines = header_bytes.decode(errors="replace").split("\r\n")
        headers = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        content_length = int(headers.get("content-length", 0))
        if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError(f"The record at byte {offset} is malformed")
        payload = block = body[:content_length]
        if headers.get("content-type", "").startswith("application/http"):
            payload = block.partition(_BLANK_LINE)[2]
        _verify_digest(headers.get("warc-block-digest", ""), block, offset)
        if headers.get("warc-type") != "revisit":
            _verify_digest(headers.get("warc-payload-digest", ""), payload, offset)
        yield Record(offset, headers, payload)


def _verify_digest(expected_digest: str, content: bytes, offset: int) -> None:
    if expected_digest.startswith("sha256:") and expected_digest != digest(content):
        raise ValueError(f"The record at byte {offset} does not match its digest")


def _read_gzip_members(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        offset = file.tell() - len(buffer)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            chunk = file.read(_READ_BYTES)
            if not chunk:
                raise ValueError(f"The record at byte {offset} is cut short")
            parts.append(decompressor.decompress(chunk))
        buffer = decompressor.unused_data
        yield offset, b"".join(parts)
