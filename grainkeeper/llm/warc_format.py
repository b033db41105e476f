"""Encoding and decoding of WARC 1.1 (ISO 28500) records, one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
COMPRESSION_LEVEL = 4

_VERSION = "WARC/1.1"
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"


class CorruptRecordError(ValueError):
    """Raised when an archive record is malformed or does not match its index entry."""


class WarcRecord(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: Mapping[str, str | int | None]
    block: bytes

    def encode(self) -> bytes:
        """Serialize the record as one gzip member, omitting fields whose value is None."""
        fields = {
            **self.fields,
            "WARC-Block-Digest": labelled_digest(self.block),
            "Content-Length": len(self.block),
        }
        lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        header = _LINE_END.join([_VERSION, *lines]).encode()
        return gzip.compress(
            _BLANK_LINE.join([header, self.block, b""]), COMPRESSION_LEVEL, mtime=0
        )

    @classmethod
    def decode(cls, gzip_member: bytes) -> WarcRecord:
        """Parse one gzip member, validating the record framing and content length."""
        header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
        version, *lines = header.decode().split(_LINE_END)
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields.get("Content-Length", 0))
        if version != _VERSION or body[length:] != _BLANK_LINE:
            raise CorruptRecordError(f"Not a whole {_VERSION} record: {header[:200]!r}")
        return cls(fields, body[:length])

    @property
    def payload(self) -> bytes:
        """The body of the HTTP message in the content block."""
        return self.block.partition(_BLANK_LINE)[2]


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the format used by WARC files and indexes."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def labelled_digest(content: bytes) -> str:
    """Return the digest prefixed with its algorithm name, for use in WARC headers."""
    return f"sha1:{digest(content)}"


def encode_target_uri(url: str | None) -> str:
    """Make a URL header-safe by percent-encoding spaces, line breaks and non-ASCII characters."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def build_http_headers(payload_bytes: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response for an HTML page of this size."""
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        _LINE_END.join([*lines, f"Content-Length: {payload_bytes}"]).encode()
        + _BLANK_LINE
    )
