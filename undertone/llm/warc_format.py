"""Streaming I/O helpers for WARC records (ISO 28500) and gzip members."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

END_OF_RECORD = b"\r\n\r\n"

_GZIP_WBITS = 31
_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when the next WARC record in a stream is malformed or truncated."""


def serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line. Fields set to None are omitted."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name. Unfolds lines and keeps the last duplicate field."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
        .split("\n")
    )
    field_parts = (line.partition(":") for line in lines[1:])
    return {
        name.lower(): value.strip(" \t") for name, colon, value in field_parts if colon
    }


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, or return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        continue
    if not line:
        return b""
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"A record starts with {line[:20]!r}")
    header = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            raise CorruptArchiveError("A record's head does not end")
        header += line
    return bytes(header)


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield chunks of the content block that follows a header."""
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("A record has no valid Content-Length")
    remaining = int(fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            raise CorruptArchiveError(f"A record lacks {remaining} bytes")
        remaining -= len(chunk)
        yield chunk


def compress_gzip_member(chunks: Iterable[bytes], level: int) -> Iterator[bytes]:
    """Compress chunks into a single gzip member with no timestamp."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    yield from filter(None, map(compressor.compress, chunks))
    yield compressor.flush()
