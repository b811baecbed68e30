"""Serialize and parse WARC 1.1 (ISO 28500) records."""

from collections.abc import Iterator
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 2**26
_CHUNK_BYTES = 2**20


class WarcError(ValueError):
    """Raised when an archive is malformed or truncated."""


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields that are None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return b"".join([header.encode(), block, RECORD_END])


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next header's raw bytes and fields keyed by lowercase name, or None at EOF."""
    while (version := stream.readline(64)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise WarcError(f"A record begins with {version[:20]!r}")

    raw_header = bytearray(version)
    fields = {}
    name = None
    while (line := stream.readline(_MAX_HEADER_BYTES - len(raw_header))).endswith(
        b"\n"
    ):
        raw_header += line
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            return bytes(raw_header), fields
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t")
    raise WarcError("A header does not end")


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header, in chunks of bounded size."""
    length = fields.get("content-length", "")
    if not length.isdecimal():
        raise WarcError(f"A record has the length {length!r}")
    remaining = int(length)
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise WarcError(f"The last record lacks {remaining} bytes")
        remaining -= len(chunk)
        yield chunk


def split_http(fields: dict[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a content block into its HTTP header (None if not HTTP) and raw payload."""
    if not fields.get("content-type", "").startswith("application/http"):
        return None, block
    header, _, payload = block.partition(b"\r\n\r\n")
    return header.decode("latin-1"), payload
