"""Streaming reader and writer for WARC 1.1 (ISO 28500). Records are never fully buffered."""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple

VERSION_LINE = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END_OF_RECORD = b"\r\n\r\n"

MAX_HEADER_BYTES = 1 << 24
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A payload chunk, with the payload's cumulative size and SHA-1 including this chunk."""

    chunk_no: int
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    is_last: bool


def format_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "".join(f"{line}\r\n" for line in [*lines, ""]).encode()


def write_record(
    file: BinaryIO, header: bytes, payload: Iterable[bytes], compression_level: int
) -> tuple[int, str]:
    """Write one record as a gzip member of its own; return the payload's size and digest."""
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_FRAMING)
    digest = sha1()
    size = 0
    file.write(compressor.compress(header))
    for data in payload:
        digest.update(data)
        size += len(data)
        file.write(compressor.compress(data))
    file.write(compressor.compress(END_OF_RECORD) + compressor.flush())
    return size, b32encode(digest.digest()).decode()


def read_records(
    file: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], Chunk]]:
    """Yield (header fields, chunk) for each payload chunk of an uncompressed WARC stream.

    Field names are lowercased. HTTP headers are excluded from the payload. An empty payload
    yields one empty chunk.
    """
    while line := file.readline(MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record should start here: {line[:40]!r}")
        fields = _read_fields(file)
        remaining = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            remaining -= sum(
                map(len, _header_lines(file, min(remaining, MAX_HEADER_BYTES)))
            )
        for chunk in _read_chunks(file, remaining, chunk_bytes):
            yield fields, chunk


def _header_lines(file: BinaryIO, limit: int) -> Iterator[bytes]:
    """Yield lines up to and including the first blank line, reading at most ``limit`` bytes."""
    while line := file.readline(limit):
        limit -= len(line)
        yield line
        if line in (b"\r\n", b"\n"):
            return


def _read_fields(file: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    for raw_line in _header_lines(file, MAX_HEADER_BYTES):
        line = raw_line.decode(errors="replace")
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
        elif ":" in line:
            raw_name, value = line.split(":", 1)
            name = raw_name.lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    if not fields.get("content-length", "").isdecimal():
        raise ValueError(f"A record has no valid Content-Length: {fields}")
    return fields


def _read_chunks(file: BinaryIO, size: int, chunk_bytes: int) -> Iterator[Chunk]:
    digest = sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        if len(data := file.read(end - start)) < end - start:
            raise EOFError("The archive ends inside a record")
        digest.update(data)
        yield Chunk(
            chunk_no, data, end, b32encode(digest.digest()).decode(), end == size
        )
