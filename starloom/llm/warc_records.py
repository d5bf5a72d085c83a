"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO

_CRLF = b"\r\n"
_MAX_LINE_BYTES = 1 << 24
_READ_BUFFER_BYTES = 8 << 20
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(;.*)?\r?\n")


class MalformedRecord(ValueError):
    """Raised for invalid WARC or HTTP framing. The message is the error code."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, without the algorithm prefix."""
    return b32encode(sha1(payload).digest()).decode()


def build_http_header(is_chunked: bool) -> bytes:
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Transfer-Encoding": "chunked" if is_chunked else None,
    }
    return _format_header("HTTP/1.1 200 OK", fields)


def build_http_response(payload: bytes, chunk_bytes: int | None) -> bytes:
    """Build an HTTP response, using chunked transfer encoding unless ``chunk_bytes`` is None."""
    if chunk_bytes is None:
        return build_http_header(False) + payload
    chunks = [*_split_bytes(payload, chunk_bytes), b""]
    return build_http_header(True) + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks
    )


def extract_http_payload(response: bytes) -> bytes:
    """Return the response body, decoded if chunked. Chunk extensions and trailers are skipped."""
    stream = BytesIO(response)
    if not stream.readline().startswith(b"HTTP/"):
        raise MalformedRecord("not_http")
    if (
        not _read_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks = []
    while size_match := _CHUNK_SIZE_PATTERN.fullmatch(stream.readline()):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(size))
        if stream.readline() not in (_CRLF, b"\n"):
            break
    raise MalformedRecord("bad_chunks")


def serialize_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield the serialized record, segmenting it if its block exceeds ``segment_bytes``.

    Segments after the first are written as continuation records.
    """
    if len(block) <= segment_bytes:
        yield serialize_record(fields, block)
        return
    first, *rest = _split_bytes(block, segment_bytes)
    yield serialize_record({**fields, "WARC-Segment-Number": 1}, first)
    origin_id = fields["WARC-Record-ID"]
    for segment_number, part in enumerate(rest, 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{segment_number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(rest) + 1 else None
            ),
        }
        yield serialize_record(continuation_fields, part)


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting header fields whose value is None."""
    return (
        _format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + 2 * _CRLF
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, content block) for each record, with field names lowercased."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecord("not_warc")
        fields = _read_fields(stream)
        length_match = re.fullmatch("[0-9]{1,10}", fields.get("content-length", ""))
        if not length_match:
            raise MalformedRecord("bad_length")
        yield fields, _read_block(stream, int(length_match[0]))


def _read_block(stream: BinaryIO, size: int) -> bytes:
    """Read exactly ``size`` bytes in bounded chunks.

    Streams preallocate the requested size, so one read with a corrupt length could exhaust memory.
    """
    chunks = []
    while size:
        if not (chunk := stream.read(min(size, _READ_BUFFER_BYTES))):
            raise MalformedRecord("bad_length")
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[offset : offset + size] for offset in range(0, len(data), size)]


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next empty line, unfolding indented continuation lines."""
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name is not None:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields
