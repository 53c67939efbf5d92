"""Encode and decode WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

Headers = dict[str, str]

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_COUNT = re.compile(r"[0-9]{1,18}")


class FormatError(ValueError):
    """Raised when WARC or HTTP data is malformed."""


def encode_base32(digest: bytes) -> str:
    """Base32-encode a SHA-1 digest for a WARC header, without the algorithm prefix."""
    return base64.b32encode(digest).decode()


def payload_digest(payload: bytes) -> str:
    """Return the uppercase base32 SHA-1 digest of ``payload``."""
    return encode_base32(hashlib.sha1(payload).digest())


def get_int_header(headers: Headers, name: str) -> int | None:
    """Parse a header as a non-negative integer, returning None if it is missing or invalid."""
    return int(headers[name]) if _COUNT.fullmatch(headers.get(name, "")) else None


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response, using chunked transfer encoding if ``payload`` exceeds ``chunk_bytes``."""
    header_prefix = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if len(payload) <= chunk_bytes:
        return b"%bContent-Length: %d\r\n\r\n%b" % (
            header_prefix,
            len(payload),
            payload,
        )
    chunked_body = b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in _split_bytes(payload, chunk_bytes)
    )
    return b"%bTransfer-Encoding: chunked\r\n\r\n%b0\r\n\r\n" % (
        header_prefix,
        chunked_body,
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping any chunk framing, chunk extensions and trailers."""
    separator = _BLANK_LINE.search(message)
    if not separator:
        raise FormatError("the HTTP header does not end")
    if not _CHUNKED.search(message, 0, separator.start()):
        return message[separator.end() :]
    chunks, position = [], separator.end()
    while size_match := _CHUNK_SIZE.match(message, position):
        size = int(size_match[1], 16)
        if size == 0:
            return b"".join(chunks)
        terminator = _LINE_END.match(message, size_match.end() + size)
        if not terminator:
            break
        chunks.append(message[size_match.end() : terminator.start()])
        position = terminator.end()
    raise FormatError("a chunk is cut off or has no size")


def encode_segments(
    headers: Headers, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one encoded record, or a first segment and continuations if ``block`` exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield encode_record(headers, block)
        return
    first, *rest = _split_bytes(block, segment_bytes)
    yield encode_record({**headers, "WARC-Segment-Number": 1}, first)
    origin_id = headers["WARC-Record-ID"]
    for segment_number, segment in enumerate(rest, start=2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{segment_number}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(rest) + 1 else None
            ),
        }
        yield encode_record(continuation_headers, segment)


def encode_record(headers: Headers, block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        fields.encode(),
        len(block),
        block,
    )


def decode_records(archive: bytes) -> Iterator[tuple[Headers, bytes]]:
    """Yield records from a plain or gzipped archive, decompressing incrementally and lowercasing header names."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                headers = _read_headers(stream)
                yield headers, _read_block(
                    stream, get_int_header(headers, "content-length")
                )
            elif line.strip():
                raise FormatError("a record does not start with its version")
    except (OSError, EOFError, zlib.error) as error:
        raise FormatError("the compressed data is damaged") from error


def _read_headers(stream: io.BufferedIOBase) -> Headers:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def _read_block(stream: io.BufferedIOBase, length: int | None) -> bytes:
    """Read ``length`` bytes in chunks, so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    if length != 0:
        raise FormatError("a block is cut off or has no length")
    return b"".join(chunks)


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]
