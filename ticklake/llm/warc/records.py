"""Parse and serialize individual WARC records, uncompressed or gzipped."""

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from http.client import responses
from urllib.parse import quote

Headers = dict[str, str]

_BLANK_LINE = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 24
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f]")
_ENCODING_HEADERS = ("content-encoding", "transfer-encoding")
_GZIP_MAGIC = b"\x1f\x8b\x08"
# Maximum size of a deflate stored (uncompressed) block.
_STORED_BLOCK_BYTES = 0xFFFF
# Gzip header with the "sl" extra field, which holds a member's compressed and uncompressed sizes.
_SIZED_MEMBER_PREFIX = _GZIP_MAGIC + b"\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_SIZED_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + 8


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def scan_records(
    source: io.BufferedReader, end: int, needs_block: Callable[[int, Headers], bool]
) -> Iterator[tuple[int, Headers, bytes | None]]:
    """Yield ``(offset, headers, block)`` for each record up to ``end``.

    Headers are parsed first, with lowercased names, and the block is read only if ``needs_block``
    returns true. Other blocks are skipped with a seek, except in gzip members that do not declare
    their size, which must still be decompressed.
    """
    try:
        while source.tell() < end and (prefix := source.read(_SIZED_HEADER_BYTES)):
            offset = source.seek(-len(prefix), io.SEEK_CUR)
            if prefix.startswith(_GZIP_MAGIC):
                yield from _scan_member(source, offset, prefix, needs_block)
            elif prefix[0] in b"\r\n":
                source.seek(len(prefix) - len(prefix.lstrip(b"\r\n")), io.SEEK_CUR)
            elif headers := _read_headers(source):
                yield offset, headers, _read_block(
                    source, headers, needs_block(offset, headers)
                )
    except zlib.error as error:
        raise CorruptArchiveError(str(error)) from error


def find_next_member(source: io.BufferedReader, start: int, end: int) -> int:
    """Return the offset of the first gzipped record in ``[start, end)``, or ``end`` if none.

    A payload may be a nested archive whose gzip members appear verbatim in the file. These cannot
    span more than one deflate stored block, so a candidate offset is accepted only if valid members
    continue past that length or to the end of the file.
    """
    for chunk_start in range(start, end, 1 << 20):
        source.seek(chunk_start)
        chunk = source.read(min(1 << 20, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        for match in re.finditer(_GZIP_MAGIC, chunk):
            if _members_follow(source, chunk_start + match.start()):
                return chunk_start + match.start()
    return end


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding ``Content-Length``.

    Control characters in headers are percent-encoded.
    """
    fields = [*headers.items(), ("Content-Length", len(block))]
    return _serialize_headers("WARC/1.1", fields) + block + _BLANK_LINE


def build_http_response(
    status: int, headers: Iterable[tuple[str, str]], body: bytes
) -> bytes:
    """Build an HTTP response, dropping encoding headers because ``body`` is not encoded."""
    filtered_headers = [
        field for field in headers if field[0].lower() not in _ENCODING_HEADERS
    ]
    return (
        _serialize_headers(
            f"HTTP/1.1 {status} {responses.get(status, '')}", filtered_headers
        )
        + body
    )


def compress(record: bytes, level: int) -> bytes:
    """Compress a record into a standalone gzip member with its size in the header."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    sizes = struct.pack(
        "<II", _SIZED_HEADER_BYTES + len(body) + len(trailer), len(record)
    )
    return _SIZED_MEMBER_PREFIX + sizes + body + trailer


def parse_http_message(block: bytes) -> tuple[int | None, Headers, bytes]:
    """Parse an HTTP message into its status (``None`` for a request), headers and raw body."""
    head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    start_line, *lines = head.splitlines() or [b""]
    status = re.match(rb"HTTP/\S+ +(\d{3})", start_line)
    return status and int(status[1]), _parse_fields(lines), b"".join(body)


def decode_body(body: bytes, headers: Headers) -> bytes:
    """Decode chunked transfer encoding and gzip or deflate content encoding.

    If a decoding step fails, return the body as it was before that step.
    """
    try:
        if "chunked" in headers.get("transfer-encoding", "").lower():
            stream, chunks = io.BytesIO(body), []
            while size := int(stream.readline().partition(b";")[0], 16):
                chunks.append(stream.read(size))
                stream.readline()
            body = b"".join(chunks)
        if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
            body = zlib.decompress(body, zlib.MAX_WBITS + 32)
    except (ValueError, OverflowError, zlib.error):
        pass
    return body


class _GzipMemberReader(io.RawIOBase):
    """Stream that lazily decompresses the gzip member at the current position of ``source``."""

    def __init__(self, source: io.BufferedReader):
        self._source = source
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS + 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(1 << 12)
            content = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._source.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise CorruptArchiveError("The file ends inside a gzip member")
        buffer[: len(content)] = content
        return len(content)


def _members_follow(source: io.BufferedReader, offset: int) -> bool:
    source.seek(offset)
    try:
        while source.tell() <= offset + _STORED_BLOCK_BYTES and source.read(1):
            source.seek(-1, io.SEEK_CUR)
            member = io.BufferedReader(_GzipMemberReader(source))
            if member.read(5) != b"WARC/":
                return False
            while member.read(1 << 16):
                pass
    except (CorruptArchiveError, zlib.error):
        return False
    return True


def _serialize_headers(start_line: str, fields: Iterable[tuple[str, object]]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    escaped = (
        _CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), line) for line in lines
    )
    return "\r\n".join([start_line, *escaped]).encode() + _BLANK_LINE


def _scan_member(
    source: io.BufferedReader, offset: int, prefix: bytes, needs_block: Callable
) -> Iterator[tuple[int, Headers, bytes | None]]:
    has_size = len(prefix) == _SIZED_HEADER_BYTES and prefix[3] & 4
    has_size = has_size and prefix[10:16] == _SIZED_MEMBER_PREFIX[10:]
    member = io.BufferedReader(_GzipMemberReader(source), 512)
    while headers := _read_headers(member):
        include_block = needs_block(offset, headers)
        if has_size and not include_block:
            _skip_to(
                source,
                offset + max(struct.unpack_from("<I", prefix, 16)[0], len(prefix)),
            )
            yield offset, headers, None
            return
        yield offset, headers, _read_block(member, headers, include_block)


def _read_headers(stream: io.BufferedReader) -> Headers | None:
    while (line := stream.readline(_MAX_LINE_BYTES)) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"A record cannot begin with {line[:20]!r}")
    lines = []
    while (line := stream.readline(_MAX_LINE_BYTES)).strip(b"\r\n"):
        lines.append(line)
    headers = _parse_fields(lines)
    if not line or not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("A record's headers are cut short or state no length")
    return headers


def _parse_fields(lines: list[bytes]) -> Headers:
    """Parse header fields, joining folded lines with a space and repeated fields with a comma."""
    fields: Headers = {}
    name = None
    for line in (line.decode(errors="replace") for line in lines):
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
            continue
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _read_block(
    stream: io.BufferedReader, headers: Headers, include_block: bool
) -> bytes | None:
    remaining = int(headers["content-length"])
    chunks = []
    if not include_block and stream.seekable():
        return _skip_to(stream, stream.tell() + remaining)
    while remaining:
        if not (chunk := stream.read(min(remaining, 1 << 20))):
            raise CorruptArchiveError("The file ends inside a record")
        remaining -= len(chunk)
        if include_block:
            chunks.append(chunk)
    return b"".join(chunks) if include_block else None


def _skip_to(source: io.BufferedReader, end: int) -> None:
    source.seek(end - 1)
    if not source.read(1):
        raise CorruptArchiveError("The file ends inside a record")
