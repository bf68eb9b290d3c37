"""Serialize and parse WARC records (ISO 28500). Headers can be read without loading the content blocks."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

Headers = dict[str, str]

_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# The gzip header up to the two values of its "sl" extra field: the member's compressed and uncompressed lengths.
_SKIP_LENGTH_HEADER = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
_UINT32_PAIR = struct.Struct("<II")
_MAX_LINE_BYTES = 1024 * 1024
_HEADER_BYTES = 512
_CHUNK_BYTES = 16 * 1024


class MalformedArchive(ValueError):
    """Raised when a file is not a sequence of complete WARC records."""


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding control characters in header values."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {_escape_control_chars(str(value))}\r\n"
        for name, value in fields.items()
        if value is not None
    ]
    return b"".join(
        ["".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode(), block, _END_OF_RECORD]
    )


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record into its own gzip member, storing its length so readers can skip it without decompressing."""
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    compressed = compressor.compress(record) + compressor.flush()
    member_length = len(_SKIP_LENGTH_HEADER) + len(compressed) + 2 * _UINT32_PAIR.size
    lengths = _UINT32_PAIR.pack(member_length, len(record))
    trailer = _UINT32_PAIR.pack(zlib.crc32(record), len(record))
    return b"".join([_SKIP_LENGTH_HEADER, lengths, compressed, trailer])


def read_records(
    file: io.BufferedReader,
    predicate: Callable[[Headers], bool],
    with_blocks: bool = True,
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield the headers and block of each record matching ``predicate`` in a plain or gzipped file.

    Header names are lowercased. Blocks of non-matching records, or all blocks if ``with_blocks`` is false, are
    skipped by seeking. Only gzip members with no length field have to be decompressed to find their end.
    """
    source = (
        _GzipSource(file)
        if file.peek(2).startswith(_GZIP_MAGIC)
        else _PlainSource(file)
    )
    while headers := _read_headers(source):
        length = int(headers["content-length"])
        is_match = predicate(headers)
        block = source.read(length) if is_match and with_blocks else source.skip(length)
        if is_match:
            yield headers, block


def decode_http(block: bytes) -> tuple[int | None, bytes]:
    """Return the status and body of an HTTP message. A body that cannot be dechunked or decompressed is left as is."""
    head, *rest = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    body = b"".join(rest)
    status_match = re.match(rb"HTTP/\S+ +(\d{3})", head)
    try:
        if re.search(rb"(?im)^transfer-encoding:.*chunked", head):
            body = _decode_chunked(body)
        if re.search(rb"(?im)^content-encoding: *(gzip|x-gzip|deflate)", head):
            body = zlib.decompress(body, zlib.MAX_WBITS | 32)
    except (ValueError, zlib.error):
        pass
    return status_match and int(status_match[1]), body


class _PlainSource:
    def __init__(self, file: BinaryIO) -> None:
        self._file = file

    def readline(self) -> bytes:
        return self._file.readline(_MAX_LINE_BYTES)

    def read(self, size: int) -> bytes:
        return _require_length(self._file.read(size), size)

    def skip(self, size: int) -> None:
        self._file.seek(size - 1, io.SEEK_CUR)
        self.read(1)


class _GzipSource:
    """A reader that lazily decompresses consecutive gzip members."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = None
        self._inflated = bytearray()
        self._member_end = self._left_in_member = 0

    def readline(self) -> bytes:
        while not (end := self._inflated.find(b"\n") + 1):
            if len(self._inflated) >= _MAX_LINE_BYTES or not self._inflate(
                _HEADER_BYTES
            ):
                return self._take(len(self._inflated))
        return self._take(end)

    def read(self, size: int) -> bytes:
        while len(self._inflated) < size and self._inflate(
            size - len(self._inflated) + _HEADER_BYTES
        ):
            pass
        return _require_length(self._take(size), size)

    def skip(self, size: int) -> None:
        if self._member_end and self._left_in_member + len(
            self._inflated
        ) == size + len(_END_OF_RECORD):
            self._file.seek(self._member_end - 1)
            _require_length(self._file.read(1), 1)
            self._inflater = None
            self._inflated.clear()
            return
        for offset in range(0, size, _CHUNK_BYTES):
            self.read(min(_CHUNK_BYTES, size - offset))

    def _take(self, size: int) -> bytes:
        data = bytes(self._inflated[:size])
        del self._inflated[:size]
        return data

    def _inflate(self, max_bytes: int) -> bool:
        """Decompress up to ``max_bytes`` more bytes into the buffer. Return False at end of file."""
        if self._inflater is None and not self._open_member():
            return False
        compressed = self._inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
        decompressed = self._inflater.decompress(compressed, max_bytes)
        self._inflated += decompressed
        self._left_in_member -= len(decompressed)
        if self._inflater.eof:
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            self._inflater = None
        elif not compressed and not decompressed:
            raise MalformedArchive("The file ends inside a gzip member")
        return True

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(len(_SKIP_LENGTH_HEADER) + _UINT32_PAIR.size)
        self._file.seek(start)
        if not header:
            return False
        self._inflater, self._member_end = zlib.decompressobj(zlib.MAX_WBITS | 16), 0
        if length_match := re.fullmatch(
            rb"...\x04.{8}sl\x08\0(.{8})", header, re.DOTALL
        ):
            member_length, self._left_in_member = _UINT32_PAIR.unpack(length_match[1])
            self._member_end = start + member_length
        return True


def _read_headers(source: _PlainSource | _GzipSource) -> Headers | None:
    """Parse the next record's headers, or return None at end of file. Duplicate headers keep the last value."""
    while (line := source.readline()).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchive(f"Expected the start of a record, found {line[:40]!r}")
    headers, name = {}, None
    while line := source.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        raise MalformedArchive("A record has no valid Content-Length")
    return headers


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(min(size, len(body))))
        stream.readline()
    return b"".join(chunks)


def _require_length(data: bytes, size: int) -> bytes:
    if len(data) < size:
        raise MalformedArchive("The file ends inside a record")
    return data


def _escape_control_chars(value: str) -> str:
    return (
        value
        if value.isprintable()
        else re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", value)
    )
