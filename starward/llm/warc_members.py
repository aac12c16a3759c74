"""Find the WARC records that start in a byte range of a file of concatenated gzip members."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

# The two gzip magic bytes followed by the deflate compression method id (RFC 1952).
_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
# Maximum size of a stored (uncompressed) deflate block (RFC 1951).
_MAX_STORED_BLOCK_BYTES = 65535
_BUFFER_BYTES = 1 << 20
_SCAN_BYTES = 1 << 16
_INFLATE_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A WARC record whose gzip member spans the file offsets [`start`, `end`)."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class WarcArchive:
    """A random-access reader for a `.warc.gz` file with one gzip member per record."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield each record that starts in the range, in full even if it extends past `end`.

        If no valid record starts at an expected offset, an empty record without headers marks the
        corruption. Only the range that owns the preceding record emits it, so it appears once.
        """
        expected_start = 0 if start == 0 else None
        position = start
        while position < self._size and (position < end or position == expected_start):
            record = self._decode(position) if position == expected_start else None
            if position == expected_start and not record:
                yield WarcRecord(position, position, {}, b"")
            record = record or self._first_record(position, end)
            if not record or record.start >= end:
                return
            yield record
            expected_start = position = record.end

    def _first_record(self, start: int, end: int) -> WarcRecord | None:
        for window_start in range(start, end, _SCAN_BYTES):
            for candidate in self._candidates(
                window_start, min(window_start + _SCAN_BYTES, end)
            ):
                record = self._decode(candidate)
                if record and (
                    self._is_surely_outermost(record) or not self._is_inside(record)
                ):
                    return record
        return None

    def _is_surely_outermost(self, record: WarcRecord) -> bool:
        """Check whether valid members continue to EOF or for longer than a stored block allows.

        A nested archive is incompressible, so its members appear verbatim inside the outer ones.
        """
        last = record
        while (
            last
            and last.end < self._size
            and last.end - record.start <= _MAX_STORED_BLOCK_BYTES
        ):
            last = self._decode(last.end)
        return last is not None

    def _is_inside(self, record: WarcRecord) -> bool:
        """Check whether an earlier member contains this one (only for nested or corrupt data)."""
        for window_end in range(record.start, 0, -_SCAN_BYTES):
            for candidate in reversed(
                self._candidates(max(window_end - _SCAN_BYTES, 0), window_end)
            ):
                earlier = self._decode(candidate)
                if earlier and (
                    earlier.end > record.start or self._is_surely_outermost(earlier)
                ):
                    return earlier.end > record.start
        return False

    def _candidates(self, start: int, end: int) -> list[int]:
        window = self._read(start, end - start + len(_MAGIC) - 1)
        return [start + match.start() for match in re.finditer(_MAGIC, window)]

    def _decode(self, start: int) -> WarcRecord | None:
        """Decode the record at `start`.

        Return None if its gzip header, checksum, WARC header or content length is invalid.
        """
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        position = start
        while not decompressor.eof:
            compressed = self._read(position, _INFLATE_BYTES)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
        header_bytes, _, rest = bytes(content).partition(_BLANK_LINE)
        headers = _parse_headers(header_bytes)
        block = rest.removesuffix(_BLANK_LINE)
        if headers.get("content-length", "-").lstrip("0") != str(len(block)).lstrip(
            "0"
        ):
            return None
        return WarcRecord(
            start, position - len(decompressor.unused_data), headers, block
        )

    def _read(self, start: int, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self._size - start)
        offset = start - self._buffer_start
        if num_bytes <= 0:
            return b""
        if offset < 0 or offset + num_bytes > len(self._buffer):
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self._size - start), start
            )
            self._buffer_start, offset = start, 0
        return self._buffer[offset : offset + num_bytes]


def parse_http_message(record: WarcRecord) -> tuple[dict[str, str], bytes]:
    """Return a record's HTTP headers and payload, or no headers and the whole block if not HTTP."""
    if not record.headers.get("content-type", "").startswith("application/http"):
        return {}, record.block
    header_bytes, _, payload = record.block.partition(_BLANK_LINE)
    return _parse_headers(header_bytes), payload


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the fields after the start line, keeping the last value for each lowercased name."""
    lines = _FOLDED_LINE.sub(" ", header_bytes.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}
