"""Encode WARC 1.1 records as gzip members and read them starting from any byte offset."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8192

# Deflate stores incompressible data verbatim, in blocks of at most this many bytes. An archive
# nested in a payload can therefore be mistaken for top-level members for at most this length.
_MAX_STORED_BLOCK_BYTES = 65535


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member holding exactly one WARC record."""


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record with lowercase header names and the byte range of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, without the HTTP headers if it is an HTTP message."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_gzip_member(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize one WARC record as a standalone gzip member."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        _BLANK_LINE.join([header_text.encode(), block, b""]), level, _GZIP_WBITS
    )


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[WarcRecord]:
    """Yield each record whose gzip member starts in `[start, end)`, even if it extends past `end`.

    Also reads ahead to validate the member that a later range must start with, so corruption
    anywhere raises `CorruptArchiveError` instead of being silently skipped.
    """
    offset = (
        _find_first_member(file, file_size, start, min(end, file_size)) if start else 0
    )
    if offset is None:
        return
    while offset < min(end, file_size):
        record = _read_record_at(file, offset)
        yield record
        offset = record.end
    _validate_member_chain(file, file_size, offset)


def _find_first_member(
    file: BinaryIO, file_size: int, start: int, end: int
) -> int | None:
    for window_start in range(start, end, _READ_BYTES):
        file.seek(window_start)
        window = file.read(min(_READ_BYTES, end - window_start) + len(_GZIP_MAGIC) - 1)
        magic_index = -1
        while (magic_index := window.find(_GZIP_MAGIC, magic_index + 1)) >= 0:
            try:
                _validate_member_chain(file, file_size, window_start + magic_index)
            except CorruptArchiveError:
                continue
            return window_start + magic_index
    return None


def _validate_member_chain(file: BinaryIO, file_size: int, offset: int) -> None:
    """Validate consecutive members from `offset` to EOF or past the maximum stored block size."""
    lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, file_size)
    while offset < lookahead_end:
        offset = _read_record_at(file, offset).end


def _read_record_at(file: BinaryIO, offset: int) -> WarcRecord:
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        if not (compressed := file.read(_READ_BYTES)):
            raise CorruptArchiveError(f"the member at offset {offset} is cut short")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as exc:
            raise CorruptArchiveError(
                f"no sound gzip member at offset {offset}: {exc}"
            ) from exc
        if not b"WARC/".startswith(content[:5]):
            raise CorruptArchiveError(
                f"the member at offset {offset} is not a WARC record"
            )

    header_bytes, _, body = bytes(content).partition(_BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
        raise CorruptArchiveError(
            f"the member at offset {offset} is not exactly one record"
        )
    return WarcRecord(
        offset,
        file.tell() - len(decompressor.unused_data),
        headers,
        body[: int(length)],
    )
