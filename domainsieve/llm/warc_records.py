"""Encode WARC 1.1 records as gzip members and read the records that start in a byte range of an archive."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
# Maximum size of a stored (uncompressed) deflate block. Longer data is interrupted by a block header.
_STORED_BLOCK_BYTES = 65535


class CorruptArchiveError(ValueError):
    """Raised when an expected gzip member is missing, incomplete or does not contain exactly one WARC record."""


@dataclass(frozen=True)
class Record:
    """A WARC record whose gzip member spans bytes ``[offset, end)``. Header names are lowercased."""

    offset: int
    end: int
    headers: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def base32_sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, omitting null headers and percent-encoding control characters in the rest."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                re.sub(r"[\x00-\x1f]", lambda match: quote(match[0]), line)
                for line in lines
            ),
        ]
    )
    return zlib.compress(
        b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def read_record(archive: BinaryIO, offset: int) -> Record:
    """Decode the gzip member at ``offset``, validating its checksum, WARC header and content length."""
    archive.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    try:
        while (
            not decompressor.eof
            and b"WARC/".startswith(content[:5])
            and (chunk := archive.read(_READ_BYTES))
        ):
            content += decompressor.decompress(chunk)
    except zlib.error as error:
        raise CorruptArchiveError(f"no gzip member at byte {offset}") from error
    head, _, body = bytes(content).partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    is_complete = (
        decompressor.eof
        and body.endswith(_BLANK_LINE)
        and headers.get("content-length") == str(len(body) - 4)
    )
    if not (is_complete and _VERSION_PATTERN.match(content)):
        raise CorruptArchiveError(f"no complete WARC record at byte {offset}")
    return Record(
        offset, archive.tell() - len(decompressor.unused_data), headers, body[:-4]
    )


def _find_magic_offsets(archive: BinaryIO, start: int, end: int) -> Iterator[int]:
    for offset in range(start, end, _READ_BYTES):
        archive.seek(offset)
        chunk = archive.read(min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1)
        yield from (offset + match.start() for match in re.finditer(_GZIP_MAGIC, chunk))


def _validate_member(archive: BinaryIO, offset: int, file_size: int) -> None:
    """Raise ``CorruptArchiveError`` unless a top-level gzip member starts at ``offset``.

    A payload can embed another archive verbatim, whose members also decode successfully. A sequence of nested members
    breaks within one stored block, whereas top-level members are contiguous to the end of the file.
    """
    position = offset
    while position < file_size and position - offset <= _STORED_BLOCK_BYTES:
        position = read_record(archive, position).end


def _find_first_member(
    archive: BinaryIO, start: int, end: int, file_size: int
) -> int | None:
    for offset in _find_magic_offsets(archive, start, end):
        try:
            _validate_member(archive, offset, file_size)
        except CorruptArchiveError:
            continue
        return offset
    return None


def records_in_range(
    archive: BinaryIO, start: int, end: int, file_size: int
) -> Iterator[Record]:
    """Yield the records whose gzip members start in ``[start, end)``, even if they extend past ``end``.

    The following member is also validated, so corruption that would make the next range skip it raises here.
    """
    offset = _find_first_member(archive, start, end, file_size) if start else 0
    if offset is None:
        return
    while offset < min(end, file_size):
        record = read_record(archive, offset)
        yield record
        offset = record.end
    _validate_member(archive, offset, file_size)
