"""Read an arbitrary byte range of a gzipped WARC file without an index.

Each gzip member belongs to the range it starts in, and is read in full even if it extends past the range.
The first member is located by scanning for the gzip magic bytes and trying to decompress each candidate.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

GZIP_WBITS = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b\x08"
_SIGNATURE = b"WARC/"
_HEADER_END = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"(?i)\r\nContent-Length:[ \t]*([0-9]+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?i)\r\nContent-Type:[ \t]*application/http")
_READ_BYTES = 2**16
# An archive nested in a payload can cause false positives, since deflate stores incompressible data verbatim.
# A stored block holds at most 65,535 bytes, so any longer run of consecutive members belongs to the outer file.
_VALIDATION_BYTES = 2**16


class Record(NamedTuple):
    """A WARC record and the offset of its gzip member. Without HTTP headers, the payload is the whole block."""

    offset: int
    warc_headers: str
    http_headers: str
    payload: bytes


def read_records_in_range(
    file: pa.NativeFile, start: int, end: int, file_name: str
) -> Iterator[Record]:
    """Yield the records whose gzip member starts in `[start, end)`. Raise `ValueError` on corrupt data."""
    first_offset = (
        next(
            (
                offset
                for offset in _find_candidate_offsets(file, start, end)
                if _is_member(file, offset)
            ),
            None,
        )
        if start
        else 0
    )
    if first_offset is None:
        return
    validation_end = None
    try:
        for offset, records in _read_members(file, first_offset):
            if offset < end:
                yield from records
                continue
            # Validate past the end: the next range would skip corruption near its start as a false positive.
            validation_end = validation_end or offset + _VALIDATION_BYTES
            if offset >= validation_end:
                break
    except (ValueError, zlib.error) as error:
        raise ValueError(
            f"{file_name} is damaged after byte {first_offset}: {error}"
        ) from error


def _find_candidate_offsets(file: pa.NativeFile, start: int, end: int) -> Iterator[int]:
    for offset in range(start, min(end, file.size()), _READ_BYTES):
        data = file.read_at(
            min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1, offset
        )
        yield from (offset + match.start() for match in re.finditer(_GZIP_MAGIC, data))


def _is_member(file: pa.NativeFile, candidate_offset: int) -> bool:
    try:
        for offset, _ in _read_members(file, candidate_offset):
            if offset >= candidate_offset + _VALIDATION_BYTES:
                break
    except (ValueError, zlib.error):
        return False
    return True


def _read_members(
    file: pa.NativeFile, offset: int
) -> Iterator[tuple[int, list[Record]]]:
    """Yield (offset, records) for each gzip member from `offset` to EOF. zlib verifies the checksums."""
    buffer = b""
    position = offset
    file_size = file.size()
    while offset < file_size:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            if not buffer:
                if position >= file_size:
                    raise ValueError("the file ends inside a record")
                buffer = file.read_at(_READ_BYTES, position)
                position += len(buffer)
            content += decompressor.decompress(buffer)
            buffer = decompressor.unused_data
            if not _SIGNATURE.startswith(content[: len(_SIGNATURE)]):
                raise ValueError("a gzip member holds no WARC record")
        yield offset, list(_parse_records(offset, bytes(content)))
        offset = position - len(buffer)


def _parse_records(offset: int, content: bytes) -> Iterator[Record]:
    position = 0
    while position < len(content):
        block_start = content.index(_HEADER_END, position) + len(_HEADER_END)
        headers = content[position:block_start]
        length_match = _CONTENT_LENGTH.search(headers)
        if not (
            headers.startswith(_SIGNATURE)
            and length_match
            and content.startswith(_HEADER_END, block_start + int(length_match[1]))
        ):
            raise ValueError("a record lacks its header or is not as long as that says")
        block = content[block_start : block_start + int(length_match[1])]
        http_headers, _, payload = (
            block.partition(_HEADER_END)
            if _HTTP_CONTENT_TYPE.search(headers)
            else (b"", b"", block)
        )
        yield Record(
            offset,
            headers.decode(errors="replace"),
            http_headers.decode("latin-1"),
            payload,
        )
        position = block_start + len(block) + len(_HEADER_END)
