"""Locate the members of a ZIP or ZIP64 file using a few range reads."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = 16 + zlib.MAX_WBITS

# Each record's signature and the struct format of the bytes after it, skipping unused fields.
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<4xHH4xIIIHHH8xI"
_END_RECORD = b"PK\x05\x06", "<6xHIIH"
_ZIP64_END_RECORD = b"PK\x06\x06", "<28xQQQ"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4xQ4x"

_ZIP64_FIELD, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 1 << 20


def _struct_size(structure: tuple[bytes, str]) -> int:
    return len(structure[0]) + struct.calcsize(structure[1])


def _unpack_struct(structure: tuple[bytes, str], data: bytes, offset: int = 0) -> tuple:
    signature, fmt = structure
    if not data.startswith(signature, offset) or len(data) < offset + _struct_size(
        structure
    ):
        raise ValueError("damaged ZIP file: a header is not where it should be")
    return struct.unpack_from(fmt, data, offset + len(signature))


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk, _READ_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


@dataclass(frozen=True)
class ZipMember:
    """A central directory entry."""

    name: str
    method: int
    crc: int
    size: int
    stored_size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data.

        Reads the local header, since its extra field may differ from the central directory's.
        """
        header = file.read_at(_struct_size(_LOCAL_HEADER), self.header_offset)
        return (
            self.header_offset
            + len(header)
            + sum(_unpack_struct(_LOCAL_HEADER, header))
        )

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the uncompressed content in chunks, verifying the CRC after the last one."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} uses the unsupported compression method {self.method}"
            )
        start = self.data_offset(file)
        stop, crc = start + self.stored_size, 0
        offsets = range(start, stop, _READ_BYTES)
        raw_chunks = (
            file.read_at(min(_READ_BYTES, stop - offset), offset) for offset in offsets
        )
        for chunk in (
            raw_chunks if self.method == STORED else inflate(raw_chunks, RAW_DEFLATE)
        ):
            crc = zlib.crc32(chunk, crc)
            yield chunk
        if crc != self.crc:
            raise ValueError(
                f"damaged ZIP file: {self.name} does not match its checksum"
            )


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(),
        _struct_size(_ZIP64_LOCATOR) + _struct_size(_END_RECORD) + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = len(tail)
    # The archive comment may also contain the signature; the real record's comment ends at EOF.
    while (pos := tail.rfind(_END_RECORD[0], 0, pos)) >= 0:
        remaining = len(tail) - pos - _struct_size(_END_RECORD)
        if remaining >= 0 and _unpack_struct(_END_RECORD, tail, pos)[-1] == remaining:
            break
    else:
        raise ValueError("not a ZIP file, or one that was cut short")
    locator_pos = pos - _struct_size(_ZIP64_LOCATOR)
    if locator_pos < 0 or not tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
        return _unpack_struct(_END_RECORD, tail, pos)[:3]
    (offset,) = _unpack_struct(_ZIP64_LOCATOR, tail, locator_pos)
    return _unpack_struct(
        _ZIP64_END_RECORD, file.read_at(_struct_size(_ZIP64_END_RECORD), offset)
    )


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit values, in order, with those from the ZIP64 extra field."""
    pos = 0
    while _SEE_ZIP64 in values and pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        pos += 4 + size
    return values


def read_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the archive's members. Raise ``ValueError`` if it is corrupt or encrypted."""
    num_entries, length, offset = _find_directory(file)
    directory, pos = file.read_at(length, offset), 0
    for _ in range(num_entries):
        entry = _unpack_struct(_DIRECTORY_ENTRY, directory, pos)
        (
            flags,
            method,
            crc,
            stored_size,
            size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = entry
        pos += _struct_size(_DIRECTORY_ENTRY)
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[pos + name_len : pos + name_len + extra_len]
        yield ZipMember(
            name,
            method,
            crc,
            *_apply_zip64_extra([size, stored_size, header_offset], extra),
        )
        pos += name_len + extra_len + comment_len
