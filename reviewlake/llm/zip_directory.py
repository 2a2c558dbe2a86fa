"""Locate the members of a ZIP file from its central directory, using a few range reads."""

from __future__ import annotations

import re
import struct
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

STORED, DEFLATED = 0, 8

# Signatures and field layouts of the ZIP format; fields that are not needed are skipped.
_END_MARK = b"PK\x05\x06"
_END = struct.Struct("<12xIIH")
_LOCATOR_MARK = b"PK\x06\x07"
_LOCATOR = struct.Struct("<8xQ4x")
_ZIP64_END_MARK = b"PK\x06\x06"
_ZIP64_END = struct.Struct("<40xQQ")
_ENTRY_MARK = b"PK\x01\x02"
_ENTRY = struct.Struct("<10xH8xIIHHH8xI")
_HEADER_MARK = b"PK\x03\x04"
_HEADER = struct.Struct("<26xHH")
_EXTRA, _ZIP64_EXTRA = struct.Struct("<HH"), 1
_IN_ZIP64_EXTRA, _MAX_COMMENT = 0xFFFFFFFF, 0xFFFF


@dataclass(frozen=True)
class ZipMember:
    """A ZIP member's compression ``method``, data ``offset`` and compressed ``size`` in bytes."""

    method: int
    offset: int
    size: int


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow filesystem and path for use in a task."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def read_directory(file: pa.NativeFile) -> dict[str, ZipMember]:
    """Return the members of a ZIP or ZIP64 file by name. Raise ``ValueError`` for other input."""
    directory = file.read_at(*_find_directory(file))
    members, pos = {}, 0
    while pos < len(directory):
        fields = _unpack(_ENTRY_MARK, _ENTRY, directory[pos : pos + _ENTRY.size])
        (
            method,
            size,
            uncompressed_size,
            name_length,
            extra_length,
            comment_length,
            header_offset,
        ) = fields
        pos += _ENTRY.size + name_length
        name = directory[pos - name_length : pos].decode(errors="replace")
        _, size, header_offset = _apply_zip64_extra(
            [uncompressed_size, size, header_offset],
            directory[pos : pos + extra_length],
        )
        pos += extra_length + comment_length
        # The local file header's extra field may differ from the central directory entry's.
        skip_bytes = sum(
            _unpack(_HEADER_MARK, _HEADER, file.read_at(_HEADER.size, header_offset))
        )
        members[name] = ZipMember(
            method, header_offset + _HEADER.size + skip_bytes, size
        )
    return members


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_length = min(file.size(), _LOCATOR.size + _END.size + _MAX_COMMENT)
    tail = file.read_at(tail_length, file.size() - tail_length)
    eocd_pos = max(len(tail) - _END.size + 1, 0)
    # The archive comment may also contain the end of central directory (EOCD) signature.
    # The real record is the one whose comment ends at EOF.
    while (eocd_pos := tail.rfind(_END_MARK, 0, eocd_pos + len(_END_MARK) - 1)) >= 0:
        size, offset, comment_length = _END.unpack_from(tail, eocd_pos)
        if eocd_pos + _END.size + comment_length != len(tail):
            continue
        locator = tail[max(eocd_pos - _LOCATOR.size, 0) : eocd_pos]
        if not locator.startswith(_LOCATOR_MARK):
            return size, offset
        record = file.read_at(
            _ZIP64_END.size, *_unpack(_LOCATOR_MARK, _LOCATOR, locator)
        )
        return _unpack(_ZIP64_END_MARK, _ZIP64_END, record)
    raise ValueError("no ZIP directory was found")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    while len(extra) >= _EXTRA.size:
        header_id, length = _EXTRA.unpack_from(extra)
        if header_id == _ZIP64_EXTRA:
            layout = struct.Struct(f"<{values.count(_IN_ZIP64_EXTRA)}Q")
            zip64_values = iter(
                _unpack(b"", layout, extra[_EXTRA.size :][: min(length, layout.size)])
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        extra = extra[_EXTRA.size + length :]
    return values


def _unpack(signature: bytes, layout: struct.Struct, record: bytes) -> tuple:
    if len(record) != layout.size or not record.startswith(signature):
        raise ValueError("the ZIP directory is damaged")
    return layout.unpack(record)
