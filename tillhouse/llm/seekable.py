"""The Zstandard seekable format: independent frames, followed by a skippable frame with a seek table of their sizes.

Any Zstandard decoder can read such a file sequentially. The seek table allows random access to individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

# Struct formats: (magic, payload size), (compressed size, decompressed size, checksum) and (frame count, flags, magic).
TABLE_HEADER = "<II"
TABLE_ENTRY = "<III"
TABLE_FOOTER = "<IBI"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Groups records into frames of about `frame_bytes`. A record is never split between frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []
        self._pending = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record, and return its frame index and its offset within that frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._entries), len(self._pending)
        self._pending += record
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        table = b"".join(self._entries) + struct.pack(
            TABLE_FOOTER, len(self._entries), HAS_CHECKSUMS, SEEKABLE_MAGIC
        )
        self._sink.write(struct.pack(TABLE_HEADER, SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._sink.write(frame)
            self._entries.append(
                struct.pack(
                    TABLE_ENTRY,
                    len(frame),
                    len(self._pending),
                    _checksum(self._pending),
                )
            )
            self._pending.clear()


class SeekableReader:
    """Reads individual frames using the seek table. Raises `ValueError` if the file is truncated or corrupt."""

    def __init__(self, source: BinaryIO):
        self._source = source
        header_bytes = struct.calcsize(TABLE_HEADER)
        footer_bytes = struct.calcsize(TABLE_FOOTER)
        footer_offset = source.seek(0, 2) - footer_bytes
        if footer_offset < header_bytes:
            raise ValueError("The file is too short for a seek table.")
        n_frames, flags, magic = struct.unpack(
            TABLE_FOOTER, self._read(footer_offset, footer_bytes)
        )
        entry_format = TABLE_ENTRY if flags & HAS_CHECKSUMS else TABLE_ENTRY[:-1]
        entries_offset = footer_offset - n_frames * struct.calcsize(entry_format)
        if magic != SEEKABLE_MAGIC or entries_offset < header_bytes:
            raise ValueError("The file doesn't end with a seek table.")
        self._entries = list(
            struct.iter_unpack(
                entry_format, self._read(entries_offset, footer_offset - entries_offset)
            )
        )
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )
        if self._starts[-1] != entries_offset - header_bytes:
            raise ValueError("The seek table doesn't add up to the file's frames.")

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of the frame at `index`."""
        compressed_size, decompressed_size, *checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._read(self._starts[index], compressed_size), decompressed_size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {index} is damaged.") from error
        if checksum and checksum[0] != _checksum(content):
            raise ValueError(f"Frame {index} is damaged.")
        return content

    def _read(self, offset: int, length: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(length)
