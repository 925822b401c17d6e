"""Reader and writer for seekable Zstandard: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read these files sequentially. The seek table allows random access to single frames.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from wardbook.llm.arrays import lengths_to_offsets

# Magic numbers for the seek table header and footer, as defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1

_TABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Buffers records into frames of about `frame_bytes`. A record never spans two frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int = 3) -> None:
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._entries), len(self._frame)
        self._frame += record
        return position

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            _TABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._file.write(compressed)
            self._entries.append(_ENTRY.pack(len(compressed), len(self._frame)))
            self._frame = bytearray()


class FrameReader:
    """Reads frames on demand from a file written by `FrameWriter`."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain seek table")
        entries = file.read_at(
            num_frames * _ENTRY.size, footer_offset - num_frames * _ENTRY.size
        )
        self._file = file
        self._starts = lengths_to_offsets(np.frombuffer(entries, "<u4")[::2]).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def read(self, frame_index: int) -> bytes:
        start, end = self._starts[frame_index : frame_index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
