"""Read and write record bundles in Zstandard's seekable format.

Records are grouped into independent frames. These are followed by a skippable frame that maps each record id to its
frame, offset and length, and then by the standard seek table of frame sizes. Any Zstandard decoder reads a bundle as
the concatenation of its records; a reader that uses the tables decompresses only one frame per record.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import zstandard

# Magic numbers defined by the seekable format, plus our own skippable-frame magic for the record map.
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
RECORD_MAP_MAGIC = 0x184D2A50

_SKIPPABLE_HEADER = struct.Struct("<II")  # magic, size
_SEEK_ENTRY = struct.Struct("<II")  # compressed size, decompressed size
_FOOTER = struct.Struct("<IBI")  # frame count, flags, magic


class RecordLocation(NamedTuple):
    frame: int
    offset: int
    length: int


class BundleWriter:
    """Builds one bundle in memory. A frame is closed once it reaches ``frame_bytes``; records never span frames."""

    def __init__(self, frame_bytes: int, level: int = 3):
        self.places: list[tuple[str, RecordLocation]] = []
        self.record_bytes = 0
        self._frame_bytes = frame_bytes
        self._compress = zstandard.ZstdCompressor(
            level=level, write_checksum=True
        ).compress
        self._frames: list[tuple[bytes, int]] = []
        self._open = bytearray()

    def add(self, record_id: str, record: bytes) -> None:
        self.places.append(
            (record_id, RecordLocation(len(self._frames), len(self._open), len(record)))
        )
        self.record_bytes += len(record)
        self._open += record
        if len(self._open) >= self._frame_bytes:
            self._close_frame()

    def finish(self) -> bytes:
        self._close_frame()
        frames = [
            *self._frames,
            (
                _encode_skippable_frame(
                    RECORD_MAP_MAGIC, self._compress(json.dumps(self.places).encode())
                ),
                0,
            ),
        ]
        entries = b"".join(_SEEK_ENTRY.pack(len(frame), size) for frame, size in frames)
        seek_table = _encode_skippable_frame(
            SEEK_TABLE_MAGIC, entries + _FOOTER.pack(len(frames), 0, SEEKABLE_MAGIC)
        )
        return b"".join([*(frame for frame, _ in frames), seek_table])

    def _close_frame(self) -> None:
        if self._open:
            self._frames.append((self._compress(self._open), len(self._open)))
            self._open = bytearray()


def _encode_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


class Bundle:
    """Reads an open bundle using its seek table."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        num_frames, flags, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, footer_offset))
            if footer_offset >= 0
            else (0, 0, 0)
        )
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("not a seekable bundle")
        entries = file.read_at(
            num_frames * _SEEK_ENTRY.size, footer_offset - num_frames * _SEEK_ENTRY.size
        )
        self._file = file
        self._starts = [
            0,
            *accumulate(size for size, _ in _SEEK_ENTRY.iter_unpack(entries)),
        ]
        self._map_frame = num_frames - 1
        self._last_read = -1, b""

    def frames(self) -> Iterator[bytes]:
        """Iterate over the decompressed record frames in order."""
        return map(self._content, range(self._map_frame))

    def read(self, location: RecordLocation) -> bytes:
        return self._content(location.frame)[
            location.offset : location.offset + location.length
        ]

    @cached_property
    def places(self) -> dict[str, RecordLocation]:
        """Mapping from record id to location, loaded from the bundle's record map."""
        compressed = self._stored(self._map_frame)[_SKIPPABLE_HEADER.size :]
        return {
            record_id: RecordLocation(*location)
            for record_id, location in json.loads(zstandard.decompress(compressed))
        }

    def _content(self, frame: int) -> bytes:
        if self._last_read[0] != frame:
            self._last_read = frame, zstandard.decompress(self._stored(frame))
        return self._last_read[1]

    def _stored(self, frame: int) -> bytes:
        return self._file.read_at(
            self._starts[frame + 1] - self._starts[frame], self._starts[frame]
        )
