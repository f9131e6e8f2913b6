"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes in a skippable frame.

Any Zstandard reader can decompress the file sequentially. The seek table allows random access to individual frames.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from thermotrail.llm.arrays import lengths_to_offsets

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_HAS_CHECKSUMS = 0x80


class BundleWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, frame_bytes: int, level: int = 3):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._output = bytearray()
        self._open_frame = bytearray()
        self._entries = []

    @property
    def compressed_bytes(self) -> int:
        """The total compressed size of the completed frames."""
        return len(self._output)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the decompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytearray:
        """Append the seek table and return the complete file contents."""
        if self._open_frame:
            self._close_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._output += (
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return self._output

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._open_frame)))
        self._output += frame
        self._open_frame = bytearray()


class BundleReader:
    """Reads individual frames from an open file using its seek table."""

    def __init__(self, file: pa.NativeFile):
        table_end = file.size() - _FOOTER_BYTES
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, table_end)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        n_fields = 3 if descriptor & _HAS_CHECKSUMS else 2
        table_bytes = 4 * n_fields * n_frames
        entries = np.frombuffer(
            file.read_at(table_bytes, table_end - table_bytes), "<u4"
        ).reshape(n_frames, n_fields)
        self._file = file
        self._offsets = lengths_to_offsets(entries[:, 0]).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame, verifying its checksum."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
