"""Read and write Zstandard's seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard decoder can read the file sequentially.
"""

import hashlib
import struct
import uuid
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from chequered.llm import arrays

# Magic numbers for the skippable frame that holds the seek table, and for the table's footer.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_HEADER_BYTES, _FOOTER_BYTES = map(struct.calcsize, (_HEADER, _FOOTER))
_CHECKSUM_FLAG = 0x80


class RecordLocation(NamedTuple):
    """A record's frame index, and its byte offset and length within the decompressed frame."""

    frame: int
    offset: int
    length: int


class BundleWriter:
    """Streams records into one file, flushing a frame once it holds at least `frame_bytes`.

    Data goes to a hidden temporary file that is renamed to its content hash on completion. A failed
    task therefore publishes no bundle, and retrying on the same rows is idempotent.
    """

    def __init__(self, folder: str, frame_bytes: int, level: int):
        import zstandard

        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._files, self._folder = _resolve_filesystem(folder)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.draft"
        self._stream = self._files.open_output_stream(self._draft, compression=None)
        self._frame_bytes = frame_bytes
        self._frame = bytearray()
        self._entries: list[bytes] = []
        self._digest = hashlib.sha256()

    @property
    def size(self) -> int:
        """The number of bytes written so far."""
        return self._stream.tell()

    def add(self, record: bytes) -> RecordLocation:
        location = RecordLocation(len(self._entries), len(self._frame), len(record))
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self, suffix: str) -> str:
        """Append the seek table, publish the file and return its name."""
        if self._frame:
            self._end_frame()
        table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _FOOTER_MAGIC
        )
        self._stream.write(struct.pack(_HEADER, _TABLE_MAGIC, len(table)) + table)
        self._stream.close()
        name = self._digest.hexdigest()[:32] + suffix
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._stream.write(compressed)
        self._digest.update(compressed)
        self._entries.append(struct.pack(_ENTRY, len(compressed), len(self._frame)))
        self._frame.clear()


class BundleReader:
    """Reads records by `RecordLocation`, fetching only the seek table and the requested frames."""

    def __init__(self, uri: str):
        import zstandard

        self._decompressor = zstandard.ZstdDecompressor()
        filesystem, path = _resolve_filesystem(uri)
        self._uri = uri
        self._file = filesystem.open_input_file(path)
        self._bounds = self._frame_bounds()
        self._number, self._frame = None, b""

    def read(self, location: RecordLocation) -> bytes:
        if location.frame != self._number:
            start, end = self._bounds[location.frame : location.frame + 2]
            self._frame = self._decompressor.decompress(
                self._file.read_at(end - start, start)
            )
            self._number = location.frame
        return self._frame[location.offset : location.offset + location.length]

    def close(self) -> None:
        self._file.close()

    def _frame_bounds(self) -> list[int]:
        n_frames, flags, magic = struct.unpack(_FOOTER, self._tail(_FOOTER_BYTES))
        if magic != _FOOTER_MAGIC:
            raise ValueError(f"{self._uri} does not end in a seek table")
        n_fields = 3 if flags & _CHECKSUM_FLAG else 2
        table = self._tail(_HEADER_BYTES + 4 * n_fields * n_frames + _FOOTER_BYTES)
        sizes = np.frombuffer(table, "<u4", n_fields * n_frames, _HEADER_BYTES)[
            ::n_fields
        ]
        offsets = arrays.sizes_to_offsets(sizes).tolist()
        if offsets[-1] + len(table) != self._file.size():
            raise ValueError(f"the seek table of {self._uri} does not fit its frames")
        return offsets

    def _tail(self, size: int) -> bytes:
        if size > self._file.size():
            raise ValueError(f"{self._uri} is too short for its seek table")
        return self._file.read_at(size, self._file.size() - size)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
