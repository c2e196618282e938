"""Read Zstandard files (RFC 8878) on executors.

A Zstandard file is a sequence of frames. Each frame must be decompressed from its start but is
independent of the others, so a multi-frame file can be split across tasks.
"""

import io
import sys
from collections.abc import Iterator

import zstandard

from chesslake.sources.files import MIB, open_file, read_bytes

# Each decompress call returns the full output for its input, so keep inputs small to limit memory.
_READ_CHUNK_BYTES = 16 * 1024
# Maximum window size used by Zstandard's long-distance mode.
_MAX_WINDOW_BYTES = 1 << 31

# Zstandard format constants.
_SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
_CHECKSUM_FLAG = 0b100
_RUN_LENGTH_BLOCK = 1


def decompress_frames(
    path: str, start: int = 0, end: int = sys.maxsize
) -> Iterator[bytes]:
    """Decompress the frames in a byte range, raising ``ZstdError`` on invalid or truncated data."""
    decompressor = zstandard.ZstdDecompressor(max_window_size=_MAX_WINDOW_BYTES)
    frame_decoder = decompressor.decompressobj()
    for data in read_bytes(path, MIB, start, end):
        for offset in range(0, len(data), _READ_CHUNK_BYTES):
            compressed = data[offset : offset + _READ_CHUNK_BYTES]
            while compressed:
                if frame_decoder.eof:
                    frame_decoder = decompressor.decompressobj()
                yield frame_decoder.decompress(compressed)
                compressed = frame_decoder.unused_data
    if not frame_decoder.eof:
        raise zstandard.ZstdError("the file does not end with a complete frame")


def _skip_frame(file: io.BufferedReader) -> bool:
    """Seek past a frame using the sizes in its headers. Return ``False`` if there is no frame."""
    header = file.read(8)
    magic = int.from_bytes(header[:4], "little") if len(header) == 8 else 0
    if magic in _SKIPPABLE_MAGIC:
        file.seek(int.from_bytes(header[4:], "little"), io.SEEK_CUR)
        return True
    if magic != zstandard.MAGIC_NUMBER:
        return False
    file.seek(zstandard.frame_header_size(header) - len(header), io.SEEK_CUR)
    while block_header := file.read(3):
        bits = int.from_bytes(block_header, "little")
        is_last = bits & 1
        block_type = (bits >> 1) & 3
        block_size = bits >> 3
        file.seek(1 if block_type == _RUN_LENGTH_BLOCK else block_size, io.SEEK_CUR)
        if is_last:
            file.seek(4 if header[4] & _CHECKSUM_FLAG else 0, io.SEEK_CUR)
            return True
    return False


def split_frame_ranges(
    path: str, length: int, min_range_bytes: int
) -> Iterator[tuple[int, int]]:
    """Split a file into frame-aligned ranges of at least ``min_range_bytes`` without decompressing.

    The last range covers all remaining bytes, even if they are not a valid frame.
    """
    start = 0
    if length > min_range_bytes:
        with io.BufferedReader(open_file(path), 4 * MIB) as file:
            while _skip_frame(file) and (end := file.tell()) < length:
                if end - start >= min_range_bytes:
                    yield start, end
                    start = end
    yield start, length
