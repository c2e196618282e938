"""Split a PGN byte stream into record-aligned blocks, each small enough to fit in a row."""

import itertools
import re
from collections.abc import Iterable, Iterator

from chesslake.functions.pgn import (
    MAX_RECORD_BYTES,
    RECORD_BOUNDARY,
    RECORD_START,
    RECORD_TOO_LARGE_MESSAGE,
)
from chesslake.sources.files import RowDict

# Small enough for a block to fit in the CPU cache.
BLOCK_BYTES = 64 * 1024

BOUNDARY = RECORD_BOUNDARY.encode()
_START = RECORD_START.encode()
# Safe split point in the text before the first record: after the last line feed or, once the line
# is long enough to rule out a record start, before a character that cannot start a record either.
_STRAY_CUT = re.compile(
    rb".*\n|(?:\r*+.){%d}.*(?=[^\[\r\x80-\xbf])" % len(_START), re.DOTALL
)


def _find_next_split_offset(buffer: bytearray, start: int) -> int:
    """Return the offset of the first record after ``start``, or 0 if more input is needed."""
    split_offset = buffer.find(BOUNDARY, start) + 1
    if not split_offset and len(buffer) > MAX_RECORD_BYTES:
        raise ValueError(RECORD_TOO_LARGE_MESSAGE)
    return split_offset


def iter_text_blocks(
    text: Iterable[bytes], block_bytes: int = BLOCK_BYTES
) -> Iterator[bytes]:
    """Like :func:`iter_record_blocks`, but for text that does not start mid-record.

    Any text before the first record may be arbitrarily long, and is also split into blocks.
    """
    buffer, text = b"", iter(text)
    for data in text:
        buffer += data
        if count_records(buffer):
            break
        if len(buffer) >= block_bytes and (split_match := _STRAY_CUT.match(buffer)):
            yield buffer[: split_match.end()]
            buffer = buffer[split_match.end() :]
    yield from iter_record_blocks(itertools.chain([buffer], text), block_bytes)


def iter_record_blocks(
    text: Iterable[bytes], block_bytes: int = BLOCK_BYTES
) -> Iterator[bytes]:
    """Yield the input as one or more blocks; all but the first start at a record boundary."""
    buffer, search_start = bytearray(), 0
    for data in text:
        buffer += data
        while split_offset := _find_next_split_offset(
            buffer, max(block_bytes - 1, search_start)
        ):
            yield bytes(memoryview(buffer)[:split_offset])
            del buffer[:split_offset]
            search_start = 0
        search_start = len(buffer) - len(BOUNDARY)
    yield bytes(buffer)


def read_until_next_record(text: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the bytes up to and including the first line feed that precedes a record."""
    buffer = b""
    for data in text:
        buffer += data
        if split_offset := buffer.find(BOUNDARY) + 1:
            yield buffer[:split_offset]
            return
        yield buffer[: -len(BOUNDARY)]
        buffer = buffer[-len(BOUNDARY) :]
    yield buffer


def count_record_starts(block: bytes) -> int:
    """Count the lines in a block that begin with the exact bytes of the record start marker."""
    return block.startswith(_START) + block.count(BOUNDARY)


def count_records(block: bytes) -> int:
    """Count the records in a block, ignoring carriage returns as the parser does."""
    return count_record_starts(_strip_carriage_returns(block))


def _strip_carriage_returns(block: bytes) -> bytes:
    return block.replace(b"\r", b"") if b"\r" in block else block


def block_pieces(block: bytes) -> list[bytes]:
    """Split a block at record boundaries without decoding it.

    Mirrors :func:`chesslake.operators.records.split_blocks_into_pieces`.
    """
    return (b"\n" + _strip_carriage_returns(block)).split(BOUNDARY)


def iter_numbered_pieces(
    text: Iterable[bytes], records_before: int
) -> Iterator[RowDict]:
    """Yield each block's ``pieces`` with ``records_before``, the count of preceding records."""
    for pieces in map(block_pieces, iter_text_blocks(text)):
        yield {"records_before": records_before, "pieces": pieces}
        records_before += len(pieces) - 1
