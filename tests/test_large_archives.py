"""An archive split across several tasks yields the same text and validation result as one read."""

import hashlib
import itertools
import random

import pytest
import zstandard

from chesslake.operators import records
from chesslake.sources import archives, bronze
from chesslake.sources.datasets import PGN_ARCHIVES
from chesslake.sources.frames import split_frame_ranges, decompress_frames
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    list_visible_files,
    create_df,
    select_columns,
    values,
)
from tests.invented import archive, compress, game, pgn

PGN_BYTES = (
    "a note\n" + "".join(pgn(game(number, white="Ünal😀")) for number in range(60))
).encode()
SKIPPABLE_FRAME = b"\x50\x2a\x4d\x18\x02\x00\x00\x00hi"


def _compress_to_frames(text: bytes) -> list[bytes]:
    """Compress text into frames split at random, around record boundaries and mid-character."""
    rng = random.Random(2)
    boundaries = [text.index(b"\n[Event ", 7000 * number) for number in range(10)]
    offsets = [
        0,
        len(text),
        text.index("😀".encode()) + 2,
        *rng.sample(range(len(text)), 40),
    ]
    offsets += [boundary + shift for shift, boundary in enumerate(boundaries)]
    offsets += range(boundaries[3] - 2, boundaries[3] + 10)
    return [
        zstandard.ZstdCompressor(write_checksum=start % 2).compress(text[start:end])
        for start, end in itertools.pairwise(sorted(offsets))
    ]


@pytest.fixture(scope="module")
def delivered() -> list[dict]:
    frames = _compress_to_frames(PGN_BYTES)
    valid = [frames, [SKIPPABLE_FRAME + part for part in frames], [compress(PGN_BYTES)]]
    # Deliberately corrupt: a truncated file, non-zstd bytes, a broken frame and invalid UTF-8.
    corrupt = [
        [*frames[:-1], frames[-1][:-1]],
        [*frames[:30], b"<html>", *frames[30:]],
        [*frames[:30], frames[30][:-2], *frames[31:]],
        [*frames[:30], compress(b"\xff"), *frames[30:]],
    ]
    return [
        archive(archive_id, [], payload=b"".join(parts))
        for archive_id, parts in enumerate(valid + corrupt)
    ]


def test_finds_frame_boundaries_without_decompressing(tmp_path):
    incompressible = random.Random(1).randbytes(300_000)
    uniform = b"x" * 300_000
    frames = [
        compress(incompressible),
        SKIPPABLE_FRAME,
        compress(uniform),
        *_compress_to_frames(PGN_BYTES),
    ]
    path = tmp_path / "frames.zst"
    length = path.write_bytes(b"".join(frames))
    offsets = itertools.accumulate(map(len, frames), initial=0)
    assert list(split_frame_ranges(str(path), length, 1)) == list(
        itertools.pairwise(offsets)
    )
    byte_ranges = split_frame_ranges(str(path), length, 1000)
    content = b"".join(
        chunk
        for byte_range in byte_ranges
        for chunk in decompress_frames(str(path), *byte_range)
    )
    assert content == incompressible + uniform + PGN_BYTES


@pytest.mark.parametrize("segment_bytes", [1, 300, 5000])
def test_segments_reassemble_into_original_archive(
    spark, lake, delivered, segment_bytes
):
    archives.land_archives(
        create_df(spark, delivered, PGN_ARCHIVES.schema), lake.raw_folder
    )
    raw_archives = archives.find_archives(spark, lake.raw_folder, lake.raw_months())
    with lake.bronze.new_load() as folder:
        result = bronze.write_bronze(raw_archives, folder, segment_bytes=segment_bytes)
    assert result.segments.filter("archive_id = 0").count() > 2
    assert values(result.damaged(), "archive_id") == [3, 4, 5, 6]
    assert values(result.ledger(), "text_bytes") == [len(PGN_BYTES)] * 3 + [None] * 4
    assert values(result.ledger(), "game_starts") == [60] * 3 + [None] * 4

    assert sum(path.stat().st_size for path in list_visible_files(folder)) == 3 * len(
        PGN_BYTES
    )
    checksums = values(
        bronze.compute_checksums(raw_archives, lake.bronze.locations()), "text_sha256"
    )
    assert checksums == [hashlib.sha256(PGN_BYTES).hexdigest()] * 3

    columns = ("archive_id", "record_no", "site", "reason")
    expected = select_columns(brute_force.parse_archives(delivered[:3]), *columns)
    for text_df in (result.text(), bronze.read_bronze(spark, lake.bronze.locations())):
        assert_same_rows(records.parse_blocks(text_df).select(*columns), expected)
