"""Test that PGN text is preserved through splitting, stitching and write/read round trips."""

import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chesslake.operators import offsets, records, stitching
from chesslake.operators.stitching import stitch_fragments
from chesslake.plans import export, ingest, lookup
from chesslake.schemas import GAME_COLUMNS
from chesslake.sources import archives, blocks, bronze, chunks
from chesslake.sources.chunks import as_fragments, find_chunks, land_chunks, read_chunks
from chesslake.sources.datasets import PGN_ARCHIVES, PGN_CHUNKS, SILVER_GAMES
from chesslake.sources.pgn_text import read_pgn
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    list_visible_files,
    create_df,
    select_columns,
    read_rows,
    collect_rows,
    values,
)
from tests.invented import archive, compress, game, pgn

GAMES = [game(number, white="Ünal😀") for number in range(12)]
PGN_TEXT = "".join(map(pgn, GAMES))
CHUNKS_STRATEGY = st.lists(
    st.sampled_from([b"", b"\n", b"[Ev", b"ent ", b"\n[Event x", b"\r"])
)


def _parse_games(blocks_df):
    return records.filter_complete_games(records.parse_blocks(blocks_df)).select(
        *GAME_COLUMNS
    )


def _create_chunks_df(spark, text: str, chunk_size: int):
    rows = (
        {
            "file_month": "2024-03",
            "chunk_no": start // chunk_size,
            "pgn_text": text[start : start + chunk_size],
        }
        for start in range(0, len(text), chunk_size)
    )
    return create_df(spark, rows, PGN_CHUNKS.schema)


def _create_fragments_df(spark, text: str, chunk_size: int):
    return as_fragments(_create_chunks_df(spark, text, chunk_size))


@given(CHUNKS_STRATEGY, st.integers(1, 30))
def test_record_blocks_preserve_bytes_and_record_boundaries(byte_chunks, block_bytes):
    record_blocks = list(blocks.iter_record_blocks(byte_chunks, block_bytes))
    assert b"".join(record_blocks) == b"".join(byte_chunks)
    assert all(block.startswith(b"[Event ") for block in record_blocks[1:])
    expected_count = (
        len(brute_force.split_record_lines(b"".join(byte_chunks).decode())) - 1
    )
    assert sum(map(blocks.count_records, record_blocks)) == expected_count


@given(CHUNKS_STRATEGY, st.integers(1, 30))
def test_splitting_non_record_text_leaves_records_unchanged(byte_chunks, block_bytes):
    text_blocks = list(blocks.iter_text_blocks(byte_chunks, block_bytes))
    assert b"".join(text_blocks) == b"".join(byte_chunks)
    actual = [
        lines
        for block in text_blocks
        for lines in brute_force.split_record_lines(block.decode())[1:]
    ]
    assert actual == brute_force.split_record_lines(b"".join(byte_chunks).decode())[1:]


def test_text_without_delimiters_is_split_into_bounded_blocks():
    text_blocks = list(blocks.iter_text_blocks(["xé".encode() * 10] * 300, 20))
    assert (
        max(map(len, text_blocks)) < 100
        and "".join(map(bytes.decode, text_blocks)) == "xé" * 3000
    )


def _load_archive(lake, text: str):
    archives_df = create_df(
        lake.spark, [archive(1, [], payload=compress(text))], PGN_ARCHIVES.schema
    )
    archives.land_archives(archives_df, lake.raw_folder)
    ingest.decompress_to_bronze(lake, ["2024-03"])
    return ingest.bronze_text(lake, ["2024-03"])


def _write_chunks(lake, contents) -> None:
    month_dir = Path(lake.chunk_folder.removeprefix("file:")) / "2024-03"
    month_dir.mkdir(parents=True)
    for chunk_no, content in enumerate(contents):
        (month_dir / f"chunk_{chunk_no:04}.pgn").write_bytes(content)


def test_oversized_record_fails_job_and_reports_source_file(spark, lake, monkeypatch):
    text = pgn(game(moves="1. e4 " * 3000 + "1-0"))
    for module in (blocks, stitching):
        monkeypatch.setattr(module, "MAX_RECORD_BYTES", 5000)
    with pytest.raises(Exception, match=r"(?s)too large for a row.*games\.pgn\.zst"):
        _load_archive(lake, text)
    with pytest.raises(Exception, match="too large for a row in chunk 50 of 2024-03"):
        stitch_fragments(_create_fragments_df(spark, text, 100)).count()


def test_130_mib_game_is_not_split_or_truncated(lake):
    moves = f"1. e4 {{ {'x' * (130 << 20)} }} 1-0"
    text = pgn(game(1)) + pgn(game(2, moves=moves)) + pgn(game(3))
    _write_chunks(
        lake,
        (
            text[start : start + (50 << 20)].encode()
            for start in (0, 50 << 20, 100 << 20)
        ),
    )
    for blocks_df in (
        _load_archive(lake, text),
        ingest.read_chunk_blocks(lake, ["2024-03"]),
    ):
        sizes = values(
            _parse_games(blocks_df).selectExpr("octet_length(moves) AS size"), "size"
        )
        assert sizes == [len(game()["moves"])] * 2 + [len(moves)]
    stitched_df = stitch_fragments(
        read_chunks(find_chunks(lake.spark, lake.chunk_folder, ["2024-03"]))
    )
    assert sum(
        values(export.rechunk(lake, stitched_df, ["2024-03"]), "text_bytes")
    ) == len(text)


@pytest.mark.parametrize(
    ("size", "stretch"), [(1, 5), (1, 4000), (7, 1), (997, 3), (10**6, 3)]
)
def test_stitching_is_independent_of_chunk_boundaries(spark, size, stretch):
    stitched_df = stitch_fragments(
        _create_fragments_df(spark, PGN_TEXT, size), chunks_per_stretch=stretch
    )
    assert_same_rows(_parse_games(stitched_df), select_columns(GAMES, *GAME_COLUMNS))


def test_stitching_preserves_long_non_record_text(spark):
    stitched_df = stitch_fragments(
        _create_fragments_df(spark, "x" * 100_000 + "\n" + PGN_TEXT, 100),
        chunks_per_stretch=300,
    )
    sizes = values(stitched_df.selectExpr("length(content) AS size"), "size")
    assert sum(sizes) == 100_001 + len(PGN_TEXT.encode())
    assert_same_rows(_parse_games(stitched_df), select_columns(GAMES, *GAME_COLUMNS))


@pytest.mark.parametrize("split_bytes", [311, 100_003, 10**8])
def test_large_chunk_files_can_split_multibyte_characters(lake, split_bytes):
    content = PGN_TEXT.encode() * 250
    mid_char_offsets = [
        content.index("😀".encode(), start) + 2 for start in (0, 3_500_000, 3_800_000)
    ]
    boundaries = [
        0,
        mid_char_offsets[0],
        mid_char_offsets[0],
        *mid_char_offsets[1:],
        len(content),
    ]
    _write_chunks(
        lake, (content[start:end] for start, end in zip(boundaries, boundaries[1:]))
    )
    parsed_df = _parse_games(ingest.read_chunk_blocks(lake, ["2024-03"], split_bytes))
    assert_same_rows(parsed_df, select_columns(GAMES * 250, *GAME_COLUMNS))


def test_small_chunk_files_are_opened_about_once_each(lake, tmp_path, monkeypatch):
    content = PGN_TEXT.encode() * 40
    log_path = tmp_path / "opened"
    parts = [content[start : start + 150] for start in range(0, len(content), 150)]
    _write_chunks(
        lake, (chunk for part in parts for chunk in (part, b"")[: 1 + (part[0] == 32)])
    )

    def read_and_log(path, *byte_range, original_read=chunks.read_bytes):
        with open(log_path, "a") as log_file:
            log_file.write(".")
        return original_read(path, *byte_range)

    monkeypatch.setattr(chunks, "read_bytes", read_and_log)
    monkeypatch.setattr(chunks, "_EDGE_BYTES", 150)
    parsed_df = _parse_games(ingest.read_chunk_blocks(lake, ["2024-03"]))
    assert_same_rows(parsed_df, select_columns(GAMES * 40, *GAME_COLUMNS))
    assert len(parts) <= log_path.stat().st_size < 1.25 * len(parts)


def test_reading_chunks_materializes_only_file_groups(lake, stored_plans):
    content = PGN_TEXT.encode()
    _write_chunks(lake, [content[:5000], b"", content[5000:]])
    blocks_df = ingest.read_chunk_blocks(lake, ["2024-03"])
    assert len(stored_plans) == 1 and "FileScan" not in stored_plans[0]
    assert_same_rows(_parse_games(blocks_df), select_columns(GAMES, *GAME_COLUMNS))


def test_edge_case_chunks_sync_to_plain_parquet_copy_on_every_load(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(chunks, "_FILES_PER_RUN", 2)
    games = [
        game(1),
        game(1),
        game(2, utc_date=None),
        game(3, utc_date=""),
        game(4, white=None),
    ]
    # The non-record text and the truncated game are synthetic test data.
    content = ("stray\n" + "".join(map(pgn, games)) + pgn(game(5))[:-50]).encode()
    parts = [content[start : start + 900] for start in range(0, len(content), 900)]
    _write_chunks(lake, [b"", *parts[:3], b"", b"", *parts[3:]])
    Path(lake.chunk_folder.removeprefix("file:"), "2024-04").mkdir()
    months = lake.chunk_months()
    parquet_copy = lake.plain_silver
    parquet_copy.refresh()
    for _ in range(2):
        ingest.parse_to_silver(lake, ingest.read_chunk_blocks(lake, months), months)
        copied_df = spark.read.parquet(parquet_copy.root).select(*GAME_COLUMNS)
        assert_same_rows(copied_df, select_columns(games, *GAME_COLUMNS))
        assert spark.read.parquet(parquet_copy.location("2024-04")).isEmpty()
        assert values(lake.rejected_records.read(), "reason") == [
            "cut_short",
            "stray_text",
        ]


def test_handles_200_000_games_in_single_chunk(spark, lake):
    text = '[Event "e"]\n[Site "s"]\n[Result "*"]\n\n1. e4 *\n\n'
    stitched_df = stitch_fragments(_create_fragments_df(spark, text * 200_000, 10**9))
    index_df = offsets.offset_index(stitched_df)
    valid_offsets_df = index_df.filter(
        f"is_whole AND byte_offset = (record_no - 1) * {len(text)}"
    )
    assert valid_offsets_df.count() == 200_000
    assert (
        values(export.rechunk(lake, stitched_df, ["2024-03"]), "records")
        == [25_000] * 8
    )


@pytest.mark.parametrize("split_bytes", ["313", "1m"])
def test_readers_handle_malformed_event_lines_consistently(
    spark, lake, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    malformed = pgn(game(2)).replace('"Rated Blitz game"', "Rated Blitz game")
    text = malformed.removeprefix("[Event ") + pgn(game(1)) + malformed + pgn(game(3))
    paths = [tmp_path / name for name in ("one.pgn", "other.pgn")]
    for path in paths:
        path.write_text(text)
    expected = select_columns(
        [game(1), game(2, event_name=None), game(3)], *GAME_COLUMNS
    )
    plain_text_df = records.filter_complete_games(
        records.parse_records(read_pgn(spark, list(map(str, paths))))
    )
    assert_same_rows(plain_text_df.select(*GAME_COLUMNS), expected * 2)
    assert_same_rows(_parse_games(_load_archive(lake, text)), expected)


def test_game_with_null_event_round_trips_as_separate_record(spark, lake):
    rows = [game(1), game(2, event_name=None), game(3)]
    export.export_pgn(lake, create_df(spark, rows, SILVER_GAMES.schema).coalesce(1))
    expected = select_columns(
        [game(1), game(2, event_name="?"), game(3)], *GAME_COLUMNS
    )
    assert_same_rows(export.read_exported_games(lake).select(*GAME_COLUMNS), expected)


def test_unreadable_chunk_fails_load(spark, lake):
    land_chunks(_create_chunks_df(spark, PGN_TEXT, 5000), lake.chunk_folder)
    blocks_df = ingest.read_chunk_blocks(lake, ["2024-03"])
    list_visible_files(lake.chunk_folder)[2].unlink()
    with pytest.raises(Exception, match="chunk_0002"):
        ingest.parse_to_silver(lake, blocks_df, ["2024-03"])
    assert lake.silver.months() == []


def test_index_lookup_returns_original_text_of_every_game(spark, lake):
    texts = [pgn(row).replace("\n", "\r\n") for row in GAMES]
    land_chunks(
        _create_chunks_df(spark, "a note\n" + "".join(texts), 997), lake.chunk_folder
    )
    lookup.index_chunks(lake, ["2024-03"])
    matched_df = lookup.find_games(lake, "is_whole").select("record_no", "pgn_text")
    assert sorted(matched_df.collect()) == list(enumerate(texts, 1))
    assert values(
        lookup.find_games(lake, f"site = '{GAMES[7]['site']}'"), "pgn_text"
    ) == [texts[7]]


def test_valid_archives_round_trip_through_bronze_files(spark, lake, awkward_dir):
    archives.land_archives(PGN_ARCHIVES.read(spark, awkward_dir), lake.raw_folder)
    archives_df = archives.find_archives(spark, lake.raw_folder, lake.raw_months())
    with lake.bronze.new_load() as load_dir:
        bronze.write_bronze(archives_df, load_dir, file_bytes=200_000)

    archive_rows = read_rows(awkward_dir, "pgn_archives")
    bronze_files = list_visible_files(load_dir)
    assert all(
        path.suffix == ".pgn" and path.stat().st_size < 1_000_000
        for path in bronze_files
    )
    for archive_row in archive_rows:
        part_files = [
            path
            for path in bronze_files
            if path.name.startswith(f"id{archive_row['archive_id']}_")
        ]
        content = (
            b"".join(path.read_bytes() for path in part_files).decode()
            if part_files
            else None
        )
        assert content == brute_force.decompress_archive(archive_row["payload"])

    columns = ("archive_id", "record_no", "file_month", "site")
    parsed_df = records.parse_blocks(bronze.read_bronze(spark, lake.bronze.locations()))
    expected = [
        row for row in brute_force.parse_archives(archive_rows) if not row["reason"]
    ]
    assert_same_rows(
        records.filter_complete_games(parsed_df).select(*columns),
        select_columns(expected, *columns),
    )


def test_rechunk_preserves_record_order(spark, lake):
    text = "".join(pgn(game(number)) for number in range(300))
    stitched_df = stitch_fragments(
        _create_fragments_df(spark, "stray\r\n" + text, 5000).repartition(5)
    )
    manifest_rows = collect_rows(
        export.rechunk(lake, stitched_df, ["2024-03"]).orderBy("file_no")
    )
    file_contents = [
        path.read_text() for path in list_visible_files(*lake.rechunked.locations())
    ]
    assert "".join(file_contents) == text
    assert [len(content) for content in file_contents] == [
        row["text_bytes"] for row in manifest_rows
    ]
    assert len(file_contents) == 8 and all(
        content.startswith("[Event ") for content in file_contents
    )


@pytest.mark.parametrize("split_bytes", ["313", "1m"])
def test_reads_plain_and_compressed_files_at_any_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    (tmp_path / "plain.pgn").write_text("a note\n" + PGN_TEXT.rstrip())
    (tmp_path / "windows.pgn").write_bytes(PGN_TEXT.replace("\n", "\r\n").encode())
    (tmp_path / "packed.pgn.zst").write_bytes(compress(PGN_TEXT))
    (tmp_path / "empty.pgn").touch()
    parsed_df = records.parse_records(read_pgn(spark, [str(tmp_path)]))
    games_df = records.filter_complete_games(parsed_df).select(*GAME_COLUMNS)
    assert_same_rows(games_df, select_columns(GAMES * 3, *GAME_COLUMNS))
    assert values(
        records.rejected_records(records.flag_rejects(parsed_df)), "text"
    ) == ["a note\n"]


def test_export_writes_returned_records_and_counts_skipped_rows(spark, lake):
    rows = [*GAMES, game(site=None), game(game_result=None, file_month="2024-04")]
    random.Random(1).shuffle(rows)
    returned_records = values(
        export.export_pgn(lake, create_df(spark, rows, SILVER_GAMES.schema)), "pgn_text"
    )
    file_contents = [
        path.read_text() for path in list_visible_files(*lake.pgn_export.locations())
    ]
    written_records = [
        f"[Event {body}" for text in file_contents for body in text.split("[Event ")[1:]
    ]
    assert sorted(written_records) == returned_records
    assert sorted(lake.export_counts.read().collect()) == [
        ("2024-03", 12, 1),
        ("2024-04", 0, 1),
    ]
