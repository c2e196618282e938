"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import dataclasses
import random
from datetime import datetime, timedelta

import pytest

from chesslake.operators.sampling import SamplingConfig
from chesslake.plans import publish
from chesslake.queries import streams_sql
from chesslake.queries.silver import latest_versions
from chesslake.schemas import SESSION_SCHEMA
from chesslake.sources.archives import land_archives, read_archive_stream
from chesslake.sources.chunks import land_chunks, read_chunks, read_chunk_stream
from chesslake.sources.datasets import (
    GOLD_GAMES,
    PGN_ARCHIVES,
    PGN_CHUNKS,
    SILVER_GAMES,
    STORE_DOCUMENTS,
)
from chesslake.streaming import archives, chunks, games
from tests.helpers import assert_same_rows, create_df, read_rows, run_sql, values
from tests.invented import EPOCH, archive, game, make_gold_game, pgn

SMALL_BALANCE = SamplingConfig(min_games=2, cap=3)
TABLE_STREAMS = {
    "daily_results": (SILVER_GAMES, lambda lake: lake.daily_results.read()),
    "dedupe_games": (SILVER_GAMES, latest_versions),
    "balanced_sample": (SILVER_GAMES, games.current_sample),
    "publish_documents": (GOLD_GAMES, publish.read_store),
}


def crash_before_commit(stream) -> None:
    """Write the next micro-batch, then fail before the checkpoint commit to force a replay."""

    def process_then_fail(batch_df, batch):
        stream.process(batch_df, batch)
        raise InterruptedError("simulated stop")

    with pytest.raises(Exception, match="simulated stop"):
        dataclasses.replace(stream, process=process_then_fail).catch_up()


@pytest.fixture
def deliver(spark, lake):
    return lambda *rows: land_archives(
        create_df(spark, rows, PGN_ARCHIVES.schema), lake.raw_folder
    )


@pytest.fixture
def arriving(spark, lake):
    return read_archive_stream(spark, lake.raw_folder)


@pytest.mark.parametrize("name", TABLE_STREAMS)
def test_out_of_order_and_replayed_batches_match_batch_result(
    spark, lake, awkward_dir, name
):
    dataset, read_result = TABLE_STREAMS[name]
    publish.import_store(lake, STORE_DOCUMENTS.read(spark, awkward_dir))
    rows = read_rows(awkward_dir, dataset.name)
    random.Random(5).shuffle(rows)
    for batch_index in range(3):
        dataset.append(
            create_df(spark, rows[batch_index::3], dataset.schema), lake.root
        )
        stream = getattr(games, name)(lake, dataset.stream(spark, lake.root))
        if batch_index == 1:
            crash_before_commit(stream)
        stream.catch_up()
        assert not read_result(lake).isEmpty()
    reference_sql = getattr(streams_sql, f"STREAM_{name.upper()}")
    assert_same_rows(read_result(lake), run_sql(awkward_dir, reference_sql))


def test_late_arriving_older_run_does_not_overwrite_newer_document(spark, lake):
    for site, age_micros in (("newer", 0), ("older", 1)):
        row = make_gold_game(
            1, site=site, written_at=EPOCH - timedelta(microseconds=age_micros)
        )
        GOLD_GAMES.append(create_df(spark, [row], GOLD_GAMES.schema), lake.root)
        games.publish_documents(lake, GOLD_GAMES.stream(spark, lake.root)).catch_up()
    assert values(publish.read_store(lake), "site") == ["newer"]


def test_empty_archive_is_quarantined_exactly_once(lake, deliver, arriving):
    stream = archives.archives_to_silver(lake, arriving)
    deliver(archive(1, [], payload=b""))
    crash_before_commit(stream)
    deliver(archive(2, [], payload=b""))
    stream.catch_up()
    deliver(archive(3, [game(1)]))
    stream.catch_up()
    assert values(lake.damaged_archives.read(), "archive_id") == [1, 2]


def test_game_is_stitched_across_empty_chunk_in_separate_batch(spark, lake):
    text = pgn(game())
    stream = chunks.stitch_chunks(
        lake, read_chunks(read_chunk_stream(spark, lake.chunk_folder))
    )
    for batch in ({0: text[:100], 2: text[100:]}, {1: ""}):
        rows = [
            {"chunk_no": chunk_no, "pgn_text": part} for chunk_no, part in batch.items()
        ]
        chunks_df = create_df(spark, rows, PGN_CHUNKS.schema).fillna(
            {"file_month": "2024-03"}
        )
        land_chunks(chunks_df, lake.chunk_folder)
        stream.catch_up()
    chunks.finish_chunks(lake)
    assert values(lake.silver.read(), "site") == [game()["site"]]


def test_stream_fails_to_restart_when_checkpoint_is_missing(
    lake, deliver, arriving, monkeypatch
):
    stream = archives.archives_to_silver(lake, arriving)
    deliver(archive(1, [game(1)]))
    stream.catch_up()
    monkeypatch.setattr(
        lake, "stream_checkpoint", lambda name: f"{lake.root}/elsewhere"
    )
    with pytest.raises(FileNotFoundError, match="has taken its batches"):
        stream.catch_up()


def test_upsert_can_move_redelivered_game_to_another_month(lake, deliver, arriving):
    stream = archives.curate_upsert(lake, arriving)
    deliver(archive(5, [game(1), game(2), game(3)]), archive(6, [game(4)], "2024-01"))
    stream.catch_up()
    january_locations = lake.latest_curated.locations(["2024-01"])
    deliver(
        archive(4, [game(1)], "2024-04"),
        archive(7, [game(2), game(3, termination="Abandoned")], "2024-04"),
    )
    stream.catch_up()

    actual = (
        lake.latest_curated.read()
        .orderBy("site")
        .select("archive_id", "file_month")
        .collect()
    )
    assert actual == [(5, "2024-03"), (7, "2024-04"), (5, "2024-03"), (6, "2024-01")]
    assert lake.latest_curated.locations(["2024-01"]) == january_locations


def test_late_arriving_game_merges_two_sessions_across_months(lake, deliver, arriving):
    def make_game_at(utc_date, utc_time):
        return game(utc_date=utc_date, utc_time=utc_time, black="?")

    stream = archives.sessions(lake, arriving)
    deliver(
        archive(
            1,
            [
                make_game_at("2024.03.31", "23:40:00"),
                make_game_at("2024.04.01", "00:40:00"),
            ],
        )
    )
    stream.catch_up()
    assert lake.sessions.read().count() == 2
    deliver(archive(2, [make_game_at("2024.04.01", "00:10:00")]))
    crash_before_commit(stream)
    stream.catch_up()

    merged = ("ann", datetime(2024, 3, 31, 23, 40), datetime(2024, 4, 1, 0, 40), 3, 3)
    assert_same_rows(
        lake.sessions.read().select(SESSION_SCHEMA.names),
        [dict(zip(SESSION_SCHEMA.names, merged))],
    )
