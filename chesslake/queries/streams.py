"""Streaming jobs that run until they have processed all data in a snapshot.

Archives and chunks are replayed in batches in their original arrival order. The stream restarts
from its checkpoint for each batch, as it would under a scheduler.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chesslake.plans import publish, quiz
from chesslake.queries.publishing import create_lake_with_store
from chesslake.queries.silver import latest_versions
from chesslake.schemas import GAME_SCHEMA, SESSION_SCHEMA
from chesslake.sources.archives import land_archives, read_archive_stream
from chesslake.sources.chunks import land_chunks, read_chunks, read_chunk_stream
from chesslake.sources.datasets import (
    GOLD_GAMES,
    PGN_ARCHIVES,
    PGN_CHUNKS,
    SILVER_GAMES,
)
from chesslake.sources.lake import Lake
from chesslake.streaming import archives, chunks, games
from chesslake.streaming.replay import split_by_arrival_time
from chesslake.streaming.runner import Stream

ARCHIVE_BATCH_COUNT = 2
CHUNK_BATCH_COUNT = 3


def _run_archive_stream(
    spark: SparkSession,
    data_dir: str,
    build_stream: Callable[[Lake, DataFrame], Stream],
) -> Lake:
    lake = Lake.in_scratch(spark)
    stream = build_stream(lake, read_archive_stream(spark, lake.raw_folder))
    for batch in split_by_arrival_time(
        PGN_ARCHIVES.read(spark, data_dir), "fetched_at", ARCHIVE_BATCH_COUNT
    ):
        land_archives(batch, lake.raw_folder)
        stream.catch_up()
    return lake


def stream_archives_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each incoming archive into silver exactly once and return the silver table."""
    lake = _run_archive_stream(spark, data_dir, archives.archives_to_silver)
    return lake.silver.read().drop("fetched_at")


def stream_curate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert curated games so that redeliveries create no duplicates, and return the table."""
    lake = _run_archive_stream(spark, data_dir, archives.curate_upsert)
    return lake.latest_curated.read().drop("fetched_at")


def stream_quiz_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a month's sample and keys when it gets new data; return a summary per event."""
    return quiz.summarize_events(
        _run_archive_stream(spark, data_dir, archives.quiz_months)
    )


def stream_player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update player sessions as archives arrive and return the final sessions."""
    lake = _run_archive_stream(spark, data_dir, archives.sessions)
    return lake.sessions.read().select(SESSION_SCHEMA.names)


def stream_stitch_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming chunks, reassembling games that span chunks; return the silver table."""
    lake = Lake.in_scratch(spark)
    stream = chunks.stitch_chunks(
        lake, read_chunks(read_chunk_stream(spark, lake.chunk_folder))
    )
    for batch in split_by_arrival_time(
        PGN_CHUNKS.read(spark, data_dir), "landed_at", CHUNK_BATCH_COUNT
    ):
        land_chunks(batch, lake.chunk_folder)
        stream.catch_up()
    chunks.finish_chunks(lake)
    return lake.silver.read().select(GAME_SCHEMA.names)


def stream_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return daily game and result counts per speed, including late-arriving games."""
    lake = Lake.in_scratch(spark)
    games.daily_results(lake, SILVER_GAMES.stream(spark, data_dir)).catch_up()
    return lake.daily_results.read()


def stream_dedupe_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate games as corrections arrive and return the latest version of each."""
    lake = Lake.in_scratch(spark)
    games.dedupe_games(lake, SILVER_GAMES.stream(spark, data_dir)).catch_up()
    return latest_versions(lake)


def stream_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the exactly balanced sample as games arrive and return the final sample."""
    lake = Lake.in_scratch(spark)
    games.balanced_sample(lake, SILVER_GAMES.stream(spark, data_dir)).catch_up()
    return games.current_sample(lake)


def stream_publish_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert gold games into the document store as they are written and return its contents."""
    lake = create_lake_with_store(spark, data_dir)
    games.publish_documents(lake, GOLD_GAMES.stream(spark, data_dir)).catch_up()
    return publish.read_store(lake)
