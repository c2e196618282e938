"""Jobs and reports on PGN text split into chunks at arbitrary offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chesslake.analytics import quality, sessions
from chesslake.functions.dates import started_at
from chesslake.functions.pgn import extra_tags
from chesslake.months import collect_distinct_months
from chesslake.operators import offsets, records
from chesslake.operators.stitching import stitch_fragments
from chesslake.operators.tuning import ensure_parallelism
from chesslake.plans import export, ingest, lookup
from chesslake.schemas import CURATED_GAME_SCHEMA, GAME_SCHEMA
from chesslake.sources.chunks import as_fragments, chunk_file_name, land_chunks
from chesslake.sources.datasets import GAME_REQUESTS, PGN_CHUNKS, SILVER_GAMES
from chesslake.sources.lake import Lake


def _create_lake_with_chunks(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.in_scratch(spark)
    land_chunks(PGN_CHUNKS.read(spark, data_dir), lake.chunk_folder)
    return lake


def _read_stitched_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    fragments = as_fragments(PGN_CHUNKS.read(spark, data_dir))
    return stitch_fragments(ensure_parallelism(fragments), edges=fragments)


def _read_complete_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.filter_complete_games(
        records.parse_blocks(_read_stitched_blocks(spark, data_dir))
    )


def parse_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load chunk files into silver and return the games, including those that span chunks."""
    lake = _create_lake_with_chunks(spark, data_dir)
    months = lake.chunk_months()
    ingest.parse_to_silver(lake, ingest.read_chunk_blocks(lake, months), months)
    return lake.silver.read().select(GAME_SCHEMA.names)


def curate_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed, annotated quiz games from chunk files into silver and return them."""
    lake = _create_lake_with_chunks(spark, data_dir)
    months = lake.chunk_months()
    ingest.curate_to_silver(lake, ingest.read_chunk_blocks(lake, months), months)
    return lake.curated.read().select(CURATED_GAME_SCHEMA.names)


def _load_months_twice(lake: Lake, data_dir: str) -> None:
    lake.silver.overwrite(SILVER_GAMES.read(lake.spark, data_dir))
    months = lake.chunk_months()
    for _ in range(2):
        ingest.parse_to_silver(lake, ingest.read_chunk_blocks(lake, months), months)


def rerun_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chunk files twice into an existing lake and return game counts per date.

    Each load fully overwrites its month partitions and leaves other months unchanged.
    """
    lake = _create_lake_with_chunks(spark, data_dir)
    _load_months_twice(lake, data_dir)
    return quality.count_games_by_date(lake.silver.read()).drop("moves_bytes")


def plain_month_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload months, then read the plain Parquet copy of silver as an external consumer would."""
    lake = _create_lake_with_chunks(spark, data_dir)
    lake.plain_silver.refresh()
    _load_months_twice(lake, data_dir)
    games = (
        spark.read.schema(GAME_SCHEMA)
        .parquet(lake.plain_silver.root)
        .select(GAME_SCHEMA.names)
    )
    return games.withColumn("utc_date", F.nullif("utc_date", F.lit("")))


def lookup_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the chunk files and use the index to fetch the PGN text of each requested game."""
    lake = _create_lake_with_chunks(spark, data_dir)
    lookup.index_chunks(lake, lake.chunk_months())
    return lookup.resolve_game_requests(lake, GAME_REQUESTS.read(spark, data_dir))


def rechunk_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rechunk into evenly sized files at game boundaries and return their sizes and offsets."""
    months = collect_distinct_months(PGN_CHUNKS.read(spark, data_dir))
    return export.rechunk(
        Lake.in_scratch(spark), _read_stitched_blocks(spark, data_dir), months
    )


def bronze_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List chunk files with their sizes and offsets, flagging missing and out-of-order chunks."""
    return offsets.build_chunk_manifest(PGN_CHUNKS.read(spark, data_dir)).select(
        "chunk_id",
        "file_month",
        chunk_file_name().alias("file_name"),
        "text_bytes",
        "byte_offset",
        "missing_before",
        "overtook",
        "starts_with_game",
    )


def game_offset_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an offset index for looking up games by URL or record number without a full scan."""
    index_table = Lake.in_scratch(spark).offset_index
    index_table.overwrite(offsets.offset_index(_read_stitched_blocks(spark, data_dir)))
    return index_table.read()


def tag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each month's PGN tags to detect schema drift in the dumps."""
    return quality.profile_tags(
        records.parse_blocks(_read_stitched_blocks(spark, data_dir))
    )


def parse_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's start timestamp and any tags that are not in the silver schema."""
    started_at_col = started_at().alias("started_at")
    extra_tags_col = extra_tags("tag_text").alias("extra_tags")
    return _read_complete_games(spark, data_dir).select(
        "file_month", "site", started_at_col, extra_tags_col
    )


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's games using the start times in the raw PGN text."""
    return sessions.sessionize_games(_read_complete_games(spark, data_dir))
