"""Jobs that ingest compressed archives."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from chesslake.operators import records
from chesslake.plans import ingest, month_run, publish, storage
from chesslake.schemas import GAME_SCHEMA
from chesslake.sources.archives import land_archives
from chesslake.sources.datasets import (
    MONTH_KEYS,
    PGN_ARCHIVES,
    SILVER_GAMES,
    STORE_DOCUMENTS,
)
from chesslake.sources.lake import Lake


def _create_lake_with_archives(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.in_scratch(spark)
    land_archives(PGN_ARCHIVES.read(spark, data_dir), lake.raw_folder)
    return lake


def month_run_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze, silver and gold stages for all archived months and return their reports."""
    lake = _create_lake_with_archives(spark, data_dir)
    month_run.run_months(lake, lake.raw_months())
    return lake.month_reports.read()


def month_run_quiz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quiz pipeline for all archived months and return document counts with key ranges."""
    lake = _create_lake_with_archives(spark, data_dir)
    lake.keys.overwrite(MONTH_KEYS.read(spark, data_dir))
    publish.import_store(lake, STORE_DOCUMENTS.read(spark, data_dir))
    month_run.run_quiz_months(lake, lake.raw_months())
    return publish.summarize_store(lake)


def decompress_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress the archives to text files and return each file's status, size and checksum."""
    lake = _create_lake_with_archives(spark, data_dir)
    ingest.decompress_to_bronze(lake, lake.raw_months())
    return ingest.audit_bronze(lake).select(
        "archive_id", "file_month", "status", "text_bytes", "text_sha256", "game_starts"
    )


def scan_compressed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read games directly from the archives, with their archive ID and record number."""
    lake = _create_lake_with_archives(spark, data_dir)
    parsed = records.parse_blocks(ingest.read_archive_blocks(lake, lake.raw_months()))
    return records.filter_complete_games(parsed).select(
        "archive_id", "record_no", *GAME_SCHEMA.names
    )


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archives without loading them and return each rejection with its reason."""
    lake = _create_lake_with_archives(spark, data_dir)
    ingest.validate_archives(lake, lake.raw_months())
    return ingest.summarize_quarantine(lake)


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archived months missing from the lake and return a load summary per month."""
    lake = _create_lake_with_archives(spark, data_dir)
    lake.silver.overwrite(SILVER_GAMES.read(spark, data_dir))
    ingest.backfill(lake)
    return ingest.summarize_load(lake)


def free_replaced_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every month twice, vacuum the superseded versions and report storage usage."""
    lake = _create_lake_with_archives(spark, data_dir)
    for _ in range(2):
        month_run.run_months(lake, lake.raw_months())
    return storage.vacuum_and_measure(lake, timedelta(0))
