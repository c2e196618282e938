"""Ingest raw archives and chunk files into silver games."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.months import validate_months
from chesslake.operators import records, stitching
from chesslake.operators.curation import QuizRules, curate
from chesslake.scratch import workspace
from chesslake.sources import archives, bronze, chunks
from chesslake.sources.lake import Lake

DAMAGED_ARCHIVE = "damaged_archive"


def _find_archives(lake: Lake, months: Sequence[str]) -> DataFrame:
    return archives.find_archives(lake.spark, lake.raw_folder, validate_months(months))


def decompress_to_bronze(lake: Lake, months: Sequence[str]) -> None:
    """Decompress valid raw archives to bronze and record every archive in the ledger."""
    with workspace(lake.spark):
        with lake.bronze.new_load(months) as output_dir:
            checked_archives = bronze.write_bronze(
                _find_archives(lake, months), output_dir
            )
            lake.damaged_archives.overwrite(checked_archives.damaged(), months)
        lake.archive_ledger.overwrite(checked_archives.ledger(), months)


def audit_bronze(lake: Lake, months: Sequence[str] | None = None) -> DataFrame:
    """Return the archive ledger with ``text_sha256`` populated for every valid archive.

    The checksum is only missing for archives split across several tasks; their text is re-read.
    """
    ledger = lake.archive_ledger.read(months)
    needs_checksum = (F.col("status") == archives.OK) & F.isnull("text_sha256")
    split_archives = ledger.filter(needs_checksum).drop("text_sha256")
    checksums = bronze.compute_checksums(
        split_archives.select("archive_id"), lake.bronze.locations(months)
    )
    return ledger.filter(~needs_checksum).unionByName(
        split_archives.join(checksums, "archive_id")
    )


def read_archive_blocks(lake: Lake, months: Sequence[str]) -> DataFrame:
    """Read text blocks directly from the raw archives, quarantining damaged archives."""
    checked_archives = archives.check_archive_integrity(_find_archives(lake, months))
    lake.damaged_archives.overwrite(checked_archives.damaged(), months)
    return checked_archives.text()


def bronze_text(lake: Lake, months: Sequence[str]) -> DataFrame:
    """Read the text written by :func:`decompress_to_bronze` as blocks."""
    return bronze.read_bronze(
        lake.spark, lake.bronze.locations(lake.bronze.require(months))
    )


def read_chunk_blocks(
    lake: Lake, months: Sequence[str], split_bytes: int = chunks.SPLIT_BYTES
) -> DataFrame:
    """Read text blocks from arbitrarily split chunk files, reassembling games that span chunks."""
    runs = chunks.group_into_runs(
        chunks.find_chunks(lake.spark, lake.chunk_folder, validate_months(months))
    )
    interior_blocks = chunks.read_interior_blocks(runs, split_bytes)
    edge_blocks = records.split_blocks_into_pieces(
        stitching.merge_chunk_edges(chunks.read_edges(runs))
    )
    return interior_blocks.union(edge_blocks.to(interior_blocks.schema))


def validate_archives(lake: Lake, months: Sequence[str]) -> None:
    """Quarantine everything that loading the months would reject, without loading any games."""
    with workspace(lake.spark):
        parsed = records.parse_and_flag_blocks(read_archive_blocks(lake, months))
        lake.rejected_records.overwrite(records.rejected_records(parsed), months)


def parse_to_silver(lake: Lake, text: DataFrame, months: Sequence[str]) -> None:
    """Overwrite the months in silver with games parsed from ``text`` blocks; quarantine rejects."""
    lake.silver.overwrite(records.parse_and_flag_blocks(text), months)


def curate_to_silver(
    lake: Lake, text: DataFrame, months: Sequence[str], rules: QuizRules = QuizRules()
) -> None:
    """Like :func:`parse_to_silver`, but keep and curate only the games eligible for the quiz."""
    lake.curated.overwrite(curate(records.parse_and_flag_blocks(text), rules), months)


def backfill(lake: Lake, months_per_batch: int = 12) -> list[str]:
    """Load the months that have archives but are not yet complete in silver, and return them.

    A month is complete once its silver output is published, even if it has no games. A restart
    therefore skips completed months and reprocesses interrupted ones.
    """
    completed_months = set(lake.silver.months())
    pending_months = [
        month for month in lake.raw_months() if month not in completed_months
    ]
    for start in range(0, len(pending_months), months_per_batch):
        months = pending_months[start : start + months_per_batch]
        decompress_to_bronze(lake, months)
        parse_to_silver(lake, bronze_text(lake, months), months)
    return pending_months


def summarize_load(lake: Lake) -> DataFrame:
    """Report monthly silver game counts and whether they were ``loaded`` from archives or ``kept``."""
    game_counts = (
        lake.silver.read().groupBy("file_month").agg(F.count("*").alias("games"))
    )
    status = F.col("status")
    archive_counts = (
        lake.archive_ledger.read()
        .groupBy("file_month")
        .agg(
            F.lit("loaded").alias("action"),
            F.count_if(status == archives.OK).alias("archives_read"),
            F.count_if(status == archives.DAMAGED).alias("archives_damaged"),
        )
    )
    return (
        game_counts.join(archive_counts, "file_month", "full")
        .fillna(
            {"action": "kept", "games": 0, "archives_read": 0, "archives_damaged": 0}
        )
        .select("file_month", "action", "games", "archives_read", "archives_damaged")
    )


def count_rejects(lake: Lake, months: Sequence[str] | None = None) -> DataFrame:
    """Count quarantined archives and records by month and reason."""
    damaged = lake.damaged_archives.read(months).select(
        "file_month", F.lit(DAMAGED_ARCHIVE)
    )
    rejects = (
        lake.rejected_records.read(months).select("file_month", "reason").union(damaged)
    )
    return rejects.groupBy("file_month", "reason").agg(
        F.count("*").alias("quarantined")
    )


def summarize_quarantine(lake: Lake) -> DataFrame:
    """Summarize quarantined data from archives; ``record_no`` 0 refers to the archive as a whole."""
    rejected = (
        lake.rejected_records.read()
        .filter(F.isnotnull("archive_id"))
        .groupBy("archive_id", "record_no", "reason", "site")
        .agg(F.sum("line_count").alias("line_count"))
    )
    damaged = lake.damaged_archives.read().selectExpr(
        "archive_id", "0L AS record_no", f"'{DAMAGED_ARCHIVE}' AS reason"
    )
    return rejected.unionByName(damaged, allowMissingColumns=True)
