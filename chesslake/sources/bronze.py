"""The bronze layer: the unmodified text of each valid archive, in size-limited ``.pgn`` files.

Files are split at record boundaries, so each can be parsed independently. Concatenating an
archive's files in name order reproduces its content byte for byte.
"""

import hashlib
import itertools
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chesslake.functions.text import regexp_extract_or_null
from chesslake.schemas import LONG, STRING, build_schema
from chesslake.sources.archives import (
    BLOCK_SCHEMA,
    SEGMENT_BYTES,
    ArchiveValidationResult,
    check_archive_integrity,
    with_archive_metadata,
    identity_prefix,
)
from chesslake.sources.blocks import count_records, iter_numbered_pieces
from chesslake.sources.files import (
    MIB,
    RowDict,
    for_each_file,
    list_files,
    map_files,
    move_file,
    new_file,
    read_bytes,
)
from chesslake.sources.folders import passing_folder

SUFFIX = ".pgn"
FILE_BYTES = 64 * MIB


def _stage_parts(
    blocks: Iterator[bytes], staging: str, file_bytes: int
) -> list[RowDict]:
    parts = []
    for first_block in blocks:
        parts.append(part := {"path": f"{staging}/{uuid.uuid4().hex}", "records": 0})
        with new_file(part["path"]) as file:
            for block in itertools.chain([first_block], blocks):
                file.write(block)
                part["records"] += count_records(block)
                if file.tell() >= file_bytes:
                    break
    return parts


def _commit_parts(segment: RowDict) -> None:
    records_before = segment["records_before"]
    for part_no, part in enumerate(segment["parts"]):
        part_name = f"part{segment['start']:015d}-{part_no:07d}_after{records_before}"
        move_file(part["path"], f"{segment['stem']}{part_name}{SUFFIX}")
        records_before += part["records"]


def write_bronze(
    archives: DataFrame,
    folder: str,
    file_bytes: int = FILE_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
) -> ArchiveValidationResult:
    """Decompress archives listed with their metadata into ``folder``, one subfolder per month.

    Each archive is decompressed once and validated while its text is staged; only the files of
    valid archives are then committed. A file is closed at the end of its segment, or after the
    first block that brings it to ``file_bytes``. The file name encodes the archive, the position
    within it and the number of the archive's records in earlier files.
    """
    month_folder = F.concat(F.lit(f"{folder}/file_month="), "file_month")
    stem = F.concat_ws("/", month_folder, identity_prefix())
    with passing_folder(archives.sparkSession, folder, "_unchecked") as staging:
        stage_parts = partial(_stage_parts, staging=staging, file_bytes=file_bytes)
        validation = check_archive_integrity(archives, segment_bytes, stage_parts)
        for_each_file(
            validation.sound_segments().withColumn("stem", stem), _commit_parts
        )
    return validation


def _read_blocks(part: RowDict) -> Iterator[RowDict]:
    return iter_numbered_pieces(read_bytes(part["path"]), part["records_before"])


def read_bronze(spark: SparkSession, month_folders: Iterable[str]) -> DataFrame:
    """Read bronze text as record-aligned blocks, each with its record offset in its archive."""
    parts = with_archive_metadata(list_files(spark, month_folders, SUFFIX)).withColumn(
        "records_before",
        regexp_extract_or_null("path", r"_after([0-9]+)\.pgn\z").cast("long"),
    )
    return map_files(parts, _read_blocks, BLOCK_SCHEMA)


def _hash_archive_text(archive: RowDict) -> Iterator[RowDict]:
    digest = hashlib.sha256()
    for data in itertools.chain.from_iterable(map(read_bytes, archive["paths"])):
        digest.update(data)
    yield {"text_sha256": digest.hexdigest()}


def compute_checksums(
    archive_ids: DataFrame, month_folders: Iterable[str]
) -> DataFrame:
    """Compute the SHA-256 of the bronze text for each ``archive_id`` in ``archive_ids``.

    SHA-256 cannot be parallelized, so a single task reads all of an archive's files. Monthly
    pipeline runs do not block on this step.
    """
    spark = archive_ids.sparkSession
    archives = (
        with_archive_metadata(list_files(spark, month_folders, SUFFIX))
        .join(archive_ids, "archive_id", "left_semi")
        .repartition(spark.sparkContext.defaultParallelism, "archive_id")
        .groupBy("archive_id")
        .agg(F.sort_array(F.collect_list("path")).alias("paths"))
    )
    return map_files(
        archives, _hash_archive_text, build_schema(archive_id=LONG, text_sha256=STRING)
    )
