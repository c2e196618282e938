"""The raw layer: PGN text in Zstandard-compressed ``.pgn.zst`` files.

An archive's month comes from its folder name, falling back to its file name. An archive is valid
if it consists of complete frames that decompress to valid UTF-8. Any other archive is rejected
entirely, even if its beginning is readable, so that a truncated download is not mistaken for a
low-volume month.

A single archive may hold a whole month, so large archives are split at frame boundaries into
*segments* that are validated and read in parallel. A record belongs to the segment in which it
starts.
"""

import codecs
import collections
import hashlib
import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chesslake.functions.text import regexp_extract_or_null
from chesslake.schemas import (
    ARCHIVE_SCHEMA,
    TIMESTAMP,
    LONG,
    BINARY_ARRAY,
    STRING,
    build_schema,
)
from chesslake.scratch import materialize
from chesslake.sources.blocks import (
    read_until_next_record,
    count_record_starts,
    count_records,
    iter_numbered_pieces,
    iter_text_blocks,
)
from chesslake.sources.files import (
    MIB,
    RowDict,
    list_files,
    map_files,
    task_count,
    watch_files,
    write_files,
)
from chesslake.sources.folders import month_locations, extract_month_from_path
from chesslake.sources.frames import split_frame_ranges, decompress_frames

SUFFIX = ".pgn.zst"
OK, DAMAGED = "ok", "damaged"

# Minimum compressed size of a segment; increased if an archive would exceed MAX_SEGMENTS.
SEGMENT_BYTES = 4 * MIB
MAX_SEGMENTS = 4096
_COMPRESSED_BYTES_PER_TASK = 16 * MIB

BLOCK_SCHEMA = build_schema(
    archive_id=LONG,
    file_month=STRING,
    fetched_at=TIMESTAMP,
    records_before=LONG,
    pieces=BINARY_ARRAY,
)
_SEGMENT_SCHEMA = build_schema(ARCHIVE_SCHEMA, length=LONG, start=LONG, end=LONG)
_VALIDATED_SEGMENT_SCHEMA = build_schema(
    _SEGMENT_SCHEMA,
    text_bytes=LONG,
    game_starts=LONG,
    records=LONG,
    text_sha256=STRING,
    parts=ArrayType(build_schema(path=STRING, records=LONG)),
)

# Consumes a segment's blocks and returns the ``path`` and ``records`` of each file it writes.
BlockWriter = Callable[[Iterator[bytes]], list[RowDict]]

_IDENTITY_PATTERN = r"/id(-?[0-9]+)_at(-?[0-9]+)_[^/]*\z"


def _split_into_segments(archive: RowDict, segment_bytes: int) -> Iterator[RowDict]:
    min_segment_bytes = max(segment_bytes, archive["length"] // MAX_SEGMENTS + 1)
    for start, end in split_frame_ranges(
        archive["path"], archive["length"], min_segment_bytes
    ):
        yield {"start": start, "end": end}


def read_segment_text(segment: RowDict) -> Iterator[bytes]:
    """Yield a segment's text, reading into subsequent frames up to the next record boundary."""
    path = segment["path"]
    start = segment["start"]
    end = segment["end"]
    skip_bytes = (
        sum(map(len, read_until_next_record(decompress_frames(path, start))))
        if start
        else 0
    )
    trailing_text = (
        read_until_next_record(decompress_frames(path, end))
        if end < segment["length"]
        else ()
    )
    for text in itertools.chain(decompress_frames(path, start, end), trailing_text):
        yield text[skip_bytes:]
        skip_bytes = max(0, skip_bytes - len(text))


def _read_validated_blocks(segment: RowDict, stats: RowDict) -> Iterator[bytes]:
    """Yield a segment's text in blocks, populating ``stats`` once all of it has been validated."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    digest = hashlib.sha256()
    is_whole_archive = segment["end"] - segment["start"] == segment["length"]
    text_bytes = game_starts = records = 0
    for block in iter_text_blocks(read_segment_text(segment)):
        decoder.decode(block)
        record_starts = count_record_starts(block)
        text_bytes += len(block)
        game_starts += record_starts
        records += count_records(block) if b"\r" in block else record_starts
        if is_whole_archive:
            digest.update(block)
        yield block
    decoder.decode(b"", final=True)
    stats |= {"text_bytes": text_bytes, "game_starts": game_starts, "records": records}
    stats["text_sha256"] = digest.hexdigest() if is_whole_archive else None


def _discard_blocks(blocks: Iterator[bytes]) -> list[RowDict]:
    collections.deque(blocks, maxlen=0)
    return []


def _validate_segment(segment: RowDict, keep: BlockWriter) -> Iterator[RowDict]:
    stats: RowDict = {}
    # An I/O error does not imply a damaged archive, so let it fail the task for Spark to retry.
    try:
        stats["parts"] = keep(_read_validated_blocks(segment, stats))
    except (zstandard.ZstdError, UnicodeDecodeError) as error:
        stats["problem"] = str(error)
    yield stats


def _read_blocks(segment: RowDict) -> Iterator[RowDict]:
    return iter_numbered_pieces(read_segment_text(segment), segment["records_before"])


def identity_prefix() -> Column:
    """Build the file name prefix that :func:`with_archive_metadata` parses to identify an archive."""
    return F.format_string("id%d_at%d_", "archive_id", F.unix_micros("fetched_at"))


def with_archive_metadata(listing: DataFrame) -> DataFrame:
    """Add ``archive_id``, ``file_month`` and ``fetched_at`` to a file listing.

    For files without an :func:`identity_prefix`, the ID falls back to a hash of the path and the
    fetch time to the modification time.
    """
    archive_id = regexp_extract_or_null("path", _IDENTITY_PATTERN, 1).try_cast("long")
    fetched_at = F.timestamp_micros(
        regexp_extract_or_null("path", _IDENTITY_PATTERN, 2).try_cast("long")
    )
    return listing.select(
        F.coalesce(archive_id, F.xxhash64("path")).alias("archive_id"),
        extract_month_from_path().alias("file_month"),
        F.coalesce(fetched_at, "modificationTime").alias("fetched_at"),
        "path",
        "length",
    )


def land_archives(archives: DataFrame, folder: str) -> None:
    """Write a table of fetched archives to ``folder`` as files, one subfolder per month.

    ``archives`` has ``archive_id``, ``file_month``, ``file_name``, ``fetched_at`` and ``payload``.
    """
    stem = F.regexp_replace(
        F.regexp_replace("file_name", r"\.pgn\.zst\z", ""), r"[^\w.-]", "_"
    )
    name = F.concat(identity_prefix(), F.left(stem, F.lit(120)), F.lit(SUFFIX))
    path = F.concat_ws("/", F.lit(folder), "file_month", name)
    write_files(archives.select(path.alias("path"), F.col("payload").alias("content")))


def find_archives(spark: SparkSession, folder: str, months: Sequence[str]) -> DataFrame:
    """List the archives for the given months, raising if any month is missing from ``folder``."""
    return with_archive_metadata(
        list_files(spark, month_locations(spark, folder, months), SUFFIX)
    )


def read_archive_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Return a streaming listing of the archives that arrive in ``folder``."""
    return with_archive_metadata(watch_files(spark, folder, SUFFIX, files_per_batch))


@dataclass(frozen=True)
class ArchiveValidationResult:
    """Validation results for each of the ``segments``, and the number of ``tasks`` to read them with.

    ``any_large`` is true if any archive is larger than ``segment_bytes``.
    """

    segments: DataFrame
    tasks: int
    segment_bytes: int
    any_large: bool

    def ledger(self) -> DataFrame:
        """Return one row per archive with its ``status`` and, if valid, its decompressed size."""
        is_valid = F.count("problem") == 0
        return self.segments.groupBy(
            "archive_id", "file_month", "fetched_at", "path"
        ).agg(
            F.min("problem").alias("problem"),
            F.when(is_valid, OK).otherwise(DAMAGED).alias("status"),
            F.min("text_sha256").alias("text_sha256"),
            *(
                F.when(is_valid, F.sum(name)).alias(name)
                for name in ("text_bytes", "game_starts")
            ),
        )

    def damaged(self) -> DataFrame:
        """Return the archives that failed validation, with the error message in ``problem``."""
        return self.ledger().filter(F.col("status") == DAMAGED)

    def sound_segments(self) -> DataFrame:
        """Return the segments of valid archives with ``records_before``, repartitioned across tasks."""
        if self.any_large:
            archive_window = Window.partitionBy("path")
            records_before = F.sum("records").over(
                archive_window.orderBy("start")
            ) - F.col("records")
            archive_columns = {
                "problem": F.min("problem").over(archive_window),
                "records_before": records_before,
            }
        else:
            archive_columns = {"records_before": F.lit(0)}
        valid_segments = self.segments.withColumns(archive_columns).filter(
            F.isnull("problem")
        )
        return valid_segments.repartition(self.tasks)

    def text(self) -> DataFrame:
        """Read the text of the valid archives as record-aligned blocks.

        An oversized frame must be decompressed by a single task, but its text is then rebalanced
        across the cluster because parsing is many times more expensive.
        """
        segments = self.sound_segments()
        if not self.any_large:
            return map_files(segments, _read_blocks, BLOCK_SCHEMA)
        target_bytes = F.greatest(
            F.lit(self.segment_bytes), F.col("length") / MAX_SEGMENTS
        )
        is_oversized = F.col("end") - F.col("start") > 2 * target_bytes
        regular_blocks = map_files(
            segments.filter(~is_oversized), _read_blocks, BLOCK_SCHEMA
        )
        skewed_blocks = map_files(
            segments.filter(is_oversized), _read_blocks, BLOCK_SCHEMA
        )
        return regular_blocks.union(
            skewed_blocks.hint("rebalance", "archive_id", "records_before")
        )


def check_archive_integrity(
    archives: DataFrame,
    segment_bytes: int = SEGMENT_BYTES,
    keep: BlockWriter = _discard_blocks,
) -> ArchiveValidationResult:
    """Validate the archives listed by :func:`with_archive_metadata` by reading them in full.

    ``keep`` can persist the text in the same pass; the files it writes become each segment's
    ``parts``.
    """
    total_bytes, max_bytes = archives.agg(F.sum("length"), F.max("length")).first()
    num_tasks = task_count(
        archives.sparkSession, total_bytes or 0, _COMPRESSED_BYTES_PER_TASK
    )
    any_large = (max_bytes or 0) > segment_bytes
    if any_large:
        segments = map_files(
            archives,
            partial(_split_into_segments, segment_bytes=segment_bytes),
            _SEGMENT_SCHEMA,
        )
    else:
        segments = archives.withColumns({"start": F.lit(0), "end": F.col("length")})
    validated = map_files(
        segments.repartition(num_tasks),
        partial(_validate_segment, keep=keep),
        _VALIDATED_SEGMENT_SCHEMA,
    )
    return ArchiveValidationResult(
        materialize(validated), num_tasks, segment_bytes, any_large
    )
