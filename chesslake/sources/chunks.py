"""Chunk files: a month's PGN text cut at arbitrary bytes into ``chunk_0000.pgn`` and so on.

The readers give *fragments*, which :mod:`chesslake.operators.stitching` joins across the cuts.
"""

import bisect
import itertools
import re
from collections.abc import Iterator, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chesslake.functions.pgn import CR_TOLERANT_START_PATTERN
from chesslake.functions.text import regexp_extract_or_null
from chesslake.schemas import (
    BINARY,
    FRAGMENT_SCHEMA,
    LONG,
    BINARY_ARRAY,
    STRING,
    build_schema,
)
from chesslake.scratch import materialize
from chesslake.sources.blocks import (
    BOUNDARY,
    read_until_next_record,
    block_pieces,
    iter_record_blocks,
)
from chesslake.sources.files import (
    MIB,
    RowDict,
    list_files_distributed,
    map_files,
    read_bytes,
    task_count,
    watch_files,
    write_files,
)
from chesslake.sources.folders import month_locations, extract_month_from_path

SUFFIX = ".pgn"
SPLIT_BYTES = 32 * MIB

_FILE_NAME = f"chunk_%04d{SUFFIX}"
_BOUNDARY_AMONG_RETURNS = re.compile(f"\n{CR_TOLERANT_START_PATTERN}".encode())
_EDGE_BYTES = 16 * 1024
_BYTES_PER_TASK = 128 * MIB
# Only the files at either end of a run are opened more than once.
_FILES_PER_RUN = 256


def chunk_file_name() -> Column:
    """Build the file name for chunk ``chunk_no``."""
    return F.format_string(_FILE_NAME, "chunk_no")


def land_chunks(chunks: DataFrame, folder: str) -> None:
    """Write a table of ``file_month``, ``chunk_no`` and ``pgn_text`` to one folder per month."""
    path = F.concat_ws("/", F.lit(folder), "file_month", chunk_file_name())
    content = F.col("pgn_text").cast("binary")
    write_files(chunks.select(path.alias("path"), content.alias("content")))


def with_chunk_metadata(listing: DataFrame) -> DataFrame:
    """Add ``file_month`` and ``chunk_no`` to a file listing."""
    chunk_no = regexp_extract_or_null("path", r"/chunk_([0-9]+)\.pgn\z").cast("long")
    invalid_name_error = F.raise_error(
        F.concat(F.lit("not the name of a chunk file: "), "path")
    )
    return listing.select(
        extract_month_from_path().alias("file_month"),
        F.coalesce(chunk_no, invalid_name_error).alias("chunk_no"),
        "path",
        "length",
    )


def find_chunks(spark: SparkSession, folder: str, months: Sequence[str]) -> DataFrame:
    """List the chunk files for the given months, raising if any month is missing from ``folder``."""
    return with_chunk_metadata(
        list_files_distributed(spark, month_locations(spark, folder, months), SUFFIX)
    )


def read_chunk_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Return a streaming listing of the chunk files that arrive in ``folder``."""
    return with_chunk_metadata(watch_files(spark, folder, SUFFIX, files_per_batch))


def group_into_runs(chunk_files: DataFrame) -> DataFrame:
    """Group consecutive files into *runs*, each of which is read as a single logical file."""
    bucket = F.expr(f"chunk_no DIV {_FILES_PER_RUN}")
    row_number = F.row_number().over(
        Window.partitionBy("file_month", "stretch").orderBy("chunk_no")
    )
    files = F.sort_array(F.collect_list(F.struct("chunk_no", "path", "length")))
    return materialize(
        chunk_files.withColumn("stretch", bucket)
        .withColumn("run", F.col("chunk_no") - row_number)
        .groupBy("file_month", "stretch", "run")
        .agg(files.alias("files"), F.sum("length").alias("length"))
        .selectExpr(
            "file_month",
            "files[0].chunk_no AS chunk_no",
            "files[0].path AS path",
            "length",
            "files.path AS paths",
            "files.length AS chunk_bytes",
        )
    )


def to_single_file_runs(chunk_files: DataFrame) -> DataFrame:
    """Convert each file into a single-file run."""
    return chunk_files.withColumns(
        {"paths": F.array("path"), "chunk_bytes": F.array("length")}
    )


def _read_run(
    run: RowDict, start: int, end: int, size: int = 4 * MIB
) -> Iterator[bytes]:
    """Yield a byte range of a run, without opening empty files or files outside the range."""
    for path, length in zip(run["paths"], run["chunk_bytes"]):
        if max(start, 0) < min(end, length):
            yield from read_bytes(path, size, max(start, 0), min(end, length))
        start, end = start - length, end - length


def _build_fragment(run: RowDict, offset: int, content: bytes) -> RowDict:
    return {
        "byte_offset": offset,
        "content": content,
        "starts_clean": offset > 0,
        "ends_clean": offset + len(content) < run["length"],
    }


def _read_fragments(run: RowDict) -> Iterator[RowDict]:
    offset = 0
    for block in iter_record_blocks(_read_run(run, 0, run["length"])):
        yield _build_fragment(run, offset, block)
        offset += len(block)


def _find_next_record_start(run: RowDict, offset: int) -> int:
    """Return the start of the first record after ``offset``, or the run length if there is none."""
    skipped_text = read_until_next_record(
        _read_run(run, offset, run["length"], _EDGE_BYTES)
    )
    return min(offset + sum(map(len, skipped_text)), run["length"])


def _find_last_record_start(run: RowDict) -> int:
    """Return the start of the last record preceded by a line feed, or the run length if none is."""
    for end in range(run["length"], 0, -_EDGE_BYTES):
        start = max(0, end - _EDGE_BYTES)
        if (
            record_offset := b"".join(_read_run(run, start, end + len(BOUNDARY))).rfind(
                BOUNDARY
            )
            + 1
        ):
            return start + record_offset
    return run["length"]


def _read_edges(run: RowDict) -> Iterator[RowDict]:
    (head,) = iter_record_blocks(
        read_until_next_record(_read_run(run, 0, run["length"], _EDGE_BYTES))
    )
    yield _build_fragment(run, 0, head)
    if len(head) < run["length"]:
        offset = _find_last_record_start(run)
        (tail,) = iter_record_blocks(_read_run(run, offset, run["length"]))
        file_starts = [0, *itertools.accumulate(run["chunk_bytes"])]
        file_index = bisect.bisect_left(file_starts, offset) - 1
        yield _build_fragment(run, offset, tail) | {
            "chunk_no": run["chunk_no"] + file_index,
            "byte_offset": offset - file_starts[file_index],
            "chunk_bytes": run["chunk_bytes"][file_index:],
        }


def _read_interior_split(split: RowDict) -> Iterator[RowDict]:
    offset, end = (
        _find_next_record_start(split, split[bound]) for bound in ("start", "end")
    )
    file_ends = list(itertools.accumulate(split["chunk_bytes"]))
    for block in iter_record_blocks(_read_run(split, offset, end)):
        # A run's last record may continue in the next run, so leave it to read_edges.
        if offset + len(block) == split["length"]:
            block = block[: block.rfind(BOUNDARY) + 1]
        while block:
            file_index = bisect.bisect_right(file_ends, offset)
            split_offset = block.find(
                BOUNDARY, file_ends[file_index] - offset - 1
            ) + 1 or len(block)
            yield {
                "chunk_no": split["chunk_no"] + file_index,
                "pieces": block_pieces(block[:split_offset]),
            }
            block = block[split_offset:]
            offset = offset + split_offset


def read_chunks(chunk_files: DataFrame) -> DataFrame:
    """Read chunk files of any size in full, as fragments of a few dozen games each."""
    return map_files(to_single_file_runs(chunk_files), _read_fragments, FRAGMENT_SCHEMA)


def read_edges(runs: DataFrame) -> DataFrame:
    """Read the text before each run's first record boundary and after its last, as fragments."""
    return map_files(runs, _read_edges, FRAGMENT_SCHEMA)


def read_interior_blocks(runs: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the text between each run's first and last record boundaries as record-aligned blocks.

    All records in a block start in the same ``chunk_no``. Large runs are distributed across tasks
    in splits of ``split_bytes``.
    """
    split_starts = F.explode(F.sequence(F.lit(0), F.col("length"), F.lit(split_bytes)))
    splits = runs.withColumn("start", split_starts).withColumn(
        "end", F.col("start") + split_bytes
    )
    total_bytes = runs.agg(F.sum("length")).first()[0] or 0
    num_tasks = task_count(runs.sparkSession, total_bytes, _BYTES_PER_TASK)
    block_schema = build_schema(file_month=STRING, chunk_no=LONG, pieces=BINARY_ARRAY)
    return map_files(splits.repartition(num_tasks), _read_interior_split, block_schema)


def _read_text_from(place: RowDict) -> Iterator[bytes]:
    """Yield a month's text from the given position, stopping at the first missing chunk."""
    chunk_nos = itertools.count(place["chunk_no"])
    paths = (
        f"{place['month_folder']}/{_FILE_NAME % chunk_no}" for chunk_no in chunk_nos
    )
    yield from read_bytes(next(paths), _EDGE_BYTES, place["byte_offset"])
    with suppress(FileNotFoundError):
        for path in paths:
            yield from read_bytes(path, _EDGE_BYTES)


def _read_record(place: RowDict) -> Iterator[RowDict]:
    text = b"".join(read_until_next_record(_read_text_from(place)))
    if next_record := _BOUNDARY_AMONG_RETURNS.search(text):
        text = text[: text.index(b"[", next_record.start())]
    yield {"content": text}


def read_records_at(positions: DataFrame, folder: str) -> DataFrame:
    """Add the ``content`` of the record at each ``file_month``, ``chunk_no`` and ``byte_offset``.

    Only the required byte ranges of the chunk files under ``folder`` are read.
    """
    month_folder = F.concat_ws("/", F.lit(folder), "file_month")
    output_schema = build_schema(positions.schema, content=BINARY)
    return map_files(
        positions.withColumn("month_folder", month_folder), _read_record, output_schema
    )


def as_fragments(chunks: DataFrame) -> DataFrame:
    """Convert a table of ``file_month``, ``chunk_no`` and ``pgn_text`` to one fragment per chunk."""
    return chunks.select(
        "file_month",
        "chunk_no",
        F.lit(0).cast("long").alias("byte_offset"),
        F.array(F.octet_length("pgn_text").cast("long")).alias("chunk_bytes"),
        F.col("pgn_text").cast("binary").alias("content"),
        F.lit(False).alias("starts_clean"),
        F.lit(False).alias("ends_clean"),
    )
