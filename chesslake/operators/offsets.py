"""Compute chunk and record byte offsets in a month's text, and assign records to output files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chesslake.functions import pgn
from chesslake.functions.text import strip_trailing_newline
from chesslake.operators.records import parse_records
from chesslake.operators.running import with_running_aggregates
from chesslake.scratch import materialize

MAX_FILE_BYTES = 960 * 1024 * 1024

_MONTH_KEYS = ["file_month"]
_LOCATION_COLUMNS = ["chunk_no", "byte_offset"]


def _chunk_group_id(chunks_per_group: int) -> Column:
    return F.expr(f"chunk_no DIV {chunks_per_group}")


def build_chunk_manifest(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's size, offset, count of missing preceding chunks and out-of-order flag."""
    chunk_sizes = chunks.select(
        "chunk_id",
        "file_month",
        "chunk_no",
        "landed_at",
        F.octet_length("pgn_text").cast("long").alias("text_bytes"),
        F.col("pgn_text").startswith(pgn.RECORD_START).alias("starts_with_game"),
    )
    chunk_offsets = with_running_aggregates(
        materialize(chunk_sizes),
        _MONTH_KEYS,
        _chunk_group_id(65_536),
        ["chunk_no"],
        sums={"byte_offset": "text_bytes"},
        maxima={"previous_no": "chunk_no", "previous_landing": "landed_at"},
    )
    is_out_of_order = F.col("previous_landing") > F.col("landed_at")
    return chunk_offsets.withColumns(
        {
            "missing_before": F.col("chunk_no")
            - F.coalesce("previous_no", F.lit(-1))
            - 1,
            "overtook": F.coalesce(is_out_of_order, F.lit(False)),
        }
    ).drop("previous_no", "previous_landing")


def _preceding_size_in_block(size: Column) -> Column:
    """Return the exclusive running sum of ``size`` within each block, ordered by ``position``."""
    block_window = Window.partitionBy(*_MONTH_KEYS, *_LOCATION_COLUMNS).orderBy(
        "position"
    )
    return (
        F.sum(size).over(block_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )


def _resolve_chunk_offset(offset: Column) -> Column:
    """Resolve an offset that may extend past ``chunk_no`` to a chunk and an offset within it."""

    def build_location(chunk_no: Column, byte_offset: Column, found: Column) -> Column:
        return F.struct(
            chunk_no.alias("chunk_no"),
            byte_offset.alias("byte_offset"),
            found.alias("found"),
        )

    def advance(acc: Column, chunk_size: Column) -> Column:
        resolved = build_location(acc.chunk_no, acc.byte_offset, F.lit(True))
        next_location = build_location(
            acc.chunk_no + 1, acc.byte_offset - chunk_size, F.lit(False)
        )
        return F.when(acc.found | (acc.byte_offset < chunk_size), resolved).otherwise(
            next_location
        )

    return F.aggregate(
        "chunk_bytes", build_location(F.col("chunk_no"), offset, F.lit(False)), advance
    )


def offset_index(blocks: DataFrame) -> DataFrame:
    """Number each month's records and index the chunk and byte offset at which each starts.

    ``blocks`` are stitched fragments. Offsets refer to the raw chunks, so the text is split before
    carriage returns are stripped, wherever they occur.
    """
    prefixed_text = F.concat(F.lit("\n"), F.col("content").cast("string"))
    segments = F.split(prefixed_text, f"\n(?={pgn.CR_TOLERANT_START_PATTERN})")
    records = blocks.select(
        *_MONTH_KEYS,
        *_LOCATION_COLUMNS,
        "chunk_bytes",
        F.posexplode(segments).alias("position", "piece"),
    ).withColumn("text", pgn.strip_carriage_returns(F.col("piece")))
    # Add 1 for the line feed consumed by each split, and subtract 1 for the one prepended above.
    bracket_offset = (
        F.col("byte_offset")
        + _preceding_size_in_block(F.col("bytes") + 1)
        + F.col("indent")
        - 1
    )
    entries = (
        parse_records(records)
        .withColumns(
            {"bytes": F.octet_length("piece"), "indent": F.instr("piece", "[") - 1}
        )
        .withColumn("bracket", bracket_offset)
        .filter("position > 0")
        .withColumn("place", _resolve_chunk_offset(F.col("bracket")))
        .select(
            "file_month",
            "place.chunk_no",
            "place.byte_offset",
            "site",
            F.isnull("reason").alias("is_whole"),
        )
    )
    numbered = with_running_aggregates(
        materialize(entries),
        _MONTH_KEYS,
        _chunk_group_id(128),
        _LOCATION_COLUMNS,
        sums={"earlier": F.lit(1)},
    )
    return numbered.withColumn("record_no", F.col("earlier") + 1).drop("earlier")


def assign_records_to_files(
    blocks: DataFrame, num_files: int = 8, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Split each month's records, in order, across about ``num_files`` files of equal size.

    ``blocks`` are stitched fragments. Returns every record, complete or not, as newline-terminated
    ``text`` with its byte ``offset`` within the month's records and its ``file_no``. Large months
    get more files, so that no record starts beyond ``max_file_bytes`` in its file. The running
    total is computed over block sizes only, without their text.
    """
    text = pgn.strip_carriage_returns(F.col("content").cast("string"))
    trimmed_text = F.when(
        F.endswith("text", F.lit("\n")), strip_trailing_newline("text")
    )
    blocks = blocks.withColumn("text", text).withColumn(
        "text", trimmed_text.otherwise(F.col("text"))
    )
    segments = pgn.split_on_record_boundary(F.col("text"))

    record_bytes = F.octet_length("text") + 1 - F.octet_length(F.get(segments, 0))
    block_sizes = materialize(
        blocks.groupBy(*_MONTH_KEYS, *_LOCATION_COLUMNS).agg(
            F.sum(record_bytes).alias("bytes")
        )
    )
    bytes_per_file = F.expr(f"(sum(bytes) + {num_files - 1}) DIV {num_files}")
    target_sizes = block_sizes.groupBy(*_MONTH_KEYS).agg(
        F.least(bytes_per_file, F.lit(max_file_bytes)).alias("target")
    )
    block_offsets = with_running_aggregates(
        block_sizes,
        _MONTH_KEYS,
        _chunk_group_id(1024),
        _LOCATION_COLUMNS,
        sums={"block_start": "bytes"},
    )
    blocks_with_offsets = blocks.join(
        materialize(block_offsets.join(target_sizes, _MONTH_KEYS)),
        [*_MONTH_KEYS, *_LOCATION_COLUMNS],
    )

    return (
        blocks_with_offsets.select(
            "*", F.posexplode(segments).alias("position", "piece")
        )
        .filter("position > 0")
        .withColumn("text", F.concat(F.lit(pgn.RECORD_START), "piece", F.lit("\n")))
        .withColumn(
            "offset",
            F.col("block_start") + _preceding_size_in_block(F.octet_length("text")),
        )
        .selectExpr("file_month", "offset DIV target AS file_no", "offset", "text")
    )
