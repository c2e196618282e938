"""Merge text across chunk boundaries, so that games spanning several chunks are not lost.

A *fragment* is a contiguous byte range of a month's text:

* ``chunk_no`` and ``byte_offset`` give its start position; the offset is relative to the start of
  that chunk and may extend into the following ones;
* ``chunk_bytes`` lists the sizes of the consecutive chunks it was taken from, starting at
  ``chunk_no``;
* ``starts_clean`` and ``ends_clean`` indicate whether each end is known to be a record boundary.

Nearly all of a chunk is record-aligned at both ends and needs no shuffle. Only the *unaligned*
fragments, the text before a chunk's first record and from its last record on, are shuffled. All
splitting is done on bytes, so multi-byte characters that span a chunk boundary are restored too.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chesslake.functions.pgn import (
    MAX_RECORD_BYTES,
    RECORD_BOUNDARY,
    RECORD_START,
    RECORD_TOO_LARGE_MESSAGE,
)
from chesslake.schemas import FRAGMENT_SCHEMA
from chesslake.scratch import materialize

# The first pass merges fragments within groups of this many consecutive chunks. That leaves two
# fragments per group for the second pass over the whole month.
CHUNKS_PER_STRETCH = 2048


def _is_aligned() -> Column:
    return F.col("starts_clean") & F.col("ends_clean")


def filter_aligned(fragments: DataFrame) -> DataFrame:
    """Return the fragments that start and end on record boundaries."""
    return fragments.filter(_is_aligned())


def filter_unaligned(fragments: DataFrame) -> DataFrame:
    """Return the fragments that may continue in an adjacent chunk."""
    return fragments.filter(~_is_aligned())


def split_at_outer_boundaries(fragments: DataFrame) -> DataFrame:
    """Split each fragment at its first and last record boundary, if it has any."""
    text = F.col("content").cast("string")
    size = F.length("content")
    first_boundary = F.octet_length(F.substring_index(text, RECORD_BOUNDARY, 1)) + 1
    trailing_bytes = F.octet_length(F.substring_index(text, RECORD_BOUNDARY, -1))
    last_boundary = size - trailing_bytes - len(RECORD_START)
    zero = F.lit(0)
    split_offsets = F.when(first_boundary > size, F.array(zero, size)).otherwise(
        F.array_distinct(F.array(zero, first_boundary, last_boundary, size))
    )
    return (
        fragments.withColumn("cuts", split_offsets)
        .selectExpr("*", "explode(sequence(1, size(cuts) - 1)) AS part")
        .selectExpr(
            "file_month",
            "chunk_no",
            "byte_offset + cuts[part - 1] AS byte_offset",
            "chunk_bytes",
            "substring(content, cuts[part - 1] + 1, cuts[part] - cuts[part - 1]) AS content",
            "starts_clean OR part > 1 AS starts_clean",
            "ends_clean OR part < size(cuts) - 1 AS ends_clean",
        )
    )


def _merge_adjacent_fragments(fragments: DataFrame, group_key: Column) -> DataFrame:
    """Concatenate each run of adjacent fragments within a month and ``group_key``, then re-split.

    A run ends at the next record boundary inside a fragment, so it is about one game long. Text
    without a boundary may be the continuation of a record, so it is never split.
    """
    keys = ["file_month", "group"]
    window = Window.partitionBy(*keys).orderBy("chunk_no", "byte_offset")
    next_chunk_no = F.when(
        ~F.col("ends_clean"), F.col("chunk_no") + F.size("chunk_bytes")
    )
    is_adjacent = F.lag(next_chunk_no).over(window).eqNullSafe(F.col("chunk_no"))
    cumulative_bytes = F.sum(F.length("content")).over(window)
    run_start = F.when(F.col("opens_seam"), F.col("bytes_so_far") - F.length("content"))
    within_limit = (
        F.col("bytes_so_far") - F.max(run_start).over(window) <= MAX_RECORD_BYTES
    )
    error_message = F.format_string(
        f"{RECORD_TOO_LARGE_MESSAGE} in chunk %d of %s", "chunk_no", "file_month"
    )
    run_id = F.when(within_limit, F.count_if("opens_seam").over(window)).otherwise(
        F.raise_error(error_message)
    )
    runs = (
        fragments.withColumn("group", group_key)
        .withColumns(
            {
                "opens_seam": F.col("starts_clean") | ~is_adjacent,
                "bytes_so_far": cumulative_bytes,
            }
        )
        .withColumn("seam", run_id)
        .groupBy(*keys, "seam")
        .agg(F.sort_array(F.collect_list(F.struct(FRAGMENT_SCHEMA.names))).alias("run"))
    )
    return split_at_outer_boundaries(
        runs.selectExpr(
            "file_month",
            "run[0].chunk_no AS chunk_no",
            "run[0].byte_offset AS byte_offset",
            "flatten(run.chunk_bytes) AS chunk_bytes",
            "binary(array_join(CAST(run.content AS array<string>), '')) AS content",
            "run[0].starts_clean AS starts_clean",
            "element_at(run, -1).ends_clean AS ends_clean",
        )
    )


def merge_unaligned(
    fragments: DataFrame, chunks_per_stretch: int = CHUNKS_PER_STRETCH
) -> DataFrame:
    """Merge adjacent unaligned fragments. Those next to a missing chunk remain unaligned."""
    group_key = F.expr(f"chunk_no - pmod(chunk_no, {chunks_per_stretch})")
    at_group_edge = F.expr(
        f"""NOT starts_clean AND chunk_no % {chunks_per_stretch} = 0
        OR NOT ends_clean AND (chunk_no + size(chunk_bytes)) % {chunks_per_stretch} = 0"""
    )
    return _merge_adjacent_fragments(
        _merge_adjacent_fragments(fragments, group_key),
        F.when(~at_group_edge, group_key),
    )


def merge_chunk_edges(
    edges: DataFrame, chunks_per_stretch: int = CHUNKS_PER_STRETCH
) -> DataFrame:
    """Merge the leading and trailing text of chunks across chunk boundaries."""
    return merge_unaligned(
        filter_unaligned(split_at_outer_boundaries(edges)), chunks_per_stretch
    )


def stitch_fragments(
    fragments: DataFrame,
    edges: DataFrame | None = None,
    chunks_per_stretch: int = CHUNKS_PER_STRETCH,
) -> DataFrame:
    """Regroup all chunks of one or more months into record-aligned blocks.

    Text is never merged across a gap in ``chunk_no``. ``edges`` is an optional, cheaper source of
    the leading and trailing text of the same chunks.
    """
    edges = fragments if edges is None else edges
    return filter_aligned(split_at_outer_boundaries(fragments)).union(
        materialize(merge_chunk_edges(edges, chunks_per_stretch))
    )
