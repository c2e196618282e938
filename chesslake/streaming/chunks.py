"""Parse chunk files as they arrive, in any order."""

from pyspark.sql import DataFrame

from chesslake.months import collect_distinct_months
from chesslake.operators import stitching
from chesslake.operators.records import parse_and_flag_blocks
from chesslake.scratch import materialize
from chesslake.sources import chunks
from chesslake.sources.lake import Lake
from chesslake.sources.versions import Batch
from chesslake.streaming.empty_files import get_new_empty_files
from chesslake.streaming.runner import Stream


def stitch_chunks(lake: Lake, fragments_df: DataFrame) -> Stream:
    """Append each game to silver as soon as all of its text has arrived.

    Partial records at chunk boundaries are buffered in ``lake.unfinished_text`` until the adjacent
    chunk arrives.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # The buffer table is written last, so a batch committed there is committed in all tables.
        if lake.unfinished_text.has_taken(batch):
            return
        empty_files_df = chunks.with_chunk_metadata(
            get_new_empty_files(lake, lake.chunk_folder, chunks.SUFFIX, batch)
        )
        batch_df = materialize(batch_df.unionByName(chunks.read_chunks(empty_files_df)))
        months = collect_distinct_months(batch_df)
        split_df = stitching.split_at_outer_boundaries(batch_df)
        pending_df = lake.unfinished_text.read(months)
        merged_df = materialize(
            stitching.merge_unaligned(
                stitching.filter_unaligned(split_df).unionByName(pending_df)
            )
        )
        lake.silver.append(
            parse_and_flag_blocks(
                stitching.filter_aligned(split_df.unionByName(merged_df))
            ),
            batch,
        )
        lake.unfinished_text.overwrite(
            stitching.filter_unaligned(merged_df), months, batch
        )

    return Stream(lake, "stitch_chunks", fragments_df, process_batch)


def finish_chunks(lake: Lake) -> None:
    """Flush buffered fragments, writing complete games to silver and quarantining the rest.

    Call this after the stream's final run to stop waiting for missing chunks. Retry if interrupted.
    """
    pending_table = lake.unfinished_text
    pending_df = pending_table.read()
    lake.silver.append(
        parse_and_flag_blocks(pending_df),
        Batch("finish_chunks", pending_table.version().number),
    )
    pending_table.clear()
