"""Track empty files, which trigger a micro-batch in Spark's file source but produce no rows.

They cannot be ignored: an empty archive is a failed download, and an empty chunk is needed to link
its adjacent chunks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.scratch import materialize
from chesslake.sources.files import list_files_distributed
from chesslake.sources.folders import extract_month_from_path
from chesslake.sources.lake import Lake
from chesslake.sources.versions import Batch


def get_new_empty_files(
    lake: Lake, directory: str, suffix: str, batch: Batch
) -> DataFrame:
    """Record and return the empty files that no earlier batch of this stream has processed.

    Replaying a batch returns the same files.
    """
    tracking_table = lake.empty_files
    is_current_stream = F.col("stream") == batch.stream
    if not tracking_table.has_taken(batch):
        empty_files_df = materialize(
            list_files_distributed(lake.spark, [directory], suffix)
        ).filter("length = 0")
        new_files_df = empty_files_df.join(
            tracking_table.read().filter(is_current_stream), "path", "left_anti"
        )
        batch_columns = {"stream": F.lit(batch.stream), "batch": F.lit(batch.number)}
        tracking_table.append(
            new_files_df.withColumns(
                batch_columns | {"file_month": extract_month_from_path()}
            ),
            batch,
        )
    return tracking_table.read().filter(
        is_current_stream & (F.col("batch") == batch.number)
    )
