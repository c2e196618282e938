"""Read and write standard PGN files with Spark's built-in text data source."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chesslake.functions.pgn import (
    RECORD_BOUNDARY,
    RECORD_START,
    strip_carriage_returns,
)


def _opens_its_split(splits: Iterator[pa.Array]) -> Iterator[pa.Array]:
    previous_split_id = None
    for batch in filter(len, splits):
        split_ids = batch.to_numpy()
        yield pa.array(
            np.append(
                split_ids[0] != previous_split_id, split_ids[1:] != split_ids[:-1]
            )
        )
        previous_split_id = split_ids[-1]


def read_pgn(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read PGN files recursively from ``paths``, with one ``path`` and ``text`` row per record.

    The start of a record is used as the line separator, so files of any size are read in parallel
    splits without a shuffle. Compression is inferred from the file extension. This is the fastest
    reader for files that are known to be intact.

    Spark strips the separator from every row except the first in each file, and does not expose
    which row that is. An Arrow UDF therefore detects the first row of each split. Only one hash
    per row is sent to Python, never the text.
    """
    raw_df = spark.read.text(
        list(paths), lineSep=RECORD_BOUNDARY, recursiveFileLookup=True
    )
    path = F.col("_metadata.file_path")
    split_offset = F.col("_metadata.file_block_start")
    is_first_in_split = F.arrow_udf(_opens_its_split, "boolean").asNondeterministic()(
        F.xxhash64(path, split_offset)
    )
    stripped_prefix = F.when(is_first_in_split & (split_offset == 0), "").otherwise(
        RECORD_START
    )
    text = F.concat(
        stripped_prefix, strip_carriage_returns(F.col("value")), F.lit("\n")
    )
    return raw_df.select(path.alias("path"), text.alias("text"))
