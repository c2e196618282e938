"""Look up individual games in chunk files through an external offset index, avoiding a full scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.months import validate_months
from chesslake.operators.offsets import offset_index
from chesslake.operators.stitching import stitch_fragments
from chesslake.scratch import materialize, workspace
from chesslake.sources import chunks
from chesslake.sources.files import task_count
from chesslake.sources.lake import Lake


def index_chunks(lake: Lake, months: Sequence[str]) -> None:
    """Rebuild the months' entries in ``lake.offset_index`` from their chunk files."""
    with workspace(lake.spark):
        chunk_files = chunks.find_chunks(
            lake.spark, lake.chunk_folder, validate_months(months)
        )
        chunk_files = materialize(chunk_files)
        total_bytes = chunk_files.agg(F.sum("length")).first()[0] or 0
        chunk_files = chunk_files.repartition(
            task_count(lake.spark, total_bytes, chunks.SPLIT_BYTES)
        )
        blocks = stitch_fragments(
            chunks.read_chunks(chunk_files),
            chunks.read_edges(chunks.to_single_file_runs(chunk_files)),
        )
        lake.offset_index.overwrite(offset_index(blocks), months)


def _with_pgn_text(lake: Lake, index_entries: DataFrame) -> DataFrame:
    records = chunks.read_records_at(index_entries, lake.chunk_folder)
    return records.withColumn("pgn_text", F.col("content").cast("string")).drop(
        "content"
    )


def find_games(lake: Lake, condition: Column | str) -> DataFrame:
    """Return the index entries matching ``condition``, e.g. on ``site``, with their ``pgn_text``."""
    return _with_pgn_text(lake, lake.offset_index.read().filter(condition))


def resolve_game_requests(lake: Lake, requests: DataFrame) -> DataFrame:
    """Return the indexed records matching each ``request_id``, or one row of nulls if none match.

    A request specifies either a ``site``, or a ``file_month`` and a ``record_no``. Each record is
    fetched only once, even if several requests match it.
    """
    site_key = F.concat(F.lit("site "), "site")
    record_key = F.concat(
        F.col("record_no").cast("string"), F.lit(" of "), "file_month"
    )
    request_keys = requests.select(
        "request_id", F.coalesce(site_key, record_key).alias("key")
    )
    index_entries = lake.offset_index.read().withColumn(
        "key", F.explode(F.array(site_key, record_key))
    )
    matched = (
        index_entries.join(request_keys.select("key").distinct(), "key")
        .drop("key")
        .distinct()
    )
    num_cores = lake.spark.sparkContext.defaultParallelism
    records = materialize(
        _with_pgn_text(lake, matched.repartition(num_cores, "file_month", "chunk_no"))
    )
    keyed_records = records.withColumn("key", F.explode(F.array(site_key, record_key)))
    return request_keys.join(keyed_records, "key", "left").select(
        "request_id", "file_month", "record_no", "site", "is_whole", "pgn_text"
    )
