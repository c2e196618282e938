"""Export PGN text and JSON documents for downstream consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chesslake.functions.pgn import RECORD_BOUNDARY, render_record
from chesslake.functions.text import regexp_extract_or_null, strip_trailing_newline
from chesslake.months import collect_distinct_months
from chesslake.operators.documents import to_key_documents, rename_to_app_fields
from chesslake.operators.offsets import assign_records_to_files
from chesslake.operators.records import parse_records, filter_complete_games
from chesslake.schemas import DOCUMENT_SCHEMA, GAME_SCHEMA
from chesslake.scratch import workspace
from chesslake.sources.folders import extract_month_from_path
from chesslake.sources.lake import Lake
from chesslake.sources.pgn_text import read_pgn


def export_pgn(lake: Lake, games: DataFrame) -> DataFrame:
    """Write games as PGN text, partitioned by month, and return them with their ``pgn_text``.

    Games without a site or result could not be parsed back, so they are skipped and counted per
    month in ``lake.export_counts``.
    """
    is_complete = F.isnotnull("site") & F.isnotnull("game_result")
    counts = games.groupBy("file_month").agg(
        F.count_if(is_complete).alias("exported"),
        F.count_if(~is_complete).alias("left_out"),
    )
    months = collect_distinct_months(games)
    rendered = games.filter(is_complete).withColumn("pgn_text", render_record())
    with lake.pgn_export.new_load(months) as output_dir:
        rows = rendered.select("file_month", strip_trailing_newline("pgn_text"))
        rows.write.partitionBy("file_month").text(output_dir)
    lake.export_counts.overwrite(counts, months)
    return rendered


def read_exported_games(lake: Lake) -> DataFrame:
    """Read back the games from the files written by :func:`export_pgn`."""
    games = filter_complete_games(
        parse_records(read_pgn(lake.spark, lake.pgn_export.locations()))
    )
    return games.withColumn("file_month", extract_month_from_path()).select(
        GAME_SCHEMA.names
    )


def rechunk(lake: Lake, blocks: DataFrame, months: Sequence[str]) -> DataFrame:
    """Rewrite stitched chunks as evenly sized, record-aligned files.

    Returns the record count, size and offset of each file as written.
    """
    file_keys = ["file_month", "file_no"]
    with workspace(lake.spark), lake.rechunked.new_load(months) as output_dir:
        sorted_df = (
            assign_records_to_files(blocks)
            .repartition(*file_keys)
            .sortWithinPartitions(*file_keys, "offset")
        )
        sorted_df.select(*file_keys, strip_trailing_newline("text")).write.partitionBy(
            *file_keys
        ).text(output_dir)

    output_paths = lake.rechunked.locations(months)
    path_pattern = r"/file_month=([^/]+)/file_no=([0-9]+)/[^/]+\z"
    cumulative_bytes = F.sum("text_bytes").over(
        Window.partitionBy("file_month").orderBy("file_no")
    )
    return (
        lake.spark.read.text(
            output_paths, lineSep=RECORD_BOUNDARY, recursiveFileLookup=True
        )
        .groupBy("_metadata.file_path", "_metadata.file_size")
        .count()
        .select(
            regexp_extract_or_null("file_path", path_pattern, 1).alias("file_month"),
            regexp_extract_or_null("file_path", path_pattern, 2)
            .cast("long")
            .alias("file_no"),
            F.col("count").alias("records"),
            F.col("file_size").alias("text_bytes"),
        )
        .withColumn("first_offset", cumulative_bytes - F.col("text_bytes"))
    )


def export_documents(lake: Lake, months: Sequence[str] | None = None) -> DataFrame:
    """Write the given months' documents (default: all) as JSON Lines for a document database.

    Documents use the application's field names and are keyed by ``_id``. Returns the written data.
    """
    months = lake.store.months() if months is None else lake.store.require(months)
    documents = rename_to_app_fields(
        lake.store.read(months).select(*DOCUMENT_SCHEMA.names, "doc_month")
    )
    with lake.document_export.new_load(months) as output_dir:
        documents.write.partitionBy("doc_month").json(
            output_dir, ignoreNullFields=False
        )
    reader = lake.spark.read.schema(documents.drop("doc_month").schema)
    return reader.json(lake.document_export.locations(months))


def export_keys(lake: Lake) -> DataFrame:
    """Write the consolidated keys as JSON Lines with application field names and read them back."""
    keys = to_key_documents(lake.consolidated_keys.read())
    with lake.key_export.new_load() as output_dir:
        keys.write.json(output_dir)
    return lake.spark.read.json(output_dir, keys.schema)
