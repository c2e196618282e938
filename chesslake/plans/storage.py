"""Vacuum data superseded by reruns and report storage usage per month."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.functions.text import regexp_extract_or_null
from chesslake.schemas import STRING, build_schema
from chesslake.sources import bronze
from chesslake.sources.files import list_files
from chesslake.sources.folders import exists
from chesslake.sources.lake import Lake
from chesslake.sources.tables import Table


def _count_stored_rows(table: Table, count_col: str) -> DataFrame:
    paths = [table.root] if exists(table.spark, table.root) else []
    rows = table.spark.read.schema(
        build_schema(file_month=STRING, site=STRING)
    ).parquet(*paths)
    return rows.groupBy("file_month").agg(F.count("*").alias(count_col))


def vacuum_and_measure(lake: Lake, older_than: timedelta) -> DataFrame:
    """Run :meth:`Lake.free_replaced`, then report the remaining storage per archived month.

    Counts cover all files on storage, including superseded ones, so stale copies are visible.
    """
    freed_bytes = lake.free_replaced(older_than)
    report_rows = [(month, freed_bytes[month]) for month in lake.raw_months()]
    bronze_sizes = (
        list_files(lake.spark, [lake.bronze.root], bronze.SUFFIX)
        .groupBy(
            regexp_extract_or_null("path", r"/file_month=([^/]+)/[^/]+\z").alias(
                "file_month"
            )
        )
        .agg(F.sum("length").alias("bronze_bytes"))
    )
    return (
        lake.spark.createDataFrame(report_rows, "file_month string, freed_bytes long")
        .join(bronze_sizes, "file_month", "left")
        .join(_count_stored_rows(lake.silver, "silver_rows"), "file_month", "left")
        .join(
            _count_stored_rows(lake.games_with_eval, "gold_rows"), "file_month", "left"
        )
        .fillna(0)
        .select("file_month", "bronze_bytes", "silver_rows", "gold_rows", "freed_bytes")
    )
