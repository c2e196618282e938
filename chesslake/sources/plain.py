"""Export silver games to stable Parquet paths for readers that do not support table versioning.

    plain_games/file_month=2024-03/day=2024.03.01/part-....parquet

The export doubles silver's storage, so it is opt-in. Once it exists, every job that modifies silver
also refreshes it.
"""

import json
import uuid

from pyspark.sql import functions as F

from chesslake.functions.text import is_full_match
from chesslake.schemas import GAME_SCHEMA, GAME_COLUMNS
from chesslake.session import overridden
from chesslake.sources import folders
from chesslake.sources.files import MIB
from chesslake.sources.tables import Table

_LOAD_MANIFEST_FILE = "_loads.json"
# Partition for games with a missing or malformed date. The files keep the original ``utc_date``.
_UNDATED_PARTITION = "undated"

_BYTES_PER_TASK = 32 * MIB
_FILES_PER_TASK = 16
# Each source file contains a single date, so no shuffle is needed. Allowing one concurrent writer
# per input file also avoids a sort within each task, which would spill.
_FILE_SCAN_CONF = {
    "spark.sql.files.maxPartitionBytes": _BYTES_PER_TASK,
    "spark.sql.files.openCostInBytes": _BYTES_PER_TASK // _FILES_PER_TASK,
    "spark.sql.maxConcurrentOutputFileWriters": _FILES_PER_TASK + 1,
}
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": _BYTES_PER_TASK}


class ParquetExport:
    """An export of the current games in ``table`` under ``root``, partitioned by month."""

    def __init__(self, table: Table, root: str):
        self.table = table
        self.root = root
        table.followers.append(self._follow)

    def location(self, month: str) -> str:
        """Return the partition path for a month, which is stable across reloads."""
        return f"{self.root}/file_month={month}"

    def refresh(self) -> list[str]:
        """Create or incrementally update the export, and return the refreshed months.

        Months are written to a staging directory and then swapped in, so a failed write leaves the
        existing data intact. Replaced partitions are moved to ``<root>_replaced``.
        """
        spark = self.table.spark
        loads = self.table.version().loads
        folders.make_folder(spark, self.root)
        stale_months = [
            month for month in sorted(loads) if self._sources(month) != loads[month]
        ]
        if not stale_months:
            return stale_months
        games_df = self.table.read(stale_months).select(GAME_SCHEMA.names)
        has_valid_date = is_full_match("utc_date", r"[0-9]{4}\.[0-9]{2}\.[0-9]{2}")
        export_df = games_df.withColumn(
            "day",
            F.when(has_valid_date, F.col("utc_date")).otherwise(_UNDATED_PARTITION),
        )
        with folders.passing_folder(spark, self.root, "_staged") as staging_dir:
            with overridden(spark, _FILE_SCAN_CONF):
                writer = export_df.write.options(**_PARQUET_OPTIONS)
                writer.parquet(staging_dir, partitionBy=["file_month", "day"])
            for month in stale_months:
                staged_path = f"{staging_dir}/file_month={month}"
                if not folders.exists(spark, staged_path):
                    games_df.select(*GAME_COLUMNS).limit(0).write.parquet(
                        f"{staged_path}/day={_UNDATED_PARTITION}"
                    )
                folders.create_marker(
                    spark,
                    f"{staged_path}/{_LOAD_MANIFEST_FILE}",
                    json.dumps(loads[month]),
                )
                self._swap_in(staged_path, month)
        return stale_months

    def _follow(self) -> None:
        if folders.exists(self.table.spark, self.root):
            self.refresh()

    def _sources(self, month: str) -> list[str] | None:
        spark = self.table.spark
        manifest_path = f"{self.location(month)}/{_LOAD_MANIFEST_FILE}"
        if not folders.exists(spark, manifest_path):
            return None
        return json.loads(folders.read_marker(spark, manifest_path))

    def _swap_in(self, staged_path: str, month: str) -> None:
        spark = self.table.spark
        target_path = self.location(month)
        if folders.exists(spark, target_path):
            folders.move(
                spark, target_path, f"{self.root}_replaced/{month}-{uuid.uuid4().hex}"
            )
        folders.move(spark, staged_path, target_path)
