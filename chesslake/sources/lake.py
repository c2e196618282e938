"""Data lake layout: table definitions and their storage paths."""

import re
from collections import Counter
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from chesslake import schemas, scratch
from chesslake.schemas import (
    ARCHIVE_ORIGIN_SCHEMA,
    TIMESTAMP,
    LONG,
    STRING,
    build_schema,
)
from chesslake.sources.folders import locations_by_month, qualify_path
from chesslake.sources.plain import ParquetExport
from chesslake.sources.tables import Table
from chesslake.sources.versions import VersionedFolder

_DATE_PARTITION_COLUMNS = ("utc_date",)
_STRATUM_PARTITION_COLUMNS = ("event_name", "elo_range")


class Lake:
    """The raw, bronze, silver and gold layers under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)
        table = self.table

        # Landing directories for incoming files.
        self.raw_folder = f"{self.root}/raw"
        self.chunk_folder = f"{self.root}/bronze/chunks"

        self.bronze = self.folder("bronze/text")
        self.archive_ledger = table("bronze/archives", schemas.ARCHIVE_LEDGER_SCHEMA)
        self.rechunked = self.folder("bronze/rechunked")
        self.offset_index = table("bronze/offset_index", schemas.OFFSET_INDEX_SCHEMA)
        self.empty_files = table("bronze/empty_files", schemas.EMPTY_FILE_SCHEMA)
        self.unfinished_text = table("bronze/unfinished", schemas.FRAGMENT_SCHEMA)

        self.damaged_archives = table("quarantine/archives", schemas.ARCHIVE_SCHEMA)
        self.rejected_records = table(
            "quarantine/records", schemas.REJECTED_RECORD_SCHEMA
        )
        self.games_without_site = table(
            "quarantine/games_without_site", schemas.LOADED_GAME_SCHEMA
        )

        silver_options = {
            "optional": ARCHIVE_ORIGIN_SCHEMA.names,
            "quarantine": self.rejected_records,
        }
        self.silver = table(
            "silver/games",
            build_schema(ARCHIVE_ORIGIN_SCHEMA, schemas.GAME_SCHEMA),
            _DATE_PARTITION_COLUMNS,
            **silver_options,
        )
        self.curated = table(
            "silver/curated",
            build_schema(ARCHIVE_ORIGIN_SCHEMA, schemas.CURATED_GAME_SCHEMA),
            _DATE_PARTITION_COLUMNS,
            **silver_options,
        )
        self.plain_silver = ParquetExport(
            self.silver, f"{self.root}/silver/plain_games"
        )
        self.trimmed = table(
            "silver/trimmed", schemas.TRIMMED_GAME_SCHEMA, _DATE_PARTITION_COLUMNS
        )
        self.latest_games = table(
            "silver/latest_games",
            build_schema(schemas.LOADED_GAME_SCHEMA, copies=LONG),
            _DATE_PARTITION_COLUMNS,
        )
        self.latest_curated = table("silver/latest_curated", self.curated.schema)

        self.games_with_eval = table("gold/games_with_eval", schemas.GAME_SCHEMA)
        self.month_reports = table("gold/month_reports", schemas.MONTH_REPORT_SCHEMA)
        self.quiz_games = table(
            "gold/quiz_games", schemas.GOLD_GAME_SCHEMA, _STRATUM_PARTITION_COLUMNS
        )
        self.keys = table("gold/keys", schemas.KEY_RANGE_SCHEMA)
        self.consolidated_keys = table(
            "gold/consolidated_keys",
            schemas.CONSOLIDATED_KEYS_SCHEMA,
            month_column=None,
            file_format="json",
        )
        self.sample_candidates = table(
            "gold/sample_candidates", schemas.SITE_COUNT_SCHEMA
        )
        self.daily_results = table(
            "gold/daily_results", schemas.DAILY_RESULT_SCHEMA, month_column=None
        )
        self.sessions = table(
            "gold/sessions",
            build_schema(schemas.SESSION_SCHEMA, start_month=STRING),
            month_column="start_month",
        )
        self.player_sketches = table(
            "gold/player_sketches", schemas.PLAYER_SKETCH_SCHEMA
        )
        self.rating_model = self.folder("gold/rating_model", month_column=None)

        self.store = table(
            "store/documents",
            build_schema(
                schemas.DOCUMENT_SCHEMA, written_at=TIMESTAMP, doc_month=STRING
            ),
            month_column="doc_month",
            optional=("written_at",),
        )
        self.pgn_export = self.folder("export/pgn")
        self.export_counts = table("export/counts", schemas.EXPORT_COUNT_SCHEMA)
        self.document_export = self.folder("export/documents", "doc_month")
        self.key_export = self.folder("export/keys", month_column=None)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared checkpoint directory."""
        return cls(spark, scratch.new_scratch_path(spark, "lake"))

    def contents(self) -> dict[str, VersionedFolder]:
        """Return the built-in tables and versioned folders, keyed by name."""
        attributes = vars(self).items()
        return {
            name: value
            for name, value in attributes
            if isinstance(value, VersionedFolder)
        }

    def tables(self) -> dict[str, Table]:
        """Return the built-in tables, keyed by name."""
        return {
            name: dataset
            for name, dataset in self.contents().items()
            if isinstance(dataset, Table)
        }

    def create_views(self) -> None:
        """Register the current snapshot of each built-in table as a Spark SQL temporary view."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def free_replaced(self, older_than: timedelta) -> Counter[str]:
        """Vacuum superseded data and return the bytes freed per month.

        Only deletes data that this instance wrote and then replaced at least ``older_than`` ago.
        Current and uncommitted loads, input files and data written by other runs are untouched.
        """
        return sum(
            (dataset.free_replaced(older_than) for dataset in self.contents().values()),
            Counter(),
        )

    def raw_months(self) -> list[str]:
        """Return the months that have archives in the landing directory."""
        return sorted(locations_by_month(self.spark, self.raw_folder))

    def chunk_months(self) -> list[str]:
        """Return the months that have chunk files in the landing directory."""
        return sorted(locations_by_month(self.spark, self.chunk_folder))

    def folder(
        self, path: str, month_column: str | None = "file_month"
    ) -> VersionedFolder:
        """Return the versioned folder at ``path``, relative to the lake root."""
        return VersionedFolder(self.spark, f"{self.root}/{path}", month_column)

    def table(self, path: str, schema: StructType, partition_by=(), **options) -> Table:
        """Return the table at ``path`` under the root, passing ``options`` to :class:`Table`."""
        return Table(self.spark, f"{self.root}/{path}", schema, partition_by, **options)

    def analysis(self, name: str, schema: StructType) -> Table:
        """Return the gold table that stores the results of a user-defined analysis."""
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_-]*", name):
            raise ValueError(f"an analysis needs a plain name, got {name!r}")
        return self.table(f"gold/analyses/{name}", schema)

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.root}/checkpoints/{stream_name}"
