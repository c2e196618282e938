"""Plain Parquet snapshots of the lake's layers, each stored as ``<name>.parquet`` in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chesslake import schemas
from chesslake.schemas import BINARY, TIMESTAMP, LONG, STRING, build_schema
from chesslake.sources.files import MAX_FILE_AGE, MIB

_BATCH_BYTES_PER_CORE = 256 * MIB


@dataclass(frozen=True)
class Dataset:
    """A Parquet file or folder with an explicit schema."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full dataset as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def append(self, df: DataFrame, data_dir: str) -> None:
        """Append ``df`` to the dataset as new files."""
        df.select(self.schema.names).write.parquet(
            f"{data_dir}/{self.name}.parquet", "append"
        )

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset as a file stream, with micro-batches sized to the cluster."""
        batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        reader = spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
        )
        # The streaming file source only accepts a single file via a glob pattern, hence the braces.
        return reader.schema(self.schema).parquet(f"{data_dir}/{{{self.name}.parquet}}")


PGN_ARCHIVES = Dataset(
    "pgn_archives",
    build_schema(
        archive_id=LONG,
        file_month=STRING,
        file_name=STRING,
        fetched_at=TIMESTAMP,
        payload=BINARY,
    ),
)
PGN_CHUNKS = Dataset(
    "pgn_chunks",
    build_schema(
        chunk_id=LONG,
        file_month=STRING,
        chunk_no=LONG,
        landed_at=TIMESTAMP,
        pgn_text=STRING,
    ),
)
PGN_LINES = Dataset(
    "pgn_lines", build_schema(file_id=LONG, line_no=LONG, line_text=STRING)
)
SILVER_GAMES = Dataset("silver_games", schemas.LOADED_GAME_SCHEMA)
GOLD_GAMES = Dataset("gold_games", schemas.GOLD_GAME_SCHEMA)
STORE_DOCUMENTS = Dataset("store_documents", schemas.DOCUMENT_SCHEMA)
MONTH_KEYS = Dataset("month_keys", schemas.KEY_RANGE_SCHEMA)
GAME_REQUESTS = Dataset(
    "game_requests",
    build_schema(request_id=LONG, site=STRING, file_month=STRING, record_no=LONG),
)

DATASETS = (
    PGN_ARCHIVES,
    PGN_CHUNKS,
    PGN_LINES,
    SILVER_GAMES,
    GOLD_GAMES,
    STORE_DOCUMENTS,
    MONTH_KEYS,
    GAME_REQUESTS,
)
