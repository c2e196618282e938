"""Convert gold games to documents for the quiz application's document store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.functions.dates import format_instant
from chesslake.functions.text import regexp_extract_or_null
from chesslake.months import MONTH_PATTERN, UNKNOWN_MONTH
from chesslake.operators.ranking import desc_timestamp_terms, deduplicate_by_key
from chesslake.schemas import DOCUMENT_SCHEMA, GAME_KEYS

# Format and time zone that the application expects for a document's publication timestamp.
UPDATED_FORMAT = "dd-MM-yyyy HH:mm:ss"
UPDATED_ZONE = "America/Chicago"

# Maps column names to the application's field names; game columns use their PGN tag names.
FIELD_NAMES = GAME_KEYS | {
    "doc_id": "_id",
    "game_id": "GameID",
    "numeric_game_id": "NumericGameID",
    "elo_diff": "EloDiff",
    "number_of_moves": "NumberOfMoves",
    "elo_range": "EloRange",
    "result_comment": "ResultComment",
    "updated": "Updated",
}
# Schema of the consolidated key entries, using the application's field names.
_KEY_ENTRIES_SCHEMA = (
    "array<struct<Month: string, Range: struct<Min: bigint, Max: bigint>>>"
)


def doc_month() -> Column:
    """Extract the month prefix of ``doc_id``, which is the store's partition key."""
    return F.coalesce(
        regexp_extract_or_null("doc_id", rf"\A({MONTH_PATTERN})"), F.lit(UNKNOWN_MONTH)
    )


def to_documents(gold_games: DataFrame) -> DataFrame:
    """Map gold games to the document schema, keeping ``written_at`` to order document versions."""
    return gold_games.withColumns(
        {
            "elo_range": F.col("elo_range").cast("string"),
            "updated": format_instant("written_at", UPDATED_FORMAT, UPDATED_ZONE),
            "doc_month": doc_month(),
        }
    ).select(*DOCUMENT_SCHEMA.names, "written_at", "doc_month")


def newest_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the latest ``written_at``. Null timestamps rank last."""
    return deduplicate_by_key(documents, ["doc_id"], desc_timestamp_terms("written_at"))


def filter_latest_runs(gold_games: DataFrame) -> DataFrame:
    """Return the rows from each month's most recent sampling run."""
    latest_runs = gold_games.groupBy("file_month").agg(
        F.max("written_at").alias("written_at")
    )
    return gold_games.join(
        F.broadcast(latest_runs), ["file_month", "written_at"], "left_semi"
    )


def rename_to_app_fields(df: DataFrame) -> DataFrame:
    """Rename game or document columns to their PGN tags and the application's field names."""
    return df.withColumnsRenamed(FIELD_NAMES)


def to_key_documents(consolidated_keys: DataFrame) -> DataFrame:
    """Map consolidated keys to the application's field names."""
    return consolidated_keys.selectExpr(
        "event_name AS Event",
        f"CAST(game_ids AS {_KEY_ENTRIES_SCHEMA}) AS GameIDs",
        "id AS ID",
    )
