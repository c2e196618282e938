"""Column names and schema definitions for every layer of the lake."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()
BINARY_ARRAY = ArrayType(BINARY)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge schemas and add columns; a repeated column keeps its position but gets the new type."""
    column_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Maps each game column to its PGN tag; "Moves" is a placeholder for the movetext.
GAME_KEYS = {
    "utc_date": "UTCDate",
    "event_name": "Event",
    "time_control": "TimeControl",
    "opening": "Opening",
    "eco": "ECO",
    "site": "Site",
    "termination": "Termination",
    "moves": "Moves",
    "game_result": "Result",
    "white": "White",
    "white_title": "WhiteTitle",
    "white_elo": "WhiteElo",
    "white_rating_diff": "WhiteRatingDiff",
    "black": "Black",
    "black_title": "BlackTitle",
    "black_elo": "BlackElo",
    "black_rating_diff": "BlackRatingDiff",
}
GAME_COLUMNS = tuple(GAME_KEYS)
GAME_TAGS = {column: tag for column, tag in GAME_KEYS.items() if column != "moves"}
RATING_COLUMNS = ("white_elo", "black_elo", "white_rating_diff", "black_rating_diff")

# Raw and bronze layers.
ARCHIVE_SCHEMA = build_schema(
    archive_id=LONG,
    file_month=STRING,
    fetched_at=TIMESTAMP,
    path=STRING,
    problem=STRING,
)
ARCHIVE_LEDGER_SCHEMA = build_schema(
    ARCHIVE_SCHEMA, status=STRING, text_bytes=LONG, game_starts=LONG, text_sha256=STRING
)
EMPTY_FILE_SCHEMA = build_schema(
    file_month=STRING,
    stream=STRING,
    batch=LONG,
    path=STRING,
    modificationTime=TIMESTAMP,
    length=LONG,
)
FRAGMENT_SCHEMA = build_schema(
    file_month=STRING,
    chunk_no=LONG,
    byte_offset=LONG,
    chunk_bytes=ArrayType(LONG),
    content=BINARY,
    starts_clean=BOOLEAN,
    ends_clean=BOOLEAN,
)
OFFSET_INDEX_SCHEMA = build_schema(
    file_month=STRING,
    record_no=LONG,
    chunk_no=LONG,
    byte_offset=LONG,
    site=STRING,
    is_whole=BOOLEAN,
)
# Holds a row's rejection details (REJECTED_RECORD_SCHEMA), if any, before the row is written.
REJECTED_COLUMN = "rejected"
REJECTED_RECORD_SCHEMA = build_schema(
    file_month=STRING,
    archive_id=LONG,
    record_no=LONG,
    chunk_no=LONG,
    reason=STRING,
    site=STRING,
    line_count=LONG,
    text=STRING,
)

# Silver layer.
_PARSED_SCHEMA = build_schema(**dict.fromkeys(GAME_COLUMNS, STRING))
_CURATED_SCHEMA = build_schema(
    _PARSED_SCHEMA,
    **dict.fromkeys(RATING_COLUMNS, INT),
    elo_diff=INT,
    number_of_moves=INT,
    elo_range=INT,
    result_comment=STRING,
)
GAME_SCHEMA = build_schema(build_schema(file_month=STRING), _PARSED_SCHEMA)
CURATED_GAME_SCHEMA = build_schema(build_schema(file_month=STRING), _CURATED_SCHEMA)
ARCHIVE_ORIGIN_SCHEMA = build_schema(
    archive_id=LONG, record_no=LONG, fetched_at=TIMESTAMP
)
LOADED_GAME_SCHEMA = build_schema(
    build_schema(game_id=LONG), GAME_SCHEMA, loaded_at=TIMESTAMP
)
TRIMMED_GAME_SCHEMA = build_schema(
    build_schema(chunk_id=LONG, game_id=LONG), GAME_SCHEMA
)

# Gold layer and document store.
_NUMBERED_SCHEMA = build_schema(
    build_schema(doc_id=STRING, game_id=STRING, numeric_game_id=LONG), _CURATED_SCHEMA
)
GOLD_GAME_SCHEMA = build_schema(
    _NUMBERED_SCHEMA, file_month=STRING, written_at=TIMESTAMP
)
DOCUMENT_SCHEMA = build_schema(_NUMBERED_SCHEMA, elo_range=STRING, updated=STRING)
KEY_RANGE_SCHEMA = build_schema(
    key_id=STRING,
    file_month=STRING,
    event_name=STRING,
    min_game_id=LONG,
    max_game_id=LONG,
)
CONSOLIDATED_KEYS_SCHEMA = build_schema(
    event_name=STRING,
    game_ids=ArrayType(
        build_schema(month=STRING, range=build_schema(min=LONG, max=LONG))
    ),
    id=STRING,
)
MONTH_REPORT_SCHEMA = build_schema(
    file_month=STRING, report=STRING, label=STRING, games=LONG, share=DoubleType()
)
DAILY_RESULT_SCHEMA = build_schema(
    game_date=DateType(),
    speed=STRING,
    games=LONG,
    white_wins=LONG,
    draws=LONG,
    black_wins=LONG,
)
SESSION_SCHEMA = build_schema(
    player=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP, games=LONG, wins=LONG
)
PLAYER_SKETCH_SCHEMA = build_schema(
    file_month=STRING, speed=STRING, appearances=LONG, sketch=BINARY
)
EXPORT_COUNT_SCHEMA = build_schema(file_month=STRING, exported=LONG, left_out=LONG)
SITE_COUNT_SCHEMA = build_schema(
    file_month=STRING, event_name=STRING, elo_range=INT, site=STRING, copies=LONG
)
