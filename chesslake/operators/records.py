"""Parse blocks of PGN text into one row per game, without a shuffle.

All text is either parsed as a game or rejected with a reason; nothing is dropped silently.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.functions import pgn
from chesslake.functions.text import split_non_empty_lines
from chesslake.operators.tuning import with_columns_once
from chesslake.schemas import (
    GAME_TAGS,
    BINARY_ARRAY,
    REJECTED_COLUMN,
    REJECTED_RECORD_SCHEMA,
)

STRAY_TEXT = "stray_text"

_REQUIRED_TAGS = {column: GAME_TAGS[column] for column in ("site", "game_result")}
_OTHER_TAGS = {
    column: tag for column, tag in GAME_TAGS.items() if column not in _REQUIRED_TAGS
}
_OTHER_TAGS |= {"utc_time": "UTCTime"}


def split_blocks_into_pieces(blocks: DataFrame) -> DataFrame:
    """Replace the binary ``content`` of record-aligned blocks with a ``pieces`` array."""
    text = pgn.strip_carriage_returns(F.col("content").cast("string"))
    return blocks.withColumn(
        "pieces", pgn.split_on_record_boundary(text).cast(BINARY_ARRAY)
    ).drop("content")


def split_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one ``text`` row per record, splitting them into pieces first if needed.

    ``position`` is the 1-based index of a record in its block, or 0 for text before the first one.
    If the input has ``records_before``, ``record_no`` is added too, also 0 for such leading text.
    """
    blocks = blocks if "pieces" in blocks.columns else split_blocks_into_pieces(blocks)
    is_record = F.col("position") > 0
    piece = F.col("text").cast("string")
    text = F.when(is_record, F.concat(F.lit(pgn.RECORD_START), piece))
    records = (
        blocks.select("*", F.posexplode_outer("pieces").alias("position", "text"))
        .filter(is_record | piece.rlike("[^\n]"))
        .withColumn("text", text.otherwise(F.substr(piece, F.lit(2))))
        .drop("pieces")
    )
    if "records_before" not in blocks.columns:
        return records
    record_no = F.when(
        is_record, F.col("records_before") + F.col("position")
    ).otherwise(0)
    return records.withColumn("record_no", record_no).drop("records_before")


def _tag_columns(tags: Mapping[str, str]) -> dict[str, Column]:
    return {
        column: pgn.tag_value(F.col("tag_text"), tag) for column, tag in tags.items()
    }


def parse_records(records: DataFrame) -> DataFrame:
    """Add the game columns, ``utc_time`` and ``tag_text`` (the part of ``text`` holding all tags).

    ``reason`` is null for a complete record: one that has ``Site`` and ``Result`` tags and whose
    last line ends with that result. If a tag is repeated, its first value is used. Optional tags
    are only extracted when they are used downstream.
    """
    text = F.col("text")
    header = F.col("header")
    move_lines = F.col("move_lines")
    has_moves = F.size(move_lines) > 0
    trailing_lines = F.when(has_moves, move_lines).otherwise(
        split_non_empty_lines(text)
    )
    reason = (
        F.when(~text.startswith(pgn.RECORD_START), STRAY_TEXT)
        .when(F.isnull("site"), "no_site")
        .when(F.isnull("game_result"), "no_result")
        .when(
            ~F.endswith(F.try_element_at(trailing_lines, F.lit(-1)), "game_result"),
            "cut_short",
        )
    )
    sections = (
        records.withColumn("header", pgn.header(text))
        .withColumn("move_lines", pgn.move_lines(text, header))
        # Tags can also appear after the first line of moves.
        .withColumn("tag_text", F.when(F.size(move_lines) > 1, text).otherwise(header))
        .withColumns(_tag_columns(_REQUIRED_TAGS))
    )
    eval_once_cols = {name: F.col(name) for name in ("tag_text", *_REQUIRED_TAGS)}
    eval_once_cols |= {
        "moves": F.when(has_moves, F.array_join(move_lines, " ")),
        "reason": reason,
    }
    parsed = with_columns_once(sections, eval_once_cols).withColumns(
        _tag_columns(_OTHER_TAGS)
    )
    return parsed.drop("header", "move_lines")


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Split blocks into records and parse them."""
    return parse_records(split_records(blocks))


def filter_complete_games(parsed: DataFrame) -> DataFrame:
    """Return the records that are complete games."""
    return parsed.filter(F.isnull("reason")).drop("text", "reason")


def flag_rejects(parsed: DataFrame) -> DataFrame:
    """Add ``rejected``: null for complete games, and a quarantine entry for all other rows."""
    derived_cols = {
        "site": F.when(F.col("reason") != STRAY_TEXT, F.col("site")),
        "line_count": F.size(split_non_empty_lines("text")).cast("long"),
    }
    existing_cols = {
        name: F.col(name)
        for name in REJECTED_RECORD_SCHEMA.names
        if name in parsed.columns
    }
    null_defaults = {
        field.name: F.lit(None).cast(field.dataType) for field in REJECTED_RECORD_SCHEMA
    }
    entry = F.struct(
        *(
            value.alias(name)
            for name, value in (null_defaults | existing_cols | derived_cols).items()
        )
    )
    return parsed.withColumn(REJECTED_COLUMN, F.when(F.isnotnull("reason"), entry))


def parse_and_flag_blocks(blocks: DataFrame) -> DataFrame:
    """Split blocks into records, parse them and flag those that are not complete games."""
    return flag_rejects(parse_blocks(blocks))


def rejected_records(flagged: DataFrame) -> DataFrame:
    """Return the quarantine entries added by :func:`flag_rejects`."""
    return flagged.filter(F.isnotnull(REJECTED_COLUMN)).select(f"{REJECTED_COLUMN}.*")
