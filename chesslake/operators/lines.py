"""Line-based PGN parsing, for text that arrives as a table of lines or as independent chunks.

More lenient than :mod:`chesslake.operators.records`: any line yields a key and a value, games are
not validated for completeness, and multi-line movetext is truncated to its first line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.functions.pgn import strip_carriage_returns
from chesslake.operators.running import with_running_aggregates
from chesslake.schemas import GAME_KEYS

LINES_PER_BLOCK = 65_536

_GAME_START = "Event"
_MOVETEXT_START = "1."


def _is_relevant_line(line: Column) -> Column:
    return (line != "") & ~line.contains("UTCTime")


def _extract_tag_key(line: Column) -> Column:
    tag_name = F.regexp_extract(line, r"\A[^\[]*+\[(\S*+)\s", 1)
    return F.when(line.startswith(_MOVETEXT_START), GAME_KEYS["moves"]).otherwise(
        tag_name
    )


def _extract_tag_value(line: Column) -> Column:
    quoted_value = F.regexp_extract(line, '(?s)"(.*)"', 1)
    return F.when(line.startswith(_MOVETEXT_START), line).otherwise(quoted_value)


def parse_tag_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``tag_key`` and ``tag_value``, dropping empty and UTCTime lines."""
    line = F.col("line_text")
    return (
        lines.filter(_is_relevant_line(line))
        .withColumns(
            {"tag_key": _extract_tag_key(line), "tag_value": _extract_tag_value(line)}
        )
        .drop("line_text")
    )


def with_game_ids(
    tag_lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Add a 1-based ``game_id`` within each ``file_id``; lines before the first game get 0."""
    numbered_lines = with_running_aggregates(
        tag_lines.withColumn(
            "start_of_game", (F.col("tag_key") == _GAME_START).cast("int")
        ),
        ["file_id"],
        F.expr(f"line_no DIV {lines_per_block}"),
        ["line_no"],
        sums={"game_id": "start_of_game"},
    )
    return numbered_lines.withColumn(
        "game_id", F.col("game_id") + F.col("start_of_game")
    )


def pivot_games(numbered_lines: DataFrame) -> DataFrame:
    """Pivot to one row per ``file_id`` and ``game_id``, taking the first value of each tag."""
    first_values = (
        F.expr(
            f"min_by(tag_value, line_no) FILTER (WHERE tag_key = '{key}') AS {column}"
        )
        for column, key in GAME_KEYS.items()
    )
    return numbered_lines.groupBy("file_id", "game_id").agg(*first_values)


def parse_trimmed_games(chunks: DataFrame) -> DataFrame:
    """Parse each chunk's ``pgn_text`` independently, dropping boundary games. Does not shuffle.

    The last game and any text before the first game are dropped because they may be truncated. If
    a chunk starts exactly on a game boundary, its last two games are dropped.
    """
    all_lines = F.split(strip_carriage_returns(F.col("pgn_text")), "\n")
    game_starts = F.transform(
        "keys", lambda key, index: F.when(key == _GAME_START, index + 1)
    )
    slice_args = "starts[game_id - 1], starts[game_id] - starts[game_id - 1]"
    games = (
        chunks.withColumn("lines", F.filter(all_lines, _is_relevant_line))
        .withColumns(
            {
                "keys": F.transform("lines", _extract_tag_key),
                "texts": F.transform("lines", _extract_tag_value),
            }
        )
        .withColumn("starts", F.array_compact(game_starts))
        .selectExpr("*", "posexplode_outer(starts) AS (game_id, next_start)")
        .filter("game_id > 0 AND game_id < size(starts) - if(get(starts, 0) = 1, 1, 0)")
        .selectExpr(
            *(name for name in chunks.columns if name != "pgn_text"),
            "bigint(game_id) AS game_id",
            f"slice(keys, {slice_args}) AS keys",
            f"slice(texts, {slice_args}) AS texts",
        )
    )
    first_values = {
        column: F.expr(f"get(texts, int(array_position(keys, '{key}')) - 1)")
        for column, key in GAME_KEYS.items()
    }
    return games.withColumns(first_values).drop("keys", "texts")
