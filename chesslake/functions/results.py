"""Column expressions and aggregations for game results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of the Result tag.
WHITE_WINS = "1-0"
DRAW = "1/2-1/2"
BLACK_WINS = "0-1"
UNFINISHED = "*"

# Values of the Termination tag for games played to completion.
NORMAL = "Normal"
TIME_FORFEIT = "Time forfeit"

RESULT_COUNT_COLUMNS = ("games", "white_wins", "draws", "black_wins")


def is_finished() -> Column:
    """Return whether the game ended in a win or a draw."""
    return F.col("game_result").isin(WHITE_WINS, DRAW, BLACK_WINS)


def white_score() -> Column:
    """Return White's score, or null if the game is unfinished."""
    result = F.col("game_result")
    return (
        F.when(result == WHITE_WINS, 1.0)
        .when(result == DRAW, 0.5)
        .when(result == BLACK_WINS, 0.0)
    )


def result_count_aggs() -> list[Column]:
    """Return aggregate expressions for the total game count and the count per result."""
    result = F.col("game_result")
    return [
        F.count("*").alias("games"),
        F.count_if(result == WHITE_WINS).alias("white_wins"),
        F.count_if(result == DRAW).alias("draws"),
        F.count_if(result == BLACK_WINS).alias("black_wins"),
    ]


def sum_aggs(*columns: str) -> list[Column]:
    """Return aggregate expressions that sum partial counts, preserving the column names."""
    return [F.sum(column).alias(column) for column in columns]


def result_comment(movetext: Column) -> Column:
    """The ending in words, such as ``Black wins on time``; a ``#`` in the text marks a mate."""
    result = F.col("game_result")
    termination = F.col("termination")
    winner = F.when(result == WHITE_WINS, "White").when(result == BLACK_WINS, "Black")
    # Split first so that the much slower regex scans only the last few moves, if any.
    movetext_tail = F.concat(F.lit("#"), F.get(F.split(movetext, "#", 2), 1))
    is_mate = movetext_tail.rlike(r"#\s")
    normal_win_reason = F.when(is_mate, "by checkmate").otherwise("by resignation")
    win_reason = F.when(termination == TIME_FORFEIT, "on time").when(
        (termination == NORMAL) & movetext.isNotNull(), normal_win_reason
    )
    return F.coalesce(
        F.when(result == DRAW, "Draw"),
        F.concat(winner, F.lit(" wins "), win_reason),
        F.lit("End of Game"),
    )
