"""Movetext parsing: game length, half-moves (plies) and engine annotations in comments.

Tokens are separated by spaces and ``{ comments }``; a ply is a token that starts with a letter.
The array functions return one element per ply, so their results align by index. Moves are parsed
as text and are not checked for legality.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from chesslake.functions.text import ColumnOrName, as_column, regexp_extract_or_null

_MOVE_NUMBER = r"(?<![0-9])([0-9]++)\.(?:\.\.)? "

_REST_OF_COMMENT = r"[^}]*\}?"
# Matches a space, a comment or a non-ply token.
_NON_PLY_TOKEN = r"(?> |\{" + _REST_OF_COMMENT + r"|\P{Alpha}[^ {]*)"
# Fast path for the usual separator between two plies. Trying it first cuts runtime by a third.
_COMMENT_AND_NUMBER = r"(?>(?: \{[^}]*\})?(?: \d+\.+ | )?)"
_UP_TO_NEXT_PLY = rf"{_COMMENT_AND_NUMBER}(?:(?=\p{{Alpha}})|{_NON_PLY_TOKEN}*+)"
_TOKEN = r"(?>[^ {]+)"
_NEXT_PLY = f"(?>{_UP_TO_NEXT_PLY}{_TOKEN})"


class PgnCommand(NamedTuple):
    """A comment annotation of the form ``[<name><value>]``, where ``value`` is a regex."""

    name: str
    value: str


# EVAL: evaluation in pawns from White's perspective. MATE: moves to a forced mate, negative for
# Black. CLOCK: remaining time of the player who moved.
EVAL = PgnCommand("%eval ", r"-?\d{1,4}(?:\.\d\d?)?")
MATE = PgnCommand("%eval #", r"-?\d{1,3}")
CLOCK = PgnCommand("%clk ", r"\d{1,3}:\d\d:\d\d")


def has_eval(moves: ColumnOrName = "moves") -> Column:
    """Return whether the game has engine evaluations."""
    return F.contains(moves, F.lit("eval"))


def number_of_moves(moves: ColumnOrName = "moves") -> Column:
    """Return the last move number (``12.`` or ``12...``) in the movetext, or 0 if there is none."""
    # The number is almost always at the last ". ", so check there first to avoid a full scan.
    tail_match = regexp_extract_or_null(
        F.substring_index(moves, ". ", -2), _MOVE_NUMBER
    )
    fallback_match = regexp_extract_or_null(moves, rf"(?s)\A.*{_MOVE_NUMBER}")
    return F.coalesce(F.coalesce(tail_match, fallback_match).try_cast("int"), F.lit(0))


def _extract_per_ply(moves: ColumnOrName, pattern: str) -> Column:
    # Anchor each match to the end of the previous one so that none can start inside a comment.
    return F.regexp_extract_all(moves, F.lit(rf"\G{_UP_TO_NEXT_PLY}{pattern}"), 1)


def split_plies(moves: ColumnOrName = "moves") -> Column:
    """Split movetext by ply, for :func:`extract_ply_token` and :func:`extract_ply_value`."""
    return _extract_per_ply(moves, f"({_TOKEN}{_UP_TO_NEXT_PLY})")


def extract_ply_token(ply_text: Column) -> Column:
    """Extract the ply as written, including any annotation suffix such as ``?!``."""
    return F.substring_index(F.substring_index(ply_text, " ", 1), "{", 1)


def extract_ply_value(ply_text: Column, command: PgnCommand) -> Column:
    """Extract the first value of ``command`` from the ply's comments, or ``''`` if absent."""
    value = F.regexp_extract(
        ply_text, r"\{[^{}]*?" + rf"\[{command.name}({command.value})\]", 1
    )
    return F.when(ply_text.contains(command.name), value).otherwise("")


def extract_san_moves(moves: ColumnOrName = "moves") -> Column:
    """Extract the plies in standard algebraic notation, without ``!`` and ``?`` suffixes."""
    return _extract_per_ply(moves, r"([^ {]*[^ {!?])[!?]*")


def _annotation_pattern(command: PgnCommand) -> str:
    """Build a regex that captures the first value of ``command`` in the comments after a ply."""
    comment_prefix = r"(?: \{ |" + _NON_PLY_TOKEN + r"*?\{[^}]*?)"
    return rf"{comment_prefix}\[{command.name}({command.value})\]{_REST_OF_COMMENT}"


def extract_ply_values(command: PgnCommand, moves: ColumnOrName = "moves") -> Column:
    """Extract the value of ``command`` for every ply, or an empty array if it never occurs."""
    annotated = F.when(
        F.contains(moves, F.lit(command.name)), as_column(moves)
    ).otherwise("")
    return _extract_per_ply(annotated, f"{_TOKEN}(?:{_annotation_pattern(command)})?")


def extract_value_at_ply(
    ply: int, command: PgnCommand, moves: ColumnOrName = "moves"
) -> Column:
    """Extract the value of ``command`` at a 1-based ply, or ``''`` if absent or out of range."""
    return F.regexp_extract(
        moves, rf"\A{_NEXT_PLY}{{{ply}}}+{_annotation_pattern(command)}", 1
    )


def truncate_to_ply(ply: int, moves: ColumnOrName = "moves") -> Column:
    """Truncate the movetext after ``ply``, for queries that do not depend on later plies."""
    return F.regexp_extract(moves, rf"\A{_NEXT_PLY}{{0,{ply}}}+", 0)


def centipawns(pawns: Column) -> Column:
    """Convert an :data:`EVAL` value from pawns to centipawns; ``''`` becomes null."""
    return F.when(pawns != "", F.rint(pawns.cast("double") * 100).cast("int"))
