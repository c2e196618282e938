"""Expressions that parse a game's event name and time control."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chesslake.functions.text import ColumnOrName, as_column, regexp_extract_or_null

# Stripped from an event name to leave only the speed: the tournament URL and stop words.
_URL_PATTERN = r"http\S+"
_STOP_WORDS = ("game", "tournament", "Rated", "swiss")

# Most games are non-tournament games at one of these speeds.
_STANDARD_SPEEDS = ("Blitz", "Bullet", "Rapid", "Classical")

_TIME_CONTROL_PATTERN = r"\A([0-9]{1,6})\+([0-9]{1,6})\z"


def speed(event_name: ColumnOrName = "event_name") -> Column:
    """Extract the speed, such as ``Blitz``, normalizing ``Standard`` in old dumps to ``Rapid``."""
    stripped_name = F.trim(
        F.regexp_replace(event_name, "|".join((_URL_PATTERN, *_STOP_WORDS)), "")
    )
    # Fast path: match the common event names exactly so most rows skip the much slower regex.
    exact_matches = (
        F.when(as_column(event_name) == f"Rated {name} game", name)
        for name in _STANDARD_SPEEDS
    )
    return F.coalesce(
        *exact_matches, F.regexp_replace(stripped_name, r"\AStandard\z", "Rapid")
    )


def tournament(event_name: ColumnOrName = "event_name") -> Column:
    """Extract the tournament URL, or null for a non-tournament game."""
    return regexp_extract_or_null(event_name, _URL_PATTERN, 0)


def base_seconds(time_control: ColumnOrName = "time_control") -> Column:
    """Extract the base time from a time control like ``180+2``, or null for any other format."""
    return regexp_extract_or_null(time_control, _TIME_CONTROL_PATTERN, 1).cast("int")


def increment_seconds(time_control: ColumnOrName = "time_control") -> Column:
    """Extract the increment from a time control like ``180+2``, or null for any other format."""
    return regexp_extract_or_null(time_control, _TIME_CONTROL_PATTERN, 2).cast("int")
