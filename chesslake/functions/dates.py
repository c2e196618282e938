"""Date and time expressions for games. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chesslake.functions.text import ColumnOrName, is_full_match

SECONDS_PER_DAY = 86_400


def game_date(utc_date: ColumnOrName = "utc_date") -> Column:
    """Parse a ``yyyy.MM.dd`` tag into a date, or null if it is not a valid calendar date."""
    is_well_formed = is_full_match(utc_date, r"(?!0000)[0-9]{4}\.[0-9]{2}\.[0-9]{2}")
    return F.when(is_well_formed, F.translate(utc_date, ".", "-").try_cast("date"))


def clock_seconds(clock: ColumnOrName) -> Column:
    """Convert a well-formed ``h:mm:ss`` string to seconds."""
    hours = F.substring_index(clock, ":", 1).cast("int")
    minutes = F.substring(clock, -5, 2).cast("int")
    return hours * 3600 + minutes * 60 + F.substring(clock, -2, 2).cast("int")


def started_at(
    utc_date: ColumnOrName = "utc_date", utc_time: ColumnOrName = "utc_time"
) -> Column:
    """Return the game's start timestamp, or null if its date or time is malformed."""
    is_well_formed = is_full_match(
        utc_time, "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    )
    day_start_seconds = F.unix_date(game_date(utc_date)).cast("long") * SECONDS_PER_DAY
    return F.when(
        is_well_formed, F.timestamp_seconds(day_start_seconds + clock_seconds(utc_time))
    )


def format_instant(timestamp: ColumnOrName, pattern: str, time_zone: str) -> Column:
    """Format a timestamp as local time in ``time_zone``.

    Uses ``to_csv``, which accepts an explicit time zone. ``date_format`` converts through the
    session time zone and shifts times that fall into that zone's daylight-saving gap.
    """
    return F.to_csv(
        F.struct(timestamp), {"timestampFormat": pattern, "timeZone": time_zone}
    )
