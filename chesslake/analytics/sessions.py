"""Sessionization: group each player's games into sessions by the gap between start times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chesslake.analytics.players import appearances, player_score
from chesslake.functions.dates import started_at
from chesslake.functions.results import sum_aggs

MAX_PAUSE_SECONDS = 30 * 60


def merge_sessions(
    sessions: DataFrame, max_gap_seconds: int = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Merge a player's sessions that overlap or are at most ``max_gap_seconds`` apart."""
    player_window = Window.partitionBy("player").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = F.unix_seconds("session_start") - F.unix_seconds(max_previous_end)
    return (
        sessions.withColumn("after_pause", gap_seconds > max_gap_seconds)
        .withColumn("session", F.count_if("after_pause").over(player_window))
        .groupBy("player", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_aggs("games", "wins"),
        )
        .drop("session")
    )


def sessionize_games(
    games: DataFrame, max_gap_seconds: int = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Build player sessions from parsed games that include ``utc_time``.

    Games in the same ``max_gap_seconds`` time bucket always share a session, so they are
    pre-aggregated. With the default gap, this limits the window to 48 rows per player per day.
    """
    time_bucket = F.floor(F.unix_seconds("started_at") / max_gap_seconds)
    partial_sessions = (
        appearances(games.withColumn("started_at", started_at()))
        .filter(F.isnotnull("started_at"))
        .groupBy("player", time_bucket.alias("slot"))
        .agg(
            F.min("started_at").alias("session_start"),
            F.max("started_at").alias("session_end"),
            F.count("*").alias("games"),
            F.count_if(player_score() == 1).alias("wins"),
        )
    )
    return merge_sessions(partial_sessions, max_gap_seconds)
