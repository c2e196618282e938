"""Streaming jobs that ingest archives. All quarantine corrupt archives and malformed records.

``source`` comes from :func:`chesslake.sources.archives.read_archive_stream`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.analytics.sessions import (
    MAX_PAUSE_SECONDS,
    merge_sessions,
    sessionize_games,
)
from chesslake.functions.dates import SECONDS_PER_DAY, format_instant
from chesslake.months import collect_distinct_months
from chesslake.operators import records
from chesslake.operators.curation import QuizRules, curate
from chesslake.operators.dedupe import last_fetched
from chesslake.operators.sampling import SamplingConfig
from chesslake.plans import quiz
from chesslake.schemas import REJECTED_COLUMN
from chesslake.scratch import materialize
from chesslake.sources.archives import (
    SUFFIX,
    check_archive_integrity,
    with_archive_metadata,
)
from chesslake.sources.lake import Lake
from chesslake.sources.versions import Batch
from chesslake.streaming.empty_files import get_new_empty_files
from chesslake.streaming.runner import Stream

_SESSION_INPUT_COLUMNS = ("white", "black", "game_result", "utc_date", "utc_time")


def _parse_archives(lake: Lake, batch_df: DataFrame, batch: Batch) -> DataFrame:
    """Quarantine corrupt archives and parse the rest into games and rejected records."""
    empty_files_df = with_archive_metadata(
        get_new_empty_files(lake, lake.raw_folder, SUFFIX, batch)
    )
    checked_archives = check_archive_integrity(batch_df.unionByName(empty_files_df))
    lake.damaged_archives.append(checked_archives.damaged(), batch)
    return records.parse_and_flag_blocks(checked_archives.text())


def _stage_games(
    lake: Lake, parsed_df: DataFrame, columns: Sequence[str], batch: Batch
) -> DataFrame:
    """Quarantine rejected records and return ``columns`` of the valid games.

    The data is materialized because a merge reads it twice.
    """
    staged_df = materialize(parsed_df.select(*columns, REJECTED_COLUMN))
    lake.rejected_records.append(records.rejected_records(staged_df), batch)
    return staged_df.filter(F.isnull(REJECTED_COLUMN)).drop(REJECTED_COLUMN)


def archives_to_silver(lake: Lake, source: DataFrame) -> Stream:
    """Append the games from each archive to silver exactly once."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        lake.silver.append(_parse_archives(lake, batch_df, batch), batch)

    return Stream(lake, "archives_to_silver", source, process_batch)


def curate_upsert(
    lake: Lake, source: DataFrame, rules: QuizRules = QuizRules()
) -> Stream:
    """Upsert curated games into ``lake.latest_curated``, keeping the last fetched version."""
    table = lake.latest_curated

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        curated_df = curate(_parse_archives(lake, batch_df, batch), rules)
        games_df = _stage_games(lake, curated_df, table.schema.names, batch)
        table.upsert(games_df, "site", last_fetched, batch)

    return Stream(lake, "curate_upsert", source, process_batch)


def quiz_months(
    lake: Lake,
    source: DataFrame,
    rules: QuizRules = QuizRules(),
    balance: SamplingConfig = SamplingConfig(),
) -> Stream:
    """Append curated games to silver and recompute the sample and keys of each affected month."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        lake.curated.append(
            curate(_parse_archives(lake, batch_df, batch), rules), batch
        )
        if months := sorted(
            set(collect_distinct_months(batch_df)) & set(lake.curated.months())
        ):
            quiz.sample_to_gold(lake, lake.curated.read(months), months, balance)
            quiz.consolidate_keys(lake)

    return Stream(lake, "quiz_months", source, process_batch)


def _with_start_month(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(
        "start_month", format_instant("session_start", "yyyy-MM", "UTC")
    )


def _merge_sessions_with_start_month(sessions: DataFrame) -> DataFrame:
    return _with_start_month(merge_sessions(sessions))


def _explode_session_days() -> Column:
    """Explode a session into one row per day, extending its end by the maximum inactivity gap."""
    start_seconds = F.unix_seconds("session_start")
    end_seconds = F.unix_seconds("session_end") + MAX_PAUSE_SECONDS
    days = F.sequence(
        F.floor(start_seconds / SECONDS_PER_DAY), F.floor(end_seconds / SECONDS_PER_DAY)
    )
    return F.explode(days).alias("day")


def _session_range_filter(sessions: DataFrame) -> Column:
    """Build a predicate for sessions within the maximum gap of the time range of ``sessions``.

    The predicate can be pushed down to the scan to skip files.
    """
    bounds = F.min(F.unix_seconds("session_start")), F.max(
        F.unix_seconds("session_end")
    )
    min_start, max_end = (seconds or 0 for seconds in sessions.agg(*bounds).first())
    within_upper_bound = F.col("session_start") <= F.timestamp_seconds(
        F.lit(max_end + MAX_PAUSE_SECONDS)
    )
    within_lower_bound = F.col("session_end") >= F.timestamp_seconds(
        F.lit(min_start - MAX_PAUSE_SECONDS)
    )
    return within_upper_bound & within_lower_bound


def sessions(lake: Lake, source: DataFrame) -> Stream:
    """Update ``lake.sessions``, merging two sessions when a late-arriving game bridges them."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        games_df = _stage_games(
            lake, _parse_archives(lake, batch_df, batch), _SESSION_INPUT_COLUMNS, batch
        )
        new_sessions_df = materialize(_with_start_month(sessionize_games(games_df)))
        player_days_df = new_sessions_df.select(
            "player", _explode_session_days()
        ).distinct()

        def find_merge_candidates(target_df: DataFrame) -> DataFrame:
            session_days_df = target_df.filter(
                _session_range_filter(new_sessions_df)
            ).select("*", _explode_session_days())
            return session_days_df.join(player_days_df, ["player", "day"], "left_semi")

        lake.sessions.merge(
            new_sessions_df,
            find_merge_candidates,
            _merge_sessions_with_start_month,
            batch,
        )

    return Stream(lake, "sessions", source, process_batch)
