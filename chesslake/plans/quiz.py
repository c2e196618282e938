"""Build the quiz's gold sample and its key ranges from curated games."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chesslake.operators import keys
from chesslake.operators.sampling import SamplingConfig, draw_games
from chesslake.schemas import CURATED_GAME_SCHEMA
from chesslake.scratch import materialize, workspace
from chesslake.sources.lake import Lake


def sample_to_gold(
    lake: Lake,
    curated: DataFrame,
    months: Sequence[str],
    sampling_config: SamplingConfig = SamplingConfig(),
    written_at: datetime | None = None,
) -> None:
    """Overwrite the given gold months with a balanced sample, assigning IDs and refreshing keys.

    The sample depends on the games and the seed, not on their source archives or ingestion time.
    """
    run_time = F.lit(written_at or datetime.now(UTC))
    with workspace(lake.spark):
        sample = keys.assign_sample_ids(
            draw_games(curated.select(CURATED_GAME_SCHEMA.names), sampling_config)
        )
        lake.quiz_games.overwrite(sample.withColumn("written_at", run_time), months)
    refresh_keys(lake, months)


def refresh_keys(lake: Lake, months: Sequence[str]) -> None:
    """Recompute and overwrite the given months' key ranges from the persisted gold games."""
    gold_games = lake.quiz_games.read(lake.quiz_games.require(months))
    lake.keys.overwrite(keys.compute_key_ranges(gold_games), months)


def consolidate_keys(lake: Lake) -> None:
    """Overwrite the JSON Lines output that lists each event's key ranges across all months."""
    lake.consolidated_keys.overwrite(keys.consolidate_key_ranges(lake.keys.read()))


def write_sample_runs(lake: Lake, gold_games: DataFrame) -> None:
    """Write precomputed sampling runs in ``written_at`` order.

    Each run overwrites its month. Writes are batched across months: every month's first run,
    then every month's second run, and so on.
    """
    run_key_cols = ["file_month", "written_at"]
    run_rank = F.row_number().over(
        Window.partitionBy("file_month").orderBy("written_at")
    )
    with workspace(lake.spark):
        runs = materialize(
            gold_games.select(run_key_cols).distinct().withColumn("turn", run_rank)
        )
        for batch_no in range(1, (runs.agg(F.max("turn")).first()[0] or 0) + 1):
            batch = gold_games.join(
                runs.filter(F.col("turn") == batch_no), run_key_cols, "left_semi"
            )
            lake.quiz_games.overwrite(batch.distinct())


def summarize_strata(gold_games: DataFrame) -> DataFrame:
    """Return the game count and ID range per stratum, for checking that a sample is balanced."""
    return gold_games.groupBy("file_month", "event_name", "elo_range").agg(
        F.count("*").alias("games"),
        F.min("numeric_game_id").alias("min_game_id"),
        F.max("numeric_game_id").alias("max_game_id"),
    )


def summarize_events(lake: Lake) -> DataFrame:
    """Return curated and sampled game counts per month and event, with the key range if any."""
    join_keys = ["file_month", "event_name"]
    curated_counts = (
        lake.curated.read().groupBy(join_keys).agg(F.count("*").alias("curated_games"))
    )
    sampled_counts = (
        lake.quiz_games.read()
        .groupBy(join_keys)
        .agg(F.count("*").alias("sampled_games"))
    )
    return (
        curated_counts.join(sampled_counts, join_keys, "left")
        .fillna(0, ["sampled_games"])
        .join(lake.keys.read().drop("key_id"), join_keys, "left")
    )
