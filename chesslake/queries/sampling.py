"""Stratified sampling and ID assignment for curated games."""

from pyspark.sql import DataFrame, SparkSession

from chesslake.months import collect_distinct_months
from chesslake.operators import keys, sampling
from chesslake.plans import quiz
from chesslake.queries.curation import curate_games
from chesslake.sources.datasets import SILVER_GAMES
from chesslake.sources.lake import Lake


def stratum_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated game count and sample quota per month, event and rating range."""
    return sampling.with_quotas(
        sampling.count_games_per_stratum(curate_games(spark, data_dir))
    )


def quota_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample sizes for a grid of minimum stratum sizes and quota caps."""
    stratum_counts = sampling.count_games_per_stratum(curate_games(spark, data_dir))
    return sampling.sweep_quota_params(
        stratum_counts, minimums=(10, 100, 1000), caps=(20, 200, 2000)
    )


def sample_strata_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Bernoulli sample that approximately balances each event's rating ranges."""
    return sampling.bernoulli_sample(
        curate_games(spark, data_dir).select(*sampling.STRATUM_KEYS, "site")
    )


def sample_strata_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exactly balanced sample, reproducible from the seed and the game URLs."""
    return sampling.sample_sites(
        sampling.count_games_per_site(curate_games(spark, data_dir))
    )


def sample_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a balanced sample and its keys to gold; return each game with its event's ID range."""
    lake = Lake.in_scratch(spark)
    months = collect_distinct_months(SILVER_GAMES.read(spark, data_dir))
    quiz.sample_to_gold(lake, curate_games(spark, data_dir), months)
    return (
        lake.quiz_games.read()
        .join(lake.keys.read(), list(sampling.EVENT_KEYS))
        .select(
            "doc_id",
            "file_month",
            "numeric_game_id",
            "event_name",
            "elo_range",
            "site",
            "min_game_id",
            "max_game_id",
        )
    )


def assign_contiguous_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to each month's games, with one contiguous range per speed."""
    games = SILVER_GAMES.read(spark, data_dir).select(
        "file_month", "event_name", "site"
    )
    return keys.assign_ids_by_speed(games).select(
        "file_month", "numeric_game_id", "doc_id", "speed", "site"
    )
