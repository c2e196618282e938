"""Player reports and graph-based rankings."""

from pyspark.sql import DataFrame, SparkSession

from chesslake.analytics import players
from chesslake.graphs import pools, strengths, wins
from chesslake.sources.datasets import SILVER_GAMES


def player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career statistics for each player."""
    return players.compute_career_stats(SILVER_GAMES.read(spark, data_dir))


def monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by rating per month and speed, excluding bots and rare players."""
    return players.build_monthly_leaderboard(SILVER_GAMES.read(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time head-to-head record for each pair of opponents."""
    return players.compute_head_to_head(SILVER_GAMES.read(spark, data_dir))


def player_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's daily rating, seven-day rolling mean and cumulative rating change."""
    return players.compute_rating_history(SILVER_GAMES.read(spark, data_dir))


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for player cohorts defined by first active month."""
    return players.retention(SILVER_GAMES.read(spark, data_dir))


def tournament_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tournament's standings from its game results."""
    return players.compute_tournament_standings(SILVER_GAMES.read(spark, data_dir))


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the player graph's connected components; ratings are only comparable within each."""
    return pools.find_player_components(SILVER_GAMES.read(spark, data_dir))


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank on the win graph, so wins over successful players count more."""
    return wins.compute_win_pagerank(SILVER_GAMES.read(spark, data_dir))


def win_chain_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's shortest-path distance to a grandmaster in the win graph."""
    return wins.compute_win_chain_distance(SILVER_GAMES.read(spark, data_dir))


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate player strengths by fitting a Bradley-Terry model to game results only."""
    return strengths.fit_bradley_terry(SILVER_GAMES.read(spark, data_dir))


def weekly_rating_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute Elo ratings from scratch using weekly rating periods."""
    return strengths.compute_weekly_elo(SILVER_GAMES.read(spark, data_dir))
