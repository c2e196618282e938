"""Reports on openings, outcomes and moves."""

from pyspark.sql import DataFrame, SparkSession

from chesslake.analytics import openings, outcomes, plies
from chesslake.operators.tuning import ensure_parallelism
from chesslake.sources.datasets import SILVER_GAMES


def opening_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of games per opening."""
    return openings.count_games_by_opening(SILVER_GAMES.read(spark, data_dir))


def top_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played openings."""
    return openings.get_top_openings(SILVER_GAMES.read(spark, data_dir))


def opening_scores_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played openings per rating range, with White's average score."""
    return openings.compute_opening_scores_by_rating(SILVER_GAMES.read(spark, data_dir))


def opening_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opening family's share of games, month over month."""
    return openings.compute_opening_share_trend(SILVER_GAMES.read(spark, data_dir))


def opening_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return result counts for every move sequence prefix played in at least 20 games."""
    return openings.build_opening_tree(
        ensure_parallelism(SILVER_GAMES.read(spark, data_dir))
    )


def white_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of all games won by White."""
    return outcomes.white_win_rate(SILVER_GAMES.read(spark, data_dir))


def termination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of games per termination reason, ranked by frequency."""
    return outcomes.count_terminations(SILVER_GAMES.read(spark, data_dir))


def outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results and game length by month, speed and termination, with all subtotals."""
    return outcomes.build_outcome_rollup(SILVER_GAMES.read(spark, data_dir))


def time_control_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game count, time forfeits and median game length per time control."""
    return outcomes.summarize_time_controls(SILVER_GAMES.read(spark, data_dir))


def elo_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games by month, speed and rating range to show the imbalance sampling corrects."""
    return outcomes.count_games_by_elo_range(SILVER_GAMES.read(spark, data_dir))


def rating_gap_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare White's actual score with the score expected from the rating gap."""
    return outcomes.compute_rating_gap_calibration(SILVER_GAMES.read(spark, data_dir))


def ply_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ply (half-move), with its engine evaluation and clock time."""
    return plies.explode_plies(ensure_parallelism(SILVER_GAMES.read(spark, data_dir)))


def accuracy_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return move accuracy metrics by speed and rating range."""
    return plies.compute_accuracy_by_rating(
        ensure_parallelism(SILVER_GAMES.read(spark, data_dir))
    )


def time_trouble_blunders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blunder rates by speed and remaining clock time."""
    return plies.compute_time_trouble_blunders(
        ensure_parallelism(SILVER_GAMES.read(spark, data_dir))
    )
