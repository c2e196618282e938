"""Approximate statistics and machine learning models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chesslake.analytics import sketches
from chesslake.learning import eco, outcome, repertoires
from chesslake.learning.holdout import holdout_latest_month
from chesslake.learning.rating import RatingModel, filter_rated_games
from chesslake.operators.tuning import ensure_parallelism
from chesslake.sources.datasets import SILVER_GAMES
from chesslake.sources.lake import Lake


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist player sketches per month and speed, then estimate distinct players per subtotal."""
    sketch_table = Lake.in_scratch(spark).player_sketches
    sketch_table.overwrite(sketches.player_sketches(SILVER_GAMES.read(spark, data_dir)))
    return sketches.active_players(sketch_table.read())


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate rating percentiles per month and speed."""
    return sketches.compute_rating_quantiles(SILVER_GAMES.read(spark, data_dir))


def approx_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent six-move opening lines with approximate counts."""
    return sketches.estimate_frequent_lines(
        ensure_parallelism(SILVER_GAMES.read(spark, data_dir))
    )


def learn_rating_from_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a rating model on earlier months, then use it to score the latest month."""
    train_df, test_df = holdout_latest_month(
        ensure_parallelism(SILVER_GAMES.read(spark, data_dir))
    )
    model_path = Lake.in_scratch(spark).rating_model
    RatingModel.fit(filter_rated_games(train_df)).save(model_path)
    return (
        RatingModel.load(model_path).predict(filter_rated_games(test_df)).drop("moves")
    )


def learn_game_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier months and predict outcome probabilities for the latest month's games."""
    train_df, test_df = holdout_latest_month(SILVER_GAMES.read(spark, data_dir))
    predictions = outcome.predict_outcomes(
        outcome.filter_finished_games(train_df), outcome.filter_finished_games(test_df)
    )
    return predictions.select("site", "game_result", "p_white", "p_draw", "p_black")


def learn_win_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit White's win probability to the evaluation after 15 moves and the rating difference."""
    return outcome.predict_win_probability(
        ensure_parallelism(SILVER_GAMES.read(spark, data_dir))
    )


def learn_missing_eco(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier months' moves and predict the ECO code of each game in the latest month."""
    train_df, test_df = holdout_latest_month(
        ensure_parallelism(SILVER_GAMES.read(spark, data_dir))
    )
    games_with_moves = test_df.filter(F.isnotnull("moves")).select(
        "site", "eco", "moves"
    )
    return eco.predict_eco(eco.fit_opening_book(train_df), games_with_moves)


def cluster_repertoires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five groups by their opening repertoire as White."""
    return repertoires.cluster_repertoires(SILVER_GAMES.read(spark, data_dir))


def recommend_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unplayed openings per player, training on all but the latest month."""
    train_df, _ = holdout_latest_month(SILVER_GAMES.read(spark, data_dir))
    return repertoires.recommend_openings(train_df)
