"""Pre-game and in-game outcome probability models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.functions import movetext, ratings
from chesslake.functions.results import DRAW, WHITE_WINS, is_finished
from chesslake.learning.logistic import fit_logistic
from chesslake.operators.tuning import with_columns_once
from chesslake.scratch import materialize

# Smoothing: this probability mass is spread evenly over the three outcomes so that none is zero.
_PROBABILITY_EPSILON = 1e-4


def filter_finished_games(games: DataFrame) -> DataFrame:
    """Return finished games where both players are rated, with ratings cast to integers."""
    typed_games = games.filter(is_finished()).withColumns(
        ratings.integer_rating_columns()
    )
    return typed_games.dropna(subset=["white_elo", "black_elo"])


def _with_features(games: DataFrame) -> DataFrame:
    """Add clipped, binned features, so any number of games aggregates to a few thousand groups."""

    def discretize(points):
        return F.rint(F.greatest(F.least(points, F.lit(1200)), F.lit(-1200)) / 10) / 40

    rating_diff = discretize(ratings.rating_gap())
    rating_level = discretize(ratings.mean_rating() - ratings.INITIAL_RATING)
    return games.withColumns(
        {"lead": rating_diff, "mismatch": F.abs(rating_diff), "level": rating_level}
    )


def predict_outcomes(train_df: DataFrame, games: DataFrame) -> DataFrame:
    """Add ``p_white``, ``p_draw`` and ``p_black``, predicted from the two ratings alone.

    Both inputs must come from :func:`filter_finished_games`. One model predicts the probability of
    a draw, which is higher between strong, evenly matched players. A second model predicts the
    winner given a decisive result.
    """
    train_df = materialize(
        _with_features(train_df).select("lead", "mismatch", "level", "game_result")
    )
    if train_df.isEmpty():
        return games.withColumns(
            dict.fromkeys(("p_white", "p_draw", "p_black"), F.lit(1 / 3))
        )

    result = F.col("game_result")
    p_draw = fit_logistic(
        train_df, ["mismatch", "level"], result == DRAW, ridge=1
    ).probability()
    decisive_df = train_df.filter(result != DRAW)
    p_white_if_decisive = fit_logistic(
        decisive_df, ["lead"], result == WHITE_WINS, ridge=1
    ).probability()
    probabilities = {
        "p_white": (1 - p_draw) * p_white_if_decisive,
        "p_draw": p_draw,
        "p_black": (1 - p_draw) * (1 - p_white_if_decisive),
    }
    return _with_features(games).select(
        *games.columns,
        *(
            ((1 - _PROBABILITY_EPSILON) * prob + _PROBABILITY_EPSILON / 3).alias(name)
            for name, prob in probabilities.items()
        ),
    )


def predict_win_probability(games: DataFrame, ply: int = 30) -> DataFrame:
    """Model White's win probability from the engine evaluation at ``ply`` and the rating gap.

    Returns each finished game that has an evaluation at that ply, with the fitted ``p_white``.
    """
    evaluated_games = filter_finished_games(games).filter(movetext.has_eval())
    positions = materialize(
        with_columns_once(
            evaluated_games,
            {"pawns": movetext.extract_value_at_ply(ply, movetext.EVAL)},
        )
        .filter(F.col("pawns") != "")
        .select(
            "site",
            movetext.centipawns(F.col("pawns")).alias("eval_cp"),
            ratings.rating_gap().alias("rating_gap"),
            (F.col("game_result") == WHITE_WINS).alias("white_won"),
        )
    )
    model = fit_logistic(positions, ["eval_cp", "rating_gap"], F.col("white_won"))
    return positions.withColumn("p_white", model.probability())
