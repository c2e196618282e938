"""Predict a game's mean rating from its moves, the same task the quiz gives its players."""

import json
import re
from dataclasses import asdict, dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.functions import ratings
from chesslake.functions.movetext import has_eval, number_of_moves
from chesslake.scratch import materialize
from chesslake.sources import folders
from chesslake.sources.versions import VersionedFolder

# Maps each move feature to the movetext character that indicates it.
_MOVE_FEATURE_SYMBOLS = {
    "errors": "?",
    "inaccuracies": "!",
    "checks": "+",
    "captures": "x",
    "castlings": "O",
    "queen_moves": "Q",
    "king_moves": "K",
}
# Smoothing term added to the move count when computing rates, since short games are noisy.
_PRIOR_MOVES = 20
_MODEL_FILE = "model.json"


def _with_features(games: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return the games with count columns added, and the per-move rate feature expressions.

    Each rate also has an interaction term for evaluated games, as only those have errors annotated.
    """
    # Counting a character by splitting on it is several times faster than searching for it.
    splits = {
        name: F.split("moves", re.escape(symbol))
        for name, symbol in _MOVE_FEATURE_SYMBOLS.items()
    }
    counts = {name: F.size(parts) - 1 for name, parts in splits.items()}
    # A blunder ("??") produces an empty element when splitting on "?".
    counts["blunders"] = F.size(splits["errors"]) - F.size(
        F.array_remove(splits["errors"], "")
    )
    counts_df = games.withColumns(
        counts
        | {"length": number_of_moves() + float(_PRIOR_MOVES), "evaluated": has_eval()}
    )
    rates = {name: f"{name} / length" for name in counts} | {"brevity": "1 / length"}
    rates |= {
        f"evaluated_{name}": f"if(evaluated, {rate}, 0)" for name, rate in rates.items()
    }
    rates["evaluated"] = "double(evaluated)"
    return counts_df, {name: F.expr(rate) for name, rate in rates.items()}


def filter_rated_games(games: DataFrame) -> DataFrame:
    """Return games that have moves and both ratings, with the mean rating as ``actual_elo``."""
    typed_games = games.withColumns(ratings.integer_rating_columns())
    valid_games = typed_games.dropna(subset=["moves", "white_elo", "black_elo"])
    return valid_games.select(
        "site", "moves", ratings.mean_rating().alias("actual_elo")
    )


@dataclass(frozen=True)
class RatingModel:
    """A linear model on move features. An untrained model predicts the initial rating."""

    intercept: float = ratings.INITIAL_RATING
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, train_df: DataFrame) -> "RatingModel":
        """Fit ridge regression on the output of :func:`filter_rated_games`, scanning moves once."""
        counts_df, features = _with_features(train_df)
        examples = materialize(
            counts_df.select(F.array(*features.values()).alias("x"), "actual_elo")
        )
        if examples.isEmpty():
            return cls()
        regression = LinearRegression(
            labelCol="actual_elo", solver="normal", regParam=0.5
        )
        model = regression.fit(
            examples.withColumn("features", array_to_vector(F.col("x")))
        )
        # Round off floating-point noise that depends on the order in which tasks finish.
        weights = (round(float(weight), 2) for weight in model.coefficients)
        return cls(round(model.intercept, 2), dict(zip(features, weights, strict=True)))

    def predict(self, games: DataFrame) -> DataFrame:
        """Add ``predicted_elo``, computed from ``moves`` only."""
        counts_df, features = _with_features(games)
        terms = (weight * features[name] for name, weight in self.weights.items())
        prediction = sum(terms, F.lit(self.intercept))
        return counts_df.select(*games.columns, prediction.alias("predicted_elo"))

    def save(self, target: VersionedFolder) -> None:
        """Save this model as the current version of an unpartitioned folder."""
        with target.new_load() as folder:
            folders.create_marker(
                target.spark, f"{folder}/{_MODEL_FILE}", json.dumps(asdict(self))
            )

    @classmethod
    def load(cls, source: VersionedFolder) -> "RatingModel":
        """Load the most recently saved model."""
        (folder,) = source.locations()
        return cls(
            **json.loads(folders.read_marker(source.spark, f"{folder}/{_MODEL_FILE}"))
        )
