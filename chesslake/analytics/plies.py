"""Per-ply (half-move) analysis and centipawn loss based on engine evaluations.

Consecutive plies are compared within each game's row, so only the final aggregates are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.functions import movetext, ratings
from chesslake.functions.dates import clock_seconds
from chesslake.functions.events import speed
from chesslake.functions.movetext import CLOCK, EVAL, MATE

# In centipawns. Evaluations are clamped because swings in an already won position are irrelevant.
EVAL_LIMIT = 1000
BLUNDER_THRESHOLD_CP = 300

CLOCK_BUCKET_BOUNDS = (0, 10, 30, 60, 180)


def explode_plies(games: DataFrame) -> DataFrame:
    """Return one row per ply with its SAN, annotation, evaluation and clock; White's plies are odd."""
    text = F.col("text")
    token = F.col("token")
    mate = F.col("mate")
    clock = F.col("clock")
    parsed_columns = {
        "token": movetext.extract_ply_token(text),
        "pawns": movetext.extract_ply_value(text, EVAL),
        "mate": movetext.extract_ply_value(text, MATE),
        "clock": movetext.extract_ply_value(text, CLOCK),
    }
    # Trimming is slow, so apply it only to the few annotated plies.
    is_annotated = token.endswith("!") | token.endswith("?")
    return (
        games.select(
            "site", F.posexplode(movetext.split_plies()).alias("index", "text")
        )
        .withColumns(parsed_columns)
        .withColumn(
            "san", F.when(is_annotated, F.rtrim(token, F.lit("!?"))).otherwise(token)
        )
        .select(
            "site",
            (F.col("index") + 1).alias("ply"),
            "san",
            F.when(is_annotated, F.substr(token, F.length("san") + 1))
            .otherwise("")
            .alias("mark"),
            movetext.centipawns(F.col("pawns")).alias("eval_cp"),
            F.when(mate != "", mate.cast("int")).alias("mate_in"),
            F.when(clock != "", clock_seconds(clock)).alias("clock_seconds"),
        )
    )


def compute_centipawn_loss(games: DataFrame) -> DataFrame:
    """Return one row per ply with an evaluation before and after it, with a zero-based ``index``.

    ``loss`` is the centipawn loss of the player who moved.
    """

    def clamp_eval(eval_col: str) -> Column:
        return F.greatest(F.least(eval_col, F.lit(EVAL_LIMIT)), F.lit(-EVAL_LIMIT))

    white_gain = clamp_eval("after") - clamp_eval("before")
    mover_loss = F.when(F.col("index") % 2 == 0, -white_gain).otherwise(white_gain)
    # With a non-outer explode, Spark would infer a filter that evaluates the array two more times.
    return (
        games.withColumn(
            "evals", F.transform(movetext.extract_ply_values(EVAL), movetext.centipawns)
        )
        .select("*", F.posexplode_outer("evals").alias("index", "after"))
        .withColumn("before", F.get("evals", F.col("index") - 1))
        .filter(F.isnotnull("before") & F.isnotnull("after"))
        .withColumn("loss", F.greatest(mover_loss, F.lit(0)))
    )


def _aggregate_accuracy(plies: DataFrame, *group_cols: Column | str) -> DataFrame:
    summary = plies.groupBy(*group_cols).agg(
        F.count("*").alias("plies"),
        F.avg("loss").alias("mean_loss"),
        F.count_if(F.col("loss") >= BLUNDER_THRESHOLD_CP).alias("blunders"),
    )
    return summary.withColumn("blunder_rate", F.col("blunders") / F.col("plies"))


def compute_accuracy_by_rating(games: DataFrame) -> DataFrame:
    """Compute mean centipawn loss and blunder rate per speed and rating range."""
    rated_games = (
        games.filter(movetext.has_eval())
        .withColumns(ratings.integer_rating_columns())
        .dropna(subset=["white_elo", "black_elo"])
        .select(speed().alias("speed"), ratings.elo_range().alias("elo_range"), "moves")
    )
    return _aggregate_accuracy(
        compute_centipawn_loss(rated_games), "speed", "elo_range"
    )


def compute_time_trouble_blunders(
    games: DataFrame, bucket_bounds: Sequence[int] = CLOCK_BUCKET_BOUNDS
) -> DataFrame:
    """Compute mean centipawn loss and blunder rate per speed and bucket of remaining seconds."""
    timed_games = games.filter(F.col("moves").contains(CLOCK.name)).select(
        speed().alias("speed"),
        "moves",
        movetext.extract_ply_values(CLOCK).alias("clocks"),
    )
    plies = (
        compute_centipawn_loss(timed_games)
        .withColumn("clock", F.get("clocks", F.col("index")))
        .filter(F.col("clock") != "")
        .withColumn("seconds", clock_seconds("clock"))
    )
    bucket_cases = (
        F.when(F.col("seconds") >= bound, bound)
        for bound in sorted(bucket_bounds, reverse=True)
    )
    return _aggregate_accuracy(
        plies, "speed", F.coalesce(*bucket_cases).alias("clock_from")
    )
