"""Per-player reports.

The data can be heavily skewed, as one account may play a large share of all games. Every report
therefore pre-aggregates by opponent, day or month before ranking or applying a window function.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chesslake.functions.dates import game_date
from chesslake.functions.events import speed, tournament
from chesslake.functions.names import has_two_players, is_known
from chesslake.functions.results import is_finished, sum_aggs, white_score
from chesslake.functions.text import as_int
from chesslake.operators.curation import BOT_TITLE
from chesslake.operators.ranking import top_n_per_group
from chesslake.scratch import materialize


def player_column(suffix: str) -> Column:
    """Select the player's ``white_<suffix>`` or ``black_<suffix>`` in an :func:`appearances` row."""
    return F.expr(f"if(is_white, white_{suffix}, black_{suffix})")


def player_score() -> Column:
    """Return the player's score in an :func:`appearances` row, or null for an unfinished game."""
    score = white_score()
    return F.when(F.col("is_white"), score).otherwise(1 - score)


def appearances(games: DataFrame) -> DataFrame:
    """Explode games into one row per known player, adding ``player``, ``opponent``, ``is_white``."""
    return (
        games.selectExpr("*", "explode(array(true, false)) AS is_white")
        .selectExpr(
            "*",
            "if(is_white, white, black) AS player",
            "if(is_white, black, white) AS opponent",
        )
        .filter(is_known("player"))
    )


def _score_count_aggs(
    score: Column, wins_alias: str, losses_alias: str
) -> list[Column]:
    score_by_alias = {wins_alias: 1.0, "draws": 0.5, losses_alias: 0.0}
    return [
        F.count_if(score == value).alias(name) for name, value in score_by_alias.items()
    ]


def compute_career_stats(games: DataFrame) -> DataFrame:
    """Compute career statistics per player, across games with both colours."""
    opponent_stats = (
        appearances(games.withColumn("game_date", game_date()))
        .groupBy("player", "opponent")
        .agg(
            F.count("*").alias("games"),
            F.count_if("is_white").alias("as_white"),
            *_score_count_aggs(player_score(), "wins", "losses"),
            F.max(as_int(player_column("elo"))).alias("peak_elo"),
            F.coalesce(F.sum(as_int(player_column("rating_diff"))), F.lit(0)).alias(
                "rating_change"
            ),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
    is_valid_opponent = is_known("opponent") & (F.col("opponent") != F.col("player"))
    return opponent_stats.groupBy("player").agg(
        *sum_aggs("games", "as_white", "wins", "draws", "losses"),
        F.max("peak_elo").alias("peak_elo"),
        *sum_aggs("rating_change"),
        F.count_if(is_valid_opponent).alias("opponents"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def build_monthly_leaderboard(
    games: DataFrame, limit: int = 10, min_games: int = 5
) -> DataFrame:
    """Return the top-rated non-bot players per month and speed with at least ``min_games`` games."""
    eligible_players = (
        appearances(games.withColumn("speed", speed()))
        .filter(~player_column("title").eqNullSafe(BOT_TITLE))
        .withColumn("elo", as_int(player_column("elo")))
        .groupBy("file_month", "speed", "player")
        .agg(F.count("elo").alias("games"), F.max("elo").alias("peak_elo"))
        .filter(F.col("games") >= min_games)
    )
    order_by = [F.desc("peak_elo"), F.desc("games"), "player"]
    return top_n_per_group(
        eligible_players, ["file_month", "speed"], order_by, limit
    ).select("file_month", "speed", "place", "player", "games", "peak_elo")


def compute_head_to_head(games: DataFrame, *group_cols: str) -> DataFrame:
    """Compute head-to-head results per player pair, where ``player_a`` sorts first by name.

    ``group_cols`` names additional columns to group by.
    """
    a_is_white = F.col("white") < F.col("black")
    score = white_score()
    player_a = F.least("white", "black")
    player_b = F.greatest("white", "black")
    return (
        games.filter(has_two_players() & is_finished())
        .groupBy(player_a.alias("player_a"), player_b.alias("player_b"), *group_cols)
        .agg(
            F.count("*").alias("games"),
            F.count_if(a_is_white).alias("a_as_white"),
            *_score_count_aggs(
                F.when(a_is_white, score).otherwise(1 - score), "a_wins", "b_wins"
            ),
        )
    )


def compute_rating_history(games: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each player's daily mean rating, rolling mean and cumulative rating change."""
    daily_stats = (
        appearances(games.withColumn("game_date", game_date()))
        .withColumns(
            {
                "elo": as_int(player_column("elo")),
                "change": as_int(player_column("rating_diff")),
            }
        )
        .dropna(subset=["game_date", "elo"])
        .groupBy("player", "game_date")
        .agg(F.count("*").alias("games"), *sum_aggs("elo", "change"))
        .withColumn("day", F.unix_date("game_date"))
    )
    cumulative_window = Window.partitionBy("player").orderBy("day")
    rolling_window = cumulative_window.rangeBetween(1 - window_days, 0)
    return daily_stats.select(
        "player",
        "game_date",
        "games",
        (F.col("elo") / F.col("games")).alias("mean_elo"),
        (F.sum("elo").over(rolling_window) / F.sum("games").over(rolling_window)).alias(
            "week_mean_elo"
        ),
        F.coalesce(F.sum("change").over(cumulative_window), F.lit(0)).alias(
            "total_change"
        ),
    )


def retention(games: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, assigning players to the month they first appear in."""
    cohort_activity = (
        appearances(games)
        .select("player", "file_month")
        .distinct()
        .withColumn(
            "cohort_month", F.min("file_month").over(Window.partitionBy("player"))
        )
        .groupBy("cohort_month", "file_month")
        .agg(F.count("*").alias("active_players"))
    )
    # The whole cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_players").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month", "file_month", cohort_size.alias("cohort_size"), "active_players"
    ).withColumn("retention", F.col("active_players") / F.col("cohort_size"))


def compute_tournament_standings(games: DataFrame) -> DataFrame:
    """Compute each player's points and rank per tournament; tied players share a rank.

    Ranks are computed over distinct scores, so the window stays small even for huge tournaments.
    """
    tournament_games = (
        games.filter(has_two_players() & is_finished())
        .withColumn("tournament", tournament())
        .filter(F.isnotnull("tournament"))
    )
    scores = materialize(
        appearances(tournament_games)
        .groupBy("tournament", "player")
        .agg(F.count("*").alias("games"), F.sum(player_score()).alias("points"))
    )
    rank_window = Window.partitionBy("tournament").orderBy(F.desc("points"))
    rank = F.sum(F.count("*")).over(rank_window) - F.count("*") + 1
    score_ranks = scores.groupBy("tournament", "points").agg(
        rank.cast("int").alias("place")
    )
    return scores.join(materialize(score_ranks), ["tournament", "points"]).select(
        "tournament", "player", "games", "points", "place"
    )
