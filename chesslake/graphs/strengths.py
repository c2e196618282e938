"""Player strength estimated from game results alone, independent of published ratings."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.analytics.players import compute_head_to_head
from chesslake.functions.dates import game_date
from chesslake.functions.ratings import ELO_SCALE, INITIAL_RATING, expected_score
from chesslake.functions.results import sum_aggs
from chesslake.graphs.edges import (
    Roster,
    iterate_with_checkpoints,
    join_vertex_attributes,
)
from chesslake.scratch import materialize

# Epoch day 0 (1970-01-01) was a Thursday.
_FIRST_MONDAY_EPOCH_DAY = 4


def _aggregate_pairings(games: DataFrame, *group_cols: str) -> DataFrame:
    return compute_head_to_head(games, *group_cols).selectExpr(
        "player_a AS a",
        "player_b AS b",
        *group_cols,
        "games",
        "a_wins + draws / 2 AS points_a",
    )


def fit_bradley_terry(games: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit all players' strengths jointly by minorisation-maximisation (Hunter, 2004).

    As a prior, each player gets two draws against an opponent of strength 1. This fixes the scale
    and keeps estimates finite for unbeaten and winless players. ``rating`` is the strength on the
    Elo scale.
    """
    pairings_by_name = materialize(_aggregate_pairings(games))
    unpivot_expr = "stack(2, a, games, points_a, b, games, games - points_a) AS (player, games, points)"
    roster = Roster.of(
        pairings_by_name.selectExpr(unpivot_expr)
        .groupBy("player")
        .agg(*sum_aggs("games", "points"))
    )
    pairings = materialize(roster.by_id(pairings_by_name.drop("points_a")))

    def update_strengths(strengths: DataFrame) -> DataFrame:
        return (
            join_vertex_attributes(
                pairings, roster.for_lookup(strengths), "id", "points", "strength"
            )
            .selectExpr(
                "stack(2, a, points_a, strength_a, b, points_b, strength_b) AS (id, points, own)",
                "games / (strength_a + strength_b) AS exposure",
            )
            .groupBy("id")
            .agg(
                F.max("points").alias("points"),
                F.expr(
                    "(max(points) + 1) / (2 / (max(own) + 1) + sum(exposure)) AS strength"
                ),
            )
        )

    initial_strengths = roster.players.select(
        "id", "points", F.lit(1.0).alias("strength")
    )
    # Each iteration joins the previous result to both endpoints, doubling the query plan. Skipping
    # checkpoints only pays off on small graphs, where a write costs more than an iteration.
    strengths = iterate_with_checkpoints(
        initial_strengths, update_strengths, iterations, 4 if roster.is_small else 1
    ).drop("points")
    rating = INITIAL_RATING + ELO_SCALE * F.log10("strength")
    return roster.players.join(strengths, "id").drop("id").withColumn("rating", rating)


def compute_weekly_elo(
    games: DataFrame, k_factor: int = 20, max_weekly_k: int = 700
) -> DataFrame:
    """Compute Elo in Monday-to-Sunday rating periods, with one row per player and active week.

    All games in a week use the ratings from the start of that week. The K-factor is capped so that
    its sum over a player's games in one week never exceeds ``max_weekly_k``.
    """
    epoch_day = F.unix_date(game_date())
    games_with_week = games.withColumn(
        "monday", epoch_day - F.pmod(epoch_day - _FIRST_MONDAY_EPOCH_DAY, 7)
    )
    pairings_by_name = materialize(
        _aggregate_pairings(games_with_week, "monday")
    ).filter(F.isnotnull("monday"))
    week_starts = sorted(
        week_start
        for (week_start,) in pairings_by_name.select("monday").distinct().collect()
    )
    roster = Roster.of(
        pairings_by_name.selectExpr("explode(array(a, b)) AS player").distinct()
    )
    # Partition by week so that each iteration reads only that week's games.
    pairings = materialize(
        roster.by_id(pairings_by_name).hint("rebalance", "monday"), "monday"
    )

    rating_diff = F.col("rating_a") - F.col("rating_b")
    score_residual = F.col("points_a") - F.col("games") * expected_score(rating_diff)
    # Each player has one row with the previous rating, plus one residual row per opponent.
    effective_k = F.least(F.lit(k_factor), max_weekly_k / F.sum("games"))
    new_rating = (
        F.sum("rating") + F.zeroifnull(effective_k * F.sum("surprise"))
    ).alias("rating")

    ratings = roster.players.selectExpr(
        "id", "int(NULL) AS monday", "0L AS games", f"{INITIAL_RATING}D AS rating"
    )
    history = [ratings]
    for week_start in week_starts:
        previous_ratings = ratings.select("id", "rating")
        week_pairings = pairings.filter(f"monday = {week_start}")
        residuals = (
            join_vertex_attributes(
                week_pairings, roster.for_lookup(previous_ratings), "id", "rating"
            )
            .withColumn("for_a", score_residual)
            .selectExpr(
                "stack(2, a, for_a, b, -for_a) AS (id, surprise)", "monday", "games"
            )
        )
        ratings = materialize(
            previous_ratings.unionByName(residuals, allowMissingColumns=True)
            .groupBy("id")
            .agg(F.max("monday").alias("monday"), *sum_aggs("games"), new_rating)
        )
        history.append(ratings)
    return (
        reduce(DataFrame.union, history)
        .filter("games > 0")
        .join(roster.players, "id")
        .select(
            "player",
            F.date_from_unix_date("monday").alias("week_start"),
            "games",
            "rating",
        )
    )
