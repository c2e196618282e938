"""Algorithms on the directed win graph, whose edges point from loser to winner."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.analytics.players import appearances, player_column
from chesslake.functions.names import has_two_players
from chesslake.functions.results import BLACK_WINS, WHITE_WINS, sum_aggs
from chesslake.graphs.edges import Roster
from chesslake.scratch import materialize, new_scratch_path


def build_win_edges(games: DataFrame) -> DataFrame:
    """Count the ``games`` each ``winner`` won against each ``loser``."""
    white_won = f"game_result = '{WHITE_WINS}'"
    return (
        games.filter(
            has_two_players() & F.col("game_result").isin(WHITE_WINS, BLACK_WINS)
        )
        .selectExpr(
            f"if({white_won}, white, black) AS winner",
            f"if({white_won}, black, white) AS loser",
        )
        .groupBy("winner", "loser")
        .agg(F.count("*").alias("games"))
    )


def compute_win_pagerank(
    games: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the win graph, weighting each edge by the number of games lost.

    The score of dangling nodes (unbeaten players) and the teleport share, ``1 - damping``, are
    distributed uniformly. Since scores sum to 1, together they equal 1 minus the total inflow, a
    single scalar per iteration. Each iteration joins two materialized tables, so AQE can split the
    skewed partitions of very active players.
    """
    edges_by_name = materialize(build_win_edges(games))
    roster = Roster.of(
        edges_by_name.selectExpr(
            "stack(2, winner, games, 0L, loser, 0L, games) AS (player, wins, losses)"
        )
        .groupBy("player")
        .agg(*sum_aggs("wins", "losses"))
    )
    weighted_edges = materialize(
        edges_by_name.join(
            roster.players.selectExpr("player AS loser", "id", "losses"), "loser"
        )
        .join(roster.players.selectExpr("player AS winner", "id AS to"), "winner")
        .select(
            "id", "to", (damping * F.col("games") / F.col("losses")).alias("weight")
        )
    )

    def compute_score(inflows: DataFrame) -> Column:
        total_inflow = inflows.agg(F.sum("inflow")).first()[0] or 0.0
        return F.zeroifnull("inflow") + (1 - total_inflow) / max(roster.size, 1)

    inflows = weighted_edges.selectExpr("id", "weight AS inflow").limit(0)
    for _ in range(iterations):
        inflows = materialize(
            weighted_edges.join(roster.for_lookup(inflows), "id", "left")
            .groupBy(F.col("to").alias("id"))
            .agg(F.sum(F.col("weight") * compute_score(inflows)).alias("inflow"))
        )
    return roster.players.join(inflows, "id", "left").select(
        "player", "wins", "losses", compute_score(inflows).alias("score")
    )


def compute_win_chain_distance(games: DataFrame, title: str = "GM") -> DataFrame:
    """Compute each player's shortest win path to a ``title`` holder, with first hop ``via``.

    Runs a breadth-first search until the frontier is empty. Each iteration writes only the newly
    visited players, as a new partition of the same table.
    """
    edges = materialize(build_win_edges(games).select("winner", "loser"))
    holds_title = F.bool_or(player_column("title") == title).alias("holds_title")
    players = materialize(appearances(games).groupBy("player").agg(holds_title))
    next_frontier = players.filter("holds_title").selectExpr(
        "player", "string(NULL) AS via"
    )
    visited_path = new_scratch_path(games.sparkSession, "reached")
    reader = games.sparkSession.read.schema("player string, via string, distance int")
    for distance in itertools.count():
        next_frontier.write.parquet(f"{visited_path}/distance={distance}")
        visited = reader.parquet(visited_path)
        frontier = visited.filter(f"distance = {distance}").selectExpr(
            "player AS loser"
        )
        if frontier.isEmpty():
            return players.join(visited, "player", "left").select(
                "player", "distance", "via"
            )
        next_frontier = (
            edges.join(frontier, "loser")
            .groupBy(F.col("winner").alias("player"))
            .agg(F.min("loser").alias("via"))
            .join(visited, "player", "left_anti")
        )
