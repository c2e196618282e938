"""Player pools: the connected components of the opponent graph."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.analytics.players import appearances
from chesslake.functions.names import has_two_players
from chesslake.graphs.edges import join_vertex_attributes
from chesslake.scratch import materialize


def _build_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoint_exprs = (
        f"least({src_col}, {dst_col}) AS a",
        f"greatest({src_col}, {dst_col}) AS b",
    )
    return materialize(pairs.selectExpr(*endpoint_exprs).filter("a != b").distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's representative: itself or a neighbour, whichever has the lowest hash."""
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS candidate",
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS leader"))
    )


def find_player_components(games: DataFrame) -> DataFrame:
    """Return each player's connected component, labelled by its minimum player name, and its size.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into its
    representative until no edges remain. The graph shrinks by a constant factor per iteration, so
    the number of iterations is logarithmic even for graphs with long paths.
    """
    edges = _build_edges(games.filter(has_two_players()), "white", "black")
    membership = (
        appearances(games)
        .select("player")
        .distinct()
        .selectExpr("player", "player AS node")
    )
    for iteration in itertools.count():
        if edges.isEmpty():
            break
        representatives = materialize(_select_representatives(edges, iteration))
        membership = membership.join(representatives, "node", "left").selectExpr(
            "player", "coalesce(leader, node) AS node"
        )
        edges = _build_edges(
            join_vertex_attributes(edges, representatives, "node", "leader"),
            "leader_a",
            "leader_b",
        )

    membership = materialize(membership)
    components = membership.groupBy("node").agg(
        F.min("player").alias("pool"), F.count("*").alias("pool_size")
    )
    return membership.join(materialize(components), "node").select(
        "player", "pool", "pool_size"
    )
