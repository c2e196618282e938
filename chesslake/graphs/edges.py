"""Helpers for iteratively joining vertex attributes to the edge endpoints ``a`` and ``b``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.scratch import materialize

# At this size, an id and a few numeric columns per player take about 50 MB.
MAX_BROADCAST_PLAYERS = 1_000_000


def join_vertex_attributes(
    edges: DataFrame, vertices: DataFrame, key: str, *attrs: str
) -> DataFrame:
    """Join the ``attrs`` of both endpoints to each edge, as ``<attr>_a`` and ``<attr>_b``."""
    vertices = vertices.select(key, *attrs)
    for endpoint in "ab":
        edges = edges.join(
            vertices.toDF(endpoint, *(f"{attr}_{endpoint}" for attr in attrs)), endpoint
        )
    return edges


@dataclass(frozen=True)
class Roster:
    """A vertex table of ``size`` players, keyed by an ``id`` far cheaper to shuffle than a name."""

    players: DataFrame
    size: int

    @classmethod
    def of(cls, players: DataFrame) -> "Roster":
        """Assign stable ids to a DataFrame with one row per ``player``."""
        players_with_ids = materialize(
            players.withColumn("id", F.monotonically_increasing_id())
        )
        return cls(players_with_ids, players_with_ids.count())

    @property
    def is_small(self) -> bool:
        """Whether there are few enough players to broadcast their numeric attributes."""
        return self.size <= MAX_BROADCAST_PLAYERS

    def for_lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Add a broadcast hint if the roster is small.

        ``lookup_df`` must have at most one row of numeric attributes per player.
        """
        return F.broadcast(lookup_df) if self.is_small else lookup_df

    def by_id(self, edges: DataFrame) -> DataFrame:
        """Replace the player names at both edge endpoints with ids."""
        edges_with_ids = join_vertex_attributes(
            edges, self.players, "player", "id"
        ).drop("a", "b")
        return edges_with_ids.withColumnsRenamed({"id_a": "a", "id_b": "b"})


def iterate_with_checkpoints(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    checkpoint_interval: int,
) -> DataFrame:
    """Apply ``step`` repeatedly, truncating the lineage at each interval and at the end."""
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % checkpoint_interval == 0 or iteration == iterations:
            state = materialize(state)
    return state
