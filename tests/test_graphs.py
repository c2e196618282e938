"""Tests for the graph algorithms, checked against brute-force implementations."""

import pytest

from chesslake.graphs import edges, wins
from chesslake.queries import players
from chesslake.sources.datasets import SILVER_GAMES
from tests import brute_force, invented
from tests.helpers import assert_same_rows, create_df, read_rows, values
from tests.invented import game

GRAPH_ALGORITHMS = [
    (players.player_pools, brute_force.pools),
    (players.win_graph_rank, brute_force.win_rank),
    (players.win_chain_distance, brute_force.win_chains),
    (players.player_strengths, brute_force.strengths),
    (players.weekly_rating_replay, brute_force.weekly_ratings),
]


@pytest.mark.parametrize(("query", "obvious"), GRAPH_ALGORITHMS)
def test_matches_brute_force(spark, data_dir, query, obvious):
    assert_same_rows(
        query(spark, data_dir), obvious(read_rows(data_dir, "silver_games"))
    )


@pytest.mark.parametrize(("query", "obvious"), GRAPH_ALGORITHMS)
def test_matches_brute_force_with_broadcast_disabled(
    spark, configure, monkeypatch, awkward_dir, query, obvious
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(edges, "MAX_BROADCAST_PLAYERS", 0)
    assert_same_rows(
        query(spark, awkward_dir), obvious(read_rows(awkward_dir, "silver_games"))
    )


def test_pagerank_materializes_no_skewed_keys(spark, monkeypatch):
    max_rows_per_key = []

    def materialize_spy(df, materialize=wins.materialize):
        materialized_df = materialize(df)
        if "id" in materialized_df.columns:
            max_rows_per_key.append(
                max(values(materialized_df.groupBy("id").count(), "count"))
            )
        return materialized_df

    monkeypatch.setattr(wins, "materialize", materialize_spy)
    monkeypatch.setattr(edges, "MAX_BROADCAST_PLAYERS", 0)
    wins.compute_win_pagerank(
        create_df(spark, _make_game_chain(200), SILVER_GAMES.schema), iterations=2
    )
    assert max_rows_per_key == [1, 1, 1]


def _make_game_chain(length: int) -> list[dict]:
    return [
        game(i, white=f"p{i + 1}", black=f"p{i}", black_title=None if i else "GM")
        for i in range(length)
    ]


def test_connected_components_handle_long_chain(spark, tmp_path):
    games = [
        *_make_game_chain(3000),
        game(white="alone", black="alone"),
        game(white="?", black="unmet"),
    ]
    data_dir = invented.write_snapshots(tmp_path, silver_games=games)
    assert_same_rows(players.player_pools(spark, data_dir), brute_force.pools(games))


def test_win_chain_distance_handles_long_chain(spark, tmp_path):
    games = [
        *_make_game_chain(45),
        game(white="p30", black="p27"),
        game(white="p0", black="outsider"),
    ]
    data_dir = invented.write_snapshots(tmp_path, silver_games=games)
    assert_same_rows(
        players.win_chain_distance(spark, data_dir), brute_force.win_chains(games)
    )
