"""Compare the opening tree to a brute-force prefix count, using synthetic games and odd plies."""

import random
from collections import defaultdict

import pytest

from chesslake.analytics import openings
from chesslake.schemas import STRING, build_schema
from tests.helpers import assert_same_rows, create_df, get_physical_plan

RESULTS = ["1-0", "1/2-1/2", "0-1", "*", None]


def _create_games_df(spark, games):
    rows = ({"moves": moves, "game_result": result} for moves, result in games)
    return create_df(spark, rows, build_schema(moves=STRING, game_result=STRING))


def _expected_opening_tree(games, min_games):
    results_by_prefix = defaultdict(list)
    for moves, result in games:
        plies = moves.split(" ") if moves else []
        for depth in range(1, len(plies) + 1):
            results_by_prefix[" ".join(plies[:depth]), depth].append(result)
    return [
        {
            "move_line": line,
            "depth": depth,
            "games": len(results),
            "white_wins": results.count("1-0"),
            "draws": results.count("1/2-1/2"),
            "black_wins": results.count("0-1"),
        }
        for (line, depth), results in results_by_prefix.items()
        if len(results) >= min_games
    ]


def _make_branching_games():
    """Generate games that diverge at random depths, using plies that are prefixes of each other."""
    rng = random.Random(7)
    sans = ["e4", "e4\tx", "e4+", "e", "O-O", "O-O-O", "eé😀"]
    lines = [rng.choices(sans, k=70)]
    for _ in range(150):
        prefix = rng.choice(lines)[: rng.randint(0, 120)]
        lines += [prefix + rng.choices(sans, k=rng.randint(0, 9))] * rng.randint(1, 4)
    movetexts = [*map(" ".join, lines), *[None, ""] * 25]
    return [(moves, rng.choice(RESULTS)) for moves in movetexts]


@pytest.mark.parametrize(
    ("min_games", "max_sorted"), [(1, 1000), (2, 1000), (20, 1000), (5, 40), (20, 20)]
)
def test_finds_all_frequent_lines_regardless_of_skew(
    spark, monkeypatch, min_games, max_sorted
):
    monkeypatch.setattr(openings, "_MAX_SORTED_GAMES", max_sorted)
    games = _make_branching_games()
    tree = openings.build_opening_tree(_create_games_df(spark, games), min_games)
    assert_same_rows(tree, _expected_opening_tree(games, min_games))


def test_line_count_includes_games_that_end_or_continue(spark):
    line = " ".join(["e4"] * 12)
    movetexts = [line] * 10 + [f"{line}\tx"] * 19 + [f"{line} d4"] * 10
    games = [(moves, "1-0") for moves in movetexts]
    tree = openings.build_opening_tree(_create_games_df(spark, games))
    assert_same_rows(tree, _expected_opening_tree(games, 20))


def test_deep_line_needs_no_extra_scans(spark, stored_plans):
    games = [(" ".join(["e4"] * 200), "0-1")] * 20
    tree = openings.build_opening_tree(_create_games_df(spark, games))
    assert len(stored_plans) == 2
    assert (
        sum(plan.count("FileScan") for plan in [*stored_plans, get_physical_plan(tree)])
        == 3
    )
    assert_same_rows(tree, _expected_opening_tree(games, 20))


def test_skewed_line_is_split_before_sorting(spark, monkeypatch):
    group_sizes = []
    original_continuations = openings._frequent_continuations

    def record_group_sizes(lines, depth, min_games):
        prefixes_df = lines.selectExpr(f"substring_index(line, ' ', {depth}) AS start")
        group_sizes.extend(
            size for _, size in prefixes_df.groupBy("start").count().collect()
        )
        return original_continuations(lines, depth, min_games)

    monkeypatch.setattr(openings, "_MAX_SORTED_GAMES", 30)
    monkeypatch.setattr(openings, "_frequent_continuations", record_group_sizes)
    lines = (["e4"] * 10 + [f"a{branch}"] + ["d4"] * 10 for branch in range(4))
    games = [(" ".join(line), "1-0") for line in lines] * 25
    assert_same_rows(
        openings.build_opening_tree(_create_games_df(spark, games)),
        _expected_opening_tree(games, 20),
    )
    assert group_sizes == [25] * 4
