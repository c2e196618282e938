"""The approximate statistics stay within their error bounds."""

import re
from collections import Counter

from chesslake.analytics import sketches
from chesslake.queries import estimates
from chesslake.queries.shared_sql import APPEARANCES_CTE, TYPED_CTE
from tests.helpers import read_rows, collect_rows, run_sql


def _index_by_group(rows) -> dict:
    return {(row["file_month"], row["speed"]): row for row in collect_rows(rows)}


def test_active_player_counts_are_within_five_percent(spark, data_dir):
    exact = _index_by_group(
        run_sql(
            data_dir,
            f"""WITH {TYPED_CTE}, {APPEARANCES_CTE}
            SELECT file_month, speed, count(*) AS appearances, count(DISTINCT player) AS players
            FROM appearances GROUP BY CUBE (file_month, speed) HAVING count(*) > 0""",
        )
    )
    estimated = _index_by_group(estimates.approx_active_players(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for group, row in exact.items():
        assert estimated[group]["appearances"] == row["appearances"]
        assert (
            abs(estimated[group]["players"] - row["players"]) <= 0.05 * row["players"]
        )


def test_rating_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = _index_by_group(
        run_sql(
            data_dir,
            f"""WITH {TYPED_CTE}, sides AS (SELECT *, unnest([white_elo, black_elo]) AS elo FROM typed)
            SELECT file_month, speed, list(elo) AS ratings
            FROM sides WHERE elo IS NOT NULL GROUP BY ALL""",
        )
    )
    estimated = collect_rows(estimates.approx_rating_quantiles(spark, data_dir))
    assert len(estimated) == 7 * len(exact)
    for row in estimated:
        ratings = exact[row["file_month"], row["speed"]]["ratings"]
        rank = len(ratings) * row["percent"] / 100
        tolerance = 1 + 0.001 * len(ratings)
        assert row["ratings"] == len(ratings) and row["elo"] in ratings
        assert sum(elo < row["elo"] for elo in ratings) <= rank + tolerance
        assert sum(elo <= row["elo"] for elo in ratings) >= rank - tolerance


def test_finds_all_frequent_lines(spark, data_dir):
    exact = Counter()
    for game in read_rows(data_dir, "silver_games"):
        tokens = re.sub(r"\{[^}]*\}?", " ", game["moves"] or "").split(" ")
        sans = [token.rstrip("!?") for token in tokens if re.match("[A-Za-z]", token)]
        if len(sans) >= 12:
            exact[" ".join(sans[:12])] += 1
    estimated = dict(estimates.approx_frequent_lines(spark, data_dir).collect())
    tolerance = 0.001 * exact.total()
    assert {
        line for line, count in exact.items() if count >= 2 * tolerance
    } <= estimated.keys()
    assert all(
        abs(count - exact[line]) <= tolerance <= exact[line]
        for line, count in estimated.items()
    )


def test_finds_frequent_lines_when_cardinality_exceeds_sketch_capacity(spark):
    # Ten lines have 0.2% of the games each, ten have 0.09%, and all others occur once.
    line_expr = "CASE WHEN id % 50 = 0 THEN id % 500 WHEN id < 1836 THEN -1 - id % 10 ELSE id END"
    games = spark.range(200_000).selectExpr(
        f"repeat(concat('m', {line_expr}, ' '), 12) AS moves"
    )
    estimated = dict(sketches.estimate_frequent_lines(games).collect())
    assert {line.split()[0] for line in estimated} == {
        f"m{number}" for number in range(0, 500, 50)
    }
    assert all(abs(count - 400) <= 100 for count in estimated.values())
