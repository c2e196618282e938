"""The models beat simple baselines on the held-out month and handle degenerate input."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chesslake.learning import logistic
from chesslake.learning.eco import fit_opening_book, predict_eco
from chesslake.learning.logistic import fit_logistic
from chesslake.learning.rating import RatingModel
from chesslake.queries import estimates, reports_sql
from chesslake.queries.shared_sql import IS_FINISHED, TYPED_CTE
from tests import brute_force, invented
from tests.helpers import (
    assert_same_rows,
    select_columns,
    read_rows,
    collect_rows,
    run_sql,
    values,
)

PROBABILITY_COLUMNS = {"1-0": "p_white", "1/2-1/2": "p_draw", "0-1": "p_black"}
SHARE_COLUMNS = [f"share_{volume}" for volume in "abcde"]


def _train_test_split(data_dir: str, condition: str) -> tuple[list[dict], list[dict]]:
    """Split the typed games matching the condition into earlier months and the latest month."""
    rows = run_sql(
        data_dir,
        f"""WITH {TYPED_CTE}
        SELECT *, (white_elo::BIGINT + black_elo) / 2 AS actual_elo,
            file_month = (SELECT max(file_month) FROM typed) AS is_newest
        FROM typed WHERE {condition}""",
    ).to_pylist()
    return [row for row in rows if not row["is_newest"]], [
        row for row in rows if row["is_newest"]
    ]


def _is_eco_code(eco: str | None) -> bool:
    return bool(re.fullmatch("[A-E][0-9][0-9]", eco or ""))


def _eco_codes_by_player(games: list[dict]) -> dict[str, list[str]]:
    codes = defaultdict(list)
    for game in games:
        if brute_force.is_player(game["white"]) and _is_eco_code(game["eco"]):
            codes[game["white"]].append(game["eco"])
    return codes


def test_rating_model(spark, data_dir):
    training, held_out = _train_test_split(
        data_dir, "moves IS NOT NULL AND elo_diff IS NOT NULL"
    )
    scored = collect_rows(estimates.learn_rating_from_moves(spark, data_dir))
    assert_same_rows(
        select_columns(scored, "site", "actual_elo"),
        select_columns(held_out, "site", "actual_elo"),
    )
    assert all(math.isfinite(row["predicted_elo"]) for row in scored)
    if len(training) >= 2000:
        mean = np.mean([row["actual_elo"] for row in training])
        error = sum(abs(row["actual_elo"] - row["predicted_elo"]) for row in scored)
        assert error <= 0.85 * sum(abs(row["actual_elo"] - mean) for row in scored)


def test_rating_predictions_ignore_row_order_and_held_out_labels(
    spark, sample_dir, tmp_path
):
    games = read_rows(sample_dir, "silver_games")[::-1]
    latest_month = max(game["file_month"] for game in games)
    for game in games:
        if game["file_month"] == latest_month and (game["white_elo"] or "").isdigit():
            game["white_elo"] = "1"
    altered_dir = invented.write_snapshots(tmp_path, silver_games=games)
    assert_same_rows(
        estimates.learn_rating_from_moves(spark, altered_dir).drop("actual_elo"),
        estimates.learn_rating_from_moves(spark, sample_dir).drop("actual_elo"),
    )


def test_outcome_model(spark, data_dir):
    training, held_out = _train_test_split(
        data_dir, f"{IS_FINISHED} AND elo_diff IS NOT NULL"
    )
    scored = collect_rows(estimates.learn_game_outcome(spark, data_dir))
    assert_same_rows(
        select_columns(scored, "site", "game_result"),
        select_columns(held_out, "site", "game_result"),
    )
    for row in select_columns(scored, *PROBABILITY_COLUMNS.values()):
        assert min(row.values()) > 0 and sum(row.values()) == pytest.approx(
            1, abs=1e-12
        )
    if len(training) >= 2000:
        counts = Counter(row["game_result"] for row in training)
        loss = -sum(
            math.log(row[PROBABILITY_COLUMNS[row["game_result"]]]) for row in scored
        )
        baseline = -sum(
            math.log(counts[row["game_result"]] / len(training)) for row in scored
        )
        assert loss <= 0.995 * baseline


def test_win_probability_is_maximum_likelihood_fit(spark, data_dir):
    scored = collect_rows(estimates.learn_win_chance(spark, data_dir))
    expected = run_sql(
        data_dir,
        f"""WITH {reports_sql.PLIES_CTE}
        SELECT site, eval_cp, rating_gap, game_result = '1-0' AS white_won FROM plies
        WHERE ply = 30 AND {IS_FINISHED} AND eval_cp IS NOT NULL AND rating_gap IS NOT NULL""",
    )
    assert_same_rows(select_columns(scored, *expected.column_names), expected)
    for feature in ("intercept", "eval_cp", "rating_gap"):
        gradient_terms = [
            (row["white_won"] - row["p_white"]) * row.get(feature, 1) for row in scored
        ]
        assert abs(sum(gradient_terms)) <= 1e-9 * sum(map(abs, gradient_terms))


@pytest.mark.parametrize("event", ["id > 4", "true"])
def test_logistic_fit_terminates_on_separable_data(spark, event):
    df = spark.range(10).selectExpr(
        "id", "2 * id AS twice", "0 AS flat", f"{event} AS won"
    )
    model = fit_logistic(df, ["id", "twice", "flat"], F.col("won"))
    errors_df = df.select(
        F.abs(model.probability() - F.col("won").cast("int")).alias("miss")
    )
    assert max(values(errors_df, "miss")) < 1e-3


def test_eco_model(spark, data_dir):
    training, held_out = _train_test_split(data_dir, "moves IS NOT NULL")
    training_codes = [row["eco"] for row in training if _is_eco_code(row["eco"])]
    scored = collect_rows(estimates.learn_missing_eco(spark, data_dir))
    assert_same_rows(
        select_columns(scored, "site", "eco"), select_columns(held_out, "site", "eco")
    )
    assert {row["predicted_eco"] for row in scored} <= set(training_codes)
    if len(training_codes) >= 2000:
        is_correct = [
            row["predicted_eco"] == row["eco"]
            for row in scored
            if _is_eco_code(row["eco"])
        ]
        assert np.mean(is_correct) >= 0.85


def test_opening_book_is_deep_enough_to_distinguish_codes(spark):
    # A variation with its own ECO code branches off one long main line at every fourth ply.
    games = spark.range(60).selectExpr(
        "concat(repeat('e4 ', int(id % 20) * 4 + 3), 'd4 h3') AS moves",
        "format_string('A%02d', id % 20) AS eco",
    )
    predicted = predict_eco(fit_opening_book(games), games)
    assert predicted.filter("predicted_eco = eco").count() == 60


@pytest.mark.parametrize("ply", [19, 40])
def test_opening_book_learns_late_diverging_and_rare_codes(spark, ply):
    games = (
        spark.range(40_003)
        .selectExpr("if(id < 3, 4, id % 4) AS code")
        .selectExpr(
            f"concat(repeat('e4 ', {ply - 1}), 'a', code, ' h3') AS moves",
            "concat('A0', code) AS eco",
        )
    )
    predicted = predict_eco(fit_opening_book(games), games.distinct())
    assert predicted.filter("predicted_eco = eco").count() == 5


def test_logistic_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_logistic(spark.range(10), ["id"], F.expr("id > 5 OR id = 3"))


def test_rating_model_distinguishes_blunders_from_mistakes(spark):
    games = spark.range(200).selectExpr(
        "if(id % 2 = 0, '1. e4?? e5 0-1', '1. e4? e5? 0-1') AS moves",
        "1000D + id % 2 * 500 AS actual_elo",
    )
    predicted = values(
        RatingModel.fit(games).predict(games.distinct()), "predicted_elo"
    )
    assert predicted == pytest.approx([1000, 1500], abs=5)


def test_repertoire_clusters(spark, data_dir):
    clustered = collect_rows(estimates.cluster_repertoires(spark, data_dir))
    expected = [
        {"player": player, "games": len(codes)}
        | {
            name: sum(eco[0] == name[-1].upper() for eco in codes) / len(codes)
            for name in SHARE_COLUMNS
        }
        for player, codes in _eco_codes_by_player(
            read_rows(data_dir, "silver_games")
        ).items()
        if len(codes) >= 10
    ]
    assert_same_rows(
        select_columns(clustered, "player", "games", *SHARE_COLUMNS), expected
    )
    labels = np.array([row["cluster"] for row in clustered])
    assert set(labels) <= set(range(5))
    if len(clustered) >= 50:
        points = np.array([[row[name] for name in SHARE_COLUMNS] for row in clustered])
        clusters = [points[labels == label] for label in set(labels)]
        inertia = sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )
        assert inertia <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()


def test_opening_recommendations(spark, data_dir):
    training, held_out = _train_test_split(data_dir, "true")
    training_codes = _eco_codes_by_player(training)
    held_out_codes = _eco_codes_by_player(held_out)
    popularity = Counter(eco for codes in training_codes.values() for eco in set(codes))
    ranking = sorted(popularity, key=lambda eco: (-popularity[eco], eco))
    recommendations = defaultdict(dict)
    for row in collect_rows(estimates.recommend_openings(spark, data_dir)):
        recommendations[row["player"]][row["place"]] = row["eco"]
    assert recommendations.keys() <= training_codes.keys()

    hits = baseline_hits = 0
    for player, codes in training_codes.items():
        unplayed = [eco for eco in ranking if eco not in codes]
        recommended = recommendations[player]
        assert sorted(recommended) == list(range(1, len(unplayed[:5]) + 1))
        assert len(set(recommended.values()) & set(unplayed)) == len(recommended)
        hits += len(set(recommended.values()) & set(held_out_codes[player]))
        baseline_hits += len(set(unplayed[:5]) & set(held_out_codes[player]))
    if len(training) >= 2000:
        assert hits > 1.2 * baseline_hits


def test_models_return_defaults_without_training_data(spark, tmp_path):
    data_dir = invented.write_snapshots(tmp_path, silver_games=[invented.game()] * 10)
    ratings = estimates.learn_rating_from_moves(spark, data_dir)
    assert set(values(ratings, "predicted_elo")) == {1500}
    assert set(values(estimates.learn_game_outcome(spark, data_dir), "p_draw")) == {
        1 / 3
    }
    assert set(
        values(estimates.learn_missing_eco(spark, data_dir), "predicted_eco")
    ) == {None}
    assert estimates.recommend_openings(spark, data_dir).isEmpty()
    assert values(estimates.cluster_repertoires(spark, data_dir), "cluster") == [0]


def test_models_train_on_single_game(spark, tmp_path):
    games = [
        invented.game(file_month="2024-02"),
        invented.game(eco=None, moves="1. h4 0-1"),
    ]
    data_dir = invented.write_snapshots(tmp_path, silver_games=games)
    assert values(
        estimates.learn_rating_from_moves(spark, data_dir), "predicted_elo"
    ) == [1510]
    assert (
        0 < values(estimates.learn_game_outcome(spark, data_dir), "p_black")[0] < 1 / 3
    )
    assert values(estimates.learn_missing_eco(spark, data_dir), "predicted_eco") == [
        "B20"
    ]
