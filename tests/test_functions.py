"""Tests for column expressions, on edge cases and on random text against reference code."""

import random
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from chesslake.analytics.plies import explode_plies
from chesslake.functions import dates, events, movetext, pgn, ratings
from chesslake.functions.text import as_int
from chesslake.operators import curation, records
from chesslake.schemas import LOADED_GAME_SCHEMA, STRING, build_schema
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    create_df,
    select_columns,
    collect_rows,
    values,
)
from tests.invented import game
from tests.invented import make_movetext as invented_moves

# Fragments concatenated to generate random movetext.
MOVETEXT_FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        " { ",
        " } ",
        "{",
        "}",
        "e4",
        "Nf3",
        "?",
        "!",
        "é",
        "\n",
        "$1",
        "1-0",
        ".",
    ),
    *(
        "12. ",
        "3... ",
        "7.. ",
        "[%eval 0.5]",
        "[%eval -12.34]",
        "[%eval #-3]",
        "[%eval 1.234]",
    ),
    *("[%clk 1:02:03]", "[%clk 1:2:3]", " d4 { [%eval 3] [%clk 0:00:09] } 2. "),
]


def _evaluate_expression(spark, expression, texts) -> dict:
    df = create_df(spark, ({"text": text} for text in texts), build_schema(text=STRING))
    results = collect_rows(df.withColumn("result", expression(F.col("text"))))
    return {row["text"]: row["result"] for row in results}


def _create_games_df(spark, *overrides: dict):
    rows = (game(game_id, **fields) for game_id, fields in enumerate(overrides))
    return create_df(spark, rows, LOADED_GAME_SCHEMA)


def _collect_ordered_values(df, column: str) -> list:
    return [row[column] for row in collect_rows(df.orderBy("game_id"))]


CASES = {
    "integer": (
        as_int,
        {"+5": 5, "-0": 0, " 007\t": 7, "-2147483648": -(2**31), "2147483648": None}
        | dict.fromkeys([None, "", "?", "1500?", "15.5", "1e3", "+ 5", "\x017", "١٢"]),
    ),
    "speed": (
        events.speed,
        {
            "Rated Blitz game": "Blitz",
            "Rated Bullet tournament https://chess.example/t1": "Bullet",
            "Rated Standard swiss https://chess.example/s1": "Rapid",
            "Rated endgame  cup": "end  cup",
            "gagameme http": "game http",
            "\tStandard": "\tStandard",
            "Rated game": "",
        },
    ),
    "length": (
        movetext.number_of_moves,
        {
            "1. e4 12... e5 1-0": 12,
            "9. e4 2. d4 { St. Louis. } *": 2,
            "1. e4 99999999999. e5": 0,
        }
        | dict.fromkeys([None, "", "12.. ", "12.", "12.... "], 0),
    ),
    "date": (
        dates.game_date,
        {"2024.02.29": date(2024, 2, 29)}
        | dict.fromkeys(
            ["2023.02.29", "????.??.??", "2024.3.1", "2024-03-01", "2024.03.01\n"]
        ),
    ),
    "start": (
        lambda time: dates.started_at(F.lit("2024.10.06"), time),
        {"02:15:00": datetime(2024, 10, 6, 2, 15, tzinfo=UTC)}
        | dict.fromkeys([None, "24:00:00", "23:59:60", "2:15:00", "??:??:??"]),
    ),
    "increment": (
        events.increment_seconds,
        {"180+2": 2, "060+00": 0}
        | dict.fromkeys(["-", "60+0 ", "1234567+0", "40/7200:3600"]),
    ),
    "tag": (
        lambda text: pgn.tag_value(text, "White"),
        {
            '\n[White "a "b" \\"]': 'a "b" \\',
            '\n[White ""]\n[White "second"]': "",
            '\n[White "cut\n[White "whole"]': "whole",
            '\n[White "a\u2028b"]': "a\u2028b",
        }
        | dict.fromkeys(
            ['\n[WhiteElo "1"]', '\n[white "a"]', '\n [White "a"]', '\n[White "a"] ']
        ),
    ),
}


@pytest.mark.parametrize(("expression", "expected"), CASES.values(), ids=CASES)
def test_edge_cases(spark, expression, expected):
    assert _evaluate_expression(spark, expression, expected) == expected


def test_elo_range_is_clamped_at_both_ends(spark):
    elo_pairs = [
        (-5, 0),
        (599, 600),
        (600, 600),
        (3299, 3299),
        (2**31 - 1, 2**31 - 1),
        (1500, "?"),
    ]
    overrides = (
        {"white_elo": str(white), "black_elo": str(black)} for white, black in elo_pairs
    )
    typed_df = curation.with_integer_ratings(_create_games_df(spark, *overrides))
    ranges = _collect_ordered_values(
        typed_df.withColumn("elo_range", ratings.elo_range()), "elo_range"
    )
    assert ranges == [0, 0, 600, 3000, 3000, None]


def test_quiz_rule_limits_are_inclusive(spark):
    at_limit = [
        {"black_elo": "1600"},
        {"white_rating_diff": "-20"},
        {"moves": invented_moves(39)},
    ]
    past_limit = [
        {"black_elo": "1601"},
        {"white_rating_diff": "-21"},
        {"moves": invented_moves(38)},
    ]
    games_df = _create_games_df(
        spark, *at_limit, *past_limit, {"black_title": "BOT"}, {"event_name": None}
    )
    assert values(curation.curate(games_df), "game_id") == [0, 1, 2]
    lenient_rules = curation.QuizRules(
        max_elo_diff=101, max_rating_change=21, min_moves=19
    )
    assert values(curation.curate(games_df, lenient_rules), "game_id") == [
        0,
        1,
        2,
        3,
        4,
        5,
    ]


def test_result_comment_describes_each_outcome(spark):
    outcomes = {
        "Draw": {"game_result": "1/2-1/2", "termination": None},
        "White wins on time": {"termination": "Time forfeit", "moves": None},
        "Black wins on time": {"termination": "Time forfeit", "game_result": "0-1"},
        "White wins by checkmate": {"moves": "1. e4 { [%eval #1] } 2. Qh5# 1-0"},
        "Black wins by checkmate": {"moves": "1... Qh4# 0-1", "game_result": "0-1"},
        "White wins by resignation": {"moves": "1. e4 { [%eval #1] } 1-0"},
        "Black wins by resignation": {"game_result": "0-1"},
        "End of Game": {"termination": "Abandoned"},
    }
    annotated_df = curation.annotate_games(_create_games_df(spark, *outcomes.values()))
    assert _collect_ordered_values(annotated_df, "result_comment") == list(outcomes)


def test_game_with_null_opening_keeps_moves_only_when_null_safe(spark):
    games_df = _create_games_df(spark, {"eco": None, "moves": "1. e4 1-0"})
    assert values(curation.annotate_games(games_df), "moves") == [None]
    null_safe_moves = values(curation.annotate_games(games_df, null_safe=True), "moves")
    assert null_safe_moves == ["1. e4 1-0 { White wins by resignation }"]


@pytest.fixture(scope="module")
def jumbles() -> dict[str, list[dict]]:
    """Return random movetexts mapped to their expected plies."""
    rng = random.Random(3)
    texts = (
        "".join(rng.choices(MOVETEXT_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(5000)
    )
    return {text: brute_force.plies(text) for text in texts}


def test_explode_plies_on_random_text(spark, jumbles):
    games_df = create_df(
        spark, ({"site": text, "moves": text} for text in jumbles), LOADED_GAME_SCHEMA
    )
    expected = (
        {"site": text} | ply for text, plies in jumbles.items() for ply in plies
    )
    assert_same_rows(explode_plies(games_df), expected)


def test_evaluation_extraction_on_random_text(spark, jumbles):
    def extract_all_evals(moves):
        return F.transform(
            movetext.extract_ply_values(movetext.EVAL, moves), movetext.centipawns
        )

    def extract_second_eval(moves):
        return movetext.centipawns(
            movetext.extract_value_at_ply(2, movetext.EVAL, moves)
        )

    evals_by_text = {
        text: [ply["eval_cp"] for ply in plies] for text, plies in jumbles.items()
    }
    expected_all = {
        text: evals for text, evals in evals_by_text.items() if "%eval " in text
    }
    assert _evaluate_expression(spark, extract_all_evals, expected_all) == expected_all
    expected_second = {
        text: evals[1] if len(evals) > 1 else None
        for text, evals in evals_by_text.items()
    }
    assert _evaluate_expression(spark, extract_second_eval, jumbles) == expected_second


@pytest.mark.parametrize("count", [0, 1, 3])
def test_truncate_to_ply_on_random_text(spark, jumbles, count):
    def extract_first_plies(moves):
        return movetext.extract_san_moves(movetext.truncate_to_ply(count, moves))

    expected = {
        text: [ply["san"] for ply in plies[:count]] for text, plies in jumbles.items()
    }
    assert _evaluate_expression(spark, extract_first_plies, jumbles) == expected


@pytest.mark.parametrize("padding", ["$1 ", "{} ", "{ [%eval x] ", "1. "])
def test_parses_plies_separated_by_megabytes_of_padding(spark, padding):
    games_df = _create_games_df(
        spark, {"moves": f"1. e4 {padding * 300_000}{{ [%eval 0.5] }} 2. d4 1-0"}
    )
    plies_df = explode_plies(games_df).orderBy("ply").select("san", "eval_cp")
    assert plies_df.collect() == [("e4", 50), ("d4", None)]
    parsed_df = games_df.select(
        movetext.extract_ply_values(movetext.EVAL), movetext.number_of_moves()
    )
    assert parsed_df.collect() == [(["0.5", ""], 2)]


def test_number_of_moves_on_random_text(spark, jumbles):
    move_numbers = {
        text: ["0", *re.findall(r"([0-9]+)(?:\.|\.\.\.) ", text)] for text in jumbles
    }
    expected = {text: int(matches[-1]) for text, matches in move_numbers.items()}
    assert _evaluate_expression(spark, movetext.number_of_moves, jumbles) == expected


def test_parse_records_on_random_lines(spark):
    # Synthetic lines, many of them deliberately malformed.
    lines = [
        *(
            '[Site "a"]',
            '[Site "b"]',
            '[Site ""]',
            '[Site "c',
            '[Result "1-0"]',
            '[Result ""]',
        ),
        *(
            '[Result "]"]',
            '[White "x"y"]',
            '[White "z"] ',
            '[UTCTime "1"]',
            "1. e4",
            "1. d4 1-0",
        ),
        *("e5 1-0", "", "", " "),
    ]
    rng = random.Random(4)
    texts = [
        "\n".join(
            [rng.choice(['[Event "e"]', "[Event e"]), *rng.choices(lines, k=i % 9)]
        )
        for i in range(3000)
    ]
    df = create_df(spark, ({"text": text} for text in texts), build_schema(text=STRING))
    expected = [
        {"text": text}
        | brute_force.parse_record(brute_force.split_record_lines(text)[1])
        for text in texts
    ]
    columns = (
        "text",
        "event_name",
        "site",
        "white",
        "game_result",
        "utc_time",
        "moves",
        "reason",
    )
    assert_same_rows(
        records.parse_records(df).select(*columns), select_columns(expected, *columns)
    )
