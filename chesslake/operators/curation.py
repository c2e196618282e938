"""Filter games for the rating quiz and annotate them for display."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.functions import ratings
from chesslake.functions.events import speed
from chesslake.functions.movetext import has_eval, number_of_moves
from chesslake.functions.results import NORMAL, TIME_FORFEIT, result_comment
from chesslake.operators.tuning import with_columns_once
from chesslake.schemas import RATING_COLUMNS, REJECTED_COLUMN

BOT_TITLE = "BOT"


@dataclass(frozen=True)
class QuizRules:
    """Quiz eligibility thresholds: evenly matched players, stable ratings and a minimum length."""

    max_elo_diff: int = 100
    max_rating_change: int = 20
    min_moves: int = 20

    def tests(self) -> dict[str, Column]:
        """Return the filter predicates in order, keyed by rule name.

        They require the columns from :func:`with_quiz_metrics`. A null result counts as a failure.
        """
        event, bot = F.col("event_name"), F.lit(BOT_TITLE)
        change_bounds = (-self.max_rating_change, self.max_rating_change)
        return {
            "has_eval": has_eval(),
            "event": (event != "Rated Correspondence game")
            & ~event.contains("UltraBullet"),
            "termination": F.col("termination").isin(NORMAL, TIME_FORFEIT),
            "no_bot": ~(
                F.equal_null("white_title", bot) | F.equal_null("black_title", bot)
            ),
            "integers": reduce(operator.and_, map(F.isnotnull, RATING_COLUMNS)),
            "elo_diff": F.col("elo_diff") <= self.max_elo_diff,
            "rating_change": F.col("white_rating_diff").between(*change_bounds)
            & F.col("black_rating_diff").between(*change_bounds),
            "length": F.col("number_of_moves") >= self.min_moves,
        }


def with_integer_ratings(games: DataFrame) -> DataFrame:
    """Cast ratings and rating changes to integers, and add the absolute difference ``elo_diff``."""
    typed_games = games.withColumns(ratings.integer_rating_columns())
    return typed_games.withColumn("elo_diff", F.abs(ratings.rating_gap()))


def with_quiz_metrics(games: DataFrame) -> DataFrame:
    """Add the derived columns that the quiz rules depend on."""
    metrics = ratings.integer_rating_columns() | {"number_of_moves": number_of_moves()}
    return with_columns_once(games, metrics).withColumn(
        "elo_diff", F.abs(ratings.rating_gap())
    )


def filter_quiz_games(games: DataFrame, rules: QuizRules = QuizRules()) -> DataFrame:
    """Return the games that pass all rules, with integer ratings, quiz metrics and ``elo_range``.

    Rows that the parser flagged as ``rejected`` are also kept, to be quarantined downstream.
    """
    keep_condition = reduce(operator.and_, rules.tests().values())
    if REJECTED_COLUMN in games.columns:
        keep_condition |= F.isnotnull(REJECTED_COLUMN)
        # Most games in a dump fail this cheap pre-filter, which avoids extracting their other tags.
        games = games.filter(has_eval() | F.isnotnull(REJECTED_COLUMN))
    elo_columns = {
        "elo_diff": F.col("elo_diff").try_cast("int"),
        "elo_range": ratings.elo_range(),
    }
    return with_quiz_metrics(games).filter(keep_condition).withColumns(elo_columns)


def annotate_games(games: DataFrame, null_safe: bool = False) -> DataFrame:
    """Add ``result_comment``, then prepend the opening and append that comment to ``moves``.

    ``moves`` becomes null if the opening or ECO code is null. With ``null_safe``, the moves are
    kept and only the opening is omitted.
    """
    opening = F.concat(F.lit("{ "), "eco", F.lit(" "), "opening", F.lit(" } "))
    if null_safe:
        opening = F.coalesce(opening, F.lit(""))
    return (
        games.withColumn("moves", F.concat(opening, "moves"))
        .withColumn("result_comment", result_comment(F.col("moves")))
        .withColumn(
            "moves", F.concat("moves", F.lit(" { "), "result_comment", F.lit(" }"))
        )
    )


def curate(games: DataFrame, rules: QuizRules = QuizRules()) -> DataFrame:
    """Filter and annotate parsed games and replace ``event_name`` with its speed. Does not shuffle."""
    return annotate_games(filter_quiz_games(games, rules)).withColumn(
        "event_name", speed()
    )


def compute_filter_funnel(
    games: DataFrame, rules: QuizRules = QuizRules()
) -> DataFrame:
    """Count the games that reach, fail and pass each rule, per month."""
    predicates = rules.tests()
    failed_steps = (
        F.when(~predicate.eqNullSafe(True), step)
        for step, predicate in enumerate(predicates.values())
    )
    steps_passed = F.coalesce(*failed_steps, F.lit(len(predicates)))
    funnel_counts = (
        with_quiz_metrics(games)
        .groupBy("file_month", steps_passed.alias("passed_tests"))
        .count()
        .groupBy("file_month")
        .agg(
            F.array(
                *(
                    F.expr(f"sum(if(passed_tests >= {n}, count, 0))")
                    for n in range(len(predicates) + 1)
                )
            ).alias("survivors")
        )
    )
    return funnel_counts.select(
        "*", F.posexplode(F.lit(list(predicates))).alias("step", "rule")
    ).selectExpr(
        "file_month",
        "step + 1 AS step_no",
        "rule",
        "survivors[step] AS entered",
        "survivors[step] - survivors[step + 1] AS rejected",
        "survivors[step + 1] AS passed",
    )
