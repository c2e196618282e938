"""Game outcome reports, overall and by month, speed, time control and rating."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chesslake.functions import ratings
from chesslake.functions.dates import game_date
from chesslake.functions.events import base_seconds, increment_seconds, speed
from chesslake.functions.movetext import number_of_moves
from chesslake.functions.results import (
    RESULT_COUNT_COLUMNS,
    TIME_FORFEIT,
    is_finished,
    result_count_aggs,
    sum_aggs,
    white_score,
)
from chesslake.operators.ranking import top_n_per_group


def white_win_rate(games: DataFrame) -> DataFrame:
    """Compute White's win rate over all games, including unfinished ones."""
    counts = games.agg(*result_count_aggs()).select("games", "white_wins")
    return counts.withColumn("white_win_rate", F.try_divide("white_wins", "games"))


def count_terminations(games: DataFrame) -> DataFrame:
    """Count games per termination reason (low cardinality), ranked by frequency in ``place``."""
    counts = games.groupBy("termination").agg(F.count("*").alias("games"))
    rank = F.row_number().over(
        Window.orderBy(F.desc("games"), F.asc_nulls_last("termination"))
    )
    return counts.select(rank.alias("place"), "termination", "games")


def build_monthly_report(
    games: DataFrame, evaluated_games: DataFrame, num_openings: int = 10
) -> DataFrame:
    """Build monthly totals, terminations and top openings, keyed by ``report`` and ``label``.

    ``share`` is each count divided by the month's total games. The subset with engine evaluations
    is passed separately as ``evaluated_games`` to avoid scanning the movetext.
    """

    def metric_struct(
        report: str, count: Column, label_expr: str = "string(NULL)"
    ) -> Column:
        return F.struct(
            F.lit(report).alias("report"),
            F.expr(label_expr).alias("label"),
            count.alias("games"),
        )

    metrics = F.array(
        metric_struct("games", F.col("games")),
        metric_struct("games_with_eval", F.lit(0)),
        metric_struct("white_wins", F.col("white_wins")),
        metric_struct("termination", F.col("games"), "termination"),
        metric_struct("top_opening", F.col("games"), "opening"),
    )
    counts = (
        games.groupBy("file_month", "termination", "opening")
        .agg(*result_count_aggs())
        .select("file_month", F.inline(metrics))
        .union(
            evaluated_games.selectExpr("file_month", "'games_with_eval'", "NULL", "1")
        )
        .groupBy("file_month", "report", "label")
        .agg(*sum_aggs("games"))
    )
    order_by = [F.desc("games"), F.asc_nulls_last("label")]
    top_openings = top_n_per_group(
        counts.filter("report = 'top_opening'"), ["file_month"], order_by, num_openings
    )
    # No count exceeds the month's total, so the maximum is that total.
    total_games = F.max("games").over(Window.partitionBy("file_month"))
    return (
        counts.filter("report != 'top_opening'")
        .union(top_openings.drop("place"))
        .withColumn("share", F.col("games") / total_games)
    )


def daily_results(games: DataFrame) -> DataFrame:
    """Count games and results per day and speed, grouping invalid dates under null."""
    return games.groupBy(game_date().alias("game_date"), speed().alias("speed")).agg(
        *result_count_aggs()
    )


def build_outcome_rollup(games: DataFrame) -> DataFrame:
    """Aggregate results and mean game length by month, speed and termination, with all subtotals.

    ``level`` is the cube's grouping ID, with one bit per rolled-up column. It distinguishes
    subtotal rows from null values.
    """
    base_counts = games.groupBy(
        "file_month", speed().alias("speed"), "termination"
    ).agg(*result_count_aggs(), F.sum(number_of_moves()).alias("moves"))
    return (
        base_counts.cube("file_month", "speed", "termination")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *sum_aggs(*RESULT_COUNT_COLUMNS),
            (F.sum("moves") / F.sum("games")).alias("mean_moves"),
        )
        .select(
            "level",
            "file_month",
            "speed",
            "termination",
            *RESULT_COUNT_COLUMNS,
            "mean_moves",
        )
    )


def summarize_time_controls(games: DataFrame) -> DataFrame:
    """Compute the game count, time forfeits and exact median game length per time control."""
    length_counts = games.groupBy("time_control", number_of_moves().alias("moves")).agg(
        F.count("*").alias("games"),
        F.count_if(F.col("termination") == TIME_FORFEIT).alias("time_forfeits"),
    )
    return length_counts.groupBy(
        base_seconds().alias("base_seconds"),
        increment_seconds().alias("increment_seconds"),
    ).agg(
        *sum_aggs("games", "time_forfeits"),
        (F.sum("time_forfeits") / F.sum("games")).alias("forfeit_rate"),
        F.percentile("moves", 0.5, F.col("games")).alias("median_moves"),
    )


def count_games_by_elo_range(games: DataFrame) -> DataFrame:
    """Count games per month, speed and rating range, with their share of the month and speed."""
    counts = (
        games.withColumns(ratings.integer_rating_columns())
        .groupBy(
            "file_month", speed().alias("speed"), ratings.elo_range().alias("elo_range")
        )
        .agg(F.count("*").alias("games"))
    )
    total = F.sum("games").over(Window.partitionBy("file_month", "speed"))
    return counts.withColumn("share", F.col("games") / total)


def compute_rating_gap_calibration(
    games: DataFrame, bucket_width: int = 50, max_gap: int = 800
) -> DataFrame:
    """Compare White's actual and expected scores per rating gap bucket."""
    gap, score = F.col("gap"), F.col("score")
    gap_bucket = F.greatest(
        F.least(F.floor(gap / bucket_width) * bucket_width, F.lit(max_gap)),
        F.lit(-max_gap),
    )
    return (
        games.filter(is_finished())
        .withColumns(ratings.integer_rating_columns())
        .select(ratings.rating_gap().alias("gap"), white_score().alias("score"))
        .filter(gap.isNotNull())
        .groupBy(gap_bucket.cast("int").alias("gap_from"))
        .agg(
            F.count("*").alias("games"),
            F.avg(score).alias("actual_score"),
            F.avg(ratings.expected_score(gap)).alias("expected_score"),
            F.count_if(gap * (score - 0.5) < 0).alias("upsets"),
        )
    )
