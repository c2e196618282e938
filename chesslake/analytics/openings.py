"""Opening reports: popularity, results by rating, monthly trends and the opening tree."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chesslake.functions import ratings
from chesslake.functions.movetext import extract_san_moves
from chesslake.functions.names import is_known, opening_family
from chesslake.functions.results import (
    RESULT_COUNT_COLUMNS,
    is_finished,
    result_count_aggs,
    sum_aggs,
)
from chesslake.operators.ranking import top_n_per_group
from chesslake.scratch import materialize

_FIRST_PLIES = 8
_ANY_DEPTH = 2**31 - 1
# The move lines of this many games take about 30 MB, small enough to sort in a single task.
_MAX_SORTED_GAMES = 100_000


def count_games_by_opening(games: DataFrame) -> DataFrame:
    """Count the games per opening."""
    return games.groupBy("opening").agg(F.count("*").alias("game_count"))


def get_top_openings(games: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most played openings, breaking ties by name."""
    order_by = [F.desc("game_count"), F.asc_nulls_last("opening")]
    top_openings = top_n_per_group(count_games_by_opening(games), [], order_by, limit)
    return top_openings.select("place", "opening", "game_count")


def compute_opening_scores_by_rating(games: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most played openings per rating range, with White's mean score for each."""
    counts = (
        games.filter(is_finished() & is_known("opening"))
        .withColumns(ratings.integer_rating_columns())
        .dropna(subset=["white_elo", "black_elo"])
        .groupBy(ratings.elo_range().alias("elo_range"), "opening")
        .agg(*result_count_aggs())
    )
    white_score = (F.col("white_wins") + F.col("draws") / 2) / F.col("games")
    return top_n_per_group(
        counts, ["elo_range"], [F.desc("games"), "opening"], limit
    ).select(
        "elo_range",
        "place",
        "opening",
        *RESULT_COUNT_COLUMNS,
        white_score.alias("white_score"),
    )


def compute_opening_share_trend(games: DataFrame) -> DataFrame:
    """Compute each opening family's monthly share (zero-filled) and its previous month's share."""
    counts = (
        games.filter(is_known("opening"))
        .groupBy(opening_family().alias("family"), "file_month")
        .agg(F.count("*").alias("games"))
    )
    # Both collected lists stay small: at most one entry per month.
    monthly_counts = F.sort_array(F.collect_list(F.struct("file_month", "games")))
    totals = (
        counts.groupBy("file_month")
        .agg(F.sum("games").alias("games"))
        .agg(monthly_counts)
    )
    game_count = F.coalesce(F.try_element_at("played", "file_month"), F.lit(0))
    return (
        counts.groupBy("family")
        .agg(F.map_from_entries(monthly_counts).alias("played"))
        .withColumn("totals", totals.scalar())
        .select("family", "played", F.inline("totals").alias("file_month", "total"))
        .select("family", "file_month", game_count.alias("games"), "total")
        .withColumn("share", F.col("games") / F.col("total"))
        .withColumn(
            "previous_share",
            F.lag("share").over(Window.partitionBy("family").orderBy("file_month")),
        )
        .drop("total")
    )


def with_move_line(games: DataFrame) -> DataFrame:
    """Replace ``moves`` with ``line`` (space-separated SAN moves) and ``plies`` (their count)."""
    return (
        games.withColumn("sans", extract_san_moves())
        .withColumns({"line": F.array_join("sans", " "), "plies": F.array_size("sans")})
        .drop("moves", "sans")
    )


def explode_line_prefixes(
    lines: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Explode each line into one row per prefix (``depth``, ``move_line``) in the depth range."""
    depths = F.sequence(F.lit(min_depth), F.least("plies", F.lit(max_depth)))
    return (
        lines.filter(F.col("plies") >= min_depth)
        .withColumn("depth", F.explode(depths))
        .withColumn("move_line", F.expr("substring_index(line, ' ', depth)"))
    )


def _find_frequent_prefixes(
    lines: DataFrame, min_depth: int, max_depth: int, min_games: int
) -> DataFrame:
    """Return result counts for prefixes in the depth range with at least ``min_games`` games."""
    line_counts = lines.groupBy(
        F.substring_index("line", " ", max_depth).alias("line")
    ).agg(F.max("plies").alias("plies"), *result_count_aggs())
    return (
        explode_line_prefixes(line_counts, min_depth, max_depth)
        .groupBy("move_line", "depth")
        .agg(*sum_aggs(*RESULT_COUNT_COLUMNS))
        .filter(F.col("games") >= min_games)
    )


def _common_prefix_length(line: Column, other_line: Column) -> Column:
    """Return the length in plies of two lines' common prefix, or null if either is null."""
    ply_matches = F.zip_with(F.split(line, " "), F.split(other_line, " "), F.equal_null)
    return F.array_position(F.array_append(ply_matches, False), False).cast("int") - 1


def _frequent_continuations(lines: DataFrame, depth: int, min_games: int) -> DataFrame:
    """Find all frequent prefixes longer than ``depth`` with one sort per ``depth``-ply prefix.

    Games that share a prefix are adjacent once sorted. A game's longest frequent prefix is thus the
    longest one shared by any ``min_games`` consecutive rows that include it. Each line is truncated
    to that length before its prefixes are exploded.
    """
    offset = max(min_games - 1, 0)
    # The trailing space sorts a game that ends at a prefix next to the games that extend it.
    window_keys = {
        "start": F.substring_index("line", " ", depth),
        "line": F.concat("line", F.lit(" ")),
    }
    prefix_window = Window.partitionBy("start").orderBy("line")
    truncated_lines = (
        lines.withColumns(window_keys)
        .withColumn("ahead", F.lead("line", offset).over(prefix_window))
        .withColumn("shared", _common_prefix_length(F.rtrim("line"), F.rtrim("ahead")))
        .withColumn(
            "plies", F.max("shared").over(prefix_window.rowsBetween(-offset, 0))
        )
        .filter(F.col("plies") > depth)
        .withColumn("line", F.expr("substring_index(line, ' ', plies)"))
    )
    return _find_frequent_prefixes(truncated_lines, depth + 1, _ANY_DEPTH, min_games)


def build_opening_tree(games: DataFrame, min_games: int = 20) -> DataFrame:
    """Build an opening tree: every move prefix with at least ``min_games`` games, and its results.

    Exploding every prefix of every game would be quadratic in game length. Instead, short prefixes
    are counted directly, and one sort of each prefix's games finds its frequent continuations. Only
    skewed prefixes, with too many games to sort in one task, get another pass at twice the depth.
    """
    lines = materialize(with_move_line(games.select("moves", "game_result")))
    levels, min_depth, max_depth = [], 1, _FIRST_PLIES
    while True:
        level = materialize(
            _find_frequent_prefixes(lines, min_depth, max_depth, min_games)
        )
        levels.append(level)

        longer_lines = lines.filter(F.col("plies") > max_depth)
        skewed_prefixes = level.filter(
            (F.col("depth") == max_depth) & (F.col("games") > _MAX_SORTED_GAMES)
        )
        if skewed_prefixes.isEmpty():
            levels.append(_frequent_continuations(longer_lines, max_depth, min_games))
            return reduce(DataFrame.union, levels)

        skewed_prefixes = materialize(skewed_prefixes.select("move_line"))
        join_condition = F.substring_index("line", " ", max_depth) == F.col("move_line")
        non_skewed_lines = longer_lines.join(
            skewed_prefixes, join_condition, "left_anti"
        )
        levels.append(_frequent_continuations(non_skewed_lines, max_depth, min_games))
        lines = materialize(
            longer_lines.join(skewed_prefixes, join_condition, "left_semi")
        )
        min_depth = max_depth + 1
        max_depth = 2 * max_depth
