"""Predict ECO codes from moves, to impute missing opening codes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.analytics.openings import explode_line_prefixes, with_move_line
from chesslake.functions.movetext import truncate_to_ply
from chesslake.functions.names import is_eco_code
from chesslake.scratch import materialize

# Minimum support for a book line, so that a majority vote can override a mislabelled game.
_MIN_GAMES = 3
_INITIAL_DEPTH = 8


def _compute_majority_codes(
    lines: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Return the game count, most common ``code`` and its votes per prefix in the depth range."""
    line_counts = lines.groupBy(
        F.substring_index("line", " ", max_depth).alias("line"), "eco"
    ).agg(F.max("plies").alias("plies"), F.count("*").alias("votes"))
    return (
        explode_line_prefixes(line_counts, min_depth, max_depth)
        .groupBy("move_line", "depth", "eco")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("move_line", "depth")
        .agg(
            F.sum("votes").alias("games"),
            F.max("votes").alias("code_votes"),
            F.expr("min_by(eco, struct(-votes, eco)) AS code"),
        )
    )


def _prune_redundant_lines(book: DataFrame) -> DataFrame:
    """Drop lines with the same code as their parent prefix, as they do not affect predictions."""
    parents = book.selectExpr("move_line AS parent", "depth + 1 AS depth", "code")
    return (
        book.withColumn("parent", F.expr("substring_index(move_line, ' ', depth - 1)"))
        .join(parents, ["parent", "depth", "code"], "left_anti")
        .select(book.columns)
    )


def fit_opening_book(train_df: DataFrame) -> DataFrame:
    """Build an opening book that maps frequently played lines to their most common ``code``.

    The empty ``move_line`` at ``depth`` 0 holds the most common code overall. Each pass doubles
    the depth and processes only games on lines with conflicting codes, until none remain.
    """
    labelled_games = train_df.filter(is_eco_code() & F.isnotnull("moves")).select(
        "moves", "eco"
    )
    lines = materialize(with_move_line(labelled_games))
    levels = []
    min_depth = 0
    max_depth = _INITIAL_DEPTH
    while True:
        level = _compute_majority_codes(lines, min_depth, max_depth)
        levels.append(materialize(level.filter(f"depth = 0 OR games >= {_MIN_GAMES}")))
        ambiguous_lines = levels[-1].filter(
            f"depth = {max_depth} AND code_votes < games"
        )
        if ambiguous_lines.isEmpty():
            return materialize(_prune_redundant_lines(reduce(DataFrame.union, levels)))
        matches_prefix = F.substring_index("line", " ", max_depth) == F.col("move_line")
        lines = materialize(lines.join(ambiguous_lines, matches_prefix, "left_semi"))
        min_depth = max_depth + 1
        max_depth = 2 * max_depth


def predict_eco(book: DataFrame, games: DataFrame) -> DataFrame:
    """Replace ``moves`` with ``predicted_eco``, using a longest-prefix match against the book."""
    # Safe to collect: the number of depths is bounded by the ply count of the longest game.
    depths = sorted(
        {0, *(depth for (depth,) in book.select("depth").distinct().collect())}
    )
    lines = with_move_line(games.withColumn("moves", truncate_to_ply(depths[-1])))
    # Materialize to get stable row ids, which distinguish duplicate games.
    lines = materialize(lines.withColumn("row", F.monotonically_increasing_id()))
    passthrough_cols = [name for name in games.columns if name != "moves"]
    return (
        explode_line_prefixes(lines.fillna({"line": "", "plies": 0}), 0, depths[-1])
        .filter(F.col("depth").isin(depths))
        .drop("line")
        .join(book, ["move_line", "depth"], "left")
        .filter("depth = 0 OR code IS NOT NULL")
        .groupBy("row", *passthrough_cols)
        .agg(F.max_by("code", "depth").alias("predicted_eco"))
        .drop("row")
    )
