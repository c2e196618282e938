"""Approximate aggregations using fixed-size sketches, where exact results need a large shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.analytics.players import appearances
from chesslake.functions.events import speed
from chesslake.functions.movetext import extract_san_moves, truncate_to_ply
from chesslake.functions.results import sum_aggs
from chesslake.functions.text import as_int
from chesslake.operators.tuning import with_columns_once

DEFAULT_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# 2**14 registers take 16 kB at most and give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# The rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 5000
# A frequent-items sketch that tracks m items has a count error below 3 / m of the total rows.
_SKETCH_CAPACITY_FACTOR = 16
_MERGE_GROUPS = 256


def player_sketches(games: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the players per month and speed."""
    return (
        appearances(games.withColumn("speed", speed()))
        .groupBy("file_month", "speed")
        .agg(
            F.count("*").alias("appearances"),
            F.hll_sketch_agg("player", _HLL_REGISTER_BITS).alias("sketch"),
        )
    )


def active_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players by month and speed, with all subtotals, by merging sketches."""
    return sketches.cube("file_month", "speed").agg(
        *sum_aggs("appearances"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
    )


def compute_rating_quantiles(
    games: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of both sides' ratings per month and speed."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "elo")
    return (
        games.withColumn("speed", speed())
        .withColumn("elo", F.explode(F.array(as_int("white_elo"), as_int("black_elo"))))
        .filter(F.isnotnull("elo"))
        .groupBy("file_month", "speed")
        .agg(
            F.count("*").alias("ratings"),
            F.percentile_approx("elo", fractions, _QUANTILE_ACCURACY).alias("elo"),
        )
        .select("file_month", "speed", "ratings", F.inline(quantiles))
        .select("file_month", "speed", "percent", "ratings", "elo")
    )


def estimate_frequent_lines(
    games: DataFrame, num_plies: int = 12, min_share: float = 0.002
) -> DataFrame:
    """Estimate which opening lines of ``num_plies`` plies occur in at least ``min_share`` of games.

    Shorter games are excluded. The count error is below ``min_share / 4`` of the games, and the
    result may include false positives whose share exceeds ``min_share / 2``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(_SKETCH_CAPACITY_FACTOR / min_share)
    lines = (
        with_columns_once(
            games, {"sans": extract_san_moves(truncate_to_ply(num_plies))}
        )
        .filter(F.array_size("sans") == num_plies)
        .select(F.array_join("sans", " ").alias("line"))
    )
    # Merge the per-partition sketches in two stages so that no single task receives all of them.
    # The second stage groups by a constant because Spark cannot combine an empty set of sketches.
    return (
        lines.groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(line, {max_items_tracked}) AS sketch"),
        )
        .groupBy(F.lit("all"))
        .agg(
            *sum_aggs("total"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") >= 0.75 * min_share * F.col("total"))
        .selectExpr("item AS move_line", "count AS games")
    )
